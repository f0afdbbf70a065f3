"""Test the serving view, its dashboard pages, and the live pipeline writing the dashboard table."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide

from farelane.jobs import discover_jobs
from farelane.models import fares
from farelane.models.published import get_or_build_models, retrain_all
from farelane.plans.dashboard import dashboard_view, sliced_dashboard
from farelane.serving import Slicers
from farelane.sources.inputs import INPUT_SETTING
from farelane.streaming import live_path
from farelane.streaming.live_path import LiveScoringPipeline
from farelane.streaming.runner import Pace
from farelane.views import ServingView
from farelane.workspace import Workspace
from tests.support import (
    assert_same_rows,
    at,
    copy_tables,
    append_file,
    make_message,
    query_with_shared_relations,
    read_table,
    ride,
    collect_rows,
    wait_until,
)

JOBS = discover_jobs()

TRIP = {
    "timestamp": "2019-02-04 10:00:00",
    "source": "Orvane Terminal",
    "name": "Zev Go",
    "surge_multiplier": 2,
}

TIERED_VIEW_SQL = """(
    SELECT dashboard.*, coalesce(service_tier, 'Other') AS service_tier
    FROM dashboard LEFT JOIN car_classes USING (name)
)"""
PAGE_QUERIES = {
    "live_model_scorecard": """
        SELECT count(*) AS rides, count(actual_price) AS priced_rides,
            avg(actual_price) AS avg_actual,
            avg(predicted_price) FILTER (actual_price IS NOT NULL) AS avg_predicted,
            avg(abs_error) AS mae, avg(100 * mape) AS mape_pct
        FROM dashboard""",
    "actual_vs_predicted_trend": """
        SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS priced_rides,
            avg(actual_price) AS avg_actual, avg(predicted_price) AS avg_predicted,
            avg(abs_error) AS mae
        FROM dashboard WHERE actual_price IS NOT NULL GROUP BY ALL""",
    "parity_grid": f"""
        SELECT service_tier, actual_bin, sum(cell)::BIGINT AS rides,
            list(bin ORDER BY bin) AS predicted_bins, list(cell ORDER BY bin) AS predicted_rides
        FROM (
            SELECT service_tier, floor(actual_price / 5)::BIGINT AS actual_bin,
                floor(predicted_price / 5)::BIGINT AS bin, count(*) AS cell
            FROM {TIERED_VIEW_SQL} WHERE actual_price IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL""",
    "model_residuals_by_tier": f"""
        SELECT service_tier, count(*) AS priced_rides, avg(actual_price) AS avg_actual,
            avg(actual_price - predicted_price) AS mean_residual,
            stddev_samp(actual_price - predicted_price) AS stddev_residual, avg(abs_error) AS mae
        FROM {TIERED_VIEW_SQL} WHERE actual_price IS NOT NULL GROUP BY ALL""",
    "accuracy_by_dq_status": """
        SELECT dq_status, count(*) AS rides, count(*) - count(actual_price) AS unpriced,
            count(*) FILTER (mape > 0.5) AS critical,
            count(*) FILTER (mape > 0.2 AND mape <= 0.5) AS warning,
            rides - critical - warning AS normal
        FROM dashboard GROUP BY dq_status""",
    "revenue_by_zone": """
        SELECT cluster_id, list(location_name ORDER BY location_name) AS members,
            avg(lat) AS lat, avg(lon) AS lon,
            coalesce(sum(rides), 0)::BIGINT AS rides, coalesce(sum(revenue), 0) AS revenue
        FROM zoned LEFT JOIN (
            SELECT source, count(*) AS rides, sum(fare) AS revenue FROM priced_rides GROUP BY source
        ) ON source = location_name
        GROUP BY cluster_id""",
    "zone_flows": """
        SELECT pickup.cluster_id AS from_zone, drop_off.cluster_id AS to_zone, count(*) AS rides,
            sum(fare) AS revenue, rides / sum(rides) OVER (PARTITION BY from_zone) AS share
        FROM priced_rides
        JOIN zoned AS pickup ON source = pickup.location_name
        LEFT JOIN zoned AS drop_off ON destination = drop_off.location_name
        GROUP BY from_zone, to_zone""",
    "largest_prediction_errors": """
        SELECT row_number() OVER (
                ORDER BY abs_error DESC, ride_id, event_time, source, name, distance,
                    surge_multiplier, dq_status
            ) AS error_rank,
            ride_id, event_time, source, name, distance, surge_multiplier, dq_status,
            actual_price, predicted_price, abs_error
        FROM dashboard WHERE abs_error IS NOT NULL QUALIFY error_rank <= 20""",
    "stream_model_accuracy": """
        SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS priced_rides,
            avg(abs_error) AS mae, avg(100 * mape) AS mape_pct,
            count(*) FILTER (mape > 0.5) AS critical,
            count(*) FILTER (mape > 0.2 AND mape <= 0.5) AS warning,
            priced_rides - critical - warning AS normal
        FROM dashboard WHERE actual_price IS NOT NULL GROUP BY hour_start""",
    "stream_fare_scoring": """
        SELECT ride_id, event_time, source, name, distance, surge_multiplier, actual_price,
            predicted_price
        FROM dashboard""",
}


@pytest.fixture
def serving(spark, sample_dir, trained, tmp_path, warehouse):
    """Return a workspace with the sample dimensions and trained models, but no live rides."""
    copy_tables(
        sample_dir, tmp_path / "data", "locations", "car_classes", "ride_history"
    )
    workspace = Workspace(spark, tmp_path / "data", warehouse)
    workspace.registry.publish(**trained.release.folders())
    return workspace


@pytest.fixture
def odd_serving(serving, sample_dir, odd_dir):
    """Return the serving workspace populated with the sample and edge-case live rides."""
    for source_dir in (sample_dir, odd_dir):
        append_file(
            serving.data_dir, "live_rides", read_table(source_dir, "live_rides")
        )
    return serving


def run(workspace, name, **options):
    return JOBS[name](
        workspace.spark, workspace.data_dir, workspace.warehouse_dir, **options
    )


def test_view_has_each_known_location_ride_once_with_prices_and_statuses(
    odd_serving, trained
):
    view = run(odd_serving, "dashboard_view")
    statement = """
        SELECT ride_id, event_time, source, destination, cab_type, name, surge_multiplier, distance,
            temperature, precip_intensity, alert_trigger, zoned.lat, zoned.lon, cluster_id,
            concat(zoned.lat, ',', zoned.lon) AS coordinates, base_fare, rate_per_mile,
            hour(event_time) AS hour_of_day, dayofweek(event_time) + 1 AS day_of_week,
            fare AS actual_price, dq_status
        FROM priced_rides
        JOIN zoned ON source = location_name
        LEFT JOIN price_rules USING (name)"""
    expected = query_with_shared_relations(
        odd_serving.data_dir, statement, zoned=trained.zoned_locations()
    )
    assert_same_rows(view.select(*expected[0]), expected)
    for row in collect_rows(view):
        actual = row["actual_price"]
        predicted = row["predicted_price"]
        abs_error = None if actual is None else abs(actual - predicted)
        mape = abs_error / actual if actual else None
        status = "NORMAL 🟢"
        if mape and mape > 0.2:
            status = "CRITICAL 🔴" if mape > 0.5 else "WARNING 🟡"
        assert predicted == round(predicted, 2)
        assert (row["abs_error"], row["mape"], row["accuracy_status"]) == (
            abs_error,
            mape,
            status,
        )


def test_view_predictions_match_model_predictions(odd_serving, trained):
    view = run(odd_serving, "dashboard_view").withColumnRenamed(
        "predicted_price", "shown"
    )
    difference = F.abs(col("shown") - col("predicted_price"))
    assert (
        trained.fare_model().predict(view).agg(F.max(difference)).first()[0]
        <= 0.005 + 1e-9
    )


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_dashboard_page_matches_reference_query(odd_serving, trained, name):
    dfs = {
        "dashboard": run(odd_serving, "dashboard_view"),
        "zoned": trained.zoned_locations(),
    }
    expected = query_with_shared_relations(
        odd_serving.data_dir, PAGE_QUERIES[name], **dfs
    )
    assert_same_rows(run(odd_serving, name), expected)


def test_live_predictions_are_close_to_rule_based_prices(spark, sample_dir, trained):
    (scorecard,) = collect_rows(JOBS["live_model_scorecard"](spark, sample_dir))
    assert scorecard["mape_pct"] < 20 and scorecard["mae"] < scorecard["avg_actual"] / 5
    passing = (
        JOBS["accuracy_by_dq_status"](spark, sample_dir)
        .where("dq_status = 'Pass'")
        .first()
    )
    assert (
        passing.normal >= 0.75 * passing.rides
        and passing.critical <= 0.1 * passing.rides
    )


def test_view_includes_rides_appended_after_creation(spark, serving):
    append_file(serving.data_dir, "live_rides", [ride(ride_id="first")])
    dashboard_view(spark, serving.data_dir, serving.warehouse_dir, name="watched")
    assert spark.sql("SELECT count(predicted_price) FROM watched").first()[0] == 1
    append_file(serving.data_dir, "live_rides", [ride(ride_id="later")])
    assert spark.sql("SELECT count(predicted_price) FROM watched").first()[0] == 2


@pytest.mark.parametrize(
    ("slicers", "condition"),
    [
        (Slicers(), "true"),
        (Slicers(last_date=date(2019, 2, 5)), "ride_date <= '2019-02-05'"),
        (
            Slicers(
                since=datetime(2019, 2, 4, 7),
                until=at(days=1, hours=9.5),
                source="Quay",
            ),
            "event_time >= '2019-02-04 07:00' AND event_time < '2019-02-05 09:30'"
            " AND source = 'Quay'",
        ),
        (Slicers(service_tier="Other"), "service_tier = 'Other'"),
        (
            Slicers(date(2019, 2, 8), source="Quay"),
            "ride_date >= '2019-02-08' AND source = 'Quay'",
        ),
    ],
)
def test_unset_slicers_apply_no_filter(spark, odd_dir, slicers, condition):
    statement = f"""
        SELECT ride_date, count(*) AS rides, sum(fare) AS revenue,
            avg(surge_multiplier) AS avg_surge
        FROM priced_rides WHERE {condition} GROUP BY ride_date"""
    cards = sliced_dashboard(
        spark, odd_dir, **{"slicers": slicers} if slicers != Slicers() else {}
    )
    assert_same_rows(cards, query_with_shared_relations(odd_dir, statement))


def test_live_pipeline_populates_dashboard_across_restarts(
    serving, sample_dir, odd_dir, trained
):
    edge_cases = read_table(odd_dir, "ride_messages")
    for batch in (
        read_table(sample_dir, "ride_messages"),
        edge_cases[::2],
        edge_cases[1::2],
    ):
        append_file(serving.data_dir, "ride_messages", batch)
        result = run(serving, "speed_layer_to_dashboard")
    statement = """
        SELECT message_id, ride_id, event_time, source, name, distance, surge_multiplier,
            cluster_id,
            round((coalesce(base_fare, 10.34) + nullif(distance, 0) * coalesce(rate_per_mile, 2.83)
                * surge_multiplier) * 100) / 100 AS actual_price
        FROM stored_messages
        JOIN zoned ON source = location_name
        LEFT JOIN price_rules USING (name)
        WHERE event_time IS NOT NULL"""
    expected = query_with_shared_relations(
        serving.data_dir, statement, zoned=trained.zoned_locations()
    )
    assert_same_rows(
        result.dropna(subset="predicted_price").drop("predicted_price"), expected
    )


def test_readers_stay_consistent_across_corrections_replays_compaction_and_reset(
    spark, serving
):
    def ingest(*messages):
        append_file(serving.data_dir, "ride_messages", messages)
        run(serving, "speed_layer_to_dashboard")

    def make_trip(message_id, minute, ride_id, **extra):
        return make_message(
            message_id, minute, ride_id=ride_id, distance=message_id, **TRIP, **extra
        )

    def assert_readers_return(*message_ids):
        pipeline = LiveScoringPipeline(serving, serving.registry)
        reopened_view = ServingView(spark.newSession(), serving.warehouse_dir)
        views = [reopened_view.read(), report_session.table("live")]
        for rides in (
            pipeline.gate.rides(),
            pipeline.gate.alerts(),
            pipeline.dashboard(),
            *views,
        ):
            assert sorted(row.distance for row in rides.collect()) == list(message_ids)
        kpis = JOBS["ops_kpi_cards"](
            report_session, serving.data_dir, serving.warehouse_dir
        ).first()
        revenue = sum(row.actual_price for row in pipeline.dashboard().collect())
        assert (kpis.rides, kpis.total_revenue or 0) == (
            len(message_ids),
            pytest.approx(revenue),
        )

    report_session = spark.newSession()
    report_session.conf.set(
        INPUT_SETTING.format("live_rides"), serving.path("stored_rides")
    )
    run(serving, "warehouse_setup")
    for name in ("ride_dashboard", "live"):
        dashboard_view(report_session, serving.data_dir, serving.warehouse_dir, name)

    ingest(
        make_trip(2, 5, "a"), make_trip(3, 5, "b", tip=1), make_trip(4, 5, "c", tip=1)
    )
    assert_readers_return(2)
    assert sorted(
        row.message_id for row in run(serving, "dead_letter_replay").collect()
    ) == [3, 4]
    ingest(make_trip(1, 0, "a"))
    assert_readers_return(1, 3, 4)
    compacted = {
        row.table_name: row for row in run(serving, "compact_gate_tables").collect()
    }
    assert compacted["stored_rides"].files == compacted["dashboard"].files == 1
    ingest(make_trip(5, 9, "b"), make_trip(6, 1, "c"))
    assert_readers_return(1, 5, 6)
    assert run(serving, "dead_letter_replay").count() == 0

    run(serving, "warehouse_setup")
    assert_readers_return()
    ingest(make_trip(7, 9, "d"))
    assert_readers_return(1, 5, 6, 7)


def test_published_view_uses_latest_release(spark, serving, trained):
    append_file(serving.data_dir, "live_rides", [ride()])
    old_base_fare = (
        dashboard_view(spark, serving.data_dir, serving.warehouse_dir).first().base_fare
    )
    new_rules = serving.table("dearer_rules")
    new_rules.replace(
        trained.price_rules().withColumn("base_fare", col("base_fare") + 1)
    )
    serving.registry.publish(price_rules=new_rules.path)
    reopened_view = ServingView(spark.newSession(), serving.warehouse_dir).read()
    for view in (reopened_view, spark.table("ride_dashboard")):
        assert view.first().base_fare == old_base_fare + 1
    with pytest.raises(FileNotFoundError, match="unknown"):
        ServingView(spark, serving.warehouse_dir, "unknown").read()


def test_model_replacement_keeps_running_and_scores_with_both_releases(
    spark, serving, monkeypatch
):
    def count_scored_rides():
        return LiveScoringPipeline(serving, serving.registry).dashboard().count()

    def retrain_after_first_ride(*args):
        wait_until(count_scored_rides)
        return retrain_all(*args)

    monkeypatch.setitem(fares.GBT_PARAMS, "maxIter", 3)
    monkeypatch.setattr(live_path, "retrain_all", retrain_after_first_ride)
    append_file(serving.data_dir, "ride_messages", [make_message(1, **TRIP)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run, serving, "stream_model_replacement", pace=Pace("200 milliseconds")
        )
        try:
            wait_until(lambda: serving.registry.current().version == 2)
            append_file(serving.data_dir, "ride_messages", [make_message(2, **TRIP)])
            wait_until(lambda: count_scored_rides() == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
        versions = future.result().select("message_id", "model_version").collect()
    assert sorted(versions) == [(1, 1), (2, 2)]


def test_live_pipeline_posts_alerts_to_configured_channel(serving, monkeypatch):
    monkeypatch.setattr(
        live_path, "configured_channel", lambda spark: lambda payload: None
    )
    append_file(
        serving.data_dir,
        "ride_messages",
        [make_message(1, surge_multiplier=2), make_message(2)],
    )
    run(serving, "speed_layer_to_dashboard")
    (delivery,) = serving.table("alert_deliveries").read().collect()
    assert (delivery.message_id, delivery.status) == (1, "sent")


def test_running_stream_switches_to_new_release(serving, monkeypatch):
    def append_message(message_id):
        payload = {
            "timestamp": "2019-02-04 10:00:00",
            "source": "Orvane Terminal",
            "name": "Zev Go",
        }
        ride_message = make_message(
            message_id, distance=2, surge_multiplier=1, **payload
        )
        append_file(serving.data_dir, "ride_messages", [ride_message])

    monkeypatch.setitem(fares.GBT_PARAMS, "maxIter", 3)
    scaled_df = serving.read("ride_history").withColumn("price", col("price") * 10)
    pipeline = LiveScoringPipeline(serving, serving.registry)
    append_message(1)
    query = pipeline.gate.start(
        serving.read_stream("ride_messages"), Pace(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        table = serving.table("training_data")
        retrain_all(
            serving.registry,
            scaled_df,
            serving.read("locations"),
            table,
            fares.CUTOFF_DATE,
        )
        append_message(2)
        query.processAllAvailable()
    finally:
        query.stop()
    before, after = pipeline.dashboard().orderBy("message_id").collect()
    assert (before.model_version, after.model_version) == (1, 2)
    assert after.actual_price == pytest.approx(10 * before.actual_price, rel=0.01)
    assert after.predicted_price > 5 * before.predicted_price


def test_model_replacement_scores_all_rides_and_preserves_shared_models(
    spark, sample_dir, trained
):
    workspace = Workspace(spark, sample_dir)
    original_release = get_or_build_models(workspace).release
    replacement_df = JOBS["stream_model_replacement"](spark, sample_dir)
    assert get_or_build_models(workspace).release == original_release

    baseline_df = JOBS["speed_layer_to_dashboard"](spark, sample_dir)
    unchanged_cols = ["message_id", "actual_price"]
    assert_same_rows(
        replacement_df.select(unchanged_cols), baseline_df.select(unchanged_cols)
    )
    difference = col("new_predicted_price") - col("actual_price")
    relative_error = F.abs(try_divide(difference, "actual_price"))
    assert replacement_df.agg(avg(relative_error)).first()[0] < 0.2
    assert {row.new_model_version for row in replacement_df.collect()} == {2}
