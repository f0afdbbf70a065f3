"""Tests for reading input tables from any directory layout, the catalog, and the ingest sink."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from farelane.cli import main
from farelane.jobs import discover_jobs
from farelane.schemas import INPUT_SCHEMAS, LIVE_RIDES_SCHEMA
from farelane.sources.inputs import INPUT_SETTING
from farelane.sql_statements import load_statements
from farelane.streaming.runner import Pace
from farelane.workspace import Workspace
from tests.support import (
    assert_same_rows,
    copy_tables,
    append_file,
    make_message,
    query_duckdb,
    query_with_shared_relations,
    ride,
)

JOBS = discover_jobs()
STATEMENTS = load_statements()


@pytest.fixture
def point_input(spark):
    """Yield a function that overrides an input table's location for the duration of a test."""
    yield lambda name, location: spark.conf.set(
        INPUT_SETTING.format(name), str(location)
    )
    for name in INPUT_SCHEMAS:
        spark.conf.unset(INPUT_SETTING.format(name))


@pytest.mark.parametrize("job", ["latest_rides", "stream_missing_data_rate"])
def test_partitioned_input_matches_single_file(spark, odd_dir, tmp_path, job):
    rides_df = (
        Workspace(spark, odd_dir)
        .read("live_rides")
        .withColumn("day", to_date("stored_at"))
    )
    rides_df.write.parquet(str(tmp_path / "live_rides.parquet"), partitionBy="day")
    assert_same_rows(
        JOBS[job](spark, str(tmp_path)), query_duckdb(odd_dir, STATEMENTS[job])
    )


@pytest.mark.parametrize("job", ["latest_rides", "stream_missing_data_rate"])
def test_reads_input_from_orc_catalog_table(spark, odd_dir, tmp_path, point_input, job):
    rides_df = Workspace(spark, odd_dir).read("live_rides")
    reordered_df = rides_df.select(
        lit(1).alias("surplus"), *reversed(LIVE_RIDES_SCHEMA.names)
    )
    reordered_df.write.saveAsTable(f"rides_for_{job}", format="orc")
    point_input("live_rides", f"rides_for_{job}")
    assert_same_rows(
        JOBS[job](spark, str(tmp_path)), query_duckdb(odd_dir, STATEMENTS[job])
    )


def test_models_are_retrained_when_source_view_changes(spark, odd_dir, point_input):
    history_df = Workspace(spark, odd_dir).read("ride_history")
    revenues = set()
    point_input("ride_history", "repriced")
    for factor in (1, 2):
        history_df.withColumn("price", col("price") * factor).createOrReplaceTempView(
            "repriced"
        )
        revenues.add(JOBS["ops_kpi_cards"](spark, odd_dir).first().total_revenue)
    assert len(revenues) == 2


def test_reports_and_monitors_read_ingested_rides(
    spark, odd_dir, tmp_path, warehouse, point_input
):
    JOBS["ride_ingest_stream"](spark, odd_dir, warehouse)
    (expected,) = query_with_shared_relations(
        odd_dir,
        "SELECT count(*) AS rides, count(event_time) AS timed FROM stored_messages",
    )
    path_args = ["--data", odd_dir, "--warehouse", warehouse]
    path_args += ["--input", f"live_rides={warehouse}/stored_rides"]
    for job, column in {
        "surge_range_check": "rides",
        "stream_missing_data_rate": "timed",
    }.items():
        output = str(tmp_path / job)
        main(["run", job, *path_args, "--output", output])
        assert (
            spark.read.parquet(output).agg(F.sum("rides")).first()[0]
            == expected[column]
        )


def test_streams_read_new_rides_from_initially_empty_ingest_table(
    spark, odd_dir, tmp_path, warehouse, point_input
):
    def ingest(message_id):
        append_file(
            data_dir,
            "ride_messages",
            [make_message(message_id, timestamp="2019-02-04 10:00:00")],
        )
        return JOBS["ride_ingest_stream"](spark, data_dir, warehouse).count()

    def get_ride_counts(monitor_dir):
        hourly_df = JOBS["stream_missing_data_rate"](
            spark, data_dir, monitor_dir, Pace(None, 1)
        )
        return [row.rides for row in hourly_df.collect()]

    data_dir = str(tmp_path / "data")
    copy_tables(odd_dir, data_dir, "locations")
    JOBS["warehouse_setup"](spark, data_dir, warehouse)
    point_input("live_rides", f"{warehouse}/stored_rides")
    assert get_ride_counts(warehouse) == []

    rides_df = Workspace(spark, data_dir).read_stream("live_rides")
    query = rides_df.writeStream.start(format="memory", queryName="followed")
    try:
        query.processAllAvailable()
        assert [ingest(1), ingest(2)] == [1, 2]
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        spark.table("followed").count()
        == JOBS["latest_rides"](spark, data_dir).count()
        == 2
    )
    assert (
        get_ride_counts(warehouse)
        == get_ride_counts(str(tmp_path / "latecomer"))
        == [2]
    )

    JOBS["warehouse_setup"](spark, data_dir, warehouse)
    assert (
        get_ride_counts(warehouse) == []
        and JOBS["latest_rides"](spark, data_dir).count() == 0
    )
    assert ingest(3) == 3 and get_ride_counts(warehouse) == [3]


def test_read_growing_refreshes_file_listing_on_each_query(spark, tmp_path):
    data_dir = tmp_path / "rider's data"
    append_file(data_dir, "live_rides", [ride()])
    table = Workspace(spark, data_dir).input("live_rides")
    snapshot_df = table.read()
    growing_df = table.read_growing()
    assert growing_df.count() == 1
    append_file(data_dir, "live_rides", [ride()] * 2)
    assert (snapshot_df.count(), growing_df.count(), table.read_growing().count()) == (
        1,
        3,
        3,
    )
    assert growing_df.schema == LIVE_RIDES_SCHEMA
    assert len(list(data_dir.rglob("*"))) == 3
