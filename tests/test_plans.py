"""Test that job physical plans are structured to scale to large tables."""

import re

import pytest

from farelane.jobs import discover_jobs
from farelane.operators import joins
from farelane.session import temporary_settings
from farelane.sources.tables import Table
from farelane.sql_statements import load_statements
from tests.support import assert_same_rows, query_duckdb

JOBS = discover_jobs()
STATEMENTS = load_statements()

# Simulate tables that are too large for Spark to broadcast automatically.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

ROW_LEVEL_JOBS = (
    "dashboard_view",
    "priced_ride_feed",
    "ride_context_tags",
    "alert_message_format",
)
TOP_N_JOBS = ("latest_rides", "last_alert_triggers", "largest_prediction_errors")
AGGREGATE_JOBS = (
    "ops_kpi_cards",
    "revenue_by_source",
    "revenue_by_zone",
    "zone_flows",
    "tier_price_ladder",
    "surge_heartbeat",
    "surge_revenue_uplift",
    "dimension_miss_audit",
    "weather_spells",
    "feed_gaps",
    "parity_grid",
    "approx_active_rides",
)


def get_physical_plan(spark, job, data_dir):
    df = JOBS[job](spark, data_dir)
    with temporary_settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.maxMetadataStringLength": "9999"}
    ):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS + TOP_N_JOBS + AGGREGATE_JOBS)
def test_live_rides_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, trained, job
):
    plan = get_physical_plan(spark, job, sample_dir)
    assert len(find_table_scans(plan, "live_rides")) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    if job not in AGGREGATE_JOBS:
        assert not re.search(r"\bExchange", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    (scan,) = find_table_scans(
        get_physical_plan(spark, "terminal_week_cards", sample_dir), "live_rides"
    )
    for predicate in (
        "GreaterThanOrEqual(event_time",
        "LessThan(event_time",
        "EqualTo(source",
    ):
        assert predicate in scan
    scanned_columns = re.findall(r"(\w+):", scan.rpartition("ReadSchema: ")[2])
    assert scanned_columns == [
        "event_time",
        "source",
        "name",
        "distance",
        "surge_multiplier",
    ]


@pytest.mark.parametrize("job", ["ingest_reconciliation", "dead_letter_summary"])
def test_messages_are_decoded_and_parsed_once(spark, sample_dir, job):
    plan = get_physical_plan(spark, job, sample_dir)
    assert (plan.count("unbase64("), plan.count("from_json(ArrayType(MapType")) == (
        1,
        1,
    )


def test_filtering_incomplete_messages_does_not_reparse_them(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(Table, "replace", lambda _, df: df)
    plan = get_physical_plan(spark, "ingest_essential_fields", odd_dir)
    assert (plan.count("unbase64("), plan.count("from_json(ArrayType(MapType")) == (
        1,
        1,
    )


def test_slicer_summary_shuffles_and_sorts_ride_ids_once(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(Table, "replace", lambda _, df: df)
    plan = get_physical_plan(spark, "slicer_summary", sample_dir)
    assert len(re.findall(r"Exchange hashpartitioning\(.*\bride_id#", plan)) == 1
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("job", ["weather_spells", "weather_starts"])
def test_weather_jobs_shuffle_once_to_slice_and_once_to_merge(spark, sample_dir, job):
    plan = get_physical_plan(spark, job, sample_dir)
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (2, 2)


@pytest.mark.parametrize(
    "job", ["history_load_merge", "ingest_merge_new_rides", "route_distance_outliers"]
)
def test_results_match_duckdb_with_broadcast_disabled(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            JOBS[job](spark, odd_dir), query_duckdb(odd_dir, STATEMENTS[job])
        )
