"""Tests for CSV cleaning and incremental table loads."""

import csv
from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelane.plans.backlog import ingest_essential_fields, ingest_merge_new_rides
from farelane.plans.dashboard import daily_revenue_refresh
from farelane.plans.history import (
    clean_csv_folder,
    history_clean_export,
    history_load_merge,
)
from farelane.plans.saved_reports import SECOND_WEEK
from farelane.session import temporary_settings
from farelane.sources.history_csv import STANDARD_HEADER, ExportError, read_csv_export
from farelane.sources.tables import PartitionedTable
from farelane.sql_statements import load_statements
from tests.support import (
    assert_same_rows,
    at,
    copy_tables,
    append_file,
    query_duckdb,
    read_table,
    ride,
    collect_rows,
    write_table,
)

STATEMENTS = load_statements()
SHORT_HEADER = (
    "price,id,timestamp,cab_type,name,distance,surge_multiplier,source,destination,"
    "temperature,precipIntensity"
)


def write_csv(directory, file_name, *lines):
    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, file_name).write_text(
        "".join(f"{line}\n" for line in lines), "utf-8"
    )


def export_as_files(data_dir, output_dir):
    lines_by_file = defaultdict(list)
    for row in sorted(
        read_table(data_dir, "history_lines"), key=lambda row: row["line_id"]
    ):
        lines_by_file[row["file_name"]].append(row["line"])
    for i, lines in enumerate(lines_by_file.values()):
        write_csv(output_dir, f"{i:03d}.csv", *lines)


def test_csv_cleaning_matches_reference_sql_on_history_lines(spark, data_dir, tmp_path):
    export_as_files(data_dir, tmp_path / "in")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cleaned = clean_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        cleaned.rides, query_duckdb(data_dir, STATEMENTS["history_clean_export"])
    )

    file_reports = query_duckdb(data_dir, STATEMENTS["history_clean_report"])
    for metric in ("loaded", "dropped", "broken"):
        assert getattr(cleaned, metric) == sum(
            report[metric] for report in file_reports
        )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "broken_lines")).count()
        == cleaned.broken
    )

    part_files = sorted((tmp_path / "out" / "clean_history").glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.open(encoding="utf-8"))
    ]
    times = [row["event_time"] for row in rows]
    assert len(part_files) > 1 and times == sorted(
        times, key=lambda time: (not time, time)
    )
    assert [row.event_time for row in cleaned.preview] == times[:5]


def test_csv_cleaning_preserves_control_characters_and_quotes(spark, tmp_path):
    # These strings are synthetic and deliberately garbled.
    chars = ['"', ",", "\\", "\0", "\r", " ", "#", "a"]
    values = ["".join(combination) for combination in product(chars, repeat=3)]
    quoted = ['"' + value.replace('"', '""') + '"' for value in values]
    lines = [
        {"line_id": line_id, "file_name": "a.csv", "line": f"{field},1,{field},,,,,5"}
        for line_id, field in enumerate(quoted)
    ]
    write_table(tmp_path, "history_lines", lines)
    cleaned = (
        history_clean_export(spark, str(tmp_path)).select("id", "source").collect()
    )
    assert sorted(cleaned) == sorted(zip(values, values))


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    write_csv(
        tmp_path / "history_csv",
        "a.csv",
        SHORT_HEADER,
        '9.5,a,60.9,,"Go, ""XL"""',
        "NA,b",
    )
    (row,) = collect_rows(history_clean_export(spark, str(tmp_path)))
    assert (row["id"], row["price"], row["name"]) == ("a", 9.5, 'Go, "XL"')
    assert row["event_time"] == "1970-01-01 00:01:00"


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({}, "does not exist"),
        ({"a.csv": []}, "no lines"),
        (
            {"a.csv": [STANDARD_HEADER.replace("price", "fare")]},
            "required columns: price",
        ),
        ({"a.csv": [STANDARD_HEADER], "b.csv": [SHORT_HEADER]}, "different headers"),
    ],
)
def test_invalid_export_raises_descriptive_error(spark, tmp_path, files, complaint):
    for name, lines in files.items():
        write_csv(tmp_path / "in", name, *lines)
    with pytest.raises(ExportError, match=complaint):
        clean_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_line_ids_increase_monotonically_across_file_splits(spark, tmp_path):
    for name, count in {"a b.csv": 300, "c.csv": 2000, "d.csv": 5}.items():
        numbered_lines = [f"{name} {i:04d}" for i in range(count)]
        write_csv(tmp_path, name, SHORT_HEADER, *numbered_lines)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, split_conf):
        lines = collect_rows(
            read_csv_export(spark, str(tmp_path)).lines.orderBy("line_id")
        )
    records = [row["line"] for row in lines if row["line"] != SHORT_HEADER]
    assert len({row["line_id"] for row in lines}) == len(lines) == 2308
    assert records == sorted(records)


def test_history_merge_is_idempotent(spark, odd_dir, warehouse):
    history_load_merge(spark, odd_dir, warehouse)
    reloaded_df = history_load_merge(spark, odd_dir, warehouse)
    assert_same_rows(
        reloaded_df, query_duckdb(odd_dir, STATEMENTS["history_load_merge"])
    )
    quarantined_df = spark.read.parquet(f"{warehouse}/history_without_id")
    assert quarantined_df.count() == quarantined_df.where("id IS NULL").count() > 0


def test_upsert_moves_corrected_ride_to_new_date(spark, odd_dir, tmp_path, warehouse):
    copy_tables(odd_dir, tmp_path, "ride_history")
    write_csv(
        tmp_path / "history_csv", "1.csv", SHORT_HEADER, "5,moved,0", "6,stays,864000"
    )
    initial_count = history_load_merge(spark, str(tmp_path), warehouse).count()
    write_csv(tmp_path / "history_csv", "2.csv", SHORT_HEADER, "7,moved,86400")
    merged_df = history_load_merge(spark, str(tmp_path), warehouse)
    (moved,) = collect_rows(merged_df.where("id = 'moved'"))
    assert (moved["price"], moved["event_time"].day, moved["origin"]) == (
        7.0,
        2,
        "inserted",
    )
    assert merged_df.count() == initial_count


def test_backlog_merge_is_idempotent(spark, odd_dir, warehouse):
    ingest_merge_new_rides(spark, odd_dir, warehouse)
    remerged_df = ingest_merge_new_rides(spark, odd_dir, warehouse)
    assert_same_rows(
        remerged_df, query_duckdb(odd_dir, STATEMENTS["ingest_merge_new_rides"])
    )
    reasons_df = (
        spark.read.parquet(f"{warehouse}/backlog_quarantine")
        .select("reason")
        .distinct()
    )
    assert {"missing_ride_id", "undecodable", "bad_value"} < {
        row[0] for row in reasons_df.collect()
    }


def test_incomplete_messages_are_stored_with_bodies(spark, odd_dir, warehouse):
    incomplete_count = ingest_essential_fields(spark, odd_dir, warehouse).count()
    stored_df = spark.read.parquet(f"{warehouse}/incomplete_messages")
    assert stored_df.dropna(subset="body").count() == incomplete_count


def test_revenue_refresh_counts_rides_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, warehouse, monkeypatch
):
    data_dir = tmp_path / "data"
    copy_tables(odd_dir, data_dir, "locations", "ride_history", "car_classes")
    append_file(data_dir, "live_rides", read_table(odd_dir, "live_rides"))

    def inject_failure(*_):
        raise RuntimeError("stopped")

    def refresh():
        return daily_revenue_refresh(
            spark, data_dir, warehouse, first_load_until=SECOND_WEEK
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "replace_partitions", inject_failure)
        refresh()
    refresh()
    append_file(
        data_dir, "live_rides", [ride(event_time=at(hours=1), stored_at=at(days=30))]
    )
    refresh()
    refreshed_df = refresh()
    assert_same_rows(
        refreshed_df, query_duckdb(data_dir, STATEMENTS["revenue_after_first_week"])
    )
