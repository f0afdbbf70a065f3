"""Tests for table storage, the model registry and the shared scratch directory."""

import os
from pathlib import Path

import pytest

from farelane.models.registry import ModelRegistry, Release
from farelane.parallel import map_concurrently
from farelane.plans.live_table import truncate_table, live_table_reset, warehouse_setup
from farelane.plans.operations import ops_kpi_cards, revenue_by_zone
from farelane.schemas import LIVE_RIDES_SCHEMA, TEXT, TIME, WHOLE, build_schema
from farelane.session import new_scratch_dir
from farelane.sources.files import Files
from farelane.sources.stored_rides import StoredRides
from farelane.sources.tables import (
    BatchTable,
    DailyLog,
    PartitionedTable,
    Table,
    partition_by_day,
)
from farelane.streaming.gate import ride_ingest_stream
from farelane.workspace import Workspace
from tests.support import (
    assert_same_rows,
    at,
    copy_tables,
    read_table,
    ride,
    write_table,
)

COUNTS_SCHEMA = build_schema(key=TEXT, time=TIME, count=WHOLE)


def counts(spark, *rows):
    data = [
        (key, None if day is None else at(days=day), count) for key, day, count in rows
    ]
    return spark.createDataFrame(data, COUNTS_SCHEMA)


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = PartitionedTable(spark, warehouse, COUNTS_SCHEMA, partition_by_day("time"))
    table.upsert(
        counts(spark, ("a", 0, 1), ("b", 1, 1), ("c", 1, 1), ("d", None, 1)), ["key"]
    )
    files_before = list_parquet_files(f"{warehouse}/day=2019-02-04")
    table.upsert(counts(spark, ("b", 1, 2), ("d", None, 2), ("e", 2, 2)), ["key"])
    expected = counts(
        spark, ("a", 0, 1), ("b", 1, 2), ("c", 1, 1), ("d", None, 2), ("e", 2, 2)
    )
    assert_same_rows(table.read(), expected)
    assert (
        files_before
        and list_parquet_files(f"{warehouse}/day=2019-02-04") == files_before
    )


def test_replace_partitions_can_empty_a_partition(spark, warehouse):
    table = PartitionedTable(spark, warehouse, COUNTS_SCHEMA, partition_by_day("time"))
    table.replace(counts(spark, ("a", 0, 1), ("b", 1, 1)))
    table.replace_partitions({"2019-02-04", "2019-02-06"}, counts(spark, ("a", 2, 1)))
    assert_same_rows(table.read(), counts(spark, ("a", 2, 1), ("b", 1, 1)))


def test_next_read_completes_interrupted_upsert(spark, warehouse, monkeypatch):
    table = PartitionedTable(spark, warehouse, COUNTS_SCHEMA, partition_by_day("time"))
    table.replace(counts(spark, ("a", 0, 1), ("b", 0, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_finish_pending", lambda self: None)
        table.upsert(counts(spark, ("a", 0, 2)), ["key"])
    # Simulate the worst-case crash: old files are deleted but new ones are not yet in place.
    for file in list_parquet_files(warehouse):
        file.unlink()
    reopened = PartitionedTable(
        spark, warehouse, COUNTS_SCHEMA, partition_by_day("time")
    )
    assert_same_rows(reopened.read(), counts(spark, ("a", 0, 2), ("b", 0, 1)))


def test_append_is_idempotent_and_read_skips_uncommitted_batches(spark, warehouse):
    table = BatchTable(spark, warehouse, COUNTS_SCHEMA)
    assert table.read().count() == 0
    table.append(counts(spark, ("a", 0, 1)), 0)
    table.append(counts(spark, ("replayed", 0, 1)), 0)
    table.append(counts(spark, ("half", 0, 1)), 1)
    Path(table.batch(1).path, "_SUCCESS").unlink()
    assert [row.key for row in table.read().collect()] == ["a"]
    table.append(counts(spark, ("b", 0, 1)), table.next_batch_id())
    assert {(row.key, row.batch_id) for row in table.read().collect()} == {
        ("a", 0),
        ("b", 1),
    }


def test_batch_ids_can_be_filtered_by_write_time(spark, warehouse):
    table = BatchTable(spark, warehouse, COUNTS_SCHEMA)
    for batch_id, mtime in enumerate([100, 200, 300, 400]):
        table.append(counts(spark), batch_id)
        os.utime(Path(table.batch(batch_id).path, "_SUCCESS"), (mtime, mtime))
    Path(table.batch(4).path).mkdir()
    assert (
        list(table.batch_ids())
        == list(table.batch_ids(written_since=100))
        == [0, 1, 2, 3]
    )
    assert list(table.batch_ids(written_since=250)) == [2, 3]
    assert list(table.batch_ids(written_since=300)) == [2, 3]
    assert list(table.batch_ids(written_since=401)) == []


def test_next_batch_id_avoids_directory_listing(spark, warehouse, monkeypatch):
    monkeypatch.delattr(Files, "glob")
    table = BatchTable(spark, warehouse, COUNTS_SCHEMA)
    for batch_id in range(40):
        assert table.next_batch_id() == batch_id
        table.append(None, batch_id)


def test_compaction_rewrites_only_changed_days_and_preserves_rows(spark, warehouse):
    table = BatchTable(spark, warehouse, COUNTS_SCHEMA)
    rows = [("a", 0, 1), ("a", 0, 1), ("", 1, 2), (None, None, 3)]
    for batch_id in range(4):
        table.append(counts(spark, *rows), batch_id)
    pre_compaction_df = table.read().drop("batch_id")
    assert table.compact("time") == 3
    compacted_files = set(table.read().inputFiles())
    assert len(compacted_files) == 3
    assert_same_rows(pre_compaction_df, counts(spark, *rows * 4))

    table.append(counts(spark, ("late", 0, 4)), table.next_batch_id())
    for days_written in (1, 0):
        assert_same_rows(
            table.read().drop("batch_id"), counts(spark, *rows * 4, ("late", 0, 4))
        )
        assert table.compact("time") == days_written
    files = set(table.read().inputFiles())
    assert (len(files), len(files & compacted_files)) == (3, 2)
    assert (table.read(range(2)).count(), table.read(range(3, 5)).count()) == (8, 5)


def test_interrupted_compaction_has_no_effect_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    table = BatchTable(spark, warehouse, COUNTS_SCHEMA)
    df = counts(spark, ("a", 0, 1), ("b", 0, 2))
    table.append_batches(df.withColumn("batch_id", df["count"]), 3)
    with monkeypatch.context() as patch:
        patch.setattr(
            Files, "write_json", lambda self, path, _: self.write_bytes(path, b"{")
        )
        table.compact("time")
    for expected_file_count in (2, 1):
        assert_same_rows(table.read().drop("batch_id"), df)
        assert len(table.read().inputFiles()) == expected_file_count
        table.compact("time")


def test_daily_log_prunes_partitions(spark, warehouse):
    def make_hourly_df(*hours):
        return spark.createDataFrame(
            [("a", at(hours=hour), hour) for hour in hours], COUNTS_SCHEMA
        )

    log = DailyLog(spark, warehouse, COUNTS_SCHEMA, "time")
    assert log.read().count() == log.read_around(make_hourly_df(1)).count() == 0
    log.append(make_hourly_df(-100, 22, 23), 0)
    for _ in range(2):
        log.append(make_hourly_df(24, 25, 26, 30, 100), 1)
    result = log.read_around(make_hourly_df(24, 31, 500), margin_hours=1)
    assert sorted(row["count"] for row in result.collect()) == [23, 24, 25, 30]
    assert {Path(file).parts[-3] for file in result.inputFiles()} == {
        "day=2019-02-04",
        "day=2019-02-05",
    }
    assert log.read().count() == 8


def test_warehouse_setup_overwrites_populated_tables(spark, odd_dir, warehouse):
    initial_result = warehouse_setup(spark, odd_dir, warehouse).collect()
    ride_ingest_stream(spark, odd_dir, warehouse)
    assert StoredRides(spark, warehouse).read().count() > 0
    assert warehouse_setup(spark, odd_dir, warehouse).collect() == initial_result
    assert StoredRides(spark, warehouse).read().count() == 0


def test_truncated_table_keeps_schema_and_accepts_appends(spark, odd_dir, warehouse):
    live_table_reset(spark, odd_dir, warehouse)
    table = Table(spark, f"{warehouse}/live_rides_copy")
    assert table.read().schema == LIVE_RIDES_SCHEMA
    assert tuple(truncate_table(table).first()) == (0, 0, LIVE_RIDES_SCHEMA.names)
    table.append(spark.createDataFrame([ride()], LIVE_RIDES_SCHEMA))
    assert_same_rows(table.read(), [ride()])


def test_publish_updates_only_given_models_and_ignores_truncated_manifest(
    spark, warehouse
):
    registry = ModelRegistry(spark, warehouse)
    assert registry.current() == Release()
    registry.publish(zones="z1", price_rules="p1")
    registry.publish(zones="z2")
    Path(warehouse, "releases", "00000003.json").write_text('{"version": 3, "zon')
    assert registry.current() == Release(2, "z2", "p1")
    assert (
        registry.publish(fare_model="f1")
        == registry.current()
        == Release(3, "z2", "p1", "f1")
    )


def test_concurrent_reports_build_each_missing_model_once(spark, odd_dir, warehouse):
    reports = [ops_kpi_cards, revenue_by_zone] * 3
    map_concurrently(
        spark, lambda report: report(spark, odd_dir, warehouse).count(), reports
    )
    release = Workspace(spark, odd_dir, warehouse).registry.current()
    assert release.version == 2 and release.zones and release.price_rules


def test_model_registry_is_reused_until_inputs_change(spark, odd_dir, tmp_path):
    copy_tables(odd_dir, tmp_path, "ride_history", "locations")
    original_path = Workspace(spark, tmp_path).registry.path
    assert Workspace(spark, tmp_path).registry.path == original_path
    write_table(tmp_path, "ride_history", read_table(odd_dir, "ride_history")[:9])
    assert Workspace(spark, tmp_path).registry.path != original_path


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    scratch_dir = new_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and scratch_dir != new_scratch_dir(
        spark, "test"
    )


def test_missing_stream_source_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ride_messages.parquet"):
        Workspace(spark, tmp_path).read_stream("ride_messages")
