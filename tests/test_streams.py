"""Streaming results are independent of micro-batch boundaries and restarts."""

import json
import os
import random
import time
import urllib.request
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from farelane.jobs import discover_jobs
from farelane.operators import joins
from farelane.session import temporary_settings
from farelane.sources.tables import BatchTable
from farelane.sources.webhook import http_poster, post_all
from farelane.sql_statements import load_statements
from farelane.streaming import gate as gate_module
from farelane.streaming import runner
from farelane.streaming.alert_delivery import AlertDelivery, alert_webhook_delivery
from farelane.streaming.dedupe import stream_ride_dedupe
from farelane.streaming.gate import IngestPipeline, dead_letter_replay
from farelane.streaming.runner import Pace
from farelane.workspace import Workspace
from tests.support import (
    assert_same_rows,
    at,
    copy_tables,
    append_file,
    make_message,
    query_duckdb,
    read_table,
    ride,
    collect_rows,
    wait_until,
)

JOBS = discover_jobs()
STATEMENTS = load_statements()
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
EVERY_SECOND = Pace(interval="1 second")


@pytest.fixture
def feed(odd_dir, tmp_path):
    """Return an input directory with the dimension and history tables; tests add the rest."""
    copy_tables(odd_dir, tmp_path / "feed", "locations", "car_classes", "ride_history")
    return str(tmp_path / "feed")


def cut(rows, num_chunks):
    chunk_size = -(-len(rows) // num_chunks)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def delete_last_commit(warehouse):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(warehouse, "checkpoints").glob("*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(spark, job, input_dir, warehouse, table, batches):
    """Run two batches, simulate a crash that replays the second, then run the remaining ones."""
    for rows in batches[:2]:
        append_file(input_dir, table, rows)
    job(spark, input_dir, warehouse, ONE_FILE_PER_BATCH)
    delete_last_commit(warehouse)
    for rows in batches[2:]:
        append_file(input_dir, table, rows)
    job(spark, input_dir, warehouse, ONE_FILE_PER_BATCH)
    return job(spark, input_dir, warehouse, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_live_kpis", "live_rides"),
        ("stream_priced_rides", "live_rides"),
        ("stream_current_conditions", "live_rides"),
        ("stream_missing_data_rate", "live_rides"),
        ("stream_surge_by_source", "live_rides"),
        ("stream_malformed_rate", "ride_messages"),
        ("stream_weather_starts", "live_rides"),
        ("strict_ingest_stream", "ride_messages"),
    ],
)
def test_stream_matches_sql_regardless_of_batch_order_and_restart(
    spark, odd_dir, feed, warehouse, name, table
):
    batches = cut(read_table(odd_dir, table), 3) + [[]]
    result = run_with_restart(spark, JOBS[name], feed, warehouse, table, batches)
    assert_same_rows(result, query_duckdb(odd_dir, STATEMENTS[name]))


def test_stream_joins_lookups_above_broadcast_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    result = JOBS["stream_live_kpis"](spark, odd_dir)
    assert_same_rows(result, query_duckdb(odd_dir, STATEMENTS["stream_live_kpis"]))


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (3, 0, 4, 2, 1)])
def test_weather_starts_handle_ties_across_batches_and_late_files(
    spark, feed, warehouse, order
):
    rng = random.Random(9)
    rides = [
        ride(
            source=rng.choice(["Quay", "Campus"]),
            stored_at=at(minutes=i // 35 * 7),
            event_time=at(minutes=i // 6 + rng.randrange(-8, 8)),
            precip_intensity=rng.choice([0.0, 0.3, 0.3]),
            temperature=rng.choice([30.0, 40.0]),
        )
        for i in range(300)
    ]
    batches = [rides[:50], rides[50:60], [], rides[60:200], rides[200:]]
    batches = [batches[index] for index in order]
    job = JOBS["stream_weather_starts"]
    result = run_with_restart(spark, job, feed, warehouse, "live_rides", batches)
    expected = query_duckdb(feed, STATEMENTS["stream_weather_starts"])
    assert len(expected) > 20
    assert_same_rows(result, expected)


def test_dedupe_keeps_all_ids_and_drops_duplicates_in_window(
    spark, odd_dir, feed, warehouse
):
    input_rows = read_table(odd_dir, "live_rides")
    batches = cut(input_rows, 4)
    result = run_with_restart(
        spark, stream_ride_dedupe, feed, warehouse, "live_rides", batches
    )
    input_by_id = defaultdict(list)
    output_by_id = defaultdict(list)
    for rows, by_id in (
        (input_rows, input_by_id),
        (collect_rows(result), output_by_id),
    ):
        for row in rows:
            by_id[row["ride_id"]].append(row)
    assert_same_rows(output_by_id.pop(None), input_by_id.pop(None))
    assert output_by_id.keys() == input_by_id.keys()
    for ride_id, rows in output_by_id.items():
        timestamps = [row["stored_at"] for row in input_by_id[ride_id]]
        assert all(row in input_by_id[ride_id] for row in rows)
        assert len({row["stored_at"] for row in rows}) == len(rows)
        assert len(rows) == 1 or max(timestamps) - min(timestamps) > timedelta(hours=1)


def test_dedupe_expires_ids_after_window(spark, feed, warehouse):
    batches = [[ride(stored_at=at(minutes=minute))] for minute in (59, 119, 600)]
    result = run_with_restart(
        spark, stream_ride_dedupe, feed, warehouse, "live_rides", batches
    )
    assert sorted(row["stored_at"] for row in collect_rows(result)) == [
        at(minutes=59),
        at(minutes=600),
    ]


def assert_ingest_tables_match_sql(spark, input_dir, warehouse):
    for name in ("ride_ingest_stream", "ingest_dead_letters", "ingest_alert_dispatch"):
        assert_same_rows(
            JOBS[name](spark, input_dir, warehouse),
            query_duckdb(input_dir, STATEMENTS[name]),
        )


def test_ingest_keeps_earliest_message_across_batches(spark, odd_dir, feed, warehouse):
    batches = cut(read_table(odd_dir, "ride_messages"), 4)
    run_with_restart(
        spark, JOBS["ride_ingest_stream"], feed, warehouse, "ride_messages", batches
    )
    assert spark.read.parquet(f"{warehouse}/ride_corrections").count() > 0
    assert_ingest_tables_match_sql(spark, feed, warehouse)

    daily_counts = collect_rows(JOBS["ingest_reconciliation"](spark, feed))
    pipeline = IngestPipeline(Workspace(spark, feed, warehouse))
    assert pipeline.rides().count() == sum(day["stored_rides"] for day in daily_counts)
    assert pipeline.dead_letters().count() == sum(
        day["dead_letters"] for day in daily_counts
    )


def test_ingest_recovers_from_crash_before_writing_rides(
    spark, feed, warehouse, monkeypatch
):
    append_file(
        feed,
        "ride_messages",
        [make_message(2, minute=5, ride_id="a", surge_multiplier=3)],
    )
    pipeline = IngestPipeline(Workspace(spark, feed, warehouse)).run()
    append_file(
        feed,
        "ride_messages",
        [make_message(1, minute=0, ride_id="a"), make_message(3, tip=1)],
    )
    original_append = BatchTable.append

    def fail_on_rides_append(table, rows, batch_id):
        if table.path.endswith("/stored_rides"):
            raise RuntimeError("stopped")
        original_append(table, rows, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", fail_on_rides_append)
        pipeline.run()
    assert [row.message_id for row in pipeline.rides().collect()] == [2]
    assert_ingest_tables_match_sql(spark, feed, warehouse)
    assert [row.message_id for row in pipeline.rides().collect()] == [1]
    assert pipeline.alerts().count() == 0


def test_failed_alerts_do_not_block_ingest_and_are_retried(
    spark, feed, warehouse, monkeypatch
):
    for i in range(2):
        storm_message = make_message(i, ride_id=str(i), alert_trigger="STORM")
        append_file(feed, "ride_messages", [storm_message])
    workspace = Workspace(spark, feed, warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(
            gate_module, "raise_alerts", lambda rides: rides.select("no_such_column")
        )
        pipeline = IngestPipeline(workspace)
        pipeline.start(workspace.read_stream("ride_messages", 1)).awaitTermination()
    assert (pipeline.rides().count(), pipeline.alerts().count()) == (2, 0)
    assert IngestPipeline(workspace).run().alerts().count() == 2


@pytest.mark.parametrize("name", ["ride_ingest_stream", "stream_malformed_rate"])
def test_bytes_read_per_batch_stay_bounded(spark, feed, warehouse, monkeypatch, name):
    def read_parquet_spy(reader, *paths):
        df = original_parquet(reader, *paths)
        scan_sizes.append(joins.source_bytes(df))
        return df

    def start_batches_spy(stream, write, *args, **kwargs):
        def write_and_measure(batch_df, batch_id):
            scan_sizes.clear()
            write(batch_df, batch_id)
            batch_bytes.append(sum(scan_sizes))

        return original_start_batches(stream, write_and_measure, *args, **kwargs)

    scan_sizes, batch_bytes = [], []
    original_parquet = DataFrameReader.parquet
    original_start_batches = runner.start_batches
    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    monkeypatch.setattr(runner, "start_batches", start_batches_spy)
    for batch in range(20):
        # Every batch resends two rides: "a" sorts before its previous duplicates, "b" after.
        rides = [
            make_message(200 * batch + n, 30, ride_id=f"{batch}-{n}")
            for n in range(2, 200)
        ]
        rides += [make_message(200 * batch, 29 - batch, ride_id="a")]
        rides += [make_message(200 * batch + 1, 30, ride_id="b")]
        append_file(feed, "ride_messages", rides)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result = JOBS[name](spark, feed, warehouse, ONE_FILE_PER_BATCH)
    assert len(batch_bytes) == 20 and 0 < max(batch_bytes[-3:]) < 1.2 * min(
        batch_bytes[1:4]
    )
    assert_same_rows(result, query_duckdb(feed, STATEMENTS[name]))


def test_strict_ingest_keeps_earliest_complete_message(spark, feed, warehouse):
    fields = {
        "ride_id": "a",
        "timestamp": "2019-02-04 10:00:00",
        "source": " ",
        "name": "Zev Go",
    }
    append_file(
        feed,
        "ride_messages",
        [make_message(3, 3, **fields), make_message(4, 0, **fields, tip=1)],
    )
    append_file(
        feed,
        "ride_messages",
        [make_message(2, 2, **fields, surge_multiplier="2"), make_message(5)],
    )
    append_file(
        feed,
        "ride_messages",
        [make_message(1, 1, **fields | {"name": ""}, alert_trigger="DQ")] * 2,
    )
    outcomes = JOBS["strict_ingest_stream"](spark, feed, warehouse, ONE_FILE_PER_BATCH)
    assert sorted(outcomes.collect()) == [
        (1, "a", "rejected", "missing_field", ["name"], False),
        (2, "a", "stored", None, None, True),
        (3, "a", "duplicate", None, None, False),
        (4, None, "rejected", "unknown_field", None, False),
        (
            5,
            None,
            "rejected",
            "missing_field",
            ["ride_id", "timestamp", "source", "name"],
            False,
        ),
    ]
    dead_letters = (
        IngestPipeline(Workspace(spark, feed, warehouse))
        .dead_letters()
        .where("body IS NOT NULL")
    )
    assert sorted(dead_letters.select("message_id", "deliveries").collect()) == [
        (1, 2),
        (4, 1),
        (5, 1),
    ]

    append_file(
        feed,
        "ride_messages",
        [make_message(6, ride_id="b"), make_message(7, ride_id="c", tip=1)],
    )
    assert dead_letter_replay(spark, feed, warehouse).count() == 0
    assert JOBS["ride_ingest_stream"](spark, feed, warehouse).count() == 1


def test_refresh_includes_new_files_regardless_of_stored_at(spark, feed, warehouse):
    batches = [
        [ride(stored_at=at(days=9, seconds=second))] for second in (5, 5, 4, -900_000)
    ]
    job = JOBS["daily_revenue_refresh"]
    (actual,) = run_with_restart(
        spark, job, feed, warehouse, "live_rides", batches
    ).collect()
    (expected,) = query_duckdb(feed, STATEMENTS["revenue_after_first_week"])
    assert (actual.rides, actual.revenue) == (4, pytest.approx(expected["revenue"]))


def test_replay_moves_dead_letters_to_rides_idempotently(spark, odd_dir, warehouse):
    expected = query_duckdb(odd_dir, STATEMENTS["dead_letter_replay"])
    dead_letter_replay(spark, odd_dir, warehouse)
    assert_same_rows(dead_letter_replay(spark, odd_dir, warehouse), expected)

    pipeline = IngestPipeline(Workspace(spark, odd_dir, warehouse))
    recovered_ids = {row["message_id"] for row in expected}
    dead_letters = query_duckdb(odd_dir, STATEMENTS["ingest_dead_letters"])
    remaining = [row for row in dead_letters if row["message_id"] not in recovered_ids]
    assert_same_rows(pipeline.dead_letters(), remaining)
    stored_rides = collect_rows(pipeline.rides())
    assert recovered_ids <= {row["message_id"] for row in stored_rides}
    ride_ids = [row["ride_id"] for row in stored_rides if row["ride_id"] is not None]
    assert len(ride_ids) == len(set(ride_ids))


def test_alerts_are_posted_once_and_failures_are_retried(
    spark, feed, warehouse, tmp_path
):
    triggers = ["STORM", "DQ", None]
    messages = [
        make_message(i, alert_trigger=trigger) for i, trigger in enumerate(triggers)
    ]
    append_file(feed, "ride_messages", messages)
    post_log = tmp_path / "outbox"

    def make_poster(fail_on):
        def post(payload):
            if fail_on in payload:
                raise ConnectionError("channel is down")
            with post_log.open("a", encoding="utf-8") as file:
                file.write(payload + "\n")

        return post

    def run_delivery(post):
        rows = collect_rows(alert_webhook_delivery(spark, feed, warehouse, post))
        return {
            row["message_id"]: (row["status"], row["attempts"], row["error"])
            for row in rows
        }

    skipped = ("skipped", 0, "spark.farelane.webhook.secretUrl is not set.")
    assert run_delivery(None) == run_delivery(None) == {0: skipped, 1: skipped}
    assert spark.read.parquet(f"{warehouse}/alert_deliveries").count() == 2
    failed = ("failed", 3, "ConnectionError: channel is down")
    assert run_delivery(make_poster("STORM")) == {0: failed, 1: ("sent", 1, None)}
    assert run_delivery(make_poster("nothing")) == {
        0: ("sent", 1, None),
        1: ("sent", 1, None),
    }
    embeds = [
        json.loads(line)["embeds"][0]
        for line in post_log.read_text("utf-8").splitlines()
    ]
    assert Counter(embed["color"] for embed in embeds) == {15105570: 1, 16776960: 1}


def test_rejected_alerts_do_not_block_others_and_are_not_retried(
    spark, feed, warehouse, tmp_path
):
    post_log = tmp_path / "outbox"

    def post(payload):
        with post_log.open("a") as file:
            file.write(".")
        if "STORM" in payload:
            raise HTTPError("", 400, "Bad Request", {}, None)

    triggers = ["STORM"] * 400 + ["DQ"] * 40
    append_file(
        feed,
        "ride_messages",
        [make_message(n, alert_trigger=t) for n, t in enumerate(triggers)],
    )
    for _ in range(2):
        outcomes = alert_webhook_delivery(spark, feed, warehouse, post).collect()
        assert Counter(row.status for row in outcomes) == {"rejected": 400, "sent": 40}
        assert len(post_log.read_text()) == 440


def test_post_all_respects_retry_after_and_preserves_order(spark):
    attempt_times = []

    def post(payload):
        attempt_times.append(time.monotonic())
        if attempt_times[-1] < attempt_times[0] + 1:
            raise HTTPError("", 429, "Too Many Requests", {"Retry-After": "1"}, None)

    payloads = spark.createDataFrame([("b",), ("a",)], "payload string")
    outcomes = post_all(
        payloads, post, senders=1, backoff_seconds=0, order_by=["payload"]
    )
    assert outcomes.collect() == [("a", "sent", 2, None), ("b", "sent", 1, None)]


def test_ingest_continues_while_webhook_post_blocks(spark, feed, warehouse, tmp_path):
    started_marker = tmp_path / "posting"
    release_marker = tmp_path / "released"

    def blocking_post(payload):
        started_marker.touch()
        while not release_marker.exists():
            time.sleep(0.1)

    pipeline = IngestPipeline(Workspace(spark, feed, warehouse))
    append_file(feed, "ride_messages", [make_message(1, alert_trigger="STORM")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            alert_webhook_delivery, spark, feed, warehouse, blocking_post, EVERY_SECOND
        )
        try:
            wait_until(started_marker.exists)
            append_file(
                feed, "ride_messages", [make_message(2, alert_trigger="FREEZE")]
            )
            wait_until(lambda: pipeline.alerts().count() == 2)
            release_marker.touch()
            wait_until(lambda: AlertDelivery(pipeline, None).outcomes().count() == 2)
        finally:
            release_marker.touch()
            for query in spark.streams.active:
                query.stop()
        assert [row.status for row in future.result().collect()] == ["sent", "sent"]


def test_old_alerts_are_not_redelivered(spark, feed, warehouse, tmp_path):
    post_log = tmp_path / "outbox"

    def post(payload):
        with post_log.open("a", encoding="utf-8") as file:
            file.write(payload + "\n")

    delivery = AlertDelivery(IngestPipeline(Workspace(spark, feed, warehouse)), post)
    for i in range(2):
        append_file(
            feed, "ride_messages", [make_message(i, alert_trigger=f"STORM {i}")]
        )
        delivery.run_with_gate()
        for marker in Path(warehouse).rglob("_SUCCESS"):
            os.utime(marker, (1, 1))
    assert list(Counter(post_log.read_text("utf-8").splitlines()).values()) == [1, 1]


def test_http_poster_sends_json(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return open(__file__)

    with monkeypatch.context() as patch:
        patch.setattr(urllib.request, "urlopen", fake_urlopen)
        # Placeholder URL; no network request is made.
        http_poster("https://chat.invalid/hook")('{"text": "é"}')
    (request,) = requests
    assert (request.method, request.data.decode()) == ("POST", '{"text": "é"}')
    assert request.get_header("Content-type") == "application/json"


@pytest.mark.parametrize(
    "address", ["not an address", "file:///hook", "https://chat.invalid/a b"]
)
def test_invalid_webhook_url_is_rejected_without_leaking_it(address):
    with pytest.raises(ValueError) as exc_info:
        http_poster(address)
    assert address not in str(exc_info.value)


def test_post_all_records_errors_and_stops_after_consecutive_failures(spark):
    def failing_post(payload):
        raise ConnectionError("refused")

    payloads = spark.createDataFrame([("{}",)] * 6, "payload string")
    outcomes = post_all(
        payloads, failing_post, senders=1, backoff_seconds=0, max_failures_in_a_row=2
    )
    assert Counter(outcomes.drop("payload").collect()) == {
        ("failed", 3, "ConnectionError: refused"): 2,
        ("skipped", 0, "The channel is down."): 4,
    }
