"""Tests for message encoding, and for validation against a pure Python reference implementation."""

import base64
import json
import math
import random
import re
from collections import Counter
from datetime import datetime, timezone

from farelane.plans.live_table import ride_payload_encode
from farelane.schemas import RIDE_SCHEMA, RIDE_MESSAGES_SCHEMA
from farelane.sources.messages import PAYLOAD_KEYS, from_kafka, validate_messages
from tests.odd_tables import EDGE_CASE_BODIES, EDGE_CASE_PAYLOADS
from tests.support import assert_same_rows, at, body_of, read_table, collect_rows

BASE64_PATTERN = r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
NUMERIC_KEYS = ("distance", "surge_multiplier", "temperature", "precipIntensity")


def refuse(what):
    raise ValueError(what)


def typed(key, value):
    if value is None:
        return None
    if key in NUMERIC_KEYS:
        is_decimal_string = type(value) is str and re.fullmatch(DECIMAL_PATTERN, value)
        is_number = type(value) in (int, float) or is_decimal_string
        return (
            float(value) if is_number and math.isfinite(float(value)) else refuse(value)
        )
    if (
        key == "alert_trigger"
        and type(value) is list
        and all(type(tag) is str for tag in value)
    ):
        return ", ".join(value)
    if type(value) is not str:
        refuse(value)
    if key == "timestamp":
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value, re.ASCII):
            refuse(value)
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(
            tzinfo=timezone.utc
        )
    return value


def reference_validate(body):
    """Return the ride parsed from a message body, or the rejection reason if it is invalid."""
    if body is None or not re.fullmatch(BASE64_PATTERN, body):
        return "undecodable"
    try:
        payload = json.loads(base64.b64decode(body).decode(), parse_constant=refuse)
    except UnicodeDecodeError:
        return "undecodable"
    except ValueError:
        return "malformed_json"
    if type(payload) is not dict:
        return "malformed_json"
    if set(payload) - set(PAYLOAD_KEYS.values()):
        return "unknown_field"
    try:
        return {
            column: typed(key, payload.get(key)) for column, key in PAYLOAD_KEYS.items()
        }
    except ValueError:
        return "bad_value"


def assert_validation_matches_reference(spark, bodies):
    messages_df = spark.createDataFrame(
        [(1, at(), body) for body in bodies], RIDE_MESSAGES_SCHEMA
    )
    reason_counts = Counter()
    for row in collect_rows(validate_messages(messages_df)):
        actual = row["reason"] or {column: row[column] for column in RIDE_SCHEMA.names}
        assert actual == reference_validate(row["body"]), row["body"]
        reason_counts[row["reason"]] += 1
    assert sum(reason_counts.values()) == len(bodies)
    assert len(reason_counts) == 5


def test_validation_matches_reference_on_edge_cases(spark):
    assert_validation_matches_reference(spark, EDGE_CASE_BODIES)


def test_validation_matches_reference_on_sample_messages(spark, sample_dir):
    assert_validation_matches_reference(
        spark, [row["body"] for row in read_table(sample_dir, "ride_messages")]
    )


def test_validation_matches_reference_on_fuzzed_messages(spark):
    # These payloads are synthetic and deliberately corrupted.
    rng = random.Random(4)

    def mutate(text, alphabet):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice([*alphabet, ""])
            + text[index + rng.randrange(2) :]
        )

    valid_payload = (
        '{"name": "Go", "distance": 1.5e0, "alert_trigger": ["a", "b"], "source": null}'
    )
    seed_payloads = [valid_payload, *EDGE_CASE_PAYLOADS[:60]]
    payloads = [
        mutate(rng.choice(seed_payloads), '{}[]",:. \n0e-\\') for _ in range(4000)
    ]
    bodies = [body_of(text) for text in payloads if "\\ud" not in text.lower()]
    bodies += [mutate(body_of('{"name":"x"}  '), "A= \n-") for _ in range(400)]
    assert_validation_matches_reference(spark, bodies)


def test_encoded_rides_round_trip_through_validation(spark, data_dir, warehouse):
    encoded = collect_rows(ride_payload_encode(spark, data_dir, warehouse))
    expected = read_table(data_dir, "live_rides")
    for row in expected:
        row["event_time"] = row["event_time"] and row["event_time"].replace(
            microsecond=0
        )
    decoded = [
        reference_validate(row["body"]) | {"stored_at": row["stored_at"]}
        for row in encoded
    ]
    assert_same_rows(decoded, expected)
    assert all(row["body"] == body_of(row["payload"]) for row in encoded)
    assert all(
        set(json.loads(row["payload"])) == set(PAYLOAD_KEYS.values()) for row in encoded
    )
    written = collect_rows(spark.read.text(f"{warehouse}/ride_payloads"))
    assert sorted(row["value"] for row in written) == sorted(
        row["payload"] for row in encoded
    )


def test_from_kafka_assigns_distinct_message_ids(spark):
    payload = json.dumps({"name": "Zev Go" * 40}).encode()
    kafka_df = spark.createDataFrame(
        [(0, 7, at(), payload), (1, 7, at(), payload), (1, 8, at(), None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    validated = collect_rows(validate_messages(from_kafka(kafka_df)))
    assert len({row["message_id"] for row in validated}) == 3
    assert [row["reason"] for row in validated] == [None, None, "undecodable"]
