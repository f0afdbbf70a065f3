"""Boundary-value tests for the column expressions."""

import json
import random
import struct
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from farelane.functions import alerts, numbers, quality, times
from farelane.plans.alerts import alert_message_format
from farelane.schemas import LIVE_RIDES_SCHEMA
from farelane.streaming.gate import raise_alerts
from tests.support import assert_same_rows, at, read_table, ride, collect_rows


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def plain(number):
    text = format(Decimal(repr(number)), "f")
    return text if "." in text else f"{text}.0"


def test_round_cents_rounds_double_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        0.125,
        -0.125,
        2.675,
        0.005,
        -0.004,
        0.0049999999999999994,
        1e15,
        1e300,
    ]
    amounts += [rng.randrange(-99999, 99999) / 1000 for _ in range(2000)]
    rounded_cents = [
        Decimal(amount * 100).to_integral_value(ROUND_HALF_UP) for amount in amounts
    ]
    expected = [float(cents) / 100 for cents in rounded_cents]
    assert evaluate(spark, numbers.round_cents, [*amounts, None], "double") == [
        *expected,
        None,
    ]


def test_plain_decimal_returns_shortest_string_without_exponent(spark):
    rng = random.Random(2)
    values = [
        0.0,
        -0.0,
        2.0,
        0.001,
        0.00099,
        -1e-5,
        9999999.5,
        1e7,
        12345678.5,
        1e22,
        2e23,
        1e-300,
    ]
    values += [2.82879384806159e17, 0.1 + 0.2, 1.7976931348623157e308]
    values += [round(rng.uniform(-50, 50), rng.randrange(6)) for _ in range(500)]
    values += [
        float(f"{rng.uniform(1, 10):.{rng.randrange(14)}f}e{rng.randrange(-30, 30)}")
        for _ in range(500)
    ]
    assert evaluate(spark, numbers.plain_decimal, values, "double") == list(
        map(plain, values)
    )


def test_plain_decimal_round_trips_doubles(spark):
    rng = random.Random(3)
    values = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(500)
    ]
    formatted = evaluate(spark, numbers.plain_decimal, values, "double")
    assert list(map(float, formatted)) == values
    assert not any("e" in text.lower() for text in formatted)


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    cases = {" 12.5 ": 12.5, "+.5": 0.5, "5.": 5.0, "-2E+1": -20.0, "1e-999": 0.0}
    invalid = [
        "",
        ".",
        "11f",
        "1.5d",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        "1\n",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert evaluate(spark, numbers.parse_decimal, cases, "string") == list(
        cases.values()
    )


def test_rush_hour_has_inclusive_bounds_and_excludes_weekends(spark):
    day_hours = list(product(range(7), range(24)))
    timestamps = [at(days=day, hours=hour, minutes=59) for day, hour in day_hours]
    expected = [day < 5 and hour in (7, 8, 9, 17, 18, 19) for day, hour in day_hours]
    assert evaluate(spark, times.is_rush_hour, timestamps, "timestamp") == expected


def test_epoch_conversion_truncates_fractions_and_rejects_milliseconds(spark):
    formatted = evaluate(
        spark,
        lambda seconds: times.format_time(times.from_epoch(seconds)),
        [1544952607.89, 0.0, -0.1, 1544952607890.0],
        "double",
    )
    assert formatted == ["2018-12-16 09:30:07", "1970-01-01 00:00:00", None, None]


def test_accuracy_status_thresholds_are_exclusive(spark):
    errors = [None, -3.0, 0.2, 0.21, 0.5, 0.51]
    statuses = evaluate(spark, quality.accuracy_status, errors, "double")
    assert statuses == ["NORMAL 🟢"] * 3 + ["WARNING 🟡"] * 2 + ["CRITICAL 🔴"]


@pytest.mark.parametrize("surge", [None, 1.99, 2.0])
def test_alert_priority_uses_most_severe_keyword_regardless_of_surge(spark, surge):
    combinations = list(product(["", "DQ"], ["", "STORM"], ["", "FREEZE"]))
    rides = [
        ride(surge_multiplier=surge, alert_trigger=" ".join(tags))
        for tags in combinations
    ]
    actual = (
        spark.createDataFrame(rides, LIVE_RIDES_SCHEMA)
        .select(alerts.alert_priority())
        .collect()
    )
    expected = [
        1 if freeze else 2 if storm else 3 if dq else 4 if surge == 2.0 else None
        for dq, storm, freeze in combinations
    ]
    assert [row[0] for row in actual] == expected


def test_alert_messages_match_templates(spark, data_dir):
    def format_value(value, null_text="None"):
        return (
            null_text
            if value is None
            else plain(value) if isinstance(value, float) else value
        )

    expected = []
    for row in read_table(data_dir, "live_rides"):
        trigger, surge = row["alert_trigger"], row["surge_multiplier"]
        has_keyword = any(word in (trigger or "") for word in ("DQ", "STORM", "FREEZE"))
        if (surge or 0) < 2 and not has_keyword:
            continue
        source = format_value(row["source"])
        destination = format_value(row["destination"])
        surge_text = "Unknown" if surge is None else f"x{plain(surge)}"
        time_text = (
            f"{row['event_time']:%Y-%m-%d %H:%M:%S}" if row["event_time"] else "None"
        )
        car = f"{format_value(row['cab_type'])} ({format_value(row['name'])})"
        temperature = format_value(row["temperature"])
        precipitation = format_value(row["precip_intensity"])
        expected.append(
            {
                "ride_id": row["ride_id"],
                "stored_at": row["stored_at"],
                "description": f"**Trigger:** `{format_value(trigger)}`",
                "route": f"`{source}` ➝ `{destination}`\n({format_value(row['distance'])} miles)",
                "trip_info": f"**Car:** {car}\n**Surge:** `{surge_text}` 📈",
                "environment": f"**Temp:** {temperature}°F\n**Precip:** {precipitation}",
                "footer": f"📅 {time_text} | ID: {format_value(row['ride_id'], 'N/A')[:8]}",
            }
        )
    assert_same_rows(alert_message_format(spark, data_dir), expected)


def test_webhook_payload_has_one_embed_with_three_fields(spark):
    rides_df = spark.createDataFrame(
        [ride(alert_trigger="STORM STARTED")], LIVE_RIDES_SCHEMA
    )
    (row,) = collect_rows(
        raise_alerts(rides_df).select(alerts.build_webhook_payload().alias("payload"))
    )
    (embed,) = json.loads(row["payload"])["embeds"]
    assert (embed["title"], embed["color"]) == ("⛈️ WEATHER ALERT: STORM", 15105570)
    assert embed["description"] == "**Trigger:** `STORM STARTED`"
    assert [field["inline"] for field in embed["fields"]] == [False, True, True]
    assert embed["fields"][0]["value"] == "`Orvane Terminal` ➝ `Quay`\n(2.0 miles)"
    assert embed["footer"] == {"text": "📅 2019-02-04 12:00:00 | ID: ride"}
