"""Check jobs with exact results against hand-computed values on small inputs."""

from datetime import date, datetime, timezone

import pytest

from farelane.jobs import discover_jobs
from tests.support import assert_same_rows, at, ride, write_table

JOBS = discover_jobs()
MONDAY = date(2019, 2, 4)
TUESDAY = date(2019, 2, 5)
CUTOFF = datetime(2018, 12, 14, tzinfo=timezone.utc)
BEFORE_CUTOFF = datetime(2018, 12, 13, 23, 59, 59, 999_999, tzinfo=timezone.utc)

LOCATIONS = [
    {
        "location_name": "Orvane Terminal",
        "lat": 1.0,
        "lon": 2.0,
        "demand_level": "high",
    },
    {"location_name": "Quay", "lat": 3.0, "lon": 4.0, "demand_level": "low"},
]
CAR_CLASSES = [{"name": "Zev Go", "cab_type": "Zevrin", "service_tier": "everyday"}]


def past(distance, price, **overrides):
    defaults = {
        "event_time": BEFORE_CUTOFF,
        "source": "Quay",
        "name": "Zev Go",
        "cab_type": "Zevrin",
    }
    return (
        defaults
        | {"distance": distance, "price": price, "surge_multiplier": 1.0}
        | overrides
    )


# These rows fit a Zev Go price rule of 3 + 2 per mile, so the default two-mile ride costs 7.
HISTORY = [past(1.0, 5.0), past(3.0, 9.0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, rides=(), history=HISTORY, **extra_tables):
        tables = {"locations": LOCATIONS, "car_classes": CAR_CLASSES, **extra_tables}
        for table, rows in (
            tables | {"live_rides": rides, "ride_history": history}
        ).items():
            write_table(tmp_path, table, rows)
        return JOBS[name](spark, str(tmp_path))

    return run_job


def assert_rows(result, *expected):
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


def test_price_rules_round_half_away_from_zero_after_fitting(run):
    history = [
        *[
            past(miles, price, name="third")
            for miles, price in [(30.0, 20.0), (33.0, 21.0)]
        ],
        *[past(miles, price, name=None) for miles, price in [(1.0, 1.0), (2.0, 0.875)]],
        *[past(2.0, price, name="flat") for price in (4.0, 4.0, 6.0)],
        *[
            past(*invalid, name="third")
            for invalid in [(0.0, 9.0), (9.0, 0.0), (None, 9.0)]
        ],
        past(1.0, 1.0, name="Third", event_time=None, source=None),
    ]
    assert_rows(
        run("price_rules_build", history=history),
        ("third", 0.33, 10.0, 2),
        (None, -0.13, 1.13, 2),
        ("flat", None, None, 3),
        ("Third", None, None, 1),
    )


def test_dedupe_keeps_earliest_and_breaks_ties_ascending_nulls_last(run):
    rides = [
        ride(ride_id="", destination=None),
        ride(ride_id="", destination="a"),
        ride(ride_id="", destination="Z"),
        ride(ride_id="", destination="A", stored_at=at(days=1)),
        ride(ride_id=None),
        ride(ride_id=None, stored_at=at(days=1)),
        ride(ride_id=None, destination=None),
    ]
    deduped = run("live_rides_dedupe", rides)[
        "ride_id", "destination", "copies", "conflicting"
    ]
    assert_rows(
        deduped, ("", "Z", 4, True), (None, "Quay", 2, False), (None, None, 1, False)
    )


def test_slicer_totals_count_distinct_ride_ids_across_groups(run):
    rides = [
        ride(ride_id="a"),
        ride(ride_id="a", event_time=at(days=1), surge_multiplier=2.0),
        ride(ride_id=None, name="unlisted", surge_multiplier=None),
        ride(source="unlisted"),
    ]
    assert_rows(
        run("slicer_summary", rides).where("source IS NULL").drop("source"),
        (None, None, 3, 1, 18.0, 1.5),
        (None, "everyday", 2, 1, 18.0, 1.5),
        (None, "Other", 1, 0, None, None),
        (MONDAY, None, 2, 1, 7.0, 1.0),
        (MONDAY, "everyday", 1, 1, 7.0, 1.0),
        (MONDAY, "Other", 1, 0, None, None),
        (TUESDAY, None, 1, 1, 11.0, 2.0),
        (TUESDAY, "everyday", 1, 1, 11.0, 2.0),
    )


@pytest.mark.parametrize("copies", [1, 2, 50])
def test_duplicates_and_null_ids_count_as_rides_but_not_active_rides(run, copies):
    rides = [
        ride(ride_id="once"),
        *[ride(ride_id="twice", surge_multiplier=surge) for surge in (2.0, None)],
        *[ride(ride_id="", source=source) for source in ("Orvane Terminal", "Quay")],
        *[ride(ride_id=None, source=source) for source in ("Orvane Terminal", "Quay")],
        *[
            ride(ride_id="unseen", **{column: None})
            for column in ("source", "event_time")
        ],
    ]
    summary = run("slicer_summary", rides * copies)
    assert_rows(
        summary.where("ride_date IS NULL AND service_tier IS NULL"),
        (None, None, None, 7 * copies, 3, 46.0 * copies, 7 / 6),
        (None, None, "Orvane Terminal", 5 * copies, 3, 32.0 * copies, 1.25),
        (None, None, "Quay", 2 * copies, 1, 14.0 * copies, 1.0),
    )


@pytest.mark.parametrize("copies", [1, 2, 50])
def test_weather_spells_assign_tied_timestamps_to_most_severe_weather(run, copies):
    start = at(minutes=1)
    rain_time = at(minutes=11)
    end = at(hours=3)
    after_rain = at(minutes=11, microseconds=1)
    rides = [
        ride(event_time=start, surge_multiplier=None),
        ride(event_time=rain_time, ride_id=None),
        ride(event_time=rain_time, precip_intensity=0.1, surge_multiplier=2.0),
        ride(event_time=rain_time, surge_multiplier=None),
        *[ride(event_time=timestamp) for timestamp in (after_rain, end)],
        *[
            ride(**{column: None})
            for column in ("source", "event_time", "precip_intensity")
        ],
    ]
    assert_rows(
        run("weather_spells", rides * copies).drop("source"),
        (start, start, rain_time, "CLEAR", copies, None),
        (rain_time, rain_time, after_rain, "RAINING", 3 * copies, 1.5),
        (after_rain, end, None, "CLEAR", 2 * copies, 1.0),
    )


def test_current_weather_and_trigger_may_come_from_different_rides(run):
    rides = [
        ride(event_time=at(hours=14), precip_intensity=-1.0, alert_trigger=""),
        ride(event_time=at(hours=13), precip_intensity=0.1, temperature=32.1),
        ride(event_time=at(hours=13), precip_intensity=0.1, temperature=32.0),
        ride(alert_trigger="A"),
        *[ride(alert_trigger=trigger, stored_at=at(days=1)) for trigger in ("a", "Z")],
        ride(event_time=at(days=1), source="unlisted", alert_trigger="ignored"),
    ]
    assert_rows(
        run("current_conditions", rides), ("FREEZING", at(hours=13), "Z", at(hours=12))
    )


def test_cutoff_timestamp_belongs_to_test_split(run):
    history = [
        past(1.0, 2.0, id="both"),
        past(1.0, 4.0, id=None),
        past(1.0, 8.0, id="both", event_time=CUTOFF),
        past(1.0, 1.0, id="both", source="quay"),
        past(1.0, 5.0, id="lone", source=None, event_time=None),
    ]
    assert_rows(
        run("time_split_report", history=history),
        ("train", 2, 0.4, BEFORE_CUTOFF, BEFORE_CUTOFF, 3.0, 1, 1),
        ("test", 1, 0.2, CUTOFF, CUTOFF, 8.0, 1, 1),
        ("unknown_source", 1, 0.2, BEFORE_CUTOFF, BEFORE_CUTOFF, 1.0, 1, 1),
        ("no_time", 1, 0.2, None, None, 5.0, 1, 0),
    )


def test_drift_counts_null_and_negative_distances_as_categories(run):
    rides = [ride(distance=miles, precip_intensity=None) for miles in (1.0, 1.99, -0.5)]
    rides.append(ride(distance=None, name=None, source="Quay", precip_intensity=None))
    assert_rows(
        run("live_history_drift", rides),
        ("name", 2, 1, 0.25, 0.25),
        ("source", 2, 1, 0.75, 0.75),
        ("weather", 1, 0, 0.0, 0.0),
        ("distance", 4, 2, 0.5, 0.5),
    )


def test_rush_windows_include_start_and_exclude_end_and_weekends(run):
    rush_times = [at(hours=7), at(hours=10, microseconds=-1), at(days=4, hours=19.5)]
    off_peak_times = [
        at(hours=7, microseconds=-1),
        at(hours=10),
        at(hours=20),
        at(days=5, hours=8),
    ]
    rides = [ride(event_time=timestamp) for timestamp in rush_times + off_peak_times]
    rides.append(ride(event_time=at(hours=8), ride_id=None, name=None))
    assert_rows(
        run("rush_window_dashboard", rides),
        (at(hours=7), at(hours=10), "everyday", 2, 1, 14.0, 1.0),
        (at(hours=7), at(hours=10), "Other", 1, 0, 16.0, 1.0),
        (at(days=4, hours=17), at(days=4, hours=20), "everyday", 1, 1, 7.0, 1.0),
    )


def test_tags_count_once_per_ride_and_only_spaces_are_trimmed(run):
    rides = [
        ride(alert_trigger=tags)
        for tags in ("DQ STORM, LONG,LONG , ,", "\tLONG", "dq", None)
    ]
    assert_rows(
        run("alert_tag_counts", rides),
        ("DQ STORM", "data_quality", 1, 0.25),
        ("LONG", "business", 1, 0.25),
        ("\tLONG", "business", 1, 0.25),
        ("dq", "other", 1, 0.25),
    )


def test_trigger_keyword_sets_alert_priority_regardless_of_surge(run):
    rides = [
        ride(alert_trigger="DQ STORM FREEZE", surge_multiplier=2.0),
        ride(alert_trigger="FREEZE", source=None),
        ride(surge_multiplier=2.0),
        ride(surge_multiplier=1.99, alert_trigger="storm"),
        ride(alert_trigger="DQ", event_time=None),
    ]
    assert_rows(
        run("alert_volume_by_severity", rides),
        (MONDAY, 1, 2, 1, 1, 0.5),
        (MONDAY, 4, 1, 1, 1, 0.25),
        (None, 3, 1, 0, 1, 1.0),
    )


def test_histogram_bins_are_half_open_except_at_last_edge(run):
    history = [past(miles, 1.0) for miles in (0.019, 0.02, 0.52, 8.02, 8.021, None)]
    bins = run("distance_histogram", history=history)
    assert bins.count() == 18
    assert_rows(
        bins.where("rides > 0"),
        (0, None, 0.02, 1, 0.2),
        (1, 0.02, 0.52, 1, 0.2),
        (2, 0.52, 1.02, 1, 0.2),
        (16, 7.52, 8.02, 1, 0.2),
        (17, 8.02, None, 1, 0.2),
    )


def test_distance_thresholds_are_inclusive_and_long_trips_are_valid(run):
    rides = [
        ride(source=None, distance=miles)
        for miles in (None, -1.0, 0.2, 0.21, 5.99, 6.0)
    ]
    assert_rows(run("distance_quality_by_source", rides), (None, 6, 1, 2, 1, 2, 0.5))


def test_dq_statuses_use_first_matching_rule(run):
    rides = [
        ride(distance=0.0, surge_multiplier=None, alert_trigger="DQ"),
        ride(distance=0.0, surge_multiplier=3.0),
        ride(surge_multiplier=3.0, alert_trigger="DQ: SHORT"),
        ride(alert_trigger="x DQ: SHORT"),
        ride(alert_trigger="DQ: MISSING DATA"),
    ]
    assert_rows(
        run("dq_status_share", rides),
        ("Error: Missing Data 🚫", 1, 20.0),
        ("Warning: Data Quality ⚠️", 3, 60.0),
        ("Pass", 1, 20.0),
    )
    assert_rows(
        run("dq_status_extended", rides),
        (MONDAY, "Error: Missing Data 🚫", 1, 20.0),
        (MONDAY, "Error: Zero Distance 🚫", 1, 20.0),
        (MONDAY, "Warning: Max Surge 📈", 1, 20.0),
        (MONDAY, "Warning: Data Quality ⚠️", 1, 20.0),
        (MONDAY, "Pass", 1, 20.0),
    )


def test_rule_backtest_fits_before_cutoff_and_excludes_zero_prices_from_mape(run):
    holdout = [past(2.0, price, event_time=CUTOFF, source=None) for price in (0.0, 8.0)]
    result = run(
        "price_rule_backtest",
        history=[*HISTORY, *holdout, past(0.0, 5.0, event_time=CUTOFF)],
    )
    assert_rows(result, (2, 4.0, 25.0, 4.0, 12.5, 1 - 25 / 16, 0.0))


def test_provider_comparison_uses_total_price_over_total_distance(run):
    history = [*HISTORY, past(4.0, 6.0, cab_type=None), past(1.0, -1.0)]
    assert_rows(
        run("provider_price_comparison", history=history),
        ("everyday", "Zevrin", 2, 7.0, 7.0, 3.5, 1.4),
        ("everyday", None, 1, 6.0, 6.0, 1.5, 0.6),
    )


def test_tied_categories_share_a_rank(run):
    history = [past(1.0, 1.0, name=name) for name in ("", "", None, None, "a")]
    result = (
        run("ride_mix_profile", history=history)
        .where("dimension = 'name'")
        .drop("dimension")
    )
    assert_rows(result, ("", 2, 0.4, 1), (None, 2, 0.4, 1), ("a", 1, 0.2, 3))


def test_residuals_of_exactly_20_and_50_percent_fall_in_lower_bucket(run):
    history = [past(1.0, 5.0, surge_multiplier=surge) for surge in (1.5, 2.25, 3.25)]
    result = run("rule_residuals_by_tier", history=[*history, past(3.0, 9.0)])
    assert_rows(result, ("everyday", 4, -2.0, (11.5 / 3) ** 0.5, 1, 1, 2))


def test_surge_by_hour_and_by_driver(run):
    rides = [
        ride(event_time=at(hours=9.99), surge_multiplier=2.0),
        ride(
            event_time=at(hours=9),
            surge_multiplier=0.5,
            source="Quay",
            precip_intensity=None,
        ),
        ride(event_time=at(hours=10), surge_multiplier=None),
    ]
    assert_rows(
        run("surge_trend", rides),
        (at(hours=9), 2, 1.25, 0.5, 2.0, 1, True),
        (at(hours=10), 1, None, None, None, 0, False),
    )
    assert_rows(
        run("surge_driver_breakdown", rides),
        (True, "high", "CLEAR", 1, 2.0, 1, 1.6),
        (True, "low", None, 1, 0.5, 0, 0.4),
    )


def test_trigger_audit_expects_one_tag_per_ride_but_counts_all_actual_tags(run):
    rides = [
        ride(distance=0.2, surge_multiplier=None, alert_trigger="DQ: SHORT, LONG"),
        ride(distance=0.2, alert_trigger="DQ: SHORT"),
        ride(distance=6.0, alert_trigger="long"),
    ]
    assert_rows(
        run("trigger_consistency_audit", rides),
        ("DQ: MISSING DATA", 0, 1, 0, 2),
        ("DQ: SHORT", 1, 0, 1, 1),
        ("LONG", 0, 1, 1, 1),
    )


def test_weather_starts_use_most_severe_reading_per_timestamp(run):
    readings = [
        (0, 0.1, 40.0),
        (1, 0.1, 40.0),
        (1, 0.1, 32.0),
        (2, None, 40.0),
        (3, 0.1, 20.0),
    ]
    readings += [(4, 0.0, 20.0), (900, 0.1, 33.0)]
    rides = [
        ride(
            source="Quay",
            event_time=at(hours=hour),
            precip_intensity=precip,
            temperature=temp,
        )
        for hour, precip, temp in reversed(readings)
    ]
    assert_rows(
        run("weather_starts", rides),
        ("Quay", at(hours=0), "CLEAR", "STORM STARTED"),
        ("Quay", at(hours=1), "RAINING", "FREEZE STARTED"),
        ("Quay", at(hours=900), "CLEAR", "STORM STARTED"),
    )


def test_weekly_profile_covers_every_hour_and_starts_on_sunday(run):
    history = [
        past(1.0, -2.0, event_time=at(hours=-1)),
        past(1.0, 4.0, event_time=at(hours=19)),
    ]
    profile = run(
        "weekly_demand_profile", history=[*history, past(1.0, 9.0, event_time=None)]
    )
    assert (profile.count(), profile.where("is_rush_hour").count()) == (168, 30)
    assert_rows(
        profile.where("rides > 0"),
        (1, 23, False, 1, -2.0, 1.0),
        (2, 19, True, 1, 4.0, 1.0),
    )


def test_routes_are_directional_exact_matches_and_rare_routes_count_only_in_total(run):
    routes = {
        ("Quay", "Mill"): 1990,
        ("Mill", "Quay"): 5,
        ("quay", "Mill"): 4,
        ("Quay ", ""): 1,
    }
    routes |= {(None, "Mill"): 50, ("Quay", None): 50}
    rides = [
        ride(source=source, destination=destination)
        for (source, destination), ride_count in routes.items()
        for _ in range(ride_count)
    ]
    assert_rows(
        run("approx_busiest_routes", rides),
        ("Quay", "Mill", 1990, 2000),
        ("Mill", "Quay", 5, 2000),
        ("quay", "Mill", 4, 2000),
    )


def test_cluster_quality_ignores_pairs_with_identical_centroids(run):
    def make_point(label, x, dimensions=64):
        return {"label": label, "embedding": [x] + [0.0] * (dimensions - 1)}

    valid = [(1, -1.0), (1, 1.0), (2, -3.0), (2, 3.0), (3, 10.0), (3, 10.0)]
    invalid = [
        (None, 5.0),
        (1, None),
        (1, float("nan")),
        (2, float("inf")),
        (4, 5.0, 63),
    ]
    points = [make_point(*values) for values in valid + invalid]
    overall_metrics = ((0.1 + 0.3 + 0.3) / 3, (1 + 1 + 9 + 9) / 6)
    assert_rows(
        run("cluster_quality_given_labels", embeddings=points),
        (1, 2, 1.0, 0.1, *overall_metrics),
        (2, 2, 3.0, 0.3, *overall_metrics),
        (3, 2, 0.0, 0.3, *overall_metrics),
    )


def test_field_profile_counts_missing_and_invalid_values_and_skips_malformed_lines(run):
    # The invalid values and malformed lines are synthetic test data.
    full_record = 'a,100.5,Quay,"NA",Zevrin,x,na, -2e1 ,3,1,cold,x,0,x'
    records = [full_record, full_record, "b,noon,,Mill,None,x,Zev Go,7,1e999"]
    lines = [
        {"line_id": line_id, "file_name": "rides.csv", "line": line}
        for line_id, line in enumerate([*records, "", 'c,1,Qu"ay', f"{full_record},x"])
    ]
    assert_rows(
        run("history_field_profile", history_lines=lines),
        ("id", 3, 0, 0, None, None),
        ("timestamp", 3, 0, 1, 100.5, 100.5),
        ("source", 3, 1, 0, None, None),
        ("destination", 3, 2, 0, None, None),
        ("cab_type", 3, 1, 0, None, None),
        ("name", 3, 0, 0, None, None),
        ("price", 3, 0, 0, -20.0, 7.0),
        ("distance", 3, 0, 1, 3.0, 3.0),
        ("surge_multiplier", 3, 1, 0, 1.0, 1.0),
        ("temperature", 3, 1, 2, None, None),
        ("precipIntensity", 3, 1, 0, 0.0, 0.0),
    )
