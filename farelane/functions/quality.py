"""Data quality and price accuracy classification for rides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

# Distances <= SHORT_TRIP_MILES indicate a positioning error; >= LONG_TRIP_MILES is informational.
SHORT_TRIP_MILES = 0.2
LONG_TRIP_MILES = 6.0

# Surge multiplier range expected from producers, and the warning threshold.
SURGE_RANGE = (1.0, 2.5)
EXTREME_SURGE_THRESHOLD = 3.0

# Tags that producers set in alert_trigger, in order of precedence.
MISSING_TAG, SHORT_TAG, LONG_TAG = DISTANCE_TAGS = (
    "DQ: MISSING DATA",
    "DQ: SHORT",
    "LONG",
)

# Status labels displayed on the dashboards.
STATUS_MISSING_DATA = "Error: Missing Data 🚫"
STATUS_ZERO_DISTANCE = "Error: Zero Distance 🚫"
STATUS_MAX_SURGE = "Warning: Max Surge 📈"
STATUS_FLAGGED = "Warning: Data Quality ⚠️"
STATUS_PASS = "Pass"
CRITICAL = "CRITICAL 🔴"
WARNING = "WARNING 🟡"
NORMAL = "NORMAL 🟢"

# Relative price errors above these thresholds are classified as critical or warning.
CRITICAL_ERROR_THRESHOLD = 0.5
WARNING_ERROR_THRESHOLD = 0.2


def has_missing_data() -> Column:
    """Return whether a column required for pricing (distance or surge) is null."""
    return col("distance").isNull() | col("surge_multiplier").isNull()


def trigger_contains(keyword: str) -> Column:
    """Return whether alert_trigger contains the keyword as a substring. Never null."""
    return coalesce(col("alert_trigger").contains(keyword), lit(False))


def distance_tag() -> Column:
    """Derive the `DISTANCE_TAGS` entry from the ride's values, or null if none applies."""
    distance = col("distance")
    return (
        when(has_missing_data(), MISSING_TAG)
        .when(distance <= SHORT_TRIP_MILES, SHORT_TAG)
        .when(distance >= LONG_TRIP_MILES, LONG_TAG)
    )


def dq_status() -> Column:
    """Return the serving view's three-value DQ status, which relies on the producer's tags."""
    return (
        when(has_missing_data(), STATUS_MISSING_DATA)
        .when(trigger_contains("DQ"), STATUS_FLAGGED)
        .otherwise(STATUS_PASS)
    )


def extended_dq_status() -> Column:
    """Return the five-value DQ status, which also flags non-positive distance and extreme surge."""
    return (
        when(has_missing_data(), STATUS_MISSING_DATA)
        .when(col("distance") <= 0, STATUS_ZERO_DISTANCE)
        .when(col("surge_multiplier") >= EXTREME_SURGE_THRESHOLD, STATUS_MAX_SURGE)
        .when(trigger_contains(SHORT_TAG), STATUS_FLAGGED)
        .otherwise(STATUS_PASS)
    )


def accuracy_status(relative_error: Column) -> Column:
    """Classify a relative error as critical, warning or normal. Null is treated as normal."""
    return (
        when(relative_error > CRITICAL_ERROR_THRESHOLD, CRITICAL)
        .when(relative_error > WARNING_ERROR_THRESHOLD, WARNING)
        .otherwise(NORMAL)
    )


def accuracy_counts(status: Column) -> list[Column]:
    """Return the `critical`, `warning` and `normal` counts for an `accuracy_status` column."""
    labels = {"critical": CRITICAL, "warning": WARNING, "normal": NORMAL}
    return [count_if(status == label).alias(name) for name, label in labels.items()]
