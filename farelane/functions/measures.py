"""Shared measures and time buckets that keep definitions consistent across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_trunc,
    lit,
    percentile_approx,
    to_date,
)

from farelane.functions.alerts import is_high_surge

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def ride_count() -> Column:
    """Return the row count as `rides`."""
    return count("*").alias("rides")


def ride_totals() -> list[Column]:
    """Return the additive aggregates `rides`, `surge_count` and `surge_sum`."""
    surge = col("surge_multiplier")
    return [
        ride_count(),
        count(surge).alias("surge_count"),
        F.sum(surge).alias("surge_sum"),
    ]


def single_ride_totals() -> list[Column]:
    """Return the `ride_totals` columns for a single ride, without aggregating."""
    surge = col("surge_multiplier")
    surge_count = surge.isNotNull().cast("int").alias("surge_count")
    return [lit(1).alias("rides"), surge_count, surge.alias("surge_sum")]


def revenue() -> Column:
    """Sum the rule-based fares, exact to the cent. Null if all fares are null."""
    return F.sum("fare_cents") / 100


def average_fare() -> Column:
    """Return the mean rule-based fare in dollars."""
    return avg("fare_cents") / 100


def average_surge() -> Column:
    """Return the mean surge multiplier as `avg_surge`."""
    return avg("surge_multiplier").alias("avg_surge")


def surge_min_max() -> list[Column]:
    """Return the `min_surge` and `max_surge` aggregates."""
    surge = col("surge_multiplier")
    return [F.min(surge).alias("min_surge"), F.max(surge).alias("max_surge")]


def high_surge_rides() -> Column:
    """Return the count of rides that meet the high-surge threshold as `high_surge_rides`."""
    return count_if(is_high_surge()).alias("high_surge_rides")


def approx_quantiles(value: Column, percents: Sequence[int]) -> list[Column]:
    """Return approximate `p<percent>` columns from one mergeable sketch, without interpolation."""
    probabilities = [percent / 100 for percent in percents]
    estimates = percentile_approx(value, probabilities, QUANTILE_ACCURACY)
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def ride_date() -> Column:
    """Return the date of `event_time` as `ride_date`."""
    return to_date("event_time").alias("ride_date")


def hour_start(time_col: str = "event_time") -> Column:
    """Return the timestamp truncated to the hour as `hour_start`."""
    return date_trunc("hour", time_col).alias("hour_start")
