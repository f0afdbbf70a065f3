"""Order-dependent operators for per-key time series.

A window partitioned only by key would send all rows of a hot key to one task. These operators
split each time series into short time slices, process the slices in parallel, and combine
adjacent slices using at most two summary rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    unix_micros,
    unix_seconds,
    when,
)

from farelane.operators.reuse import enable_exchange_reuse
from farelane.operators.shuffles import (
    KeyStats,
    estimate_key_stats,
    aggregate_for_window,
)

SLICE_SECONDS = 600
MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY


def _time_slice_id(time: str, seconds: int) -> Column:
    return floor(unix_seconds(time) / seconds)


def estimate_reading_stats(
    df: DataFrame, key: str, time: str, slice_seconds: int = SLICE_SECONDS
) -> KeyStats:
    """Estimate which slices have many duplicate timestamps, and the `tasks` value for `runs`."""
    return estimate_key_stats(df, [key, _time_slice_id(time, slice_seconds)], [time])


def runs(
    readings: DataFrame,
    key: str,
    time: str,
    state_col: str,
    sum_cols: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Group each key's consecutive readings with the same state into runs (gaps and islands).

    Readings with the same `time` are merged into one with their maximum state. They are shuffled
    to a single task, so pre-aggregate them if there may be many; see `estimate_reading_stats`.

    Returns `key`, `state_col`, `first_time`, `last_time`, the sum of each of `sum_cols`,
    `previous_state` and `next_time`, which is the start time of the next run.
    """
    sliced = readings.withColumn("_slice", _time_slice_id(time, slice_seconds))
    agg_exprs = {state_col: F.max(state_col)} | {name: F.sum(name) for name in sum_cols}
    initial_runs = aggregate_for_window(
        sliced, [key, "_slice"], [time], agg_exprs, tasks
    ).select(
        key,
        state_col,
        "_slice",
        col(time).alias("first_time"),
        col(time).alias("last_time"),
        lit(None).cast(readings.schema[state_col].dataType).alias("previous_state"),
        lit(None).cast("timestamp").alias("next_time"),
        *sum_cols,
    )
    slice_runs = _merge_adjacent_runs(initial_runs, key, state_col, sum_cols)
    # A run with both neighbours in its own slice is complete and keeps its slice id. The first and
    # last runs of each slice get a null slice id, so they are merged in one partition per key.
    is_complete = col("previous_state").isNotNull() & col("next_time").isNotNull()
    regrouped_runs = slice_runs.withColumn("_slice", when(is_complete, col("_slice")))
    return _merge_adjacent_runs(regrouped_runs, key, state_col, sum_cols).drop("_slice")


def _merge_adjacent_runs(
    df: DataFrame, key: str, state_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Link each run to its neighbours in the slice and merge adjacent runs with the same state."""
    slice_window = Window.partitionBy(key, "_slice").orderBy("first_time")
    linked_runs = df.withColumns(
        {
            "previous_state": coalesce(
                "previous_state", lag(state_col).over(slice_window)
            ),
            "next_time": coalesce("next_time", lead("first_time").over(slice_window)),
        }
    )
    is_run_start = ~col("previous_state").eqNullSafe(col(state_col))
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        linked_runs.withColumn("_run", count_if(is_run_start).over(cumulative_window))
        .groupBy(key, "_slice", "_run", state_col)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            min_by("previous_state", "first_time").alias("previous_state"),
            max_by("next_time", "first_time").alias("next_time"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_run")
    )


def with_following_min(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    value: Column,
    result: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add the minimum `value` over the key's later rows. `time` must be unique within each key."""
    frame = (Window.unboundedPreceding, -1)
    sliced = df.withColumn("_slice", _time_slice_id(time, slice_seconds))
    slice_mins = sliced.groupBy(*key, "_slice").agg(F.min(value).alias("_least"))
    key_window = Window.partitionBy(*key).orderBy(desc("_slice")).rowsBetween(*frame)
    later_mins = slice_mins.withColumn("_least", F.min("_least").over(key_window))
    slice_window = (
        Window.partitionBy(*key, "_slice").orderBy(desc(time)).rowsBetween(*frame)
    )
    min_value = least("_least", F.min(value).over(slice_window))
    return sliced.join(later_mins, [*key, "_slice"]).select(
        *df.columns, min_value.alias(result)
    )


def gaps(df: DataFrame, time: str, min_seconds: int) -> DataFrame:
    """Return `gap_start`, `gap_end` and `seconds` for each time gap of at least `min_seconds`.

    Such a gap cannot fit inside a slice of that length, so only the first and last timestamp of
    each slice are compared.
    """
    slices = df.dropna(subset=time).groupBy(
        _time_slice_id(time, min_seconds).alias("slot")
    )
    spans = enable_exchange_reuse(
        slices.agg(F.min(time).alias("first"), F.max(time).alias("gap_start"))
    )
    bounds = with_following_min(
        spans, [], "gap_start", col("first"), "gap_end", SECONDS_PER_DAY
    )
    gap_seconds = (unix_micros("gap_end") - unix_micros("gap_start")) / 1e6
    candidate_gaps = bounds.select("gap_start", "gap_end", gap_seconds.alias("seconds"))
    return candidate_gaps.where(col("seconds") >= min_seconds)


def with_rolling_24h_totals(
    df: DataFrame, minute_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add `<column>_24h`: each column's sum over the current and preceding 1,439 clock minutes.

    `df` must have one row per minute. The sum is the current day's running total plus the previous
    day's total after the same minute. Each window partition therefore covers only two days, and
    no row is summed 1,440 times as it would be in a sliding frame.
    """
    epoch_minute = floor(unix_seconds(minute_col) / 60)
    exploded = df.withColumn("_days_ago", explode(lit([0, 1]))).withColumns(
        {
            "_day": floor(epoch_minute / MINUTES_PER_DAY) + col("_days_ago"),
            "_minute": pmod(epoch_minute, lit(MINUTES_PER_DAY)),
        }
    )
    day_window = Window.partitionBy("_day")
    cumulative_window = day_window.orderBy("_minute")
    later_window = day_window.orderBy(desc("_minute")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_today = col("_days_ago") == 0
    rolling_totals = {
        f"{name}_24h": F.sum(when(is_today, col(name))).over(cumulative_window)
        + coalesce(F.sum(when(~is_today, col(name))).over(later_window), lit(0))
        for name in sum_cols
    }
    return (
        exploded.withColumns(rolling_totals)
        .where(is_today)
        .select(*df.columns, *rolling_totals)
    )
