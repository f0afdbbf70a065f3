"""Detect storm and freeze onsets in a stream of weather readings.

State is stored in a table and processed with joins and window functions. A stateful function per
location would have to sort all rides for a hot key in a single Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.types import IntegerType

from farelane.functions.weather import CLEAR, onset_tag, weather_name, weather_severity
from farelane.operators.dedupe import first_per_key
from farelane.operators.enrich import join_known_locations
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import cached, materialize
from farelane.operators.timelines import with_following_min
from farelane.schemas import TEXT, TIME, WHOLE, build_schema
from farelane.streaming.runner import AVAILABLE_NOW, Pace, start_batches
from farelane.workspace import Workspace

READINGS_SCHEMA = build_schema(
    source=TEXT, event_time=TIME, stored_at=TIME, severity=IntegerType()
)
WEATHER_STARTS_SCHEMA = build_schema(
    source=TEXT, event_time=TIME, stored_at=TIME, previous_weather=TEXT, tag=TEXT
)
# Per location: the `stored_at` up to which onsets are written, and the last batch to recompute it.
LOCATION_STATE_SCHEMA = build_schema(
    source=TEXT, settled_until=TIME, restarted_in=WHOLE
)

# Sentinel in epoch seconds, far earlier than any valid ride timestamp.
MIN_EPOCH_SECONDS = -(10**12)


def _min_timestamp() -> Column:
    """Return the sentinel `stored_at` that sorts a finalized reading before all new readings."""
    return lit("0001-01-01").cast("timestamp")


class WeatherChangeDetector:
    """Appends each batch's onsets to `weather_starts` and writes a new `weather_state` snapshot.

    The state holds each location's latest finalized reading, plus the readings with the latest
    `stored_at`. Those stay pending because the next batch may contain more with that timestamp.

    Files may arrive out of order. If a location receives a reading for an already finalized
    `stored_at`, it is recomputed from `weather_readings` and its earlier onsets are invalidated.
    """

    def __init__(self, workspace: Workspace):
        self._state = workspace.batch_table("weather_state", READINGS_SCHEMA)
        self._places = workspace.batch_table("weather_places", LOCATION_STATE_SCHEMA)
        self._readings = workspace.batch_table("weather_readings", READINGS_SCHEMA)
        self._starts = workspace.batch_table("weather_starts", WEATHER_STARTS_SCHEMA)

    def process(self, new_readings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The state is written last and acts as the commit marker."""
        if self._state.has(batch_id):
            return
        self._readings.append(new_readings, batch_id)
        readings, location_state = self._unsettled(batch_id)
        with cached(_deduplicate_readings(readings)) as readings:
            max_stored_micros = readings.agg(unix_micros(F.max("stored_at"))).first()[0]
            is_pending = col("stored_at") == timestamp_micros(
                lit(max_stored_micros).cast("long")
            )
            self._starts.append(
                _detect_transitions(readings).where(~is_pending), batch_id
            )
            finalized = readings.where(~is_pending)
            watermarks = finalized.select(
                "source", col("stored_at").alias("settled_until")
            )
            location_state = location_state.unionByName(
                watermarks, allowMissingColumns=True
            ).groupBy("source")
            max_exprs = [
                F.max(name).alias(name) for name in ("settled_until", "restarted_in")
            ]
            self._places.append(location_state.agg(*max_exprs), batch_id)
            latest_finalized = finalized.groupBy("source").agg(
                F.max("event_time").alias("event_time"),
                _min_timestamp().alias("stored_at"),
                max_by("severity", "event_time").alias("severity"),
            )
            self._state.append(
                latest_finalized.unionByName(readings.where(is_pending)), batch_id
            )

    def starts(self) -> DataFrame:
        """Return the stored onsets that are still valid, plus onsets from pending readings."""
        committed_ids = self._state.batch_ids()
        resets = self._places.read(committed_ids[-1:]).select("source", "restarted_in")
        stored_onsets = lookup_join(
            self._starts.read(committed_ids), resets, "source", "left"
        )
        valid_onsets = stored_onsets.where(
            col("batch_id") >= coalesce("restarted_in", lit(0))
        )
        pending_onsets = _detect_transitions(self._state.read(committed_ids[-1:]))
        return valid_onsets.select(*WEATHER_STARTS_SCHEMA.names).unionByName(
            pending_onsets
        )

    def _unsettled(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the readings to process and the prior location state, plus any new resets."""
        prior_ids = range(batch_id)
        new_readings = self._readings.batch(batch_id).read()
        prior_readings = self._state.read(prior_ids[-1:]).drop("batch_id")
        location_state = self._places.read(prior_ids[-1:]).drop("batch_id")
        late_readings = lookup_join(new_readings, location_state, "source").where(
            "stored_at <= settled_until"
        )
        if prior_ids and not late_readings.isEmpty():
            reset_locations = materialize(
                late_readings.select("source").distinct(), "restarted-places"
            )
            history = lookup_join(
                self._readings.read(prior_ids), reset_locations, "source", "left_semi"
            )
            prior_readings = lookup_join(
                prior_readings, reset_locations, "source", "left_anti"
            )
            prior_readings = prior_readings.unionByName(history.drop("batch_id"))
            resets = reset_locations.withColumn("restarted_in", lit(batch_id))
            location_state = location_state.unionByName(
                resets, allowMissingColumns=True
            )
        return new_readings.unionByName(prior_readings), location_state


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per location and event time: the earliest stored, then the most severe."""
    negated = readings.withColumn("severity", -col("severity"))
    deduplicated = first_per_key(
        negated, ["source", "event_time"], ["stored_at", "severity"]
    )
    return deduplicated.withColumn("severity", -col("severity"))


def _detect_transitions(readings: DataFrame) -> DataFrame:
    """Return the weather onsets between consecutive non-stale readings.

    A reading is stale if one with a later event time was stored before it. The next non-stale
    reading is the earliest stored among those with a later event time. This formulation partitions
    the work by event time, so it stays parallel when a backfill gives many rides one `stored_at`.
    """
    initial_state = readings.groupBy("source").agg(
        timestamp_seconds(lit(MIN_EPOCH_SECONDS)).alias("event_time"),
        _min_timestamp().alias("stored_at"),
        lit(CLEAR).alias("severity"),
    )
    with_next = with_following_min(
        readings.select(*READINGS_SCHEMA.names).unionByName(initial_state),
        key=["source"],
        time="event_time",
        value=struct("stored_at", "event_time", "severity"),
        result="next",
    )
    next_stored_at = col("next.stored_at")
    severity = col("severity")
    valid_pairs = with_next.where(
        (col("stored_at") <= next_stored_at) & (next_stored_at != _min_timestamp())
    )
    transitions = valid_pairs.select(
        "source",
        "next.event_time",
        "next.stored_at",
        weather_name(severity).alias("previous_weather"),
        onset_tag(severity, col("next.severity")).alias("tag"),
    )
    return transitions.dropna(subset="tag")


def stream_weather_starts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect storm and freeze onsets per location, processing rides in `stored_at` order.

    Each location's initial state is clear. A reading is ignored as stale if its event time is no
    later than that of a previously stored reading.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = workspace.read_stream("live_rides", pace.files_per_batch)
    readings = (
        join_known_locations(rides, workspace.read("locations"))
        .withColumn("severity", weather_severity())
        .select(*READINGS_SCHEMA.names)
        .dropna(subset="severity")
    )
    detector = WeatherChangeDetector(workspace)
    checkpoint = workspace.checkpoint("weather_starts")
    start_batches(readings, detector.process, checkpoint, pace).awaitTermination()
    return detector.starts()
