"""Jobs to create, inspect and maintain the live rides table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from farelane.operators.dedupe import fingerprint, first_per_key
from farelane.operators.ranking import top_n_with_row_number
from farelane.schemas import LIVE_RIDES_SCHEMA, RIDE_SCHEMA
from farelane.sources.messages import encode_body, encode_payload
from farelane.sources.stored_rides import StoredRides
from farelane.sources.tables import Table
from farelane.workspace import Workspace


def warehouse_setup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create or replace `dim_locations` and an empty, typed `stored_rides`, and describe both.

    On an existing warehouse, this also resets all streaming state: alerts, dead letters, dashboard,
    monitors and checkpoints. Stop the streams first. Models and history are preserved.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    locations = workspace.table("dim_locations")
    locations.replace(workspace.read("locations").select("location_name", "lat", "lon"))
    empty_df = StoredRides.start_over(spark, workspace.warehouse_dir)
    return _describe("dim_locations", locations.read()).union(
        _describe("stored_rides", empty_df)
    )


def _describe(table_name: str, df: DataFrame) -> DataFrame:
    column_metadata = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).cast("long").alias("column_position"),
            lit(dtype).alias("column_type"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    row_count_df = df.agg(F.count("*").alias("table_rows"))
    return row_count_df.select(inline(array(*column_metadata)), "table_rows")


def live_table_reset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy `live_rides` to the warehouse table `live_rides_copy`, then truncate the copy.

    The source is not modified, and the truncated table still accepts appends.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    table = workspace.table("live_rides_copy")
    table.replace(workspace.read("live_rides"))
    return truncate_table(table)


def truncate_table(table: Table) -> DataFrame:
    """Truncate a table, preserving its schema, and return the row counts before and after."""
    rows_before = table.read().count()
    table.truncate()
    truncated_df = table.read()
    return truncated_df.agg(F.count("*").alias("rows_after")).select(
        lit(rows_before).cast("long").alias("rows_before"),
        "rows_after",
        lit(truncated_df.columns).alias("column_names"),
    )


def latest_rides(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest live rides by event time, as a data freshness check."""
    tiebreakers = [
        asc_nulls_last(name) for name in LIVE_RIDES_SCHEMA.names if name != "event_time"
    ]
    rides = Workspace(spark, data_dir).read("live_rides")
    return top_n_with_row_number(
        rides, [desc_nulls_last("event_time"), *tiebreakers], count, "feed_position"
    )


def live_rides_dedupe(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate live rides into `unique_rides`, keeping the earliest stored row for each ride.

    Rows are matched on `ride_id`, or on all ride fields when the ID is null.
    `copies` is the row count per key, and `conflicting` flags duplicates whose values differ.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    fallback_key = when(col("ride_id").isNull(), struct(*RIDE_SCHEMA.names))
    row_hash = fingerprint(RIDE_SCHEMA.names)
    deduplicated_rides = first_per_key(
        workspace.read("live_rides"),
        key=["ride_id", fallback_key],
        order_by=["stored_at"],
        nulls_last=True,
        also=[
            F.count("*").alias("copies"),
            (F.min(row_hash) < F.max(row_hash)).alias("conflicting"),
        ],
    )
    return workspace.table("unique_rides").replace(deduplicated_rides)


def ride_payload_encode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Serialize stored rides as queue messages and write the payloads as JSON Lines."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    encoded = workspace.read("live_rides").select(
        "ride_id", "event_time", "stored_at", encode_payload().alias("payload")
    )
    encoded.select("payload").write.mode("overwrite").text(
        workspace.path("ride_payloads")
    )
    return encoded.withColumn("body", encode_body(col("payload")))
