"""The canonical table of ingested rides.

Messages can arrive out of order, so a late message may supersede a ride's stored version. To keep
the files append-only, that message is appended as a correction and recorded in
`ride_corrections`, and readers filter out the superseded rows (merge-on-read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType

from farelane.operators.joins import lookup_join
from farelane.schemas import BOOLEAN, RIDE_SCHEMA, TEXT, TIME, WHOLE, build_schema
from farelane.sources.changes import notify_subscribers
from farelane.sources.files import Files
from farelane.sources.generations import GenerationManager
from farelane.sources.tables import BatchTable

STORED_RIDES_TABLE = "stored_rides"

PARSED_MESSAGE_SCHEMA = build_schema(
    build_schema(message_id=WHOLE, publish_time=TIME), RIDE_SCHEMA
)
# `dropped_keys` is null except for rides recovered from dead-letter messages.
STORED_RIDES_SCHEMA = build_schema(
    PARSED_MESSAGE_SCHEMA,
    stored_at=TIME,
    dropped_keys=ArrayType(TEXT),
    is_correction=BOOLEAN,
)
# A ride's rows in batches before `valid_from` are superseded.
CORRECTIONS_SCHEMA = build_schema(ride_id=TEXT, stored_at=TIME, valid_from=WHOLE)


class StoredRides:
    """The ingested rides in a warehouse's current generation."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        base_dir = GenerationManager(spark, warehouse_dir).current_folder()
        self.table = BatchTable(
            spark, f"{base_dir}/{STORED_RIDES_TABLE}", STORED_RIDES_SCHEMA
        )
        self.corrections = BatchTable(
            spark, f"{base_dir}/ride_corrections", CORRECTIONS_SCHEMA
        )
        self._place = Files(spark).qualified(f"{warehouse_dir}/{STORED_RIDES_TABLE}")

    @classmethod
    def start_over(cls, spark: SparkSession, warehouse_dir: str) -> DataFrame:
        """Create and return an empty table, in a new generation unless the warehouse is new."""
        generations = GenerationManager(spark, warehouse_dir)
        state_glob = f"{warehouse_dir}/{{{STORED_RIDES_TABLE},checkpoints}}"
        base_dir = (
            generations.new_folder() if Files(spark).glob(state_glob) else warehouse_dir
        )
        empty_rides = BatchTable(
            spark, f"{base_dir}/{STORED_RIDES_TABLE}", RIDE_SCHEMA
        ).create()
        if base_dir != warehouse_dir:
            generations.switch_to(base_dir)
        notify_subscribers(cls(spark, warehouse_dir)._place)
        return empty_rides

    def append(
        self, rides: DataFrame, batch_id: int, has_corrections: bool = True
    ) -> None:
        """Append a `STORED_RIDES_SCHEMA` batch. Rides and corrections take effect atomically."""
        if has_corrections and not self.table.has(batch_id):
            updates = rides.where("is_correction").withColumn(
                "valid_from", lit(batch_id)
            )
            self.corrections.append(
                updates.to(CORRECTIONS_SCHEMA), self.corrections.next_batch_id()
            )
        self.table.append(rides, batch_id)
        notify_subscribers(self._place)

    def read(self) -> DataFrame:
        """Return the current version of each stored ride."""
        return self.current(self.table)

    def current(
        self, table: BatchTable, written_since: float | None = None
    ) -> DataFrame:
        """Read the rides table, or one that shares its batch IDs, excluding superseded rows."""
        batch_ids = table.batch_ids(written_since)
        df = table.read(batch_ids)
        # Only corrections written after a ride can supersede it.
        if batch_ids and (
            later_ids := self.corrections.batch_ids(
                self.table.written_at(batch_ids.start)
            )
        ):
            next_batch_id = (
                batch_ids.stop if table is self.table else self.table.next_batch_id()
            )
            committed = self.corrections.read(later_ids).where(
                col("valid_from") < next_batch_id
            )
            latest = committed.groupBy("ride_id").agg(
                F.max("valid_from").alias("valid_from")
            )
            df = lookup_join(df, latest, "ride_id", "left")
            df = df.where(col("batch_id") >= coalesce("valid_from", lit(0)))
        return df.select(*table.schema.names)
