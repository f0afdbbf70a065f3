"""Read-only access to the input tables.

By default, table `name` is the Parquet file or directory `<data_dir>/<name>.parquet`. Override it
with `spark.farelane.input.<name>`: a value containing a slash is a Parquet path, and anything else
is a table or view in the session catalog, in any format. The path `<warehouse>/stored_rides`
refers to the rides ingested into that warehouse.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from farelane.schemas import INPUT_SCHEMAS
from farelane.session import temporary_settings
from farelane.sources.files import Files
from farelane.sources.stored_rides import (
    STORED_RIDES_SCHEMA,
    STORED_RIDES_TABLE,
    StoredRides,
)

INPUT_SETTING = "spark.farelane.input.{}"


@dataclass(frozen=True)
class ParquetInput:
    """A Parquet file or an optionally partitioned Parquet directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return Files(self.spark).exists(self.path)

    def version(self) -> str | None:
        """Return a fingerprint that changes with the table's contents."""
        return Files(self.spark).fingerprint(self.path)

    def read(self) -> DataFrame:
        """Read a snapshot of the table's current files."""
        return self.spark.read.schema(self.schema).parquet(self.path).to(self.schema)

    def read_growing(self) -> DataFrame:
        """Return a DataFrame that picks up new files each time it is queried.

        Spark lists a path only once, but relists a catalog table's partitions for every query when
        the file listing cache is disabled. A plain directory is therefore registered as the only
        partition of an external table. Other layouts need a REFRESH TABLE to pick up new files.
        """
        files = Files(self.spark)
        if not files.is_plain_folder(self.path):
            return self.read()
        location = files.qualified(self.path)
        table = f"farelane_folder_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self.schema.toDDL()}, part INT)"
            " USING parquet PARTITIONED BY (part) LOCATION {folder}",
            folder=location,
        )
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (part = 0) LOCATION {{folder}}",
            folder=location,
        )
        no_listing_cache = {"spark.sql.hive.filesourcePartitionFileCacheSize": "0"}
        with temporary_settings(self.spark, no_listing_cache):
            return self.spark.table(table).drop("part")

    def read_stream(self, reader: DataStreamReader) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        path = self.path
        if not Files(self.spark).is_folder(path):
            # The file source only accepts directories and globs, so match the file with a glob.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        # By default Spark would skip a file copied in with a modification time over a week old.
        reader = reader.option("maxFileAge", "36500d")
        return reader.schema(self.schema).parquet(path).to(self.schema)


@dataclass(frozen=True)
class IngestedRidesInput:
    """Deduplicated rides from the ingestion job, with the same interface as `ParquetInput`."""

    spark: SparkSession
    warehouse_dir: str
    schema: StructType

    def __str__(self) -> str:
        return f"{self.warehouse_dir}/{STORED_RIDES_TABLE}"

    def exists(self) -> bool:
        table = self._rides().table
        return table.has(0) or table.has(-1)

    def version(self) -> str | None:
        return None

    def read(self) -> DataFrame:
        return self._rides().read().select(*self.schema.names)

    def read_growing(self) -> DataFrame:
        """Same as `read`. Subscribers are notified of new batches by `farelane.sources.changes`."""
        return self.read()

    def read_stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the first stored version of each ride, since a stream cannot retract rows."""
        rides = ParquetInput(
            self.spark, self._rides().table.path, STORED_RIDES_SCHEMA
        ).read_stream(reader)
        return rides.where(~col("is_correction")).select(*self.schema.names)

    def _rides(self) -> StoredRides:
        return StoredRides(self.spark, self.warehouse_dir)


@dataclass(frozen=True)
class CatalogInput:
    """A table or view in the session catalog, with the same interface as `ParquetInput`."""

    spark: SparkSession
    table: str
    schema: StructType

    def __str__(self) -> str:
        return self.table

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def version(self) -> str | None:
        """Return None (unknown), so models trained on this table are not reused across runs."""
        return None

    def read(self) -> DataFrame:
        return self._conform(self.spark.table(self.table))

    def read_growing(self) -> DataFrame:
        return self.read()

    def read_stream(self, reader: DataStreamReader) -> DataFrame:
        return self._conform(reader.table(self.table))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)


Input = ParquetInput | IngestedRidesInput | CatalogInput


def resolve_input(spark: SparkSession, data_dir: str, name: str) -> Input:
    """Resolve a table name in `INPUT_SCHEMAS` to its configured or default source."""
    location = spark.conf.get(INPUT_SETTING.format(name), f"{data_dir}/{name}.parquet")
    return open_input(spark, location, INPUT_SCHEMAS[name])


def open_input(spark: SparkSession, location: str, schema: StructType) -> Input:
    if "/" not in location:
        return CatalogInput(spark, location, schema)
    parent, _, name = location.rstrip("/").rpartition("/")
    if (
        name == STORED_RIDES_TABLE
        and (source := IngestedRidesInput(spark, parent, schema)).exists()
    ):
        return source
    return ParquetInput(spark, location, schema)
