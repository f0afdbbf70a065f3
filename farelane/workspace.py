"""Resolve a job's input tables and output paths."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.models.registry import ModelRegistry
from farelane.session import get_application_dir, configure_session, new_scratch_dir
from farelane.sources.generations import GenerationManager
from farelane.sources.inputs import Input, resolve_input
from farelane.sources.tables import (
    BatchTable,
    DailyLog,
    PartitionedTable,
    Partitioning,
    Table,
)

MODEL_INPUTS = ("ride_history", "locations")


class Workspace:
    """The inputs and warehouse for a single job run.

    `data_dir` holds the input tables; see `farelane.sources.inputs`. `warehouse_dir` stores
    output tables, streaming checkpoints and models, each in its own subdirectory.

    Without a warehouse, tables are written to a new directory under `spark.checkpoint.dir`. Models
    then go to a directory shared by all jobs in the Spark application while the ride history and
    locations are unchanged, so a report can reuse a model trained by an earlier job.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._given_warehouse = (
            str(warehouse_dir).rstrip("/") if warehouse_dir else None
        )

    @cached_property
    def warehouse_dir(self) -> str:
        return self._given_warehouse or new_scratch_dir(self.spark, "run")

    @cached_property
    def registry(self) -> ModelRegistry:
        """The registry holding the published zones, price rules and fare model."""
        if self._given_warehouse:
            return self.own_registry
        versions = [self.input(name).version() for name in MODEL_INPUTS]
        if None in versions:
            return self.own_registry
        registry_dir = f"{get_application_dir(self.spark)}/models-{'-'.join(versions)}"
        return ModelRegistry(self.spark, registry_dir)

    @cached_property
    def own_registry(self) -> ModelRegistry:
        """The registry inside this run's warehouse, for models trained on other data."""
        return ModelRegistry(self.spark, self.path("models"))

    def input(self, name: str) -> Input:
        return resolve_input(self.spark, self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an input table."""
        return self.input(name).read()

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream."""
        table = self.input(name)
        reader = self.spark.readStream
        if not table.exists():
            raise FileNotFoundError(f"Input table {table} does not exist.")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return table.read_stream(reader)

    def path(self, name: str) -> str:
        return f"{self.warehouse_dir}/{name}"

    def live_path(self, name: str) -> str:
        """Return a streaming output path in the current generation, which is reset as a unit."""
        return f"{GenerationManager(self.spark, self.warehouse_dir).current_folder()}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        return self.live_path(f"checkpoints/{stream_name}")

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def partitioned_table(
        self, name: str, schema: StructType, partitioning: Partitioning
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), schema, partitioning)

    def summary_table(
        self, name: str, schema: StructType, partitioning: Partitioning
    ) -> PartitionedTable:
        """Return a partitioned table maintained by a streaming query."""
        return PartitionedTable(self.spark, self.live_path(name), schema, partitioning)

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, self.live_path(name), schema)

    def daily_log(self, name: str, schema: StructType, time: str) -> DailyLog:
        return DailyLog(self.spark, self.live_path(name), schema, time)
