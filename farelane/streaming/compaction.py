"""Compact small files in the ingest tables to keep reads fast as micro-batches accumulate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farelane.sources.tables import BatchTable
from farelane.streaming.live_path import LiveScoringPipeline
from farelane.workspace import Workspace


def compact_gate_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the rides table and its related tables into a few files per day.

    Safe to run during ingestion. Returns each table's days written and final file and row counts.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    tables = LiveScoringPipeline(
        workspace, workspace.own_registry
    ).gate.tables_by_time()
    return reduce(
        DataFrame.union, [_compact(table, time_column) for table, time_column in tables]
    )


def _compact(table: BatchTable, time_column: str) -> DataFrame:
    days_written = table.compact(time_column)
    df = table.read()
    return df.agg(count("*").alias("table_rows")).select(
        lit(table.path.rpartition("/")[2]).alias("table_name"),
        lit(days_written).cast("long").alias("days_written"),
        lit(len(df.inputFiles())).cast("long").alias("files"),
        "table_rows",
    )
