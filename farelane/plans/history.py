"""Clean the raw CSV export of historical rides and load it into the typed history table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from farelane.functions.numbers import parse_decimal
from farelane.functions.times import format_time
from farelane.operators.dedupe import last_per_key
from farelane.operators.joins import lookup_join, prefilter_by_keys
from farelane.operators.reuse import cached, with_columns_evaluated_once, materialize
from farelane.schemas import (
    HISTORY_LINES_SCHEMA,
    RIDE_HISTORY_SCHEMA,
    TEXT,
    build_schema,
)
from farelane.sources.files import Files
from farelane.sources.history_csv import (
    BROKEN,
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    DROPPED,
    KEPT,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    SKIPPED,
    CsvExport,
    ExportError,
    read_csv_export,
)
from farelane.sources.tables import PartitionedTable, Table, partition_by_day
from farelane.workspace import Workspace

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
MERGED_HISTORY_SCHEMA = build_schema(RIDE_HISTORY_SCHEMA, origin=TEXT)


@dataclass(frozen=True)
class CleanedExport:
    """The cleaned CSV output, with row counts and a preview of the oldest rides for reporting."""

    rides: DataFrame
    loaded: int
    dropped: int
    broken: int
    preview: list[Row]


def open_export(workspace: Workspace) -> CsvExport:
    """Open the CSV files in the input's `history_csv`, or fall back to the `history_lines` table."""
    csv_dir = f"{workspace.data_dir}/history_csv"
    if Files(workspace.spark).exists(csv_dir):
        return read_csv_export(workspace.spark, csv_dir)
    lines_table = workspace.input("history_lines")
    if not lines_table.exists():
        raise ExportError(
            f"There is no CSV export: neither {csv_dir} nor {lines_table} exists."
        )
    return CsvExport(lines_table.read())


def filter_by_outcome(lines: DataFrame, outcome: str) -> DataFrame:
    """Return the parsed export lines with the given `outcome`."""
    return lines.where(col("outcome") == outcome)


def quarantine_malformed_lines(lines: DataFrame, quarantine: Table) -> None:
    """Overwrite `quarantine` with the raw malformed lines and their source file and position."""
    quarantine.replace(
        filter_by_outcome(lines, BROKEN).select(*HISTORY_LINES_SCHEMA.names)
    )


def clean_csv_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> CleanedExport:
    """Clean the CSV files in `input_dir` and write to `output_dir`; see `write_clean_export`."""
    workspace = Workspace(spark, input_dir, output_dir)
    return write_clean_export(read_csv_export(spark, workspace.data_dir), workspace)


def write_clean_export(export: CsvExport, workspace: Workspace) -> CleanedExport:
    """Write CSV sorted by event time to `clean_history`, and malformed lines to `broken_lines`."""
    csv_dir = workspace.path("clean_history")
    # Sorting by line id too avoids skew: rows with the same or a null timestamp can span tasks.
    sort_cols = (asc_nulls_last("event_time"), "line_id")
    formatted_cols = {"event_time": format_time(col("event_time"))}
    outcomes = (KEPT, DROPPED, BROKEN)
    observation = Observation()
    metrics = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    ]
    with cached(export.typed()) as lines:
        quarantine_malformed_lines(
            lines.observe(observation, *metrics), workspace.table("broken_lines")
        )
        sorted_df = (
            filter_by_outcome(lines, KEPT)
            .orderBy(*sort_cols)
            .withColumns(formatted_cols)
        )
        rides = sorted_df.select(*RIDE_HISTORY_SCHEMA.names)
        rides.write.options(**CSV_WRITE_OPTIONS).csv(csv_dir, mode="overwrite")
        preview = sorted_df.select("event_time", "price", "source").take(PREVIEW_ROWS)

    num_valid, num_dropped, num_malformed = (
        observation.get[outcome] for outcome in outcomes
    )
    log.info(
        "Loaded %d rows and dropped %d without a price",
        num_valid + num_dropped,
        num_dropped,
    )
    log.info("Set aside %d broken lines. The oldest rides: %s", num_malformed, preview)
    output_df = workspace.spark.read.options(**CSV_READ_OPTIONS).csv(
        csv_dir, schema=rides.schema
    )
    return CleanedExport(
        output_df, num_valid + num_dropped, num_dropped, num_malformed, preview
    )


def history_clean_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the raw export into time-sorted CSV with a price on every row, and return the result.

    Null markers and invalid numbers become null, epoch times become UTC strings, and malformed
    lines are quarantined. Duplicate lines and zero or negative prices are retained.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    return write_clean_export(open_export(workspace), workspace).rides


def history_clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's lines by outcome: `skipped`, `broken`, `dropped` or `kept`.

    Empty lines and headers are skipped. `loaded` lines are kept if they have a price.
    """
    lines = open_export(Workspace(spark, data_dir)).typed()
    outcome = col("outcome")
    outcome_counts = lines.groupBy("file_name", "outcome").count()

    def count_lines(*outcomes: str) -> Column:
        return F.sum(when(outcome.isin(*outcomes), col("count")).otherwise(0))

    return outcome_counts.groupBy("file_name").agg(
        F.sum("count").alias("total_lines"),
        count_lines(SKIPPED).alias("skipped"),
        count_lines(BROKEN).alias("broken"),
        count_lines(KEPT, DROPPED).alias("loaded"),
        count_lines(KEPT).alias("kept"),
        count_lines(DROPPED).alias("dropped"),
    )


def history_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each required CSV field: missing and invalid value counts, and numeric min and max."""
    records = open_export(Workspace(spark, data_dir)).raw_fields()
    fields = list(REQUIRED_FIELDS.values())
    numeric_cols = {
        f"{name}_value": parse_decimal(col(name)) for name in NUMERIC_FIELDS
    }

    def profile_field(name: str) -> Column:
        num_non_null = count(name)
        if name in NUMERIC_FIELDS:
            value = col(f"{name}_value")
            num_invalid = num_non_null - count(value)
            min_val = F.min(value)
            max_val = F.max(value)
        else:
            num_invalid = lit(0)
            min_val = lit(None)
            max_val = lit(None)
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("records"),
            (count("*") - num_non_null).alias("missing"),
            num_invalid.cast("long").alias("junk"),
            min_val.cast("double").alias("min_value"),
            max_val.cast("double").alias("max_value"),
        )

    parsed = with_columns_evaluated_once(records.select(*fields), **numeric_cols)
    return parsed.agg(array(*map(profile_field, fields)).alias("fields")).select(
        inline("fields")
    )


def history_load_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned export into the warehouse's history table by ride id.

    The table starts as a copy of `ride_history`. The last export line for each id replaces all
    existing rows with that id, or is inserted. `origin` marks each row as 'updated', 'inserted' or
    'kept'. Lines without an id are quarantined. The load is idempotent.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    staging_table = workspace.table("history_to_load", RIDE_HISTORY_SCHEMA)
    with cached(open_export(workspace).typed()) as lines:
        quarantine_malformed_lines(lines, workspace.table("broken_lines"))
        rides = filter_by_outcome(lines, KEPT).select(
            "line_id", *RIDE_HISTORY_SCHEMA.names
        )
        workspace.table("history_without_id").replace(rides.where(col("id").isNull()))
        deduped = last_per_key(rides.dropna(subset="id"), ["id"], "line_id")
        staging_table.replace(deduped.select(*RIDE_HISTORY_SCHEMA.names))

    table = workspace.partitioned_table(
        "history", MERGED_HISTORY_SCHEMA, partition_by_day("event_time")
    )
    initial_history = workspace.read("ride_history").withColumn("origin", lit("kept"))
    _merge_by_id(
        table, table.read() if table.exists() else initial_history, staging_table.read()
    )
    return table.read()


def _merge_by_id(
    table: PartitionedTable, existing: DataFrame, updates: DataFrame
) -> None:
    """Upsert `updates` by id. After the initial load, rewrite only the affected day partitions."""
    # A row inserted by an earlier load keeps its 'inserted' origin on every reload.
    in_initial_history = bool_or(col("origin") != "inserted").alias("was_given")
    existing_ids = (
        prefilter_by_keys(existing, updates, "id").groupBy("id").agg(in_initial_history)
    )
    matched_ids = materialize(existing_ids.join(updates, "id", "left_semi"), "replaced")
    origin = when(col("was_given"), "updated").otherwise("inserted").alias("origin")
    incoming = updates.join(matched_ids, "id", "left").select(
        *RIDE_HISTORY_SCHEMA.names, origin
    )

    def apply_upserts(df: DataFrame) -> DataFrame:
        return lookup_join(df, matched_ids.select("id"), "id", "left_anti").unionByName(
            incoming
        )

    if table.exists():
        superseded = lookup_join(existing, matched_ids.select("id"), "id", "left_semi")
        affected_days = table.partitions_of(superseded) | table.partitions_of(updates)
        table.replace_partitions(
            affected_days, apply_upserts(table.read(affected_days))
        )
    else:
        table.replace(apply_upserts(existing))
