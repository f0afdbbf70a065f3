"""Read the raw ride history CSV export and parse its lines into typed columns.

A field either contains no quotes or commas, or is fully enclosed in double quotes with inner
quotes doubled. Multiline records are not supported. Spark's CSV reader silently repairs invalid
quoting, so lines are read as text and split here to detect malformed records.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    shiftleft,
    size,
    split,
    when,
)

from farelane.functions.numbers import parse_decimal
from farelane.functions.times import from_epoch
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import with_columns_evaluated_once, materialize
from farelane.schemas import HISTORY_LINES_SCHEMA, RIDE_HISTORY_SCHEMA, TEXT
from farelane.sources.files import Files

# The header of the standard export.
STANDARD_HEADER = (
    "id,timestamp,source,destination,cab_type,product_code,name,price,distance,"
    "surge_multiplier,temperature,weather_note,precipIntensity,humidity"
)

# Tokens parsed as null (exact, case-sensitive match).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# History column to CSV field name, where the two differ.
RENAMED_FIELDS = {"event_time": "timestamp", "precip_intensity": "precipIntensity"}
REQUIRED_FIELDS = {
    column: RENAMED_FIELDS.get(column, column) for column in RIDE_HISTORY_SCHEMA.names
}
NUMERIC_FIELDS = [
    field
    for column, field in REQUIRED_FIELDS.items()
    if RIDE_HISTORY_SCHEMA[column].dataType != TEXT
]

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WELL_QUOTED_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
# Matches a comma and the next field, capturing the content without its enclosing quotes.
NEXT_FIELD_CONTENT_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'

# Parse outcomes for a line.
SKIPPED = "skipped"
BROKEN = "broken"
DROPPED = "dropped"
KEPT = "kept"

# The high bits of a line ID hold the file index, leaving 1 TiB of offsets per file.
FILE_OFFSET_BITS = 40
ROW_IN_PARTITION_MASK = 2**33 - 1

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


class ExportError(ValueError):
    """Raised when the export is missing or lacks the expected columns."""


@dataclass(frozen=True)
class CsvExport:
    """The `lines` (line_id, file_name, line) of CSV files that share the same `header`."""

    lines: DataFrame
    header: str = STANDARD_HEADER

    def __post_init__(self) -> None:
        missing = [
            name for name in REQUIRED_FIELDS.values() if name not in self.field_names
        ]
        if missing:
            raise ExportError(
                f"The CSV header lacks required columns: {', '.join(missing)}."
            )

    @cached_property
    def field_names(self) -> list[str]:
        return next(csv.reader([self.header.lstrip("\ufeff")]), [])

    def raw_fields(self) -> DataFrame:
        """Return the required fields of valid lines as strings; null if missing or a null token."""
        raw_columns = [
            self._text(name).alias(name) for name in REQUIRED_FIELDS.values()
        ]
        return self._split().where(col("fault").isNull()).select(*raw_columns)

    def typed(self) -> DataFrame:
        """Parse every line into the ride history columns and add its `outcome`.

        Invalid numbers become null. A valid line is KEPT if it has a price, and DROPPED otherwise.
        The raw `line` is retained only for BROKEN lines.
        """
        typed_columns = {
            column: (
                parse_decimal(self._field(name))
                if name in NUMERIC_FIELDS
                else self._text(name)
            )
            for column, name in REQUIRED_FIELDS.items()
        }
        typed = self._split().withColumns(typed_columns)
        price_outcome = when(col("price").isNull(), DROPPED).otherwise(KEPT)
        derived_columns = {
            "line": when(col("fault") == BROKEN, col("line")),
            "event_time": from_epoch(col("event_time")),
            "outcome": coalesce("fault", price_outcome),
        }
        return typed.withColumns(derived_columns).drop("fields", "fault")

    def _split(self) -> DataFrame:
        """Split each line into `fields` and add `fault`, which is null for valid lines.

        Empty and header lines are SKIPPED; lines with invalid quoting or extra fields are BROKEN.
        """
        line, fields = col("line"), col("fields")
        matches = regexp_extract_all(
            concat(lit(","), line), lit(NEXT_FIELD_CONTENT_PATTERN)
        )
        split_expr = when(~line.contains('"'), split(line, ","))
        split_expr = split_expr.when(line.rlike(WELL_QUOTED_LINE_PATTERN), matches)
        is_malformed = fields.isNull() | (size(fields) > len(self.field_names))
        fault = when(line.isin("", self.header), SKIPPED).when(is_malformed, BROKEN)
        return with_columns_evaluated_once(self.lines, fields=split_expr).withColumn(
            "fault", fault
        )

    def _field(self, name: str) -> Column:
        return get("fields", self.field_names.index(name))

    def _text(self, name: str) -> Column:
        field = self._field(name)
        has_value = ~array_contains(self._null_words, field)
        return when(has_value, replace(field, lit('""'), lit('"')))

    @cached_property
    def _null_words(self) -> Column:
        return lit(list(NULL_TOKENS))


def read_csv_export(spark: SparkSession, path: str) -> CsvExport:
    """Read the CSV files under `path`. Line IDs are ordered by file path, then line position."""
    if not Files(spark).exists(path):
        raise ExportError(f"The CSV export {path} does not exist.")
    raw_lines = spark.read.text(path)
    files = materialize(_list_files(raw_lines), "csv_files")
    headers = [row.header for row in files.select("header").distinct().take(2)]
    if len(headers) != 1:
        reason = "its files have different headers" if headers else "it holds no lines"
        raise ExportError(f"Cannot read the CSV export {path}: {reason}.")
    # A block has no more lines than bytes, so block start plus row number increases across blocks.
    row_number = monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    offset = (col("_metadata.file_block_start") + row_number).alias("offset")
    lines = raw_lines.select(
        "value", "_metadata.file_path", "_metadata.file_name", offset
    )
    line_id = shiftleft("position", FILE_OFFSET_BITS) + col("offset")
    joined = lookup_join(lines, files.drop("header"), "file_path")
    numbered_lines = joined.select(line_id, "file_name", "value").toDF(
        *HISTORY_LINES_SCHEMA.names
    )
    return CsvExport(numbered_lines, headers[0])


def _list_files(raw_lines: DataFrame) -> DataFrame:
    """Return each non-empty file's `file_path`, `header` and `position` in path order."""
    first_blocks = raw_lines.where(col("_metadata.file_block_start") == 0).select(
        "value", "_metadata.file_path", monotonically_increasing_id().alias("row")
    )
    files = first_blocks.groupBy("file_path").agg(
        min_by("value", "row").alias("header")
    )
    position = F.row_number().over(Window.orderBy("file_path"))
    return files.withColumn("position", position.cast("long"))
