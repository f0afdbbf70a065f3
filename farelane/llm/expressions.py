"""Column expression helpers that run in the JVM, with near-linear cost in the row size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan with an associative `combine`, in log2(size) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a zero-based, half-open code point range [start, end)."""
    return struct(start.alias("start"), end.alias("end"))


def slices(text: Column, spans: Column) -> Column:
    """Extract the substring of `text` for each span, or an empty string if end < start.

    `substring` scans UTF-8 text from the start on every call, whereas UTF-32 allows random access.
    """

    def extract_span(utf32: Column, bounds: Column) -> Column:
        length = greatest(bounds["end"] - bounds["start"], lit(0))
        encoded = substring(utf32, 4 * bounds["start"] + 1, 4 * length)
        # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
        return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda bounds: extract_span(utf32, bounds)),
    )
