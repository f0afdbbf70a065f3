"""Numeric rounding, parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    repeat,
    rint,
    rpad,
    signum,
    substr,
    substring_index,
    transform,
    when,
)

DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def to_cents(dollars: Column) -> Column:
    """Convert dollars to whole cents, rounding half away from zero.

    Whole cents sum exactly as doubles, so totals don't depend on row order. `rint` is used
    because `round` allocates a BigDecimal for every row.
    """
    cents = dollars * 100
    rounded = rint(cents)
    is_tie = F.abs(cents - rounded) == 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_tie, cents + signum(cents) * 0.5).otherwise(rounded) + 0.0


def round_cents(dollars: Column) -> Column:
    """Round a dollar amount to two decimal places, with ties rounded away from zero."""
    return to_cents(dollars) / 100


def is_finite(number: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a string such as ' 12.5 ' or '2e1' as a finite double, or return null.

    A plain cast would also accept '11f', '1.5d', 'Infinity' and hexadecimal numbers.
    """
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return nanvl(number % float("inf"), lit(None))


def plain_decimal(number: Column) -> Column:
    """Format `number` as the shortest round-trip string without an exponent: '2.0', '0.00001'."""
    abs_val = F.abs(number)
    can_cast = (
        (abs_val == 0) | ((abs_val >= 1e-3) & (abs_val < 1e7)) | ~is_finite(number)
    )
    sign = when(number < 0, "-").otherwise("")
    expanded = transform(array(_to_shortest_scientific(abs_val)), _to_plain_decimal)[0]
    return when(can_cast, number.cast("string")).otherwise(concat(sign, expanded))


def _to_shortest_scientific(abs_val: Column) -> Column:
    """Format in scientific notation, avoiding the JVM's extra digits at extreme magnitudes."""
    candidates = [
        format_string(f"%.{precision}e", abs_val) for precision in (14, 15, 16)
    ]
    return coalesce(
        *[when(text.try_cast("double") == abs_val, text) for text in candidates]
    )


def _to_plain_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    below_one = concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
    fraction = nullif(substr(digits, decimal_pos + 1), lit(""))
    at_least_one = concat(
        rpad(digits, decimal_pos, "0"), lit("."), coalesce(fraction, lit("0"))
    )
    return when(decimal_pos <= 0, below_one).otherwise(at_least_one)
