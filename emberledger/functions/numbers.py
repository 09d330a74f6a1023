"""Numeric parsing. Malformed input returns null, even in ANSI mode, and results are never NaN or infinite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberledger.functions.text import padded_pattern, trimmed

# Stricter than Spark's cast, which also accepts "2f", "NaN" and hexadecimal.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Fast-path patterns for the most common formats.
_SHORT_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.0*+)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null, using the fact that ``x - x`` is NaN for both.

    The branchless form lets Spark evaluate ``number`` once, in a separate method that the JVM will JIT-compile.
    """
    return F.nanvl(number - (number - number), F.lit(None))


def positive_or_null(number: Column) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return F.when(number > 0, number)


def nonzero(number: Column) -> Column:
    """Replace zero with null, since the report forms use zero for "unknown"."""
    return F.when(number != 0, number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string with optional sign, decimal point and exponent as a double."""
    numeric_text = F.when(text.rlike(_SHORT_DECIMAL_PATTERN), text).when(
        text.rlike(padded_pattern(DECIMAL_PATTERN)), trimmed(text)
    )
    return finite_or_null(numeric_text.cast("double"))


def parse_truncated(text: Column) -> Column:
    """Parse a decimal string and truncate it toward zero; null if its magnitude doesn't fit in 31 bits."""
    number = parse_number(text)
    return F.when(F.abs(number) < 2**31, number.cast("int"))


def parse_whole(text: Column) -> Column:
    """Parse a decimal string as a bigint without precision loss; null unless it is an integer that fits in 64 bits."""
    double_value = trimmed(text).cast("double")
    decimal_value = trimmed(text).try_cast("decimal(38,19)")
    fallback_value = F.when(double_value == 0, 0).when(
        (F.abs(double_value) >= 1) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )
    fast_path_value = F.substring_index(text, ".", 1).cast("bigint")
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), fast_path_value).when(
        text.rlike(padded_pattern(DECIMAL_PATTERN)), fallback_value
    )


def plain_digits(number: Column) -> Column:
    """Format a number as a string, with no decimal point or exponent for integers: ``1.0E7`` becomes ``10000000``."""
    integer_value = F.when(number % 1 == 0, number.try_cast("bigint"))
    return F.nvl(integer_value.cast("string"), finite_or_null(number).cast("string"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the Spark type ``data_type``."""
    if data_type == "double":
        return parse_number(text)
    if data_type in ("int", "bigint"):
        return parse_whole(text).try_cast(data_type)
    return text.try_cast(data_type)
