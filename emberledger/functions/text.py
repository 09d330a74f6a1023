"""Normalize names and incident numbers, and build incident ids from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NULL_PLACEHOLDER = "NA"


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"(?U)\A\s*+{pattern}\s*+\z"


def trimmed(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase text so that values differing only in padding or case compare equal."""
    return F.upper(trimmed(text))


def without_leading_zeros(number: Column | str) -> Column:
    """Strip leading zeros so incident numbers match across years with and without zero padding."""
    return F.ltrim(number, F.lit("0"))


def incident_id(
    ignition_date: Column | str, number: Column | str, name: Column | str
) -> Column:
    """Build a ``YEAR_number_NAME`` id, with ``NA`` for each missing part. The id is never null or empty."""
    placeholder = F.lit(NULL_PLACEHOLDER)
    parts = (
        F.year(ignition_date).cast("string"),
        trimmed(number),
        normalize_text(name),
    )
    return F.concat_ws("_", *(F.nvl(part, placeholder) for part in parts))
