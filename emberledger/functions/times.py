"""Month-first date parsing and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberledger.functions.text import padded_pattern

_TIME_PATTERN = " (?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps each year pattern to the century prefix it needs. Spark's "yy" would parse 99 as 2099.
_CENTURY_PREFIXES = {
    "[0-5][0-9]|6[0-8]": "20",
    "[1-9][0-9]{3}": "",
    "69|[7-9][0-9]": "19",
}


def parse_timestamp(text: Column) -> Column:
    """Parse ``M/D/Y H:MM:SS`` as a timestamp without time zone; null if invalid."""
    return _to_iso_format(text, _TIME_PATTERN).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse ``M/D/Y`` as a date; null if invalid."""
    return _to_iso_format(text, "").try_cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def _to_iso_format(text: Column, time_pattern: str) -> Column:
    def build_pattern(year_pattern: str) -> str:
        return padded_pattern(
            f"([0-9]{{1,2}})/([0-9]{{1,2}})/({year_pattern})({time_pattern})"
        )

    century = F.coalesce(
        *(
            F.when(text.rlike(build_pattern(year_pattern)), prefix)
            for year_pattern, prefix in _CENTURY_PREFIXES.items()
        )
    )
    return F.concat(
        century, F.regexp_replace(text, build_pattern("[0-9]++"), "$3-$1-$2$4")
    )
