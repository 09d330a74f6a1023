"""Extract metadata from export file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberledger.schemas import ERA_B_REPORTS, EXPORTED_TABLES

# Era B reports were exported under a different table name in this year only.
RENAMED_YEAR = 2013
RENAMED_TABLE = "IMSR_IMSR_209_INCIDENTS_T"


def archive_year(path: Column) -> Column:
    """Extract the first four consecutive digits in the path as the year; null if there is no match."""
    return F.regexp_substr(path, F.lit("[0-9]{4}")).cast("int")


def table_name(path: Column, extension: str = ".csv") -> Column:
    """Extract the file name without its extension or the numeric prefix added by newer exports.

    Return null for files with a different extension.
    """
    stem_pattern = rf"(?s)\A(?:[0-9]+_)?(.*){re.escape(extension)}\z"
    return F.when(
        path.endswith(extension),
        F.regexp_extract(F.substring_index(path, "/", -1), stem_pattern, 1),
    )


def fed_table(name: Column, year: Column) -> Column:
    """Map an exported table name and year to the corresponding input table; null if there is no match."""
    input_table = F.when(
        (name == RENAMED_TABLE) & (year == RENAMED_YEAR), ERA_B_REPORTS.name
    )
    for table in EXPORTED_TABLES:
        input_table = input_table.when(
            name.endswith(table.source_name)
            & year.between(table.years[0], table.years[-1]),
            table.name,
        )
    return input_table
