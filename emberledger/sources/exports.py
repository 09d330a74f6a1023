"""Identify the table and year of the offices' yearly CSV exports and validate their headers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.paths import archive_year, fed_table, table_name
from emberledger.operators.columns import compute_once
from emberledger.schemas import (
    ARCHIVE_FILES,
    ERA_A_CASUALTY_COLUMNS,
    ERA_A_LAST_YEAR,
    ERA_B_REPORTS,
    EXPORTED_TABLES,
    Table,
)
from emberledger.sources.csv_text import Field
from emberledger.sources.tables import read_table


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of landed files, with one whole file per row."""
    return read_table(spark, data_dir, ARCHIVE_FILES)


def declared_fields(table: Table) -> dict[str, Field]:
    """Map each exported column to its uppercase header name and Spark type."""
    return {
        name: Field(name.upper(), spark_type)
        for name, spark_type in table.exported.items()
    }


def with_provenance(files: DataFrame) -> DataFrame:
    """Add each file's ``data_year``, ``table_name`` and the input table that it ``feeds``."""
    path = F.col("file_path")
    target_table = fed_table(F.col("table_name"), F.col("data_year"))
    return compute_once(
        files,
        data_year=archive_year(path),
        table_name=table_name(path),
        feeds=target_table,
    )


def is_pending_export(after_year: int | None) -> Column:
    """Build a predicate matching CSV exports for years after ``after_year``, or for any year if it is ``None``."""
    year_filter = (
        "data_year IS NOT NULL"
        if after_year is None
        else f"(data_year > {after_year:d}) IS TRUE"
    )
    return F.expr(f"table_name IS NOT NULL AND {year_filter}")


def filter_pending_exports(
    files: DataFrame, after_year: int | None = None
) -> DataFrame:
    """Return the pending exports with provenance columns added."""
    return with_provenance(files).filter(is_pending_export(after_year))


def with_header_validation(exports: DataFrame) -> DataFrame:
    """Validate each file's ``header`` against the schema of its target table.

    Adds the sorted arrays ``missing_columns`` and ``extra_columns``, and ``usable``, which is false if a required
    column is missing. All three are null for a file with no target table.
    """
    tables = {f"feeds = '{table.name}'": table for table in EXPORTED_TABLES}
    era_a_required = {
        f"feeds = '{ERA_B_REPORTS.name}' AND data_year <= {ERA_A_LAST_YEAR}": ERA_A_CASUALTY_COLUMNS
    }
    expected = header_names(
        {condition: table.expected for condition, table in tables.items()}
    )
    required = header_names(
        era_a_required
        | {condition: table.required for condition, table in tables.items()}
    )
    return exports.withColumns(
        {
            "missing_columns": F.sort_array(F.array_except(expected, "header")),
            "extra_columns": F.sort_array(F.array_except("header", expected)),
            "usable": F.array_size(F.array_except(required, "header")) == 0,
        }
    )


def header_names(columns_by_condition: Mapping[str, Iterable[str]]) -> Column:
    """Return an array of the uppercase column names for the first matching SQL condition."""
    branches = (
        f"WHEN {condition} THEN array({', '.join(repr(name.upper()) for name in columns)})"
        for condition, columns in columns_by_condition.items()
    )
    return F.expr(f"CASE {' '.join(branches)} END")
