"""Ingest the offices' CSV exports: list landed files, detect schema drift and convert them to typed tables."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.plans.formats import DEFAULT_AS_OF, NO_CORRECTIONS, Corrections
from emberledger.plans.historical import (
    build_historical_incidents,
    get_historical_table,
)
from emberledger.schemas import Table
from emberledger.scratch import materialize, scratch_path
from emberledger.sources import csv_text, exports
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.tables import read_table

# Archives through this year are already converted, so by default only later ones are pending.
LAST_CONVERTED_YEAR = 2023

_ERA_B_YEARS = range(2002, 2014)
_ERA_B_FIELDS = tuple(
    name for name in schemas.ERA_B_REPORTS.expected if name != "injuries"
)


def build_manifest(files: DataFrame, after_year: int) -> DataFrame:
    """List every landed file, regardless of content, with the metadata derived from its path."""
    return exports.with_provenance(files).select(
        "file_path",
        "data_year",
        "table_name",
        exports.is_pending_export(after_year).alias("due"),
        "feeds",
        F.expr("bigint(octet_length(file_text)) AS n_bytes"),
    )


def profile_file_columns(files: DataFrame) -> DataFrame:
    """Count the non-null values in each column of each well-formed export."""
    cells_by_column = _parse_cells(files).groupBy(
        "file_path", "column_no", "data_year", "table_name", "column_name"
    )
    return cells_by_column.agg(F.count("value").alias("n_filled"))


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Infer each table's schema per year and compare it with that of the table's previous available year."""
    cells_by_column = _parse_cells(files).groupBy(
        "table_name", "data_year", "column_name"
    )
    column_types = materialize(
        cells_by_column.agg(csv_text.infer_type(F.col("value")).alias("column_type")),
        "types",
    )
    table_years = column_types.select("table_name", "data_year").distinct()
    year_pairs = table_years.selectExpr(
        "*",
        "lag(data_year) OVER (PARTITION BY table_name ORDER BY data_year) AS previous_year",
    )
    previous_types = column_types.withColumnsRenamed(
        {"data_year": "previous_year", "column_type": "previous_type"}
    )
    current_df = year_pairs.join(column_types, ["table_name", "data_year"])
    previous_df = year_pairs.join(previous_types, ["table_name", "previous_year"])
    change_expr = """CASE WHEN previous_year IS NULL THEN 'first' WHEN previous_type IS NULL THEN 'added'
        WHEN column_type IS NULL THEN 'dropped' WHEN column_type != previous_type THEN 'retyped' ELSE 'same' END"""
    return current_df.join(
        previous_df, [*year_pairs.columns, "column_name"], "full"
    ).selectExpr(
        *column_types.columns,
        "previous_year",
        "previous_type",
        f"{change_expr} AS change",
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Report missing and extra columns for each well-formed export that maps to an input table."""
    input_files = csv_text.filter_well_formed(
        exports.filter_pending_exports(files).filter("feeds IS NOT NULL")
    )
    return exports.with_header_validation(input_files).selectExpr(
        "file_path",
        "feeds",
        "array_join(missing_columns, ',') AS missing_columns",
        "array_join(extra_columns, ',') AS extra_columns",
        "usable",
    )


def parse_table_records(
    files: DataFrame, table: Table, years: range, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse the well-formed exports for ``table`` in ``years`` into typed records with provenance columns."""
    table_files = exports.filter_pending_exports(files).filter(
        (F.col("feeds") == table.name) & F.col("data_year").isin(*years)
    )
    fields = exports.declared_fields(table)
    selected_fields = {name: fields[name] for name in columns or table.expected}
    return csv_text.parse_typed_records(
        _split_into_blocks(table_files), selected_fields, keep=["data_year"]
    )


def _split_into_blocks(pending_files: DataFrame) -> DataFrame:
    return csv_text.spread(
        csv_text.split_into_line_blocks(csv_text.filter_well_formed(pending_files))
    )


def _parse_cells(files: DataFrame) -> DataFrame:
    return csv_text.cells(_split_into_blocks(exports.filter_pending_exports(files)))


def rebuild(
    files: DataFrame,
    fips: DataFrame,
    converted_path: str,
    target: str,
    as_of: datetime.date,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Convert pending exports, then build and publish the historical table from all usable files."""
    archive = ConvertedArchive(files.sparkSession, converted_path)
    archive.convert(files)
    incidents = build_historical_incidents(
        archive.read_archive(fips), as_of, corrections
    )
    return (
        get_historical_table(files.sparkSession, target).replace(incidents).drop("era")
    )


def reconvert(archive: ConvertedArchive, files: DataFrame) -> DataFrame:
    """Reprocess redelivered exports and return each file's action and its row counts before and after."""
    counts_before = (
        archive.stored_rows()
        .groupBy("file_path")
        .agg(F.count("*").alias("rows_before"))
    )
    pending_paths = archive.pending(files).select("file_path")
    archive.convert(files)
    counts_after = (
        archive.stored_rows().groupBy("file_path").agg(F.count("*").alias("rows_after"))
    )
    outcomes = archive.log().select("file_path", "data_year", "table_name", "action")
    outcomes_with_counts = outcomes.join(counts_before, "file_path", "left").join(
        counts_after, "file_path", "left"
    )
    return outcomes_with_counts.join(pending_paths, "file_path", "left_semi").fillna(
        0, ["rows_before", "rows_after"]
    )


def build_converted_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    after_year: int | None = None,
) -> ConvertedArchive:
    """Convert the exports in ``data_dir`` and return the resulting archive."""
    archive = ConvertedArchive(spark, target or scratch_path(spark, "converted"))
    archive.convert(exports.read_exports(spark, data_dir), after_year)
    return archive


def archive_manifest(
    spark: SparkSession, data_dir: str, after_year: int = LAST_CONVERTED_YEAR
) -> DataFrame:
    """List the landed files with their year, source table, target table and whether they are pending conversion."""
    return build_manifest(exports.read_exports(spark, data_dir), after_year)


def convert_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    after_year: int | None = None,
) -> DataFrame:
    """Convert the exports to typed Parquet by table and year, and return the outcome for each file."""
    conversion_log = build_converted_archive(spark, data_dir, target, after_year).log()
    return conversion_log.select(
        "file_path",
        "data_year",
        "table_name",
        "status",
        "n_rows",
        "n_columns",
        "n_missing",
        "error",
    )


def schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of every export, with its non-null value count."""
    return profile_file_columns(exports.read_exports(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the years in which export columns are added, are dropped or change type."""
    return detect_schema_drift(exports.read_exports(spark, data_dir))


def validate_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header against the columns required by the historical build."""
    return validate_headers(exports.read_exports(spark, data_dir))


def scan_table_family(
    spark: SparkSession,
    data_dir: str,
    table: Table | None = None,
    years: range | None = None,
) -> DataFrame:
    """Read a table's yearly exports into a single schema. Defaults to the era B reports."""
    files = exports.read_exports(spark, data_dir)
    if table is None:
        return parse_table_records(
            files, schemas.ERA_B_REPORTS, years or _ERA_B_YEARS, _ERA_B_FIELDS
        )
    return parse_table_records(files, table, years or table.years)


def rebuild_from_exports(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from CSV exports to a published historical table."""
    workspace = workspace or scratch_path(spark, "rebuild")
    files = exports.read_exports(spark, data_dir)
    fips = read_table(spark, data_dir, schemas.FIPS_CODES)
    return rebuild(
        files, fips, f"{workspace}/converted", f"{workspace}/historical", DEFAULT_AS_OF
    )
