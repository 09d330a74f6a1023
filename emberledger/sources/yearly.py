"""Read Parquet archives laid out as ``<root>/<year>/<TABLE>.parquet`` with inferred column types.

The same column may be numeric in one year and a string in the next, so Spark cannot merge the schemas. Each year is
conformed to the declared schema before the years are unioned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.filesystem import glob_paths
from emberledger.functions.paths import RENAMED_TABLE, RENAMED_YEAR
from emberledger.operators.columns import conform_to_schema, require_columns
from emberledger.operators.sets import union_by_name
from emberledger.schemas import Table, to_ddl
from emberledger.session import run_concurrently
from emberledger.sources.tables import Archive, read_parquet

_PROVENANCE_TYPES = {
    "data_year": "int",
    "row_id": "struct<data_year:int,file_path:string,record_no:bigint>",
}


def read_yearly_table(
    spark: SparkSession, root: str, table: Table, years: Iterable[int] | None = None
) -> DataFrame:
    """Read a table across ``years``, defaulting to all years it covers. ``row_id`` is (year, file, record)."""
    columns = _PROVENANCE_TYPES | table.exported

    def read_file(year_and_path: tuple[int, str]) -> DataFrame:
        year, path = year_and_path
        df = spark.read.parquet(path)
        is_era_a_casualty_source = (
            table is schemas.ERA_B_REPORTS and year <= schemas.ERA_A_LAST_YEAR
        )
        require_columns(
            df,
            (
                schemas.ERA_A_CASUALTY_COLUMNS
                if is_era_a_casualty_source
                else table.required
            ),
            source=path,
        )
        row_id = f"struct({year} AS data_year, _metadata.file_path, _metadata.row_index + 1 AS record_no)"
        return conform_to_schema(
            df.withColumns({"data_year": F.lit(year), "row_id": F.expr(row_id)}),
            columns,
        )

    files = [
        (year, path)
        for year in (table.years if years is None else years)
        for path in _list_table_files(spark, root, table, year)
    ]
    return union_by_name(
        run_concurrently(spark, read_file, files)
        or [spark.read.schema(to_ddl(columns)).parquet()]
    )


def read_yearly_archive(spark: SparkSession, root: str, fips_path: str) -> Archive:
    """Read all inputs of the historical build. The county FIPS table is stored outside the yearly directories."""
    tables = {
        table.name: read_yearly_table(spark, root, table)
        for table in schemas.EXPORTED_TABLES
    }
    return Archive(
        **tables, fips_codes=read_parquet(spark, fips_path, schemas.FIPS_CODES)
    )


def _list_table_files(
    spark: SparkSession, root: str, table: Table, year: int
) -> list[str]:
    patterns = [f"*{table.source_name}"]
    if table is schemas.ERA_B_REPORTS and year == RENAMED_YEAR:
        patterns.append(RENAMED_TABLE)
    return [
        path
        for pattern in patterns
        for path in glob_paths(spark, f"{root}/{year}/{pattern}.parquet")
    ]
