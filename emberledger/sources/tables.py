"""Input tables stored as ``<data_dir>/<table>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from emberledger import schemas
from emberledger.filesystem import is_file
from emberledger.operators.columns import conform_to_schema, require_columns
from emberledger.schemas import PROVENANCE_COLUMNS, Table, to_ddl
from emberledger.session import run_concurrently
from emberledger.sources.files import build_file_stream_reader


@dataclass(frozen=True)
class Archive:
    """The ten input tables of the historical build. ``row_id`` may be of any type that orders the rows."""

    era_a_reports: DataFrame
    era_a_structures: DataFrame
    era_b_reports: DataFrame
    era_b_structures: DataFrame
    era_c_reports: DataFrame
    era_c_structures: DataFrame
    era_c_casualties: DataFrame
    era_c_incidents: DataFrame
    lookup_codes: DataFrame
    fips_codes: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.fips_codes.sparkSession

    def through(self, year: int) -> Archive:
        """Return the archive filtered to data years up to and including ``year``."""
        yearly_tables = [
            field.name
            for field in fields(self)
            if field.name != schemas.FIPS_CODES.name
        ]
        return replace(
            self,
            **{
                name: getattr(self, name).filter(f"data_year <= {year:d}")
                for name in yearly_tables
            },
        )


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, table: Table, also_required: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet files with a table's declared schema, failing fast if a required column is missing."""
    df = spark.read.parquet(path)
    provenance_columns = [name for name in PROVENANCE_COLUMNS if name in table.columns]
    require_columns(
        df, [*provenance_columns, *table.required, *also_required], source=path
    )
    inferred_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if not table.columns.keys() <= inferred_types.keys():
        # Spark infers the schema from a single file. Other files may have optional columns that it lacks.
        read_types = {
            name: inferred_types.get(name, dtype)
            for name, dtype in table.columns.items()
        }
        df = spark.read.schema(to_ddl(read_types)).parquet(path)
    return conform_to_schema(df, table.columns)


def read_table(
    spark: SparkSession, data_dir: str, table: Table, also_required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table, also_required)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, validating their schemas concurrently."""
    return run_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read all ten inputs of the historical build, failing if any lacks a required column."""

    def read_named_table(table: Table) -> tuple[str, DataFrame]:
        also_required = (
            schemas.ERA_A_CASUALTY_COLUMNS if table is schemas.ERA_B_REPORTS else ()
        )
        return table.name, read_table(spark, data_dir, table, also_required)

    return Archive(
        **dict(
            run_concurrently(
                spark, read_named_table, (*schemas.EXPORTED_TABLES, schemas.FIPS_CODES)
            )
        )
    )


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land at ``path`` as a stream, using a table's declared schema."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return conform_to_schema(
        build_file_stream_reader(spark, files_per_batch)
        .schema(table.ddl)
        .parquet(path),
        table.columns,
    )


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, table), table)


def ensure_min_parallelism(documents: DataFrame, partition_key: str) -> DataFrame:
    """Repartition rows that are expensive to parse if there are fewer partitions than cores.

    Whole documents compress so well that a small file can take minutes to process. Large inputs are not shuffled.
    """
    min_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(min_partitions, partition_key)
        if documents.rdd.getNumPartitions() < min_partitions
        else documents
    )
