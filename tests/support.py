"""Helpers to build small tables and to compare results as unordered rows."""

import math
import tempfile
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberledger import schemas
from emberledger.schemas import Table

ALL_TABLES = (
    *schemas.EXPORTED_TABLES,
    schemas.FIPS_CODES,
    schemas.FEED_SNAPSHOTS,
    schemas.ARCHIVE_FILES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_rows(path, table: Table, records: list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Unspecified tables are written empty."""
    for table in ALL_TABLES:
        write_rows(
            Path(folder) / f"{table.name}.parquet", table, tables.pop(table.name, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": tempfile.gettempdir()}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame | pa.Table) else _sort_rows(data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(actual, expected)
    return actual.num_rows


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(records) -> list[tuple]:
    def sort_key(row):
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [
            float(f"{value:.8g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
