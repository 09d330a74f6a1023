"""Column expression helpers for operators that process whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark would otherwise re-evaluate it for each element inside an array lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n). ``combine`` must be associative with identity 0."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return bind(values.cast("array<int>"), scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so Spark cannot inline its expression into downstream filters."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = with_column_once(df, temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
