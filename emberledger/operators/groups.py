"""Per-group aggregation and deduplication. Every operator reduces groups map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in the column ``rank``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so each task emits at most ``limit`` rows
    per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(f"{rank} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns. ``order_by`` should break all ties."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row per key with the greatest ``order_by`` values, compared left to right. Nulls rank lowest."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def nulls_last_keys(value: Column) -> list[Column]:
    """Return sort keys that order ``value`` with nulls last."""
    return [value.isNull(), value]


def max_per_column(*names: str) -> list[Column]:
    """Return a ``max`` aggregate for each column, aliased to the column's name."""
    return [F.expr(f"max({name}) AS {name}") for name in names]


def first_non_null(value: Column, order_by: Column) -> Column:
    """Aggregate to the first non-null value by ``order_by``. Unlike ``first``, this is independent of partitioning."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def max_for_flag(
    quantity: Column, flag: Column, target_flag: str, among: Column
) -> Column:
    """Aggregate to the maximum quantity of rows matching ``among``, counting rows not flagged ``target_flag`` as 0.

    The result is null if any matching row has a null quantity or flag, since that row could have been the maximum.
    """
    has_nulls = F.bool_or(among & (quantity.isNull() | flag.isNull()))
    return F.when(
        ~has_nulls,
        F.max(F.when(among & (flag == target_flag), quantity).when(among, 0.0)),
    )


def get_unambiguous_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the keys that have exactly one distinct non-null value in ``value_col``, along with that value."""
    min_max_df = df.groupBy(*keys).agg(
        F.min(value_col).alias(value_col), F.max(value_col).alias("_greatest")
    )
    return min_max_df.filter(f"{value_col} = _greatest").drop("_greatest")
