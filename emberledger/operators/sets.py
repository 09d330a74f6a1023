"""Union, upsert and diff operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_TASK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def retained(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the existing rows with no matching key in ``updates``. Null keys never match."""
    return existing.join(updates, list(keys), "left_anti")


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing whole rows that match on a non-null key. Nothing is deleted."""
    return updates.unionByName(retained(existing, updates, keys))


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added or removed between ``old`` and ``new``, one per occurrence, labelled by ``change``.

    A single signed count finds both additions and removals. Heavily duplicated rows are expanded across several tasks.
    """
    columns = old.columns
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    net_counts = (
        signed.groupBy(*columns).agg(F.sum("_sign").alias("_net")).filter("_net != 0")
    )
    batches = net_counts.withColumn(
        "_start", F.expr(f"explode(sequence(1, abs(_net), {_COPIES_PER_TASK}))")
    )
    copy_index = F.expr(
        f"explode(sequence(_start, least(abs(_net), _start + {_COPIES_PER_TASK - 1})))"
    )
    return (
        batches.repartition(
            old.sparkSession.sparkContext.defaultParallelism, *columns, "_start"
        )
        .withColumn("_copy", copy_index)
        .selectExpr("IF(_net > 0, 'added', 'removed') AS change", *columns)
    )
