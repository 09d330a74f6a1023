"""Exact quantiles for groups too large for one task.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. Here values are counted
and ranked with a sliced running sum, and a regular aggregate then selects the required ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberledger.operators.ordered import sum_after, sum_so_far, with_running_aggregates


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n_equal``) of each ``value`` per group."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n_equal"))


def with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_below`` (the number of smaller values) and ``n`` (the group size) to the output of ``value_counts``."""
    weight = F.col("n_equal")
    cumulative_counts = with_running_aggregates(
        counts, keys, ["value"], _up_to=sum_so_far(weight), _above=sum_after(weight)
    )
    return cumulative_counts.selectExpr(
        *counts.columns, "_up_to - n_equal AS n_below", "_up_to + _above AS n"
    )


def quantile(share: float, of: str = "value") -> Column:
    """Build an aggregate over ``with_ranks`` output that interpolates expression ``of`` at rank ``share * (n - 1)``."""
    position = f"{share!r}D * (n - 1)"

    def value_at_rank(rank: str) -> str:
        return f"max(IF({rank} >= n_below AND {rank} < n_below + n_equal, {of}, NULL))"

    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")
