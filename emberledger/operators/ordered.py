"""Running totals, nearest non-null values and row numbers over groups of any size.

A plain window sends a whole group to one task. Here a large group is range-partitioned by its sort key into
*slices*. Each slice is windowed independently, and a one-row partial aggregate per slice carries the state across
slice boundaries. The choice of boundaries affects only performance, never the result.

The operators read their input several times, so it should be a table scan or materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberledger.operators.joins import null_safe_join

# Inputs of up to this many rows aren't sliced, since a single task can process them cheaply.
SLICE_THRESHOLD_CONF = "spark.emberledger.sliceAboveRows"
DEFAULT_SLICE_THRESHOLD = 50_000
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 4
_SLICES_AT_THRESHOLD = 16
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered group. Create one with the factory functions below."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool
    backward: bool

    def over(
        self, value: Column, keys: Sequence[str], order_by: str, includes_row: bool
    ) -> Column:
        """Aggregate ``value`` over a window partitioned by ``keys``: the rows of a slice, or the slices of a group."""
        window = Window.partitionBy(*keys).orderBy(
            F.desc(order_by) if self.backward else order_by
        )
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
        )


def sum_so_far(value: Column) -> RunningAggregate:
    """Sum the current row and all preceding rows."""
    return _make_running_sum(value, includes_row=True, backward=False)


def sum_after(value: Column) -> RunningAggregate:
    """Sum all following rows, giving 0 if there are none."""
    return _make_running_sum(value, includes_row=False, backward=True)


def last_so_far(value: Column) -> RunningAggregate:
    """Forward-fill: take the last non-null value up to and including the current row."""
    return _make_nearest_non_null(value, includes_row=True, backward=False)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value before the current row."""
    return _make_nearest_non_null(value, includes_row=False, backward=False)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value after the current row."""
    return _make_nearest_non_null(value, includes_row=False, backward=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns per key. ``order_by`` is ascending and must be unique within a key."""
    with_sort_key = df.withColumn("_place", F.struct(*order_by))
    n_rows = df.count()
    n_slices = _choose_slice_count(df, n_rows)
    if n_slices <= 1:
        no_carry = F.lit(None)
        unsliced_columns = {
            name: agg.combine(
                agg.over(agg.value, keys, "_place", agg.includes_row), no_carry
            )
            for name, agg in columns.items()
        }
        return with_sort_key.withColumns(unsliced_columns).drop("_place")

    slice_keys = [*keys, "_slice"]
    boundaries = F.broadcast(_cuts(with_sort_key, keys, n_rows, n_slices))
    sliced = _with_slice_id(null_safe_join(with_sort_key, boundaries, keys), n_slices)
    partial_aggregates = (
        sliced.filter("_cuts IS NOT NULL")
        .groupBy(*slice_keys)
        .agg(
            *(
                agg.summarize(agg.value, F.col("_place")).alias(name)
                for name, agg in columns.items()
            )
        )
    )
    # Small enough to broadcast: there are at most two partial aggregate rows per boundary.
    carry_over = partial_aggregates.select(
        *slice_keys,
        *(
            agg.over(F.col(name), keys, "_slice", False).alias(f"_carried_{name}")
            for name, agg in columns.items()
        ),
    )
    combined_columns = {
        name: agg.combine(
            agg.over(agg.value, slice_keys, "_place", agg.includes_row),
            F.col(f"_carried_{name}"),
        )
        for name, agg in columns.items()
    }
    return (
        null_safe_join(sliced.drop("_cuts"), F.broadcast(carry_over), slice_keys)
        .withColumns(combined_columns)
        .drop("_place", "_slice", *(f"_carried_{name}" for name in columns))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number in ascending order of ``order_by``, which must be unique.

    The result is sorted by row number within and across partitions, so writing it produces ordered files.
    """
    n_rows = df.count()
    n_slices = max(_choose_slice_count(df, n_rows), 2)
    with_sort_key = df.withColumn("_place", F.struct(*order_by))
    boundaries = _cuts(with_sort_key, [], n_rows, n_slices).scalar()
    sliced = _with_slice_id(
        with_sort_key.withColumn("_cuts", boundaries), n_slices
    ).drop("_cuts")
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(n_slices)), initial=0
    )
    slice_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return (
        sliced.repartitionById(n_slices, "_slice")
        .withColumn(
            output_column,
            slice_offset
            + F.row_number().over(Window.partitionBy("_slice").orderBy("_place")),
        )
        .drop("_place", "_slice")
    )


def _make_running_sum(
    value: Column, includes_row: bool, backward: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda values, sort_key: F.sum(values),
        combine=lambda local_sum, carry_over: F.zeroifnull(local_sum)
        + F.zeroifnull(carry_over),
        includes_row=includes_row,
        backward=backward,
    )


def _make_nearest_non_null(
    value: Column, includes_row: bool, backward: bool
) -> RunningAggregate:
    min_or_max_by = F.min_by if backward else F.max_by
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: min_or_max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.nvl,
        includes_row=includes_row,
        backward=backward,
    )


def _choose_slice_count(df: DataFrame, n_rows: int) -> int:
    conf = df.sparkSession.conf
    threshold = int(conf.get(SLICE_THRESHOLD_CONF, str(DEFAULT_SLICE_THRESHOLD)))
    if n_rows <= threshold:
        return 1
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return min(
        n_rows * _SLICES_AT_THRESHOLD // threshold,
        SLICES_PER_PARTITION * n_partitions,
        MAX_SLICES,
    )


def _cuts(df: DataFrame, keys: Sequence[str], n_rows: int, n_slices: int) -> DataFrame:
    """Sample sorted slice boundaries for each large group, fewer than ``n_slices`` in total across all groups."""
    stride = max(1, n_rows // (n_slices * _SAMPLES_PER_SLICE))
    samples_per_slice = max(1, round(n_rows / stride / n_slices))
    samples = df.select(*keys, "_place").filter(
        F.pmod(F.xxhash64(*keys, "_place"), stride) == 0
    )
    every_nth = F.expr(
        f"filter(sort_array(collect_list(_place)), (place, i) -> (i + 1) % {samples_per_slice} = 0)"
    )
    boundaries = (
        samples.groupBy(*keys)
        .agg(every_nth.alias("_cuts"))
        .select(*keys, F.explode("_cuts").alias("_cut"))
    )
    capped_boundaries = boundaries.orderBy(
        F.xxhash64(*keys, "_cut"), *keys, "_cut"
    ).limit(n_slices - 1)
    return capped_boundaries.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_cut")).alias("_cuts")
    )


def _with_slice_id(df: DataFrame, n_slices: int) -> DataFrame:
    """Add ``_slice``, the number of boundaries in ``_cuts`` below the row's sort key, using binary search."""
    df = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range((n_slices - 1).bit_length())):
        step = 1 << bit
        df = df.withColumn(
            "_slice",
            F.expr(f"_slice + IF(get(_cuts, _slice + {step - 1}) < _place, {step}, 0)"),
        )
    return df
