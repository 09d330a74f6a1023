"""Tests for the relational operators against hand-computed results and Python reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberledger.operators import (
    checks,
    columns,
    groups,
    joins,
    ordered,
    quantiles,
    sets,
)
from tests.support import assert_rows, create_df, rows, settings


def make_skewed_rows(count: int, seed: int = 0) -> list[tuple]:
    """Generate (key, place, value) rows, about half of them on one hot key. Only `key` and `value` are nullable."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None, None, "a", "b", "c", "d"]
    return [
        (rng.choice(keys), pos, rng.choice([None, None, None, rng.randrange(9)]))
        for pos in rng.sample(range(count), count)
    ]


def largest_partition_fraction(df) -> float:
    sizes = [
        size for (size,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


def test_last_per_key_supports_nulls_last_and_breaks_ties(spark):
    df = create_df(
        spark,
        "key string, time string, row int",
        [
            ("a", "12/31/01", 1),
            ("a", "01/02/02", 2),
            ("b", None, 3),
            ("b", "x", 4),
            (None, "x", 5),
            (None, "x", 6),
        ],
    )
    assert rows(
        groups.last_per_key(
            df, ["key"], [*groups.nulls_last_keys(F.col("time")), "row"]
        ),
        "row",
    ) == [
        (1,),
        (3,),
        (6,),
    ]
    assert rows(groups.last_per_key(df, ["key"], ["time", "row"]), "row") == [
        (1,),
        (4,),
        (6,),
    ]


def test_first_non_null_follows_sort_order_regardless_of_partitioning(spark):
    df = create_df(
        spark, "row int, county string", [(3, "B"), (1, None), (2, "Z")]
    ).repartition(3)
    assert rows(df.agg(groups.first_non_null(F.col("county"), F.col("row")))) == [
        ("Z",)
    ]


def test_get_unambiguous_values_ignores_duplicates_and_drops_conflicts(spark):
    df = create_df(
        spark,
        "key int, value string",
        [(1, "a"), (1, "a"), (2, "a"), (2, "A"), (None, ""), (3, None)],
    )
    assert_rows(
        groups.get_unambiguous_values(df, ["key"], "value"), [(1, "a"), (None, "")]
    )


def test_full_outer_join_all_is_null_safe(spark):
    dfs = [
        create_df(spark, f"key int, {name} int", data)
        for name, data in {
            "a": [(1, 1), (None, 2)],
            "b": [(None, 3)],
            "c": [(4, None)],
        }.items()
    ]
    assert_rows(
        joins.full_outer_join_all(dfs, ["key"]),
        [(1, 1, None, None), (None, 2, 3, None), (4, None, None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_anti"])
def test_null_safe_join_with_distinct_right_matches_deduplicating_first(spark, how):
    keys = [(text, number) for text in (None, "", "0", "a") for number in (None, 0, 1)]
    left = create_df(
        spark,
        "text string, number bigint, place int",
        [(*key, n) for key in keys[:-2] for n in (1, 2)],
    )
    right = create_df(
        spark,
        "text string, number bigint, extra int",
        [(*key, 7) for key in keys[::2]] * 3,
    )
    joined_df = joins.null_safe_join(
        left, right, ["text", "number"], how, distinct_right=True
    )
    assert_rows(
        joined_df, joins.null_safe_join(left, right.distinct(), ["text", "number"], how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("rows_per_salt", [1, 40])
def test_salted_join_matches_unsalted_join(spark, how, rows_per_salt):
    left = make_skewed_rows(400)
    right = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unmatched", 5)]
    expected = [(*row, extra) for row in left for key, extra in right if key == row[0]]
    expected += [
        (*row, None) for row in left if how != "inner" and row[0] not in dict(right)
    ]
    expected += [("unmatched", None, None, 5)] * (how == "full")
    dfs = create_df(spark, "key string, place int, value int", left), create_df(
        spark, "key string, extra int", right
    )
    assert_rows(joins.salted_join(*dfs, ["key"], "place", how, rows_per_salt), expected)


def test_salted_join_distributes_hot_key_without_aqe(spark):
    left = spark.range(200_000).withColumn("key", F.expr("IF(id % 2 = 0, -1, id)"))
    right = spark.range(-1, 1000).toDF("key")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            largest_partition_fraction(joins.null_safe_join(left, right, ["key"])) > 0.5
        )
        assert (
            largest_partition_fraction(
                joins.salted_join(left, right, ["key"], "id", rows_per_salt=1000)
            )
            < 0.2
        )


@pytest.mark.parametrize("threshold", ["3", "400", "100000"])
def test_running_aggregates_are_independent_of_slice_threshold(spark, threshold):
    data = make_skewed_rows(500)
    value_col = F.col("value")
    expected = []
    for key, pos, value in data:
        group = sorted(
            (other_pos, other_value)
            for other_key, other_pos, other_value in data
            if other_key == key and other_value is not None
        )
        preceding = [v for p, v in group if p < pos]
        following = [v for p, v in group if p > pos]
        previous = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                pos,
                value,
                sum(preceding) + (value or 0),
                sum(following),
                previous if value is None else value,
                previous,
                following[0] if following else None,
            )
        )
    agg_funcs = (
        ordered.sum_so_far,
        ordered.sum_after,
        ordered.last_so_far,
        ordered.last_before,
        ordered.first_after,
    )
    with settings(spark, {ordered.SLICE_THRESHOLD_CONF: threshold}):
        df = create_df(spark, "key string, place int, value int", data)
        assert_rows(
            ordered.with_running_aggregates(
                df,
                ["key"],
                ["place"],
                **{func.__name__: func(value_col) for func in agg_funcs},
            ),
            expected,
        )


def test_running_aggregates_distribute_single_group_with_tied_times_across_partitions(
    spark,
):
    df = spark.range(40_000).withColumns(
        {"key": F.lit(1), "time": F.expr("id div 1000000")}
    )
    with settings(
        spark,
        {ordered.SLICE_THRESHOLD_CONF: "100", "spark.sql.adaptive.enabled": "false"},
    ):
        running_count_df = ordered.with_running_aggregates(
            df, ["key"], ["time", "id"], n=ordered.sum_so_far(F.lit(1))
        )
        correct_df = running_count_df.filter("n = id + 1")
        assert correct_df.count() == 40_000
        assert largest_partition_fraction(correct_df) < 0.35


@pytest.mark.parametrize("count", [0, 1, 500])
def test_global_row_numbers_are_consecutive_and_in_partition_order(
    spark, small_slices, count
):
    df = create_df(spark, "key string, place int, value int", make_skewed_rows(count))
    numbered_rows = ordered.with_global_row_number(
        df, ["key", "place"], "position"
    ).collect()
    assert [row.position for row in numbered_rows] == list(range(1, count + 1))
    assert numbered_rows == sorted(
        numbered_rows, key=lambda row: (row.key or "", row.place)
    )


def test_quantiles_match_numpy(spark, small_slices):
    rng = random.Random(1)
    data = [("hot", float(rng.choice([7, rng.randrange(300)]))) for _ in range(600)] + [
        ("one", 5.0),
        ("two", 1.0),
        ("two", 2.0),
    ]
    values_by_key = defaultdict(list)
    for key, value in data:
        values_by_key[key].append(value)
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    ranks_df = quantiles.with_ranks(
        quantiles.value_counts(
            create_df(spark, "key string, value double", data), ["key"]
        ),
        ["key"],
    )
    assert_rows(
        ranks_df.groupBy("key").agg(*map(quantiles.quantile, probabilities)),
        [
            (key, *np.quantile(values, probabilities))
            for key, values in values_by_key.items()
        ],
    )


def test_upsert_replaces_whole_rows_and_keeps_unmatched_rows(spark):
    existing_df, updates_df = (
        create_df(spark, "key string, value int", data)
        for data in ([("a", 1), ("b", 2)], [("b", None), ("c", 3)])
    )
    assert_rows(
        sets.upsert(existing_df, updates_df, ["key"]), [("a", 1), ("b", None), ("c", 3)]
    )


def test_diff_rows_accounts_for_duplicates(spark):
    old_df = create_df(spark, "value bigint", [(1,), (1,), (1,), (None,), (2,)])
    new_df = create_df(spark, "value bigint", [(1,), (None,), (None,), (2,)]).union(
        spark.range(250_001).select(F.lit(9))
    )
    assert Counter(rows(sets.diff_rows(old_df, new_df))) == {
        ("removed", 1): 2,
        ("added", None): 1,
        ("added", 9): 250_001,
    }


def test_conform_to_schema_handles_schema_drift(spark):
    df = create_df(
        spark,
        "NUMBER double, AREA string, ID double, COST double, EXTRA int",
        [(1e7, " 1.5", 3.0, math.inf, 0), (None, "n/a", 3.5, 2.0, 0)],
    )
    target_schema = {
        "number": "string",
        "area": "double",
        "id": "bigint",
        "cost": "double",
        "absent": "string",
    }
    conformed_df = columns.conform_to_schema(df, target_schema)
    assert dict(conformed_df.dtypes) == target_schema
    assert_rows(
        conformed_df, [("10000000", 1.5, 3, None, None), (None, None, None, 2.0, None)]
    )


def test_assert_all_counts_null_as_a_violation(spark):
    df = create_df(spark, "unit string", [("Acres",), (None,)])
    checks.assert_all(df.dropna(), F.col("unit") == "Acres", "wrong unit")
    with pytest.raises(checks.ValidationError, match="wrong unit"):
        checks.assert_all(df, F.col("unit") == "Acres", "wrong unit")
