"""Null-safe and skew-resistant equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberledger.operators.groups import first_per_key, max_per_column
from emberledger.operators.sets import union_by_name
from emberledger.scratch import materialize

ROWS_PER_SALT = 10_000
# Many-to-many joins fan out, so each salt bucket gets fewer input rows.
PAIRING_ROWS_PER_SALT = 500
PAIRS_PER_TILE = 100_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 1000
_SAMPLES_PER_SALT = 20


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    distinct_right: bool = False,
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Each key column appears once in the result.

    Each side gets its own shuffle, which is the plan shape that adaptive query execution (AQE) needs to split a
    skewed partition.

    With ``distinct_right``, right rows that share a key are treated as duplicates. They are deduplicated before and
    after the join's shuffle, avoiding the extra shuffle of a ``distinct``. AQE cannot split such a join, so the left
    side should have few rows per key. In this mode the join keys must be strings or numbers.
    """
    if distinct_right:
        return _join_distinct(left, right, keys, how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.nvl(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the full outer join of DataFrames that each have one row per key and share no non-key columns.

    The join is computed as a single aggregation, so it needs at most one shuffle for any number of inputs.
    """
    union_df = union_by_name(dfs)
    return union_df.groupBy(*keys).agg(
        *max_per_column(*(name for name in union_df.columns if name not in keys))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a null-safe inner, left or full join, salting the left side's hot keys to mitigate skew.

    For each hot key, left rows are salted by the hash of ``spread_by``, which should be distinct within the key, and
    right rows are replicated to every salt bucket. Other keys are joined unsalted. Hot key detection affects
    performance only.
    """
    hot_df = F.broadcast(_estimate_hot_keys(left, keys, spread_by, rows_per_salt))
    salted = null_safe_join(left, hot_df, keys).withColumn(
        "_salt", F.expr(f"pmod(hash({spread_by}), nvl(_salts, 1))")
    )
    replicas = null_safe_join(right, hot_df, keys).withColumn(
        "_salt", F.expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    joined = null_safe_join(
        salted.drop("_salts").withColumn("_dealt", F.lit(True)),
        replicas,
        [*keys, "_salt"],
        how,
    )
    if how == "full":
        # A hot key always has left rows, so drop unmatched replicas: the same right row matched in another bucket.
        joined = joined.filter("_dealt OR _salts IS NULL")
    return joined.drop("_dealt", "_salt", "_salts")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    pairs_per_tile: int = PAIRS_PER_TILE,
    tile_cols: Sequence[str] = (),
    store_grids: bool = False,
) -> DataFrame:
    """Perform an inner join on non-null keys that may be skewed on either or both sides.

    Each hot key's cross product is partitioned into a grid of tiles, as square as the two row counts allow, and each
    input row is replicated across one row or column of the grid. The ids should be unique within each side.

    ``tile_cols`` optionally names two output columns for the grid row and column of each pair's tile. Grouping the
    result by these and the join keys needs no further shuffle.

    ``store_grids`` counts the keys eagerly and materializes the hot keys' grids in an intermediate table. Use it for
    cached inputs: Spark does not reuse their shuffles, so it would otherwise recount the keys for each side.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(is_left) AS m"), F.expr("count_if(NOT is_left) AS n")
    )
    tile_counts = key_counts.withColumn(
        "tiles", F.expr(f"least(ceil(m / {pairs_per_tile} * n), {MAX_SALTS})")
    )
    grid_shapes = tile_counts.filter("tiles > 1").selectExpr(
        *keys,
        "tiles",
        "least(tiles, ceil(sqrt(tiles * m / n))) AS _rows",
        "ceil(tiles / _rows) AS _columns",
    )
    # Apply the limit last, or Spark would plan a global sort and rerun the final aggregation to sample for it.
    grids = (
        grid_shapes.orderBy(F.desc("tiles"), *keys).limit(MAX_HOT_KEYS).drop("tiles")
    )
    if store_grids:
        grids = materialize(grids, "grids")
    # Set the partition count explicitly, or AQE would coalesce tiles that have small input but large output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [*keys, "_row", "_column"]

    def replicate(
        df: DataFrame, row_id: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid_df = df.join(F.broadcast(grids), keys, "left")
        salted = with_grid_df.withColumn(
            salt_axis, F.expr(f"pmod(xxhash64({row_id}), nvl({salt_axis}s, 1))")
        )
        replicas = salted.withColumn(
            replica_axis, F.expr(f"explode(sequence(0, nvl({replica_axis}s, 1) - 1))")
        )
        return replicas.drop("_rows", "_columns").repartition(
            num_partitions, *tile_keys
        )

    pairs = replicate(left, left_id, "_row", "_column").join(
        replicate(right, right_id, "_column", "_row"), tile_keys
    )
    return pairs.withColumnsRenamed(dict(zip(("_row", "_column"), tile_cols))).drop(
        "_row", "_column"
    )


def expand_site_pairs(site_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand unordered site pairs (``site_a``, ``site_b``) into member pairs with ``id_a`` < ``id_b``.

    ``members`` has ``id`` and ``site`` columns. A site paired with itself yields the pairs among its own members.
    Other columns of ``site_pairs`` are preserved.
    """
    pairs = site_pairs
    for side in "ab":
        side_members = members.withColumnsRenamed(
            {"id": f"id_{side}", "site": f"site_{side}"}
        )
        pairs = salted_join(
            side_members,
            pairs,
            [f"site_{side}"],
            f"id_{side}",
            "inner",
            PAIRING_ROWS_PER_SALT,
        )
    return pairs.filter("site_a != site_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        *site_pairs.drop("site_a", "site_b").columns,
    )


def _join_distinct(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join, reusing its shuffle to deduplicate the right side by key.

    Spark reshuffles for ``<=>`` even if a side is already partitioned by the keys. To allow a plain equi-join, null
    keys are replaced with a placeholder and recorded in ``_nulls``, a single bitmask that keeps the sorted rows narrow.
    """

    def encode_null_keys(df: DataFrame) -> DataFrame:
        null_mask = sum(
            F.isnull(key).cast("int") * 2**bit for bit, key in enumerate(keys)
        )
        filled_keys = {
            key: F.nvl(key, F.lit(0).cast(df.schema[key].dataType)) for key in keys
        }
        return df.withColumn("_nulls", null_mask).withColumns(filled_keys)

    # The window reuses the join's sort, whereas an aggregate would hold a second copy of all keys in the same task.
    deduplicated_right = first_per_key(encode_null_keys(right), [*keys, "_nulls"], keys)
    joined = encode_null_keys(left).join(deduplicated_right, [*keys, "_nulls"], how)
    restored_keys = {
        key: F.expr(f"IF(getbit(_nulls, {bit}) = 1, NULL, {key})")
        for bit, key in enumerate(keys)
    }
    return joined.withColumns(restored_keys).drop("_nulls")


def _estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: str, rows_per_salt: int
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys and their salt bucket counts, estimated from a deterministic sample."""
    stride = max(1, rows_per_salt // _SAMPLES_PER_SALT)
    sample = df.filter(f"pmod(xxhash64({spread_by}), {stride}) = 0")
    salts = F.expr(
        f"int(least(ceil(count(*) * {stride} / {rows_per_salt}), {MAX_SALTS})) AS _salts"
    )
    return (
        sample.groupBy(*keys)
        .agg(salts)
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
