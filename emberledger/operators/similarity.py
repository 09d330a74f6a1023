"""An exact similarity join of short texts, using the prefix and positional filters of Xiao et al. (WWW 2008).

If two sets overlap enough, their prefixes share a token under any global token ordering. Ordering tokens by
ascending frequency keeps common ones, such as those of "CREEK", out of the join keys without losing any pairs.

Joining on tokens shuffles a text once per prefix token, which is only worthwhile in dense blocks. Elsewhere texts are
joined on block and period alone, and the bitmap filter of Sandes et al. (Information Systems 2020) prunes dissimilar
pairs.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberledger.operators.joins import grid_join
from emberledger.scratch import materialize

_CELL_KEYS = ["period", "block"]
# A cell with more texts than this is joined on tokens.
DENSE_CELL_THRESHOLD = 5000
# Nearly all pairs are pruned in a few machine instructions, so tiles can be large.
_PAIRS_PER_TILE = 10_000_000

# Frequencies are tracked for only this many trigrams. The rest count as equally rare, which still gives a total order.
_MAX_FREQUENT_TRIGRAMS = 1000

# A text's distinct trigrams, each packed into a bigint at 21 bits per code point.
_TRIGRAMS_EXPR = """array_distinct(transform(sequence(1, length(text) - 2), i ->
    shiftleft(bigint(ascii(substr(text, i, 1))), 42)
    + shiftleft(bigint(ascii(substr(text, i + 1, 1))), 21)
    + ascii(substr(text, i + 2, 1))))"""
# Each token sets one bit, so two sets differ in at least as many tokens as their bitmaps differ in bits.
_BITMAP_EXPR = "aggregate(tokens, 0L, (bits, token) -> bits | shiftleft(1L, pmod(hash(token), 64)))"


def find_similar_pairs(
    texts: DataFrame,
    threshold: float,
    max_days: int,
    crowded_above: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` of similar texts in the same ``block`` and at most ``max_days`` apart.

    Input rows have an ``id``, ``block``, ``day`` and ``text``. ``similarity`` is the Jaccard index of the texts'
    trigram sets and is at least ``threshold``. Pairs are neither shuffled nor materialized. ``crowded_above`` affects
    only performance.
    """
    valid_texts = texts.filter("length(text) >= 3")
    sorted_tokens = f"sort_array(transform({_TRIGRAMS_EXPR}, token -> struct({_token_frequency_expr(valid_texts)}, token AS token))).token"
    # Wrap the block in a struct to make the join key null-safe.
    token_sets = valid_texts.selectExpr(
        "id", "struct(block) AS block", "day", "text", f"{sorted_tokens} AS tokens"
    )
    token_sets = materialize(
        token_sets.selectExpr(
            "*", "size(tokens) AS n_tokens", f"{_BITMAP_EXPR} AS bitmap"
        ),
        "tokens",
    )

    left_bucketed, right_replicated = (
        _explode_periods(token_sets, days, period=2 * max_days + 1)
        for days in (0, max_days)
    )
    flagged_cells = left_bucketed.groupBy(*_CELL_KEYS).agg(
        (F.count("*") > crowded_above).alias("crowded")
    )
    dense_cells = materialize(flagged_cells.filter("crowded"), "crowded")
    # At threshold t, a matching pair shares at least t of its larger set and 2t / (1 + t) of its smaller set.
    larger = _explode_prefix_tokens(left_bucketed, dense_cells, "a", threshold)
    smaller = _explode_prefix_tokens(
        right_replicated, dense_cells, "b", 2 * threshold / (1 + threshold)
    )
    total_size = "(n_tokens_a + n_tokens_b)"
    overlap = "size(array_intersect(a.tokens, b.tokens))"
    min_overlap = f"({total_size} * {threshold / (1 + threshold)!r}D - 1e-9)"
    similarity = f"{overlap} / ({total_size} - {overlap})"
    conditions = (
        f"{total_size} - bit_count(bitmap_a ^ bitmap_b) >= 2 * {min_overlap}",
        f"abs(datediff(a.day, b.day)) <= {max_days}",
        f"least(n_tokens_a - a.place, n_tokens_b - b.place) >= {min_overlap}",
        "(n_tokens_b, b.day, b.text) <= (n_tokens_a, a.day, a.text)",
        "a.day != b.day OR a.text != b.text OR a.id < b.id",
        # The join emits a pair once per shared prefix token. Deduplicate by keeping only the first.
        "NOT arrays_overlap(slice(a.tokens, 1, a.place), slice(b.tokens, 1, b.place))",
        f"{similarity} >= {threshold!r}D",
    )
    return (
        grid_join(
            larger, smaller, [*_CELL_KEYS, "token"], "a.id", "b.id", _PAIRS_PER_TILE
        )
        .filter(" AND ".join(f"({condition})" for condition in conditions))
        .selectExpr(
            "least(a.id, b.id) AS id_a",
            "greatest(a.id, b.id) AS id_b",
            f"{similarity} AS similarity",
        )
    )


def _token_frequency_expr(texts: DataFrame) -> str:
    """Build a SQL expression that maps ``token`` to its frequency bucket, the bit length of its count."""
    counts = (
        texts.selectExpr(f"explode({_TRIGRAMS_EXPR}) AS token").groupBy("token").count()
    )
    tokens_by_bucket = defaultdict(list)
    for token, count in counts.orderBy(F.desc("count"), "token").take(
        _MAX_FREQUENT_TRIGRAMS
    ):
        tokens_by_bucket[count.bit_length()].append(f"{token}L")
    branches = " ".join(
        f"WHEN token IN ({', '.join(tokens)}) THEN {bucket}"
        for bucket, tokens in tokens_by_bucket.items()
    )
    return f"CASE {branches} ELSE 0 END" if branches else "0"


def _explode_periods(token_sets: DataFrame, days: int, period: int) -> DataFrame:
    """Replicate each token set to every ``period`` within ``days`` of its day."""
    first, last = (f"floor((unix_date(day) {sign} {days}) / {period})" for sign in "-+")
    return token_sets.withColumn(
        "period", F.expr(f"explode(sequence({first}, {last}))")
    )


def _explode_prefix_tokens(
    token_sets: DataFrame, dense_cells: DataFrame, side: str, min_overlap_ratio: float
) -> DataFrame:
    """Emit one row per prefix token for sets in dense cells, and a single row with a placeholder token otherwise."""
    prefix_length = (
        f"int(n_tokens - ceil(n_tokens * {min_overlap_ratio!r}D - 1e-9) + 1)"
    )
    prefix_tokens = f"posexplode(IF(crowded, slice(tokens, 1, {prefix_length}), array(0L))) AS (place, token)"
    return (
        token_sets.join(dense_cells, _CELL_KEYS, "left")
        .selectExpr("*", prefix_tokens)
        .selectExpr(
            *_CELL_KEYS,
            "token",
            f"bitmap AS bitmap_{side}",
            f"n_tokens AS n_tokens_{side}",
            f"struct(id, day, text, tokens, place) AS {side}",
        )
    )
