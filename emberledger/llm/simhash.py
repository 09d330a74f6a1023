"""SimHash near-duplicate detection using exact multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments. By the pigeonhole principle, two similar fingerprints have at least one segment
within a smaller Hamming distance, so it is enough to probe a small Hamming ball around each segment and verify the
candidates. Each segment's index is partitioned into cells by its leading bits: Spark enumerates the flips of those
bits, and each cell's task enumerates the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.batches import make_batch_udf
from emberledger.llm.corpus import read_documents
from emberledger.llm.expressions import unique_column_name
from emberledger.llm.neighbours import UnionFind, join_cells, with_component_id
from emberledger.operators.joins import salted_join
from emberledger.operators.sets import union_by_name
from emberledger.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 8192
CELL_ROWS = 512
# Above this many fingerprints, three segments produce oversized buckets and two longer segments are cheaper.
TWO_SEGMENT_THRESHOLD = 1 << 32
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 16
# Minimum fraction of a lookup's pairs that must already be connected before they are split off and skipped.
_SKIP_THRESHOLD = 0.25


@dataclass(frozen=True)
class _Segment:
    """A bit range starting at ``shift``: ``key_bits`` for lookups within a task, then ``cell_bits`` to partition by."""

    shift: int
    key_bits: int
    cell_bits: int
    radius: int


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle forms a single
    shingle, and long texts are not truncated. A bit is set if it is set in more than half of the shingle hashes, so
    ties give 0. Null and blank texts have fingerprint 0 and are clustered like any other. The output has one row per
    input row, including duplicates, so empty input gives empty output. Other columns are ignored.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    simhash = make_batch_udf(documents.sparkSession, hash_batch, "bigint")(
        F.col(text_col).cast("binary")
    )
    hashed_df = materialize(
        documents.select(F.col(id_col).alias("id"), simhash.alias("fingerprint")),
        "fingerprints",
    )
    return cluster_fingerprints(hashed_df, max_distance).withColumnRenamed("id", id_col)


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id`` to (``id``, ``fingerprint``) rows, connecting fingerprints within ``max_distance`` bits.

    Fingerprints are deduplicated for the search, but every input row is returned. A null id is the component id only
    if the cluster has no other id. ``num_segments`` (at least 2) and ``tile_rows`` affect performance only.
    """
    members = df.select("id", F.col("fingerprint").alias("node"))
    nodes = materialize(
        members.groupBy("node").agg(F.min("id").alias("first_id")), "nodes"
    )
    num_nodes = nodes.count()
    layout = _plan_segments(
        num_segments or (2 if num_nodes > TWO_SEGMENT_THRESHOLD else 3),
        max_distance,
        num_nodes,
    )
    cells_df = union_by_name(
        [_assign_cells(nodes, index, segment) for index, segment in enumerate(layout)]
    )
    join_tile = functools.partial(
        _find_spanning_edges, layout=layout, max_distance=max_distance
    )
    clusters = with_component_id(
        nodes, join_cells(cells_df, join_tile, "node bigint, root bigint", tile_rows)
    )
    return salted_join(members, clusters, ["node"], "id").selectExpr(
        "id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. If both id and text are equal, an arbitrary row is kept.
    """
    key = unique_column_name(documents, "_document")
    keyed_df = documents.withColumn(
        key, F.struct(F.isnull(id_col), id_col, F.xxhash64(text_col))
    )
    clusters = cluster_near_duplicates(
        keyed_df, shingle_words, max_distance, key, text_col
    )
    # A string key has the same type on both sides, so the deduplication and the join share one shuffle of the texts.
    string_key = F.col(key).cast("string").alias(key)
    canonical_keys = clusters.filter(F.col(key) == F.col("component_id")).select(
        string_key
    )
    return (
        keyed_df.withColumn(key, string_key)
        .dropDuplicates([key])
        .join(canonical_keys.distinct(), key)
        .drop(key)
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose fingerprints, computed from 4-word shingles, differ in at most 4 bits."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _plan_segments(
    num_segments: int, max_distance: int, num_fingerprints: int
) -> list[_Segment]:
    """Return segments with the smallest search radii that still find every pair within ``max_distance``."""
    if not 2 <= num_segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            f"cannot search {num_segments} segments within {max_distance} bits"
        )
    layout, shift = [], 0
    for index in range(min(num_segments, max_distance + 1)):
        width = FINGERPRINT_BITS // num_segments + (
            index < FINGERPRINT_BITS % num_segments
        )
        cell_bits = min(width, max(2, (num_fingerprints // CELL_ROWS).bit_length()))
        layout.append(
            _Segment(
                shift,
                width - cell_bits,
                cell_bits,
                (max_distance - index) // num_segments,
            )
        )
        shift += width
    return layout


@functools.cache
def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in flips)
        for size in range(radius + 1)
        for flips in combinations(range(bits), size)
    ]


def _assign_cells(nodes: DataFrame, segment_index: int, segment: _Segment) -> DataFrame:
    """Assign each fingerprint to its own cell and replicate it to neighbouring cells.

    Only higher-numbered cells receive a replica, so that each pair is compared once.
    """
    own_cell = F.shiftrightunsigned(
        "node", segment.shift + segment.key_bits
    ).bitwiseAND((1 << segment.cell_bits) - 1)
    masks = F.lit(_hamming_ball_masks(segment.cell_bits, segment.radius))
    target_cell = own_cell.bitwiseXOR(F.col("mask"))
    replicated_df = nodes.select("node", F.explode(masks).alias("mask")).filter(
        target_cell >= own_cell
    )
    return replicated_df.select(
        (target_cell * FINGERPRINT_BITS + segment_index).alias("cell"),
        "node",
        (F.col("mask") == 0).alias("resident"),
        F.bit_count("mask").alias("flipped"),
    )


def _find_spanning_edges(
    tile: pa.Table, layout: list[_Segment], max_distance: int
) -> pa.Table:
    """Return a spanning forest of the tile's near-duplicate pairs, with at most one edge per fingerprint."""
    segment = layout[tile["cell"][0].as_py() % FINGERPRINT_BITS]
    nodes, flipped_bits, is_probe = (
        tile[name].to_numpy() for name in ("node", "flipped", "probing")
    )
    codes = nodes.view(np.uint64)
    keys = (codes >> segment.shift) & ((1 << segment.key_bits) - 1)
    indexed = np.flatnonzero(tile["stored"].to_numpy())
    indexed = indexed[np.argsort(keys[indexed])]
    forest = UnionFind(len(nodes))
    for mask in _hamming_ball_masks(segment.key_bits, segment.radius):
        probes = np.flatnonzero(
            is_probe & (flipped_bits + mask.bit_count() <= segment.radius)
        )
        for left, right in _iter_candidate_pairs(probes, indexed, keys, mask, forest):
            is_match = np.bitwise_count(codes[left] ^ codes[right]) <= max_distance
            forest.link(left[is_match], right[is_match])
    has_parent = forest.roots != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[has_parent], "root": nodes[forest.roots[has_parent]]}
    )


def _iter_candidate_pairs(
    probes: np.ndarray,
    indexed: np.ndarray,
    keys: np.ndarray,
    mask: int,
    forest: UnionFind,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs whose keys differ by ``mask``. ``indexed`` must be sorted by key.

    Oversized lookups are split until they fit in a batch. The caller unions each batch's matches before the next is
    generated, so a large group of near-duplicates quickly becomes one component of ``forest``. Pairs within that
    component are redundant and are skipped.
    """
    pending = [(probes, indexed)]
    while pending:
        probes, indexed = pending.pop()
        start, end = (
            np.searchsorted(keys[indexed], keys[probes] ^ mask, side)
            for side in ("left", "right")
        )
        sizes = end - start
        if (num_pairs := sizes.sum()) <= _PAIRS_PER_BATCH:
            yield np.repeat(probes, sizes), indexed[
                np.repeat(end - np.cumsum(sizes), sizes) + np.arange(num_pairs)
            ]
            continue
        probes = probes[sizes > 0]
        largest_component = np.bincount(forest.roots[probes]).argmax()
        probe_mask = forest.roots[probes] == largest_component
        indexed_mask = forest.roots[indexed] == largest_component
        if probe_mask.mean() * indexed_mask.mean() >= _SKIP_THRESHOLD:
            pending += [
                (probes[probe_mask], indexed[~indexed_mask]),
                (probes[~probe_mask], indexed),
            ]
        elif len(probes) > sizes.max():
            pending += [(probes[half::2], indexed) for half in (0, 1)]
        else:
            pending += [(probes, indexed[half::2]) for half in (0, 1)]
