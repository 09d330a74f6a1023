"""Near-duplicate detection for embeddings, using an exact range join with pivot-based partitioning.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each vector is assigned to
the cell of its nearest pivot and replicated to cells where the triangle inequality cannot rule out a match, so cells
can be joined independently. Each tile emits a count and at most one edge per vector instead of all matching pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.batches import ship_library
from emberledger.llm.corpus import read_corpus_table
from emberledger.llm.neighbours import UnionFind, join_cells, with_component_id
from emberledger.operators.joins import salted_join
from emberledger.scratch import materialize

MIN_COSINE = 0.98
MAX_PIVOTS = 1024
TILE_ROWS = 4096
# A group of n vectors gets about sqrt(n) / 8 cells: more cells mean fewer comparisons but more replication.
_CELLS_PER_SQRT_ROWS = 1 / 8
# Keep shards as small as possible without the replicated pivots adding much to the shuffle.
_SHARD_ROWS_PER_PIVOT = 16
_MIN_SHARD_ROWS = 1024
# Floating-point error must never exclude a vector from a cell.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 256


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    max_pivots: int = MAX_PIVOTS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster vectors within each group whose double-precision cosine similarity is at least ``min_cosine``.

    Return each row's id, ``n_links`` (the number of other rows it matches directly), ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is its own). A row has no matches if its group is null,
    or its vector is null, empty, zero or contains a null or non-finite value. Vectors of different dimensions never
    match. Duplicate rows match each other. A row with a null id can match but is never marked ``kept``. Other columns
    are ignored, and empty input gives empty output. ``max_pivots`` and ``tile_rows`` affect performance only.
    """
    group = F.col(group_col) if group_col else F.lit(0)
    input_df = vectors.select(
        F.col(id_col).alias("id"),
        group.alias("label"),
        F.col(vector_col).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("vector", lambda value: value != 0)
    ).eqNullSafe(True)

    grouped = input_df.filter(is_valid).groupBy("label", "vector")
    deduplicated_df = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    # Materialize the generated node ids before use so that task retries cannot change them.
    nodes = materialize(
        deduplicated_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    assignments = _assign_cells(nodes, min_cosine, max_pivots)
    join_tile = functools.partial(_find_tile_edges, min_cosine=min_cosine)
    edges = materialize(
        join_cells(
            assignments, join_tile, "node long, root long, links long", tile_rows
        ),
        "links",
    )

    link_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = with_component_id(
        nodes.select("node", "first_id"), edges.select("node", "root")
    )
    matched_df = link_counts.withColumn(
        "n_links", F.expr("nvl(links, 0) + copies - 1")
    ).filter("n_links > 0")
    clusters = matched_df.join(components, "node").select(
        "label", "vector", "n_links", "component_id"
    )
    component_id = F.coalesce("component_id", "id")
    return salted_join(input_df, clusters, ["label", "vector"], "id").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).eqNullSafe(True).alias("kept"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of 0.98 or more."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), group_col="label"
    )


def _assign_cells(nodes: DataFrame, min_cosine: float, max_pivots: int) -> DataFrame:
    """Assign each vector to its home cell and replicate it to its other candidate cells.

    Pivots are sampled per group, since those of other groups may all lie far to one side of it. Each group is split
    into shards of bounded size, and its pivots are replicated to every shard.
    """
    ship_library(nodes.sparkSession.sparkContext)
    vectors = nodes.select(
        "label", F.size("vector").alias("width"), "node", "copies", "vector"
    )
    group_sizes = materialize(
        vectors.groupBy("label", "width").agg(F.count("*").alias("members")), "groups"
    )
    num_cells = F.least(
        F.floor(F.sqrt("members") * _CELLS_PER_SQRT_ROWS), F.lit(max_pivots)
    )
    num_shards = F.ceil(
        F.col("members")
        / F.greatest(num_cells * _SHARD_ROWS_PER_PIVOT, F.lit(_MIN_SHARD_ROWS))
    )
    routing_cols = {
        "is_pivot": F.pmod(F.xxhash64("vector"), "members") < num_cells,
        "own": F.pmod(F.xxhash64("node"), num_shards),
    }
    routed_df = salted_join(
        vectors, group_sizes, ["label", "width"], "node"
    ).withColumns(routing_cols)
    target_shards = F.when(
        F.col("is_pivot"), F.sequence(F.lit(0), num_shards - 1)
    ).otherwise(F.array("own"))
    sharded_df = routed_df.withColumn("share", F.explode(target_shards)).selectExpr(
        *vectors.columns, "share", "is_pivot", "share = own AS is_own"
    )

    radius = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + _TOLERANCE
    schema = sharded_df.selectExpr(
        "*", "bigint(NULL) AS home", "CAST(NULL AS array<bigint>) AS reached"
    ).schema
    assigned_df = sharded_df.groupBy("label", "width", "share").applyInArrow(
        lambda shard: _assign_shard_cells(shard, radius), schema
    )
    replicated_df = materialize(assigned_df, "located").withColumn(
        "pivot", F.explode("reached")
    )
    cell = F.struct("label", "width", "pivot").alias("cell")
    return replicated_df.select(
        cell,
        "node",
        (F.col("pivot") == F.col("home")).alias("resident"),
        "copies",
        "vector",
    )


def _assign_shard_cells(shard: pa.Table, radius: float) -> pa.Table:
    """Return the rows owned by a shard, with their ``home`` cell and all candidate cells (``reached``).

    A group with no sampled pivots forms a single cell.
    """
    pivots = shard.filter(shard["is_pivot"]).sort_by("node")["vector"].combine_chunks()
    centres = (
        _l2_normalize(_to_matrix(pivots))
        if len(pivots)
        else np.zeros((1, shard["width"][0].as_py()))
    )
    centre_dists = np.sqrt(_squared_distances(centres, centres))
    owned_rows = shard.filter(shard["is_own"])
    home_chunks = []
    candidate_chunks = []
    for start in range(0, len(owned_rows), _ROWS_PER_BATCH):
        vectors = owned_rows["vector"].slice(start, _ROWS_PER_BATCH).combine_chunks()
        home, mask = _find_candidate_cells(
            _l2_normalize(_to_matrix(vectors)), centres, centre_dists, radius
        )
        home_chunks.append(home)
        candidate_chunks.append(
            pa.ListArray.from_arrays(
                np.append(0, mask.sum(axis=1).cumsum()), mask.nonzero()[1]
            )
        )
    assigned = owned_rows.append_column(
        "home", pa.chunked_array(home_chunks, pa.int64())
    )
    return assigned.append_column(
        "reached", pa.chunked_array(candidate_chunks, pa.list_(pa.int64()))
    )


def _find_candidate_cells(
    points: np.ndarray, centres: np.ndarray, centre_dists: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and a mask of the cells it must be assigned to."""
    sq_dists = _squared_distances(points, centres)
    home = sq_dists.argmin(axis=1)
    min_sq_dists = sq_dists.min(axis=1, keepdims=True)
    # A neighbour y nearer to q than to x's pivot p implies d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r.
    is_candidate = np.sqrt(sq_dists) <= np.sqrt(min_sq_dists) + 2 * radius
    # The segment from x to y also crosses the bisecting hyperplane of p and q, so x is within r of that hyperplane.
    is_candidate &= (
        sq_dists - min_sq_dists <= 2 * radius * centre_dists[home] + _TOLERANCE
    )
    # Replicate in only one direction per pair of cells. Index parity picks the direction to balance the load.
    source = home[:, None]
    target = np.arange(len(centres))
    return home, (source == target) | (
        is_candidate & ((source < target) == ((source + target) % 2 == 0))
    )


def _find_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched vector's union-find root and its number of matching rows in the tile, counting duplicates."""
    nodes, row_counts, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "resident")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("stored", "probing")
    )
    points = _rescale_rows(_to_matrix(tile["vector"].combine_chunks()))
    sq_norms = np.einsum("ij,ij->i", points, points)
    unit_f32 = _l2_normalize(points).astype(np.float32)
    # Single precision is only a prefilter, with a margin larger than the total rounding error.
    build_matrix = unit_f32[build_rows].T
    threshold = min_cosine - (points.shape[1] + 4) * np.finfo(np.float32).eps
    union_find = UnionFind(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start in range(0, len(probe_rows), _ROWS_PER_BATCH):
        probes = probe_rows[start : start + _ROWS_PER_BATCH]
        is_candidate = unit_f32[probes] @ build_matrix >= threshold
        probes = probes[is_candidate.any(axis=1)]
        candidates = build_rows[is_candidate.any(axis=0)]
        cosines = (
            points[probes]
            @ points[candidates].T
            / np.sqrt(np.outer(sq_norms[probes], sq_norms[candidates]))
        )
        probe_indices, candidate_indices = (cosines >= min_cosine).nonzero()
        left = probes[probe_indices]
        right = candidates[candidate_indices]
        # Vectors in their home cell probe each other and themselves, so drop mirrored pairs and self-matches.
        is_unique_pair = ~is_home[left] | (left < right)
        left = left[is_unique_pair]
        right = right[is_unique_pair]
        np.add.at(link_counts, left, row_counts[right])
        np.add.at(link_counts, right, row_counts[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so its squared norm cannot overflow or underflow."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale_rows(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        0,
        (points**2).sum(axis=1)[:, None]
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T,
    )
