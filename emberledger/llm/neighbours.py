"""Shared near-duplicate join helpers: bounded-size tiles and connected components without materializing every edge."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberledger.llm.batches import ship_library
from emberledger.operators.components import component_roots, with_component
from emberledger.operators.joins import salted_join
from emberledger.scratch import materialize

PROBES_PER_STORED_ROW = 4


def join_cells(
    assignments_df: DataFrame,
    join_tile: Callable[[pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Compare every row in a cell with that cell's build-side (``resident``) rows.

    ``assignments_df`` has a ``cell``, a ``node`` that is unique within it, and a ``resident`` flag that is false for
    probe-only rows. ``join_tile`` receives rows from one cell sorted by node and flagged ``stored``, ``probing`` or
    both. Oversized cells are split into a grid of tiles with about ``tile_rows`` stored rows each, so that every row
    probes every build-side row of its cell exactly once.
    """
    ship_library(assignments_df.sparkSession.sparkContext)
    grid_sizes_df = assignments_df.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if("resident") / tile_rows), F.lit(1)).alias(
            "blocks"
        ),
        F.ceil(F.count("*") / (tile_rows * PROBES_PER_STORED_ROW)).alias("shares"),
    )
    oversized_cells_df = materialize(
        grid_sizes_df.filter("blocks > 1 OR shares > 1"), "crowded"
    )
    with_grid_df = assignments_df.join(oversized_cells_df, "cell", "left").fillna(
        1, ["blocks", "shares"]
    )
    bucketed_df = with_grid_df.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own_block",
        "pmod(xxhash64(node, 1), shares) AS own_share",
    )
    blocks_df = bucketed_df.selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    replicated_df = blocks_df.withColumn(
        "stored", F.expr("resident AND block = own_block")
    ).selectExpr(
        "*", "explode(IF(stored, sequence(0, shares - 1), array(own_share))) AS share"
    )
    tiles_df = replicated_df.selectExpr(
        *assignments_df.columns,
        "block",
        "share",
        "stored",
        "share = own_share AS probing",
    )
    return tiles_df.groupBy("cell", "block", "share").applyInArrow(
        lambda tile: join_tile(tile.sort_by("node")), schema
    )


class UnionFind:
    """Union-find over the rows of a tile. Stores at most one edge per row, regardless of how many are added."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union rows pairwise. Afterwards, ``roots`` holds the smallest row index in each row's component."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component, from a two-column edge list."""
    with_root_df = materialize(
        with_component(nodes_df, "node", component_roots(edges_df), "root"), "rooted"
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(with_root_df, component_ids_df, ["root"], "node").drop("root")
