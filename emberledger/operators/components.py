"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest path, and the number of edges never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from emberledger.operators.joins import null_safe_join, salted_join
from emberledger.scratch import materialize

# Below this edge count, even a node incident to every edge cannot cause a straggler task.
SALTING_EDGE_THRESHOLD = 500_000
# One pass reduces a clique to a tree. The remaining passes handle groups with some edges missing.
_SPARSIFY_PASSES = 3


def component_roots(
    pairs: DataFrame, salting_threshold: int = SALTING_EDGE_THRESHOLD
) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = pairs.columns
    oriented_edges = pairs.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    non_loop_edges = oriented_edges.filter("node != root")
    edges, num_edges, num_changed = _store(
        non_loop_edges.distinct().withColumn("moved", F.lit(True))
    )
    while num_changed:
        use_salting = num_edges > salting_threshold
        edges, num_edges, num_changed = _store(
            _small_star(_large_star(edges, use_salting), use_salting)
        )
    return edges


def sparsify_edges(pairs: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return a two-column edge list with the same connectivity, reducing dense subgraphs to about one edge per node.

    ``pairs`` has two node columns plus the grouping columns ``within``. Small-star steps run per group, which needs
    no shuffle if the input is already partitioned by those columns.
    """
    src, dst = pairs.drop(*within).columns
    edges = pairs.selectExpr(
        *within, f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    for _ in range(_SPARSIFY_PASSES):
        stars = edges.withColumn(
            "lowest", F.min("root").over(Window.partitionBy(*within, "node"))
        )
        edges = stars.selectExpr(
            *within, "IF(root = lowest, node, root) AS node", "lowest AS root"
        ).distinct()
    return edges.drop(*within)


def with_component(
    nodes: DataFrame, key: str, roots: DataFrame, component_col: str
) -> DataFrame:
    """Label each node with the smallest ``key`` in its component. Isolated nodes get their own key."""
    return nodes.join(roots.toDF(key, component_col), key, "left").withColumn(
        component_col, F.nvl(component_col, key)
    )


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Redirect every edge to its target's smallest neighbour."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = _join_node_values(edges, min_roots, "root", use_salting)
    return _deduplicate_edges(
        joined.selectExpr(
            "node", "nvl(lowest, root) AS root", "lowest IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and connect its other targets to that neighbour instead."""
    min_roots = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.bool_or("moved").alias("any_moved")
    )
    joined = _join_node_values(edges, min_roots, "node", use_salting)
    # Both join sides reference ``moved``, so their plans match up to the shuffle and Spark reuses the exchange.
    moved_sql = "moved OR any_moved OR root != lowest AS moved"
    return _deduplicate_edges(
        joined.selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root", moved_sql
        )
    )


def _join_node_values(
    edges: DataFrame, node_values: DataFrame, join_key: str, use_salting: bool
) -> DataFrame:
    if use_salting:
        return salted_join(
            edges, node_values, [join_key], spread_by="struct(node, root)"
        )
    return null_safe_join(edges, node_values, [join_key])


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))


def _store(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the edges to truncate lineage, and return them with the total and changed edge counts."""
    observation = Observation()
    observed_df = edges.observe(
        observation, F.count("*").alias("edges"), F.count_if("moved").alias("moved")
    )
    materialized_df = materialize(observed_df.drop("moved"), "edges")
    return materialized_df, observation.get["edges"], observation.get["moved"]
