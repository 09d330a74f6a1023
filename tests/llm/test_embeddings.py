import math

import numpy as np
import pytest

from emberledger.llm.embeddings import (
    _assign_cells,
    embedding_classes,
    cluster_near_duplicate_vectors,
)
from emberledger.llm.embeddings_sql import EMBEDDING_CLASSES_SQL
from tests.llm.support import reference_component_ids, with_conflicting_columns
from tests.support import assert_rows, create_df, rows, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("width", "tile_rows"), [(4, 4096), (5, 25), (64, 60)])
def test_links_and_components_match_brute_force(spark, width, tile_rows):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(1000, width))
    dense_cluster = points[0] + rng.normal(scale=0.13, size=(400, width))
    points = np.vstack(
        [
            points,
            dense_cluster,
            points[:200] + rng.normal(scale=0.2, size=(200, width)),
            points[[0] * 30],
        ]
    )
    labels = rng.choice(2, len(points), p=[0.9, 0.1])
    ids = rng.permutation(len(points)).tolist()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    component_ids = reference_component_ids(
        ids, lambda a, b, matrix=adjacency.tolist(): matrix[a][b]
    )
    expected = [
        (n, degree - 1, min_id, n == min_id)
        for n, degree, min_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]
    df = create_df(
        spark, VECTOR_SCHEMA, list(zip(ids, points.tolist(), labels.tolist()))
    )
    assert_rows(
        cluster_near_duplicate_vectors(df, group_col="label", tile_rows=tile_rows),
        expected,
    )


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons += [(22, [1.0, 2.0], 2), (23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, singletons + duplicates),
        "id",
        "vector",
        "node",
        "kept",
        "n_links",
    )
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    assert_rows(cluster_near_duplicate_vectors(df, group_col="label"), expected)


def test_cosine_threshold_is_inclusive(spark):
    df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 2), (3, [4.0, -3.001], 3)],
    )
    assert rows(cluster_near_duplicate_vectors(df, 0.8), "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_near_threshold_cosines_are_resolved_beyond_float32_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(256, 200)))[0].T
    cosines = [0.98 + (1e-12 if pair % 2 else -1e-12) for pair in range(100)]
    neighbours = [
        cosine * basis[n] + math.sqrt(1 - cosine**2) * basis[100 + n]
        for n, cosine in enumerate(cosines)
    ]
    df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(n, point.tolist(), 1) for n, point in enumerate([*basis[:100], *neighbours])],
    )
    assert rows(cluster_near_duplicate_vectors(df), "vec_id", "n_links") == [
        (n, n % 2) for n in range(200)
    ]


def test_well_separated_groups_are_partitioned_by_per_group_pivots(spark):
    n_groups, group_size = 16, 2500
    points = np.zeros((n_groups, group_size, n_groups, 4))
    points[range(n_groups), :, range(n_groups)] = np.random.default_rng(1).normal(
        size=(n_groups, group_size, 4)
    )
    records = [
        (n // group_size, n, 1, point)
        for n, point in enumerate(points.reshape(n_groups * group_size, -1).tolist())
    ]
    nodes_df = create_df(
        spark, "label int, node long, copies long, vector array<double>", records
    )
    cells_df = _assign_cells(nodes_df, 0.98, max_pivots=64).selectExpr(
        "cell", "int(resident) AS resident"
    )
    cell_sizes = rows(
        cells_df.groupBy("cell").agg({"resident": "sum", "*": "count"}),
        "sum(resident)",
        "count(1)",
    )
    assert sum(n_primary for n_primary, _ in cell_sizes) == n_groups * group_size
    assert (
        sum(n_primary * n_total for n_primary, n_total in cell_sizes)
        < n_groups * group_size**2 / 3
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            cluster_near_duplicate_vectors(
                create_df(spark, VECTOR_SCHEMA, []), group_col="label"
            )
        )
        == []
    )


def test_float_embeddings_from_parquet_are_clustered_per_label(spark, tmp_path):
    vectors = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.2], 1),
        (3, [1.0, 0.4], 1),
        (4, [1.0, -0.0], 1),
        (5, [1.0, 0.0], 2),
    ]
    create_df(spark, VECTOR_SCHEMA.replace("double", "float"), vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = [
        (1, 2, 1, True),
        (2, 3, 1, False),
        (3, 1, 1, False),
        (4, 2, 1, False),
        (5, 0, 5, True),
    ]
    assert rows(embedding_classes(spark, str(tmp_path))) == expected
    assert rows(run_sql(str(tmp_path), EMBEDDING_CLASSES_SQL)) == expected
