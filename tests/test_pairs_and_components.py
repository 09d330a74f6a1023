"""Tests for neighbour search, similarity search and connected components against brute-force implementations."""

import math
import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from emberledger.operators import components
from emberledger.operators.proximity import (
    ProximityThreshold,
    find_neighbour_pairs,
    find_spanning_edges,
)
from emberledger.operators.similarity import find_similar_pairs
from tests.support import assert_rows, create_df, physical_plan, rows, settings

EVENT_SCHEMA = "id int, day date, latitude double, longitude double"
PROXIMITY_THRESHOLD = ProximityThreshold(metres=5000, days=2)
NEW_YEAR = date(2020, 1, 1)
DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def reference_components(edges) -> list[tuple]:
    """Return (node, root) for each non-root node, where the root is the smallest node in its component."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return sorted((node, find(node)) for node in parent if find(node) != node)


def brute_force_neighbours(events) -> list[tuple]:
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    pairs = [
        (
            a[0],
            b[0],
            round(
                2
                * 6_371_000
                * math.asin(
                    min(
                        1, math.dist(to_unit_vector(*a[2:]), to_unit_vector(*b[2:])) / 2
                    )
                )
            ),
            abs(a[1] - b[1]).days,
        )
        for a, b in combinations(sorted(events), 2)
    ]
    return [
        pair
        for pair in pairs
        if pair[2] <= PROXIMITY_THRESHOLD.metres and pair[3] <= PROXIMITY_THRESHOLD.days
    ]


@pytest.fixture(scope="module")
def scattered() -> list[tuple]:
    """Generate events near a pole, on both sides of the antimeridian, at a single hotspot and in a typical area."""
    rng = random.Random(3)
    location_samplers = [
        lambda: (90 - rng.random() * 0.1, rng.uniform(-180, 180)),
        lambda: (
            rng.uniform(-0.1, 0.1),
            rng.choice([-1, 1]) * (180 - rng.random() * 0.1),
        ),
        lambda: (40.0, -120.0),
        lambda: (40 + rng.random() * 0.25, -120 + rng.random() * 0.25),
    ]
    return [
        (
            event_id,
            NEW_YEAR + timedelta(rng.choice([-6, -3, -1, 0, 0, 2, 5])),
            *rng.choice(location_samplers)(),
        )
        for event_id in range(500)
    ]


def test_neighbour_pairs_match_brute_force(spark, scattered):
    assert_rows(
        find_neighbour_pairs(
            create_df(spark, EVENT_SCHEMA, scattered), PROXIMITY_THRESHOLD
        ),
        brute_force_neighbours(scattered),
    )


def test_distance_is_rounded_to_nearest_metre_before_applying_threshold(spark):
    events = [
        (0, NEW_YEAR, 10.0, 5.0),
        (1, NEW_YEAR, 10 + 5000.4 * DEGREES_PER_METRE, 5.0),
        (2, NEW_YEAR, 10 - 5000.6 * DEGREES_PER_METRE, 5.0),
    ]
    assert_rows(
        find_neighbour_pairs(
            create_df(spark, EVENT_SCHEMA, events), PROXIMITY_THRESHOLD
        ),
        [(0, 1, 5000, 0)],
    )


def test_spanning_edges_preserve_connected_components(spark, scattered):
    edges = rows(
        find_spanning_edges(
            create_df(spark, EVENT_SCHEMA, scattered), PROXIMITY_THRESHOLD
        )
    )
    assert reference_components(edges) == reference_components(
        pair[:2] for pair in brute_force_neighbours(scattered)
    )


@pytest.mark.parametrize(("gap", "n_clusters"), [(5000.3, 1), (5000.7, 2)])
def test_dense_clusters_merge_only_when_closest_pair_is_within_threshold(
    spark, gap, n_clusters
):
    rng = random.Random(4)
    offsets = (
        [-rng.uniform(1, 900) for _ in range(300)]
        + [gap + rng.uniform(1, 900) for _ in range(300)]
        + [0, gap]
    )
    events = [
        (event_id, NEW_YEAR, 40 + offset * DEGREES_PER_METRE, -120.0)
        for event_id, offset in enumerate(offsets)
    ]
    edges = rows(
        find_spanning_edges(create_df(spark, EVENT_SCHEMA, events), PROXIMITY_THRESHOLD)
    )
    assert len({root for _, root in reference_components(edges)}) == n_clusters
    assert len(edges) < 2 * len(events)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_pairs_match_brute_force_trigram_jaccard(spark, threshold):
    rng = random.Random(5)
    records = [
        (
            record_id,
            rng.choice("xxy"),
            NEW_YEAR + timedelta(rng.randrange(12)),
            "".join(rng.choices("ABÑ🔥", k=rng.randrange(8)))
            + rng.choice(["", " CREEK"]),
        )
        for record_id in range(400)
    ]
    expected = []
    for a, b in combinations(records, 2):
        trigrams_a, trigrams_b = (
            {text[i : i + 3] for i in range(len(text) - 2)} for text in (a[3], b[3])
        )
        if (
            trigrams_a
            and a[1] == b[1]
            and abs(a[2] - b[2]).days <= 3
            and len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b) >= threshold
        ):
            expected.append(
                (
                    a[0],
                    b[0],
                    len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b),
                )
            )
    assert expected
    assert_rows(
        find_similar_pairs(
            create_df(spark, "id int, block string, day date, text string", records),
            threshold,
            max_days=3,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "crowded_above"), [(0.3, 0), (0.5, 0), (1.0, 0), (0.5, 50)]
)
def test_large_block_handling_does_not_change_similar_pairs(
    spark, threshold, crowded_above
):
    rng = random.Random(7)
    records = [
        (
            record_id,
            rng.choice(["x", "x", None]),
            NEW_YEAR + timedelta(rng.randrange(12)),
            "".join(rng.choices("ABÑ🔥", k=rng.randrange(8)))
            + rng.choice(["", " CREEK"]),
        )
        for record_id in range(400)
    ]
    texts_df = create_df(spark, "id int, block string, day date, text string", records)
    expected = rows(
        find_similar_pairs(texts_df.fillna("y", ["block"]), threshold, max_days=3)
    )
    assert expected
    assert_rows(
        find_similar_pairs(
            texts_df, threshold, max_days=3, crowded_above=crowded_above
        ),
        expected,
    )


def test_similar_pairs_are_not_materialized_or_shuffled(spark):
    records = [
        (record_id, "x", NEW_YEAR, f"COTTONWOOD CREEK {record_id}")
        for record_id in range(100)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = find_similar_pairs(
            create_df(spark, "id int, block string, day date, text string", records),
            0.5,
            max_days=3,
        )
        assert "Exchange" not in physical_plan(pairs_df).partition("Join")[0]
        assert_rows(pairs_df.select("id_a", "id_b"), combinations(range(100), 2))
    assert spark.read.parquet(*pairs_df.inputFiles()).count() == len(records)


@pytest.mark.parametrize("salt_above", [0, components.SALTING_EDGE_THRESHOLD])
def test_component_roots_match_reference_on_chains_stars_and_random_graphs(
    spark, salt_above
):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *pairwise(range(200, 300)),
        *((399, leaf) for leaf in range(300, 399)),
    ]
    edges += [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)
    ] + [
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    assert_rows(
        components.component_roots(create_df(spark, "a int, b int", edges), salt_above),
        reference_components(edges),
    )


@pytest.mark.parametrize("density", [0.01, 0.3, 1])
def test_sparsify_edges_preserves_components_with_about_one_edge_per_node(
    spark, density
):
    rng = random.Random(12)
    groups = {
        "first": range(150),
        "overlapping": range(149, 299),
        None: range(400, 550),
    }
    edges = [
        (*rng.sample(pair, 2), group)
        for group, nodes in groups.items()
        for pair in combinations(nodes, 2)
        if rng.random() < density
    ]
    edges += [(600, 600, "first"), (601, 602, "first"), (602, 601, "first")]
    sparse_edges = rows(
        components.sparsify_edges(
            create_df(spark, "a int, b int, part string", edges), within=["part"]
        )
    )
    assert_rows(
        reference_components(sparse_edges),
        reference_components([edge[:2] for edge in edges]),
    )
    assert len(sparse_edges) <= min(len(edges), 1.1 * sum(map(len, groups.values())))
