"""Spatiotemporal proximity joins between events.

Input rows have an ``id``, a valid ``latitude`` and ``longitude``, and a ``day``. Events are compared only within
buckets of a grid over time and 3D Cartesian coordinates, which needs no special case for the poles or the
date line.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberledger.functions.geo import EARTH_RADIUS_KM, to_cartesian_metres, distance_km
from emberledger.operators.joins import (
    PAIRING_ROWS_PER_SALT,
    expand_site_pairs,
    salted_join,
)
from emberledger.operators.sets import union_by_name
from emberledger.scratch import materialize

# Bucket widths as multiples of the distance threshold. Points lie on a surface, so two axes do nearly all the pruning.
_BUCKET_WIDTH_FACTORS = {"x": 3, "y": 30, "z": 3}
_AXES = tuple(_BUCKET_WIDTH_FACTORS)
_SUBDIVISIONS = 4
_FINEST_CELL_METRES = 0.001


@dataclass(frozen=True)
class ProximityThreshold:
    """The maximum separation between neighbours, in great-circle metres (rounded to the nearest metre) and days."""

    metres: int
    days: int


def proximity_join(
    left: DataFrame, right: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Join left events ``a`` to right events ``b`` within ``threshold``, adding ``distance_m`` and ``days_apart``."""
    return _with_distances(_find_candidate_pairs(left, right, threshold)).filter(
        f"distance_m <= {threshold.metres}"
    )


def find_neighbour_pairs(events: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return each pair of neighbours once, as ``id_a`` < ``id_b`` with ``distance_m`` and ``days_apart``.

    Events with the same coordinates and day are compared as a single site. Buckets are a few times as wide as the
    threshold, so the number of comparisons is proportional to the number of pairs found.
    """
    site_template = "struct({0}latitude, {0}longitude, {0}day)"
    sites = events.groupBy("latitude", "longitude", "day").agg(
        F.count("*").alias("n_events")
    )
    sites = sites.withColumn("id", F.xxhash64("latitude", "longitude", "day"))
    site_pairs = (
        proximity_join(sites, sites, threshold)
        .withColumns(
            {
                "site_a": F.expr(site_template.format("a.")),
                "site_b": F.expr(site_template.format("b.")),
            }
        )
        .filter("site_a < site_b OR (site_a = site_b AND a.n_events > 1)")
        .drop("a", "b")
    )
    return expand_site_pairs(
        materialize(site_pairs, "sites"),
        events.selectExpr("id", f"{site_template.format('')} AS site"),
    )


def find_spanning_edges(events: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return a sparse edge list (``id_a``, ``id_b``) with the same connected components as the full neighbour graph.

    Cells are small enough that all same-day events in a cell are neighbours, so each is linked to the cell's
    representative. Two cells need one edge if any of their events are neighbours. Their representatives are compared
    first. If those are too far apart but other events could be within the threshold, both cells are subdivided and
    their subcells are compared. This yields only a few edges per event and avoids enumerating all pairs in dense areas.
    """
    earth_diameter_m = 2000 * EARTH_RADIUS_KM
    cell_width = (
        earth_diameter_m * math.sin(threshold.metres / earth_diameter_m) / math.sqrt(3)
    )
    members = with_grid_cell(events, cell_width)
    cells = materialize(_get_cell_representatives(members, ["cell"]), "cells")
    multi_event_cells = cells.filter("n_events > 1").selectExpr("cell", "id AS id_b")
    edges = [
        salted_join(
            members, multi_event_cells, ["cell"], spread_by="id", how="inner"
        ).selectExpr("id AS id_a", "id_b")
    ]

    # For each pair of cells, the one with the larger spread determines the search radius.
    representatives = cells.drop("cell", "n_events")
    cell_pairs = _find_candidate_pairs(
        representatives, representatives, threshold, further="2 * spread"
    ).filter("(a.spread, a.id) < (b.spread, b.id)")
    candidates = cell_pairs.selectExpr("a.id AS id_a", "b.id AS id_b", "*")
    while True:
        feasible_pairs = _with_distances(candidates).filter(
            f"distance_m <= {threshold.metres} + ceil(a.spread + b.spread)"
        )
        comparisons = feasible_pairs.selectExpr(
            "id_a",
            "id_b",
            "a.id AS a",
            "b.id AS b",
            f"distance_m <= {threshold.metres} AS linked",
        )
        comparisons = materialize(comparisons, "verdicts")
        edges.append(comparisons.filter("linked").select("id_a", "id_b"))
        unresolved_pairs = comparisons.filter("NOT linked").join(
            edges[-1], ["id_a", "id_b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_by_name(edges)

        cell_width /= _SUBDIVISIONS
        cells_to_split = cells.join(
            unresolved_pairs.selectExpr("explode(array(a, b)) AS id"), "id", "left_semi"
        )
        parents = cells_to_split.selectExpr("cell", "id AS parent")
        members = salted_join(
            members.drop("parent"), parents, ["cell"], spread_by="id", how="inner"
        )
        members = with_grid_cell(materialize(members, "members"), cell_width)
        cells = _get_cell_representatives(members, ["parent", "cell"])
        candidates = unresolved_pairs.withColumnsRenamed(
            {"a": "parent_a", "b": "parent_b"}
        )
        for side in "ab":
            subcells = cells.select(
                F.col("parent").alias(f"parent_{side}"),
                F.struct(*representatives.columns).alias(side),
            )
            candidates = candidates.join(subcells, f"parent_{side}")


def with_grid_cell(events: DataFrame, cell_width: float) -> DataFrame:
    """Add ``cell``: the event's day and its index in a 3D grid of cubes ``cell_width`` metres wide.

    Below the minimum width, each distinct point gets its own cell, which guarantees that subdivision terminates.
    """
    grid_indices = ", ".join(
        f"floor({axis} / {cell_width!r}D) AS {axis}" for axis in _AXES
    )
    cell = F.expr(
        f"struct(day, {'latitude, longitude' if cell_width < _FINEST_CELL_METRES else grid_indices})"
    )
    return _with_cartesian_coordinates(events).withColumn("cell", cell).drop(*_AXES)


def _with_cartesian_coordinates(events: DataFrame) -> DataFrame:
    return events.withColumns(
        dict(zip(_AXES, to_cartesian_metres(F.col("latitude"), F.col("longitude"))))
    )


def _get_cell_representatives(events: DataFrame, keys: list[str]) -> DataFrame:
    """Return each cell's lowest-id event and ``spread``, an upper bound in metres on its distance to the others."""
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in _AXES
    )
    is_point = "min(latitude) = max(latitude) AND min(longitude) = max(longitude)"
    earth_diameter_m = f"{2000 * EARTH_RADIUS_KM}D"
    agg_exprs = (
        "min(struct(id, latitude, longitude, day)) AS leader",
        f"IF({is_point}, 0, {earth_diameter_m} * asin(sqrt({squared_diagonal}) / {earth_diameter_m}) + {_FINEST_CELL_METRES}) AS spread",
        "count(*) AS n_events",
    )
    return (
        _with_cartesian_coordinates(events)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .select("*", "leader.*")
        .drop("leader")
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: ProximityThreshold, further: str = "0"
) -> DataFrame:
    """Return a superset of the pairs ``a``, ``b`` within ``threshold`` plus ``further`` metres.

    ``further`` is a SQL expression evaluated on right rows. Each left event is assigned to one bucket, and each right
    event is replicated to every bucket that could contain a match.
    """
    radius = f"({threshold.metres + 1} + {further})"
    axes = {
        f"_{axis}": (axis, radius, (threshold.metres + 1) * factor)
        for axis, factor in _BUCKET_WIDTH_FACTORS.items()
    }
    axes["_period"] = ("unix_date(day)", threshold.days, 2 * threshold.days + 1)

    bucket_exprs = (
        f"floor({position} / {size}) AS {bucket}"
        for bucket, (position, _, size) in axes.items()
    )
    left_bucketed = _with_cartesian_coordinates(left).selectExpr(
        f"struct({', '.join(left.columns)}) AS a", *bucket_exprs
    )
    right_replicated = _with_cartesian_coordinates(right)
    for bucket, (position, margin, size) in axes.items():
        first, last = (f"floor(({position} {sign} {margin}) / {size})" for sign in "-+")
        right_replicated = right_replicated.withColumn(
            bucket, F.expr(f"explode(sequence({first}, {last}))")
        )
    right_replicated = right_replicated.selectExpr(
        f"struct({', '.join(right.columns)}) AS b", *axes
    )
    pairs = salted_join(
        left_bucketed,
        right_replicated,
        list(axes),
        spread_by="a.id",
        how="inner",
        rows_per_salt=PAIRING_ROWS_PER_SALT,
    )
    return pairs.filter(f"abs(datediff(a.day, b.day)) <= {threshold.days}").select(
        "a", "b"
    )


def _with_distances(pairs: DataFrame) -> DataFrame:
    kilometres = distance_km(
        *(
            F.col(f"{side}.{name}")
            for side in "ab"
            for name in ("latitude", "longitude")
        )
    )
    metres = F.floor(kilometres * 1000 + 0.5).cast("int")
    return pairs.withColumns(
        {"distance_m": metres, "days_apart": F.expr("abs(datediff(a.day, b.day))")}
    )
