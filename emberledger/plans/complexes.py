"""Assignment of fires to complexes, to avoid double counting in totals.

A complex is several fires managed as one. It reports their combined figures, while their own final reports stay in
the archive. No table lists the members, so membership is inferred: a fire belongs to the nearest larger complex that
started nearby at about the same time and has enough unallocated area. If that complex is full, the next is tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.geo import is_in_coordinate_range
from emberledger.operators.components import component_roots
from emberledger.operators.groups import first_per_key
from emberledger.operators.ordered import sum_so_far, with_running_aggregates
from emberledger.operators.proximity import ProximityThreshold, proximity_join
from emberledger.operators.sets import union_by_name
from emberledger.plans.duplicates import ORIGIN_COLUMNS
from emberledger.plans.historical import build_corrected_incidents
from emberledger.schemas import AREA, COST, DESTROYED, FATALITIES
from emberledger.scratch import materialize

COMPLEX_PROXIMITY = ProximityThreshold(metres=15_000, days=7)

_PROXIMITY_ORDER = ("distance_m", "days_apart")
_TOTAL_COLUMNS = {
    "area_km2": AREA,
    "destroyed": DESTROYED,
    "fatalities": FATALITIES,
    "cost": COST,
}


def resolve_complex_memberships(
    incidents: DataFrame, threshold: ProximityThreshold = COMPLEX_PROXIMITY
) -> DataFrame:
    """Return each incident with its parent complex, its top-level complex and its contribution to totals.

    A member of a complex contributes 0. A top-level complex contributes its own value or, if that is null or lower,
    the sum over its individual fires.
    """
    incidents = materialize(incidents, "incidents")
    parents = materialize(_assign_parents(incidents, threshold), "parents")
    # By descending area, a parent sorts before its members, so a component's first node is its top-level complex.
    edges = parents.selectExpr(
        "struct(-area AS size, id) AS member",
        "struct(-parent_area AS size, parent_id AS id) AS parent",
    )
    roots = component_roots(edges).selectExpr(
        "node.id AS ics_id", "root.id AS top_complex_id"
    )
    members = parents.withColumnRenamed("id", "ics_id").join(roots, "ics_id")
    with_membership = incidents.join(members, "ics_id", "left")
    member_totals = (
        incidents.join(roots, "ics_id")
        .groupBy(F.col("top_complex_id").alias("ics_id"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"sum(IF(ics_complex, NULL, {source})) AS members_{name}")
                for name, source in _TOTAL_COLUMNS.items()
            ),
        )
    )
    return with_membership.join(member_totals, "ics_id", "left").selectExpr(
        "ics_id",
        "ics_complex",
        "parent_id AS complex_id",
        "top_complex_id",
        "distance_m",
        "days_apart",
        "nvl(n, 0) AS n_members",
        *(
            f"IF(parent_id IS NULL, greatest({source}, members_{name}), 0) AS counted_{name}"
            for name, source in _TOTAL_COLUMNS.items()
        ),
    )


def _assign_parents(incidents: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    fires = (
        incidents.selectExpr(*ORIGIN_COLUMNS, f"greatest({AREA}, 0)", "ics_complex")
        .toDF("id", "day", "latitude", "longitude", "area", "is_complex")
        .filter(is_in_coordinate_range(F.col("latitude"), F.col("longitude")))
    )
    unassigned = fires
    complexes = fires.filter("is_complex AND area > 0").withColumn(
        "room", F.col("area")
    )
    assignments = []
    while True:
        proposals = _propose_assignments(unassigned, complexes, threshold)
        assignments.append(proposals.filter("admitted").drop("admitted", "fire"))
        unassigned = proposals.filter("NOT admitted").select("fire.*")
        if unassigned.isEmpty():
            return union_by_name(assignments)
        allocated_area = (
            assignments[-1]
            .groupBy(F.col("parent_id").alias("id"))
            .agg(F.sum("area").alias("used"))
        )
        complexes = complexes.join(allocated_area, "id", "left").withColumn(
            "room", F.expr("greatest(room - nvl(used, 0), 0)")
        )
        complexes = materialize(complexes.drop("used"), "hosts")


def _propose_assignments(
    fires: DataFrame, complexes: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Match each fire to its nearest complex with enough capacity, accepting fires nearest first until one doesn't fit.

    All complexes within the threshold are evaluated, but each task shuffles only its best candidate per fire.
    """
    candidates = (
        proximity_join(fires, complexes, threshold)
        .filter("a.area < b.area AND a.area <= b.room")
        .selectExpr(
            "a AS fire",
            "a.id",
            "a.area",
            "b.id AS parent_id",
            "b.area AS parent_area",
            "b.room",
            *_PROXIMITY_ORDER,
        )
    )
    # Break ties by hash so that equally near complexes fill in parallel rather than one per iteration.
    order_by = [*_PROXIMITY_ORDER, F.xxhash64("id", "parent_id"), "parent_id"]
    nearest = materialize(first_per_key(candidates, ["id"], order_by), "nearest")
    with_cumulative_area = with_running_aggregates(
        nearest,
        ["parent_id"],
        [*_PROXIMITY_ORDER, "id"],
        filled=sum_so_far(F.col("area")),
    )
    return materialize(
        with_cumulative_area.withColumn("admitted", F.expr("filled <= room")).drop(
            "filled", "room"
        ),
        "applications",
    )


def assign_complex_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fires to complexes, including nested complexes, and compute each incident's contribution to totals."""
    return resolve_complex_memberships(
        build_corrected_incidents(
            spark, data_dir, *ORIGIN_COLUMNS, "ics_complex", *_TOTAL_COLUMNS.values()
        )
    )
