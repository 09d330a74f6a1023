"""Duplicate detection and clustering: one fire entered several times, or several fires from one storm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.geo import is_in_coordinate_range
from emberledger.functions.text import normalize_text, trimmed, without_leading_zeros
from emberledger.functions.times import parse_timestamp
from emberledger.operators.columns import compute_once
from emberledger.operators.components import component_roots, with_component
from emberledger.operators.joins import salted_join
from emberledger.operators.proximity import (
    ProximityThreshold,
    find_neighbour_pairs,
    find_spanning_edges,
)
from emberledger.operators.similarity import find_similar_pairs
from emberledger.plans.historical import build_corrected_incidents
from emberledger.schemas import IGNITION_DATE, LATITUDE, LONGITUDE
from emberledger.scratch import materialize
from emberledger.sources.tables import read_tables

CLUSTER_PROXIMITY = ProximityThreshold(metres=5000, days=2)
NAME_SIMILARITY_THRESHOLD = 0.5
SIMILAR_NAME_MAX_DAYS = 3

ORIGIN_COLUMNS = ("ics_id", IGNITION_DATE, LATITUDE, LONGITUDE)
_PAIR_COLUMN_RENAMES = {"id_a": "ics_id_a", "id_b": "ics_id_b"}


def ignitions(incidents: DataFrame) -> DataFrame:
    """Materialize ``id``, ``day``, ``latitude`` and ``longitude`` for incidents with valid origin coordinates."""
    events = incidents.select(*ORIGIN_COLUMNS).toDF(
        "id", "day", "latitude", "longitude"
    )
    return materialize(
        events.filter(is_in_coordinate_range(F.col("latitude"), F.col("longitude"))),
        "ignitions",
    )


def find_nearby_ignitions(
    incidents: DataFrame, threshold: ProximityThreshold = CLUSTER_PROXIMITY
) -> DataFrame:
    """Return every pair of incidents whose origins and ignition dates are within ``threshold``."""
    return find_neighbour_pairs(ignitions(incidents), threshold).withColumnsRenamed(
        _PAIR_COLUMN_RENAMES
    )


def cluster_ignitions(
    incidents: DataFrame, threshold: ProximityThreshold = CLUSTER_PROXIMITY
) -> DataFrame:
    """Assign each incident with valid coordinates to a cluster: a connected component of nearby ignitions."""
    events = ignitions(incidents)
    members = with_component(
        events,
        "id",
        component_roots(find_spanning_edges(events, threshold)),
        "cluster_id",
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.min("day").alias("first_ignition"),
        F.max("day").alias("last_ignition"),
    )
    return salted_join(members, clusters, ["cluster_id"], spread_by="id").selectExpr(
        "id AS ics_id", *clusters.columns
    )


def find_similar_name_pairs(
    incidents: DataFrame,
    threshold: float = NAME_SIMILARITY_THRESHOLD,
    max_days: int = SIMILAR_NAME_MAX_DAYS,
) -> DataFrame:
    """Return pairs of similarly named incidents in the same state that started within ``max_days`` of each other."""
    names = incidents.filter("ics_state IS NOT NULL AND ics_name IS NOT NULL").select(
        "ics_id", "ics_state", IGNITION_DATE, normalize_text("ics_name")
    )
    texts = materialize(names.toDF("id", "block", "day", "text"), "names")
    return find_similar_pairs(texts, threshold, max_days).withColumnsRenamed(
        _PAIR_COLUMN_RENAMES
    )


def find_linked_groups(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Map each era C incident id to the smallest id in its connected component.

    Ids are connected by a shared match key: the IRWIN id, or the discovery year, number and name. Each id is linked
    only to the smallest id with the same key, which avoids generating all pairs.
    """
    key_variants = reports.select(
        "inc_identifier", "discovery_date", "incident_number", "incident_name"
    ).distinct()
    natural_key = F.array(
        F.year(parse_timestamp(F.col("discovery_date"))).cast("string"),
        without_leading_zeros(trimmed("incident_number")),
        normalize_text("incident_name"),
    )
    report_keys = compute_once(key_variants, parts=natural_key).selectExpr(
        "inc_identifier AS id", "parts"
    )
    match_keys = report_keys.union(
        incidents.select(
            "incident_identifier", F.array(normalize_text("irwin_identifier"))
        )
    )
    complete_key_expr = "IF(forall(parts, part -> part != ''), parts, NULL) AS evidence"
    match_keys = materialize(
        match_keys.filter("id IS NOT NULL")
        .selectExpr("id", complete_key_expr)
        .distinct(),
        "claims",
    )

    valid_keys = match_keys.filter("evidence IS NOT NULL")
    shared_keys = (
        valid_keys.groupBy("evidence")
        .agg(F.min("id").alias("smallest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    edges = salted_join(
        valid_keys, shared_keys, ["evidence"], spread_by="id", how="inner"
    ).select("id", "smallest")
    roots = component_roots(edges)
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    members = with_component(
        match_keys.select("id").distinct(), "id", roots, "group_id"
    )
    return salted_join(members, group_sizes, ["group_id"], spread_by="id").selectExpr(
        "id AS inc_identifier", "group_id", "nvl(size, 1) AS group_size"
    )


def nearby_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of incidents that started close together in space and time."""
    return find_nearby_ignitions(
        build_corrected_incidents(spark, data_dir, *ORIGIN_COLUMNS)
    )


def fire_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents into connected components of ignitions that are close in space and time."""
    return cluster_ignitions(
        build_corrected_incidents(spark, data_dir, *ORIGIN_COLUMNS)
    )


def similar_incident_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate incidents with a changed or misspelt name."""
    return find_similar_name_pairs(
        build_corrected_incidents(
            spark, data_dir, "ics_id", IGNITION_DATE, "ics_name", "ics_state"
        )
    )


def link_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common group id to duplicate era C incidents."""
    return find_linked_groups(
        *read_tables(spark, data_dir, schemas.ERA_C_REPORTS, schemas.ERA_C_INCIDENTS)
    )
