"""Crosswalk from era C incidents to their ids in the external IRWIN registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.text import normalize_text, without_leading_zeros
from emberledger.operators.groups import get_unambiguous_values
from emberledger.operators.joins import null_safe_join, salted_join
from emberledger.schemas import ERA_C_INCIDENTS
from emberledger.sources.tables import read_table

_INCIDENT_KEYS = ["incident_identifier", "incident_number"]


def get_unambiguous_links(incidents: DataFrame) -> DataFrame:
    """Return the incidents that have exactly one IRWIN id across all years."""
    return get_unambiguous_values(
        get_irwin_links(incidents), _INCIDENT_KEYS, "irwin_identifier"
    )


def with_irwin_id(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``ics_irwin_id`` to era C reports, joining on incident id and incident number without leading zeros."""
    links = get_unambiguous_links(incidents).toDF(
        "inc_identifier", "_number", "ics_irwin_id"
    )
    keyed_reports = reports.withColumn(
        "_number", without_leading_zeros("incident_number")
    )
    return null_safe_join(keyed_reports, links, ["inc_identifier", "_number"]).drop(
        "_number"
    )


def find_conflicting_links(incidents: DataFrame) -> DataFrame:
    """Return each IRWIN id of incidents that have several, flagging conflicts caused only by case and padding."""
    links = (
        get_irwin_links(incidents)
        .groupBy(*_INCIDENT_KEYS, "irwin_identifier")
        .agg(
            F.min("data_year").alias("first_year"),
            F.max("data_year").alias("last_year"),
        )
    )
    normalized_id = normalize_text("irwin_identifier")
    conflicts = (
        links.groupBy(*_INCIDENT_KEYS)
        .agg(
            F.count("*").alias("n_ids"),
            (F.min(normalized_id) == F.max(normalized_id)).alias("spelling_only"),
        )
        .filter("n_ids > 1")
    )
    return salted_join(
        links, conflicts, _INCIDENT_KEYS, spread_by="irwin_identifier", how="inner"
    ).select(
        *_INCIDENT_KEYS,
        "irwin_identifier",
        "n_ids",
        "first_year",
        "last_year",
        "spelling_only",
    )


def get_irwin_links(incidents: DataFrame) -> DataFrame:
    """Return the rows with a non-null IRWIN id, stripping leading zeros from the incident number."""
    return incidents.filter("irwin_identifier IS NOT NULL").withColumn(
        "incident_number", without_leading_zeros("incident_number")
    )


def build_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk of unambiguous links from incidents to IRWIN ids."""
    return get_unambiguous_links(read_table(spark, data_dir, ERA_C_INCIDENTS))


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links that the crosswalk drops as ambiguous."""
    return find_conflicting_links(read_table(spark, data_dir, ERA_C_INCIDENTS))
