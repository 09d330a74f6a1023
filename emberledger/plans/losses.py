"""Aggregate structure and casualty rows into one row of loss metrics per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.operators.groups import (
    max_for_flag,
    first_non_null,
    last_per_key,
    max_per_column,
)
from emberledger.operators.joins import null_safe_join, salted_join, full_outer_join_all
from emberledger.plans.formats import ERA_B
from emberledger.sources.tables import read_table, read_tables

REPORT_ID = "inc209r_identifier"

# The lookup table's code_type for casualties, and the code_name of each tracked casualty kind.
CASUALTY_CODE_TYPE = "CASUALTY_ILLNESS_TYPE"
CASUALTY_KINDS = {
    "fatalities": "Fatalities",
    "injuries": "With Injuries/Illness",
    "evacuation": "Evacuated",
}
PUBLIC, RESPONDER = "P", "R"


def aggregate_era_a_structures(structures: DataFrame) -> DataFrame:
    """Return the maximum destroyed and threatened structure counts per era A report, computed independently."""
    renamed = structures.withColumnsRenamed(
        {
            "ii_event_id": "event_id",
            "ii_repdate": "repdate",
            "dcount": "destroyed",
            "tcount": "threatened",
        }
    )
    return renamed.groupBy("event_id", "repdate").agg(
        *max_per_column("destroyed", "threatened")
    )


def aggregate_era_a_casualties(era_b_reports: DataFrame) -> DataFrame:
    """Aggregate casualties, cost and county per era A report. These are stored in the early years of era B's table."""
    era_a_rows = era_b_reports.filter(f"data_year <= {schemas.ERA_A_LAST_YEAR}")
    return (
        era_a_rows.withColumnsRenamed(
            {"incident_number": "event_id", "report_date": "repdate"}
        )
        .groupBy("event_id", "repdate")
        .agg(
            *max_per_column("fatalities", "injuries", "est_final_costs"),
            first_non_null(F.col("county"), F.col("row_id")).alias("county"),
        )
    )


def rename_era_b_structure_keys(structures: DataFrame) -> DataFrame:
    """Return era B structure rows with their join keys renamed to match the report table."""
    return ERA_B.own_rows(structures).withColumnsRenamed(
        {"im_incident_number": "incident_number", "im_report_date": "report_date"}
    )


def aggregate_era_b_structures(structures: DataFrame) -> DataFrame:
    """Return the maximum destroyed and threatened structure counts per era B report, computed independently."""
    return (
        rename_era_b_structure_keys(structures)
        .groupBy("incident_number", "report_date")
        .agg(*max_per_column("destroyed", "threatened"))
    )


def with_era_b_structures(reports: DataFrame, structures: DataFrame) -> DataFrame:
    """Add structure counts to each era B report, without forward-filling from earlier reports."""
    return null_safe_join(
        reports,
        aggregate_era_b_structures(structures),
        ["incident_number", "report_date"],
    )


def filter_structures_with_counts(structures: DataFrame) -> DataFrame:
    """Keep era C structure rows with a non-null destroyed count."""
    return structures.filter("qty_destroyed IS NOT NULL")


def aggregate_era_c_structures(structures: DataFrame) -> DataFrame:
    """Select the row with the most structures destroyed per era C report. Both counts come from that row."""
    max_destroyed_rows = last_per_key(
        filter_structures_with_counts(structures),
        [REPORT_ID],
        ["qty_destroyed", "row_id"],
    )
    return max_destroyed_rows.selectExpr(
        REPORT_ID,
        "row_id",
        "qty_destroyed AS destroyed",
        "qty_threatened_72 AS threatened",
    )


def build_casualty_code_lookup(lookup: DataFrame) -> DataFrame:
    """Return one row per year and tracked casualty code, with a boolean column for each casualty kind."""
    tracked_codes = lookup.filter(
        (F.col("code_type") == CASUALTY_CODE_TYPE)
        & F.col("code_name").isin(*CASUALTY_KINDS.values())
    )
    return tracked_codes.groupBy(
        "data_year", F.col("lucodes_identifier").alias("cit_identifier")
    ).agg(
        *(
            F.expr(f"bool_or(code_name = {name!r}) AS is_{kind}")
            for kind, name in CASUALTY_KINDS.items()
        )
    )


def decode_casualty_rows(casualties: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep and flag rows of the tracked casualty kinds. Codes are renumbered yearly, so the year is a join key."""
    return casualties.join(
        build_casualty_code_lookup(lookup), ["data_year", "cit_identifier"]
    )


def aggregate_era_c_casualties(casualties: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute civilian (``_civ``) and civilian plus responder (``_tot``) counts per era C report and casualty kind."""
    quantity = F.col("qty_to_date")
    flag = F.col("responder_public_flag")
    agg_exprs = (
        max_for_flag(quantity, flag, flag_value, among=F.col(f"is_{kind}")).alias(
            f"{kind}_{flag_value}"
        )
        for kind in CASUALTY_KINDS
        for flag_value in (PUBLIC, RESPONDER)
    )
    select_exprs = (
        expr
        for kind in CASUALTY_KINDS
        for expr in (
            f"{kind}_{PUBLIC} AS {kind}_civ",
            f"{kind}_{PUBLIC} + {kind}_{RESPONDER} AS {kind}_tot",
        )
    )
    return (
        decode_casualty_rows(casualties, lookup)
        .groupBy(REPORT_ID)
        .agg(*agg_exprs)
        .selectExpr(REPORT_ID, *select_exprs)
    )


def aggregate_era_c_losses(
    structures: DataFrame, casualties: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Full outer join the structure and casualty aggregates on report id."""
    return full_outer_join_all(
        [
            aggregate_era_c_structures(structures).drop("row_id"),
            aggregate_era_c_casualties(casualties, lookup),
        ],
        [REPORT_ID],
    )


def join_reports_with_losses(reports: DataFrame, losses: DataFrame) -> DataFrame:
    """Full outer join reports to their loss metrics. Orphan losses have ``has_report`` set to false."""
    report_keys = reports.select("row_id", REPORT_ID, "inc_identifier")
    joined = salted_join(
        report_keys, losses, [REPORT_ID], spread_by="row_id", how="full"
    )
    return joined.selectExpr(
        *report_keys.columns,
        "row_id IS NOT NULL AS has_report",
        *losses.drop(REPORT_ID).columns,
    )


def worst_structure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return structure counts per era C report, taken from its row with the most structures destroyed."""
    return aggregate_era_c_structures(
        read_table(spark, data_dir, schemas.ERA_C_STRUCTURES)
    )


def casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute civilian and total fatalities, injuries and evacuations per era C report."""
    return aggregate_era_c_casualties(
        *read_tables(spark, data_dir, schemas.ERA_C_CASUALTIES, schemas.LOOKUP_CODES)
    )


def assemble_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all loss metrics to every era C report, keeping losses that have no matching report."""
    reports, *loss_tables = read_tables(
        spark,
        data_dir,
        schemas.ERA_C_REPORTS,
        schemas.ERA_C_STRUCTURES,
        schemas.ERA_C_CASUALTIES,
        schemas.LOOKUP_CODES,
    )
    return join_reports_with_losses(reports, aggregate_era_c_losses(*loss_tables))
