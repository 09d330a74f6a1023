"""Build the historical table: one harmonized row per archived incident, taken from its latest report."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.units import parse_boolean
from emberledger.operators.checks import filter_valid_keys
from emberledger.operators.columns import project
from emberledger.operators.joins import null_safe_join
from emberledger.operators.sets import union_by_name
from emberledger.plans import losses
from emberledger.plans.crosswalk import with_irwin_id
from emberledger.plans.formats import (
    ALL_CORRECTIONS,
    DEFAULT_AS_OF,
    ERA_A,
    ERA_B,
    ERA_C,
    NO_CORRECTIONS,
    Corrections,
    nullify_placeholders,
)
from emberledger.plans.places import era_b_state, with_places
from emberledger.schemas import (
    COST,
    DESTROYED,
    FATALITIES,
    HISTORICAL_COLUMNS,
    INCIDENT_COLUMNS,
    INJURIES,
    THREATENED,
    to_ddl,
)
from emberledger.scratch import scratch_path
from emberledger.session import run_concurrently
from emberledger.sources.published import PublishedTable
from emberledger.sources.tables import Archive, read_archive, read_table, read_tables

STORED_COLUMNS = HISTORICAL_COLUMNS | {"era": "string"}
ALL_ERAS = (ERA_A.letter, ERA_B.letter, ERA_C.letter)

_CASUALTY_COLUMNS = {
    f"ics_wildfire_{kind}_{population}": f"{kind}_{population}"
    for kind in losses.CASUALTY_KINDS
    for population in ("civ", "tot")
}
_STRUCTURE_COLUMNS = {DESTROYED: "destroyed", THREATENED: "threatened"}
_ERA_A_CASUALTY_COLUMNS = {
    FATALITIES: "fatalities",
    INJURIES: "injuries",
    COST: "est_final_costs",
    "ics_county": "county",
}


def build_era_a_incidents(
    reports: DataFrame,
    structures: DataFrame,
    era_b_reports: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    columns: dict[str, str] = INCIDENT_COLUMNS,
) -> DataFrame:
    """Harmonize the 1999-2002 format. A child table is joined only if one of ``columns`` comes from it."""
    latest_reports = ERA_A.final_reports(reports, corrections=corrections)
    join_keys = [ERA_A.number, ERA_A.reported]
    if columns.keys() & _STRUCTURE_COLUMNS:
        latest_reports = null_safe_join(
            latest_reports, losses.aggregate_era_a_structures(structures), join_keys
        )
    if columns.keys() & _ERA_A_CASUALTY_COLUMNS:
        latest_reports = null_safe_join(
            latest_reports, losses.aggregate_era_a_casualties(era_b_reports), join_keys
        )
    return project(
        latest_reports,
        columns,
        {"ics_state": "un_ustate"} | _STRUCTURE_COLUMNS | _ERA_A_CASUALTY_COLUMNS,
    )


def build_era_b_incidents(
    reports: DataFrame,
    structures: DataFrame,
    corrections: Corrections = NO_CORRECTIONS,
    columns: dict[str, str] = INCIDENT_COLUMNS,
) -> DataFrame:
    """Harmonize the 2002-2013 format. The structures table is joined only if one of ``columns`` comes from it."""
    latest_reports = ERA_B.final_reports(reports, corrections=corrections)
    if columns.keys() & _STRUCTURE_COLUMNS:
        latest_reports = losses.with_era_b_structures(latest_reports, structures)
    column_mapping = {
        FATALITIES: "fatalities",
        INJURIES: "injuries_to_date",
        COST: "est_final_costs",
        "ics_state": era_b_state(),
        "ics_county": "county",
        "ics_complex": parse_boolean(F.col("complex"), yes="Y", no="N"),
    }
    return project(latest_reports, columns, column_mapping | _STRUCTURE_COLUMNS)


def era_c_incidents(
    reports: DataFrame,
    structures: DataFrame,
    casualties: DataFrame,
    incidents: DataFrame,
    lookup: DataFrame,
    fips: DataFrame,
    as_of: datetime.date,
    corrections: Corrections = NO_CORRECTIONS,
    columns: dict[str, str] = HISTORICAL_COLUMNS,
) -> DataFrame:
    """Harmonize the format in use since 2013, through the last complete year before ``as_of``."""
    # Differently padded incident numbers form separate groups but can produce duplicate rows.
    # Deduplicating them requires all columns, not just the requested ones.
    required_columns = (
        columns if corrections.key_by_id else HISTORICAL_COLUMNS | columns
    )
    latest_reports = ERA_C.final_reports(reports, as_of, corrections)
    if required_columns.keys() & (_STRUCTURE_COLUMNS | _CASUALTY_COLUMNS):
        latest_reports = null_safe_join(
            latest_reports,
            losses.aggregate_era_c_losses(structures, casualties, lookup),
            [losses.REPORT_ID],
        )
    if "ics_irwin_id" in required_columns:
        latest_reports = with_irwin_id(latest_reports, incidents)
    if required_columns.keys() & {"ics_state", "ics_county"}:
        latest_reports = with_places(latest_reports, fips)
    column_mapping = {
        COST: "projected_final_im_cost",
        "ics_state": "state",
        "ics_county": "county",
        "ics_complex": parse_boolean(F.col("single_complex_flag"), yes="C", no="S"),
    }
    harmonized = project(
        latest_reports,
        required_columns,
        column_mapping | _STRUCTURE_COLUMNS | _CASUALTY_COLUMNS,
    )
    return (
        harmonized
        if corrections.key_by_id
        else harmonized.distinct().selectExpr(*columns)
    )


def build_historical_incidents(
    archive: Archive,
    as_of: datetime.date,
    corrections: Corrections = NO_CORRECTIONS,
    columns: Sequence[str] = tuple(STORED_COLUMNS),
    eras: Sequence[str] = ALL_ERAS,
) -> DataFrame:
    """Union the incidents from ``eras`` and replace placeholder zeros with null.

    Catalyst cannot eliminate an unused null-safe join, so request fewer ``columns`` to avoid scanning the child
    tables.
    """
    required_columns = (
        "ics_id",
        "era",
        schemas.AREA,
        schemas.LATITUDE,
        schemas.LONGITUDE,
    )
    column_types = {
        name: dtype
        for name, dtype in STORED_COLUMNS.items()
        if name in columns or name in required_columns
    }
    builders = {
        "A": lambda: build_era_a_incidents(
            archive.era_a_reports,
            archive.era_a_structures,
            archive.era_b_reports,
            corrections,
            column_types,
        ),
        "B": lambda: build_era_b_incidents(
            archive.era_b_reports, archive.era_b_structures, corrections, column_types
        ),
        "C": lambda: era_c_incidents(
            archive.era_c_reports,
            archive.era_c_structures,
            archive.era_c_casualties,
            archive.era_c_incidents,
            archive.lookup_codes,
            archive.fips_codes,
            as_of,
            corrections,
            column_types,
        ),
    }
    era_dfs = run_concurrently(archive.spark, lambda era: builders[era](), eras)
    incidents = filter_valid_keys(
        nullify_placeholders(union_by_name(era_dfs)), "ics_id"
    )
    if corrections.dedupe_eras:
        era_rank = F.rank().over(Window.partitionBy("ics_id").orderBy(F.desc("era")))
        incidents = incidents.withColumn("_rank", era_rank).filter("_rank = 1")
    return incidents.selectExpr(*columns)


def get_historical_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the published table, partitioned by era so its files contain only the 19 harmonized columns."""
    return PublishedTable(spark, path, partition_by=["era"])


def read_historical(spark: SparkSession, path: str) -> DataFrame:
    """Read the 19 harmonized columns and ``era`` from the table published at ``path``."""
    table = get_historical_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"no historical table has been published at {path}")
    return table.read(to_ddl(STORED_COLUMNS))


def build_corrected_incidents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Build the given historical columns for analysis, with all corrections applied and one row per ``ics_id``."""
    return build_historical_incidents(
        read_archive(spark, data_dir),
        DEFAULT_AS_OF,
        ALL_CORRECTIONS,
        columns or tuple(STORED_COLUMNS),
    )


def harmonize_era_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 1999-2002 format and return one harmonized row per incident."""
    reports, structures = read_tables(
        spark, data_dir, schemas.ERA_A_REPORTS, schemas.ERA_A_STRUCTURES
    )
    casualties = read_table(
        spark,
        data_dir,
        schemas.ERA_B_REPORTS,
        also_required=schemas.ERA_A_CASUALTY_COLUMNS,
    )
    return build_era_a_incidents(reports, structures, casualties)


def harmonize_era_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2002-2013 format and return one harmonized row per incident."""
    return build_era_b_incidents(
        *read_tables(spark, data_dir, schemas.ERA_B_REPORTS, schemas.ERA_B_STRUCTURES)
    )


def harmonize_era_c(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Read the format in use since 2013 and return harmonized incidents."""
    tables = read_tables(
        spark,
        data_dir,
        schemas.ERA_C_REPORTS,
        schemas.ERA_C_STRUCTURES,
        schemas.ERA_C_CASUALTIES,
        schemas.ERA_C_INCIDENTS,
        schemas.LOOKUP_CODES,
        schemas.FIPS_CODES,
    )
    return era_c_incidents(*tables, as_of)


def build_historical(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Build the historical table from all three formats, publish it at ``target`` and return it as stored."""
    incidents = build_historical_incidents(
        read_archive(spark, data_dir), as_of, corrections
    )
    return (
        get_historical_table(spark, target or scratch_path(spark, "historical"))
        .replace(incidents)
        .drop("era")
    )


def build_historical_corrected(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the historical table with all corrections applied: one row per ``ics_id``, with its ``era``."""
    incidents = build_corrected_incidents(spark, data_dir)
    return get_historical_table(
        spark, target or scratch_path(spark, "historical")
    ).replace(incidents)
