"""Individual build steps, for tracing the lineage of a published value or finding where a row was dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.operators.checks import find_violations, filter_valid_keys
from emberledger.operators.columns import drop_matching_columns, project
from emberledger.operators.groups import get_unambiguous_values
from emberledger.operators.sets import retained, upsert
from emberledger.plans import (
    crosswalk,
    current,
    feed,
    ingest,
    losses,
    places,
    quality,
    reports,
)
from emberledger.plans.formats import ERA_A, ERA_B, ERA_C
from emberledger.schemas import (
    AREA,
    IGNITION_DATE,
    INCIDENT_COLUMNS,
    LATITUDE,
    LONGITUDE,
)
from emberledger.scratch import scratch_path
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.exports import read_exports, with_provenance
from emberledger.sources.published import PublishedTable
from emberledger.sources.snapshots import read_snapshots
from emberledger.sources.tables import read_table, read_tables

_IDENTITY_COLUMNS = ("row_id", "ics_id", IGNITION_DATE)


def converted_rows(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2002,
    last_year: int = 2013,
    target: str | None = None,
) -> DataFrame:
    """List the converted rows of all tables in a range of years. Only those years are converted and read."""
    in_year_range = F.col("data_year").between(first_year, last_year)
    archive = ConvertedArchive(spark, target or scratch_path(spark, "converted"))
    archive.convert(
        with_provenance(read_exports(spark, data_dir)).filter(in_year_range)
    )
    return archive.stored_rows().filter(in_year_range)


def converted_casualty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the converted casualty rows with their source file, record number and the year used for code lookup."""
    table = schemas.ERA_C_CASUALTIES
    return (
        ingest.build_converted_archive(spark, data_dir)
        .read_input(table)
        .select("file_path", "record_no", "data_year", *table.expected)
    )


def typed_era_b_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the era B reports with their declared schema."""
    return read_table(spark, data_dir, schemas.ERA_B_REPORTS)


def published_report_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the report log, replacing the previous version, and read it back."""
    return PublishedTable(spark, target or scratch_path(spark, "reports")).replace(
        reports.report_log(spark, data_dir)
    )


def required_era_a_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the era A report columns that the build requires."""
    return read_table(spark, data_dir, schemas.ERA_A_REPORTS).select(
        "row_id", *schemas.ERA_A_REPORTS.required
    )


def optional_era_b_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the era B exports for all years with every expected column, filling missing columns with null."""
    return ingest.parse_table_records(
        read_exports(spark, data_dir),
        schemas.ERA_B_REPORTS,
        schemas.ERA_B_REPORTS.years,
    )


def shareable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text and exact location columns from the era C reports."""
    return drop_matching_columns(
        read_table(spark, data_dir, schemas.ERA_C_REPORTS), "remarks|poo_l.*"
    )


def aligned_structure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the join keys of the era B structure rows to match the report table."""
    return losses.rename_era_b_structure_keys(
        read_table(spark, data_dir, schemas.ERA_B_STRUCTURES)
    )


def keyed_era_c_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each era C report's id and group key. Only the group key strips the incident number's leading zeros."""
    return reports.harmonize_reports(
        ERA_C, read_table(spark, data_dir, ERA_C.table)
    ).select(*_IDENTITY_COLUMNS, "group_key")


def harmonized_era_a_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every era A report to the harmonized columns that can be derived without a join."""
    columns = (
        "ics_id",
        IGNITION_DATE,
        "ics_name",
        AREA,
        LATITUDE,
        LONGITUDE,
        "ics_state",
    )
    reports_df = ERA_A.measured(
        ERA_A.identified(read_table(spark, data_dir, ERA_A.table))
    )
    return project(
        reports_df,
        {"row_id": "bigint"} | {name: INCIDENT_COLUMNS[name] for name in columns},
        {"ics_state": "un_ustate"},
    )


def casualty_codes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each year's fatality, injury and evacuation codes with the number of casualty rows that use them."""
    casualties_df, lookup_df = read_tables(
        spark, data_dir, schemas.ERA_C_CASUALTIES, schemas.LOOKUP_CODES
    )
    join_keys = ["data_year", "cit_identifier"]
    code_counts_df = casualties_df.groupBy(*join_keys).agg(
        F.count("*").alias("n_lines")
    )
    return (
        losses.build_casualty_code_lookup(lookup_df)
        .join(code_counts_df, join_keys, "left")
        .fillna(0, ["n_lines"])
    )


def decoded_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each casualty row with its year's lookup codes, keeping only fatalities, injuries and evacuations."""
    return losses.decode_casualty_rows(
        *read_tables(spark, data_dir, schemas.ERA_C_CASUALTIES, schemas.LOOKUP_CODES)
    )


def counted_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the era C structure rows with a non-null destroyed count."""
    return losses.filter_structures_with_counts(
        read_table(spark, data_dir, schemas.ERA_C_STRUCTURES)
    )


def registered_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the era C incident rows whose IRWIN id is neither null nor empty."""
    return filter_valid_keys(
        read_table(spark, data_dir, schemas.ERA_C_INCIDENTS), "irwin_identifier"
    )


def final_era_a_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest era A reports for fires that started before the format was retired."""
    return ERA_A.final_reports(read_table(spark, data_dir, ERA_A.table)).select(
        *_IDENTITY_COLUMNS
    )


def final_era_c_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest era C reports for fires that started in a completed year."""
    return ERA_C.final_reports(read_table(spark, data_dir, ERA_C.table)).select(
        *_IDENTITY_COLUMNS
    )


def last_era_c_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest report for each era C incident number, before filtering by ignition date."""
    latest_df = ERA_C.last_reports(read_table(spark, data_dir, ERA_C.table))
    return latest_df.select("row_id", "data_year", *ERA_C.table.expected)


def unit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming records that cause their snapshot to be rejected because their area isn't in acres."""
    updates_df = feed.with_snapshot_validation(
        read_snapshots(spark, data_dir)
    ).selectExpr("snapshot_id", "inline(offers)")
    return find_violations(updates_df, F.col("in_acres")).selectExpr(
        "snapshot_id", "index + 1 AS record_no", "ics_id"
    )


def incident_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all dated incidents to one row per measure, including nulls."""
    return quality.unpivot_measures(quality.all_incident_rows(spark, data_dir))


def yearly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale quartiles and outlier fences of the positive values per measure and year."""
    return quality.compute_log_quartiles(
        quality.rank_positive_values(
            quality.compute_distribution(incident_measurements(spark, data_dir))
        )
    )


def last_era_b_reports_with_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each latest era B report to the structure counts of that report only."""
    reports_df, structures_df = read_tables(
        spark, data_dir, schemas.ERA_B_REPORTS, schemas.ERA_B_STRUCTURES
    )
    joined_df = losses.with_era_b_structures(
        ERA_B.last_reports(reports_df), structures_df
    )
    return joined_df.select(*_IDENTITY_COLUMNS, "destroyed", "threatened")


def figures_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the era C structure and casualty counts with a full outer join on report id."""
    return losses.aggregate_era_c_losses(
        *read_tables(
            spark,
            data_dir,
            schemas.ERA_C_STRUCTURES,
            schemas.ERA_C_CASUALTIES,
            schemas.LOOKUP_CODES,
        )
    )


def report_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the state of every era C report."""
    reports_df, fips_df = read_tables(
        spark, data_dir, schemas.ERA_C_REPORTS, schemas.FIPS_CODES
    )
    return places.with_state(reports_df, fips_df).select(
        "row_id", "state_code", "state"
    )


def last_reports_with_outside_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the IRWIN id to each latest era C report."""
    reports_df, incidents_df = read_tables(
        spark, data_dir, schemas.ERA_C_REPORTS, schemas.ERA_C_INCIDENTS
    )
    return crosswalk.with_irwin_id(ERA_C.last_reports(reports_df), incidents_df).select(
        "row_id", "ics_id", "ics_irwin_id"
    )


def retained_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current incidents that are absent from the latest batch of snapshots."""
    return retained(*_build_existing_and_incoming(spark, data_dir), ["ics_id"])


def upserted_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch of snapshots into the existing incidents without writing the result."""
    return upsert(*_build_existing_and_incoming(spark, data_dir), ["ics_id"])


def era_b_structure_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the era B structure rows to the maximum counts per report."""
    return losses.aggregate_era_b_structures(
        read_table(spark, data_dir, schemas.ERA_B_STRUCTURES)
    )


def era_a_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the era A casualty rows to the maximum counts and first county per report."""
    return losses.aggregate_era_a_casualties(
        read_table(
            spark, data_dir, schemas.ERA_B_REPORTS, schemas.ERA_A_CASUALTY_COLUMNS
        )
    )


def civilian_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the civilian casualty counts for each era C report."""
    return drop_matching_columns(losses.casualty_totals(spark, data_dir), ".*_tot")


def total_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined civilian and responder casualty counts for each era C report."""
    return drop_matching_columns(losses.casualty_totals(spark, data_dir), ".*_civ")


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links from incidents to IRWIN ids, deduplicated across years."""
    return (
        crosswalk.get_irwin_links(read_table(spark, data_dir, schemas.ERA_C_INCIDENTS))
        .drop("data_year")
        .distinct()
    )


def unshared_outside_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reverse crosswalk of IRWIN ids that map to exactly one incident."""
    return get_unambiguous_values(
        registered_incidents(spark, data_dir),
        ["irwin_identifier"],
        "incident_identifier",
    )


def _build_existing_and_incoming(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        current.build_current_incidents(snapshots_df)
        for snapshots_df in current.split_by_fetch_time(
            read_snapshots(spark, data_dir), current.DEFAULT_BATCH_START
        )
    ]
