"""Incrementally load a yearly archive into the published historical table without rereading old reports.

A new report can supersede one of any age, and a new external id can make an existing match ambiguous, so rows from
any year may change. To limit reads, the legacy formats are rebuilt only if they have new rows. For era C the job
stores each incident's latest report in a state table and merges the new year's reports into it.
"""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.operators.sets import diff_rows, union_by_name
from emberledger.plans.formats import DEFAULT_AS_OF, ERA_C, NO_CORRECTIONS, Corrections
from emberledger.plans.historical import (
    ALL_ERAS,
    STORED_COLUMNS,
    build_historical_incidents,
    get_historical_table,
)
from emberledger.schemas import to_ddl
from emberledger.scratch import materialize, scratch_path
from emberledger.sources.published import PublishedTable
from emberledger.sources.tables import Archive, read_archive


def add_year(
    archive: Archive,
    year: int,
    target_path: str,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Update the table at ``target_path`` through archive ``year`` and return the added and removed rows.

    The result equals a full rebuild, provided that the table was built with the same ``corrections`` and that
    earlier years' archives haven't changed. Creates the table if it is missing; skips the rewrite if no row changes.
    """
    table = get_historical_table(archive.spark, target_path)
    existing = table.read(to_ddl(STORED_COLUMNS))
    is_initial_load = not table.exists()
    # A full build doesn't record the last loaded year.
    last_loaded_year = None if corrections.dedupe_eras else table.newest_batch()
    stale_eras = (
        ALL_ERAS
        if last_loaded_year is None
        else _eras_to_rebuild(archive, min(year, last_loaded_year + 1))
    )
    deduplicated_archive = dataclasses.replace(
        archive,
        era_c_reports=_merge_last_era_c_reports(archive, year, table, corrections),
    )
    rebuilt = build_historical_incidents(
        deduplicated_archive,
        datetime.date(year + 1, 1, 1),
        corrections,
        eras=stale_eras,
    )
    if is_initial_load:
        return diff_rows(
            existing.drop("era"), table.replace(rebuilt, batch=year).drop("era")
        )

    is_stale = F.col("era").isin(*stale_eras)
    stale_rows = existing.filter(is_stale)
    rebuilt = materialize(rebuilt, "rebuilt")
    if not diff_rows(stale_rows, rebuilt).isEmpty():
        table.replace(existing.filter(~is_stale).unionByName(rebuilt), batch=year)
    return diff_rows(stale_rows.drop("era"), rebuilt.drop("era"))


def _eras_to_rebuild(archive: Archive, first_new_year: int) -> tuple[str, ...]:
    """Return all eras if any legacy table has new rows, otherwise only era C, whose cutoff advances every year."""
    legacy_tables = (
        archive.era_a_reports,
        archive.era_a_structures,
        archive.era_b_reports,
        archive.era_b_structures,
    )
    late_rows = union_by_name(df.select("data_year") for df in legacy_tables).filter(
        F.col("data_year") >= first_new_year
    )
    return (ERA_C.letter,) if late_rows.isEmpty() else ALL_ERAS


def _merge_last_era_c_reports(
    archive: Archive, year: int, table: PublishedTable, corrections: Corrections
) -> DataFrame:
    """Merge new reports into the latest-report state table. Idempotent, so a failed update is safe to retry."""
    reports = archive.era_c_reports.drop("remarks")
    state_table = PublishedTable(archive.spark, f"{table.path}-last-reports")
    # A table without a batch number comes from a full build, possibly of other input, so the saved state is invalid.
    last_merged_year = (
        None if table.newest_batch() is None else state_table.newest_batch()
    )
    if last_merged_year is not None:
        reports = state_table.read(reports.schema).union(
            reports.filter(F.col("data_year") >= min(year, last_merged_year + 1))
        )
    return state_table.replace(
        ERA_C.last_reports(reports, corrections).select(*reports.columns), batch=year
    )


def add_archive_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF.year - 1
) -> DataFrame:
    """Publish the table through the previous year, incrementally load archive ``year``, and return the changed rows."""
    archive = read_archive(spark, data_dir)
    target_path = scratch_path(spark, "historical")
    add_year(archive.through(year - 1), year - 1, target_path)
    return add_year(archive, year, target_path)
