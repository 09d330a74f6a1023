"""A log of all archived reports, and audits of how each incident's latest report is selected."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.text import without_leading_zeros
from emberledger.operators.joins import salted_join
from emberledger.operators.ordered import with_global_row_number
from emberledger.operators.sets import union_by_name
from emberledger.plans.formats import (
    DEFAULT_AS_OF,
    ERA_C,
    ERAS,
    Era,
    nullify_placeholders,
)
from emberledger.schemas import AREA, ERA_C_REPORTS, IGNITION_DATE, LATITUDE, LONGITUDE
from emberledger.scratch import materialize, scratch_path
from emberledger.sources.published import PublishedTable
from emberledger.sources.tables import read_table, read_tables

ReportTables = Mapping[Era, DataFrame]


def read_reports(spark: SparkSession, data_dir: str) -> ReportTables:
    """Read the report tables, keyed by era."""
    return dict(zip(ERAS, read_tables(spark, data_dir, *(era.table for era in ERAS))))


def harmonize_reports(era: Era, reports_df: DataFrame) -> DataFrame:
    """Harmonize one era's reports and add ``reported_at`` and the ``group_key`` that the build deduplicates on."""
    harmonized_df = nullify_placeholders(
        era.measured(era.identified(era.own_rows(reports_df)))
    )
    group_key = (
        without_leading_zeros(era.number) if era.grouped_by_number else F.col("ics_id")
    )
    return harmonized_df.withColumns(
        {"reported_at": era.reported_at(), "group_key": group_key}
    )


def build_report_log(tables: ReportTables) -> DataFrame:
    """Union the reports of all eras with their id, times, area and point of origin."""
    return union_by_name(
        harmonize_reports(era, reports_df).selectExpr(
            "era",
            "row_id",
            "data_year",
            "ics_id",
            f"{IGNITION_DATE} AS ignition_date",
            "reported_at",
            f"{AREA} AS area_km2",
            f"{LATITUDE} AS latitude",
            f"{LONGITUDE} AS longitude",
        )
        for era, reports_df in tables.items()
    )


def trace_lineage(era: Era, reports_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return each report's outcome in the historical build and the row id of the report selected for its group."""
    harmonized_df = harmonize_reports(era, reports_df)
    groups_df = harmonized_df.groupBy("group_key").agg(
        F.count("*").alias("group_size"),
        F.max_by("row_id", F.struct(*era.recency())).alias("winner_row_id"),
    )
    outcome_expr = f"""CASE WHEN row_id != winner_row_id THEN 'superseded' WHEN {IGNITION_DATE} IS NULL THEN 'no_date'
        WHEN {IGNITION_DATE} >= DATE '{era.cutoff(as_of)}' THEN 'past_cutoff' ELSE 'kept' END AS outcome"""
    return salted_join(
        harmonized_df, groups_df, ["group_key"], spread_by="row_id"
    ).selectExpr(
        "era", "row_id", "data_year", "group_size", "winner_row_id", outcome_expr
    )


def find_misordered_groups(era: Era, reports_df: DataFrame) -> DataFrame:
    """Find the groups where the report selected by string ordering isn't the latest by timestamp."""
    harmonized_df = harmonize_reports(era, reports_df)
    report_struct = F.struct("reported_at", "row_id", F.col(AREA).alias("area"))
    candidates_df = harmonized_df.groupBy("group_key").agg(
        F.max_by(report_struct, F.struct(*era.recency())).alias("winner"),
        F.max(report_struct).alias("latest"),
    )
    return candidates_df.filter(
        "latest.reported_at IS NOT NULL AND NOT winner.reported_at <=> latest.reported_at"
    ).selectExpr(
        f"{era.letter!r} AS era",
        "winner.row_id AS winner_row_id",
        "latest.row_id AS true_row_id",
        "winner.reported_at AS winner_time",
        "latest.reported_at AS true_time",
        "winner.area AS winner_area_km2",
        "latest.area AS true_area_km2",
        "IF(winner.reported_at IS NULL, 'no_time', 'text_order') AS cause",
    )


def copies(era: Era, reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports, ignoring provenance columns, and count the copies of each.

    Duplicates are rare, so nearly every row is shuffled. Grouping by a row hash avoids shuffling the full reports.
    """
    agg_exprs = (
        "min(row_id) AS row_id",
        "count(*) AS n_copies",
        "min(data_year) AS first_year",
        "max(data_year) AS last_year",
    )
    return (
        reports_df.groupBy(_row_hash(era.table.exported))
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            f"{era.letter!r} AS era", "row_id", "n_copies", "first_year", "last_year"
        )
    )


def _row_hash(column_types: Mapping[str, str]) -> Column:
    """Return a SHA-256 hash of the given columns that distinguishes rows just as grouping by those columns would."""

    def normalize_column(name: str, data_type: str) -> Column:
        if data_type == "string":
            # Cast to binary, or JSON encoding would map all invalid UTF-8 bytes to the same replacement character.
            return F.col(name).cast("binary")
        # Adding zero normalizes -0.0 to 0.0, so these equal values get the same hash.
        return F.col(name) + 0.0 if data_type == "double" else F.col(name)

    row_struct = F.struct(
        *(normalize_column(name, data_type) for name, data_type in column_types.items())
    )
    return F.unhex(F.sha2(F.to_json(row_struct), 256))


def find_number_collisions(reports_df: DataFrame) -> DataFrame:
    """Find era C numbers shared by several incidents, ignoring leading zeros, and the incident the build keeps."""
    latest_report = F.max(F.struct(*ERA_C.recency(), "inc_identifier")).alias("last")
    normalized_df = reports_df.withColumn(
        "incident_number", without_leading_zeros("incident_number")
    )
    incidents_df = normalized_df.groupBy("incident_number", "inc_identifier").agg(
        F.count("*").alias("n_reports"),
        F.collect_set("data_year").alias("years"),
        latest_report,
    )
    # Explode to one row per incident and year. Incident and report counts use only index 0 to avoid double counting.
    incident_years_df = incidents_df.selectExpr(
        "*", "posexplode(years) AS (index, data_year)"
    )
    number_stats_df = incident_years_df.groupBy("incident_number").agg(
        F.expr("count_if(index = 0 AND inc_identifier IS NOT NULL) AS n_incidents"),
        F.expr("sum(IF(index = 0, n_reports, 0)) AS n_reports"),
        F.expr("size(collect_set(data_year)) AS n_years"),
        F.expr("max(last).inc_identifier AS kept_identifier"),
    )
    return number_stats_df.filter("n_incidents > 1")


def compute_daily_activity(report_log_df: DataFrame) -> DataFrame:
    """Count active, opened and closed incidents for every day from the first report to the last.

    An incident contributes +1 at its first report and -1 at its last, and is carried over on 1 January of each later
    year it spans. The running sum is therefore partitioned by year, with at most 366 rows per window partition.
    """
    report_date = F.col("reported_at").cast("date")
    incidents_df = (
        report_log_df.filter("ignition_date IS NOT NULL")
        .groupBy("ics_id")
        .agg(F.min(report_date).alias("opened"), F.max(report_date).alias("closed"))
    )
    intervals_df = materialize(
        incidents_df.groupBy("opened", "closed").agg(F.count("*").alias("n")), "spans"
    ).dropna()
    interval_years_df = intervals_df.selectExpr(
        "*", "explode(sequence(year(opened), year(closed))) AS year"
    )
    event_dfs = [
        intervals_df.selectExpr("opened AS day", "n AS n_opened"),
        intervals_df.selectExpr("closed AS day", "n AS n_closed"),
        interval_years_df.filter("year > year(opened)").selectExpr(
            "make_date(year, 1, 1) AS day", "n AS n_carried"
        ),
    ]
    calendar_df = (
        intervals_df.agg(F.min("opened").alias("first"), F.max("closed").alias("last"))
        .selectExpr("first", "explode(sequence(0, datediff(last, first))) AS offset")
        .selectExpr("date_add(first, offset) AS day")
    )
    count_exprs = (
        F.expr(f"nvl(sum({name}), 0) AS {name}")
        for name in ("n_opened", "n_closed", "n_carried")
    )
    open_count_expr = "sum(n_carried + n_opened - n_closed) OVER (PARTITION BY year(day) ORDER BY day)"
    daily_counts_df = (
        union_by_name([*event_dfs, calendar_df]).groupBy("day").agg(*count_exprs)
    )
    return daily_counts_df.selectExpr(
        "day", f"{open_count_expr} + n_closed AS n_active", "n_opened", "n_closed"
    )


def report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize every archived report into a single report history table."""
    return build_report_log(read_reports(spark, data_dir))


def report_lineage(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Trace which archived report is selected for each incident and why the others are dropped."""
    return union_by_name(
        trace_lineage(era, reports_df, as_of)
        for era, reports_df in read_reports(spark, data_dir).items()
    )


def latest_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the incidents whose published report isn't their latest because timestamps were compared as strings."""
    return union_by_name(
        find_misordered_groups(era, reports_df)
        for era, reports_df in read_reports(spark, data_dir).items()
    )


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived reports of every era and count the copies of each."""
    return union_by_name(
        copies(era, reports_df)
        for era, reports_df in read_reports(spark, data_dir).items()
    )


def number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the era C numbers shared by several incidents, of which the historical build keeps only one."""
    return find_number_collisions(read_table(spark, data_dir, ERA_C_REPORTS))


def sorted_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the era C reports with a global row number, in the sort order used to select the latest report."""
    numbered_df = with_global_row_number(
        read_table(spark, data_dir, ERA_C_REPORTS), ERA_C.recency(), "position"
    )
    published_df = PublishedTable(
        spark, target or scratch_path(spark, "sorted")
    ).replace(numbered_df)
    return published_df.select(
        "row_id", "position", "incident_number", "last_modified_date"
    )


def active_incidents_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active incidents per day across all three formats."""
    return compute_daily_activity(report_log(spark, data_dir))
