"""Era C incident timelines, built from all reports in chronological order.

One placeholder incident is refiled all year, every year, which skews the incident key. To avoid sending all of an
incident's reports to one task, these jobs pre-aggregate by day or split their windows into smaller partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.geo import has_coordinates, to_western_longitude
from emberledger.functions.numbers import positive_or_null
from emberledger.functions.times import epoch_seconds
from emberledger.operators.columns import compute_once
from emberledger.operators.groups import last_per_key
from emberledger.operators.joins import salted_join
from emberledger.operators.ordered import (
    last_before,
    last_so_far,
    with_running_aggregates,
)
from emberledger.plans import losses
from emberledger.plans.formats import ERA_C
from emberledger.plans.losses import REPORT_ID
from emberledger.scratch import materialize
from emberledger.sources.tables import read_table, read_tables

INCIDENT_ID = "inc_identifier"
TIME_ORDER = ("reported_at", "row_id")


def with_report_time(reports: DataFrame) -> DataFrame:
    """Add ``reported_at``, which is null if the report's timestamp can't be parsed."""
    return compute_once(reports, reported_at=ERA_C.reported_at())


def get_timestamped_reports(reports: DataFrame) -> DataFrame:
    """Add ``reported_at`` and keep the reports that have an incident id and a valid timestamp."""
    return with_report_time(reports).filter(
        f"{INCIDENT_ID} IS NOT NULL AND reported_at IS NOT NULL"
    )


def final_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each incident, with all its columns."""
    return last_per_key(get_timestamped_reports(reports), [INCIDENT_ID], TIME_ORDER)


def summarize_timelines(reports: DataFrame) -> DataFrame:
    """Return each incident's first and final report, longest gap between reports and peak area."""
    # Both aggregations are bounded: at most 86,400 distinct timestamps per day, then one row per incident and day.
    daily_stats = (
        get_timestamped_reports(reports)
        .withColumns(
            {
                "second": epoch_seconds(F.col("reported_at")),
                "acres": F.col("curr_incident_area"),
            }
        )
        .groupBy(INCIDENT_ID, F.expr("date(reported_at) AS day"))
        .agg(
            F.count("*").alias("n_reports"),
            F.expr("min(struct(reported_at, row_id)) AS first"),
            F.expr("max(struct(reported_at, row_id, acres)) AS final"),
            F.expr(
                "max(IF(acres IS NULL, NULL, struct(acres, -second, reported_at))) AS peak"
            ),
            F.expr("sort_array(collect_set(second)) AS seconds"),
        )
    )
    intraday_gap = (
        "array_max(transform(seconds, (second, i) -> second - get(seconds, i - 1)))"
    )
    # The timestamp arrays are dropped before the shuffle sends all of an incident's daily rows to one task.
    daily_gaps = daily_stats.selectExpr(
        "*",
        f"{intraday_gap} AS gap",
        "seconds[0] AS opens",
        "array_max(seconds) AS closes",
    )
    interday_gap = f"opens - lag(closes) OVER (PARTITION BY {INCIDENT_ID} ORDER BY day)"
    return (
        daily_gaps.drop("seconds")
        .withColumn(
            "gap", F.expr(f"greatest(gap, {interday_gap}, IF(n_reports > 1, 0, NULL))")
        )
        .groupBy(INCIDENT_ID)
        .agg(
            F.expr("sum(n_reports) AS n_reports"),
            F.expr("min(first).row_id AS first_row_id"),
            F.expr("min(first).reported_at AS first_at"),
            F.expr("max(final).row_id AS final_row_id"),
            F.expr("max(final).reported_at AS final_at"),
            F.expr("max(gap) AS longest_gap_seconds"),
            F.expr("max(peak).acres AS peak_acres"),
            F.expr("max(peak).reported_at AS peak_at"),
            F.expr("max(final).acres AS final_acres"),
        )
    )


def forward_fill_reports(reports: DataFrame) -> DataFrame:
    """Forward-fill area, cost and location within each incident, and count the filled values per report."""
    latitude = F.col("poo_latitude")
    longitude = F.col("poo_longitude")
    point = F.struct(
        latitude.alias("latitude"), to_western_longitude(longitude).alias("longitude")
    )
    value_exprs = {
        "acres": positive_or_null(F.col("curr_incident_area")),
        "cost": positive_or_null(F.col("projected_final_im_cost")),
        "point": F.when(has_coordinates(latitude, longitude), point),
    }
    reported_columns = (
        value.alias(f"own_{name}") for name, value in value_exprs.items()
    )
    unfilled = materialize(
        get_timestamped_reports(reports).select(
            INCIDENT_ID, *TIME_ORDER, *reported_columns
        ),
        "reports",
    )
    filled = with_running_aggregates(
        unfilled,
        [INCIDENT_ID],
        TIME_ORDER,
        **{name: last_so_far(F.col(f"own_{name}")) for name in value_exprs},
    )
    n_filled = " + ".join(
        f"int(own_{name} IS NULL AND {name} IS NOT NULL)" for name in value_exprs
    )
    return filled.selectExpr(
        "row_id",
        INCIDENT_ID,
        "acres",
        "cost",
        "point.latitude",
        "point.longitude",
        f"{n_filled} AS n_filled",
    )


def compute_daily_growth(reports: DataFrame) -> DataFrame:
    """Compute each incident's end-of-day area and growth rate for every day it reported a positive area."""
    reports_with_area = (
        get_timestamped_reports(reports)
        .filter("curr_incident_area > 0")
        .selectExpr("*", "date(reported_at) AS report_day")
    )
    daily_areas = last_per_key(
        reports_with_area, [INCIDENT_ID, "report_day"], TIME_ORDER
    ).selectExpr(
        INCIDENT_ID,
        "report_day",
        "unix_date(report_day) AS day",
        "curr_incident_area AS acres",
    )
    window_spec = f"PARTITION BY {INCIDENT_ID} ORDER BY day"
    gap_days = f"day - lag(day) OVER ({window_spec})"
    return daily_areas.selectExpr(
        INCIDENT_ID,
        "report_day",
        "acres",
        f"{gap_days} AS gap_days",
        f"(acres - lag(acres) OVER ({window_spec})) / ({gap_days}) AS acres_per_day",
        f"last(acres) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND 7 PRECEDING) AS acres_week_before",
    )


def find_undercounted_incidents(reports: DataFrame, structures: DataFrame) -> DataFrame:
    """Find incidents whose final report's largest destroyed-structure line item is null or below their peak total."""
    report_totals = (
        losses.filter_structures_with_counts(structures)
        .filter(f"{REPORT_ID} IS NOT NULL")
        .groupBy(REPORT_ID, "structure_type")
        .agg(F.max("qty_destroyed").alias("line"))
        .groupBy(REPORT_ID)
        .agg(F.max("line").alias("line"), F.sum("line").alias("total"))
    )
    incidents = (
        salted_join(
            get_timestamped_reports(reports),
            report_totals,
            [REPORT_ID],
            spread_by="row_id",
        )
        .groupBy(INCIDENT_ID)
        .agg(
            F.max(F.struct(*TIME_ORDER, "line", "total")).alias("final"),
            F.max("total").alias("peak_total"),
        )
        .selectExpr(
            INCIDENT_ID,
            "final.line AS final_line",
            "final.total AS final_total",
            "peak_total",
        )
    )
    return incidents.filter(
        "peak_total > 0 AND (final_line IS NULL OR final_line < peak_total)"
    )


def find_decreasing_totals(reports: DataFrame, casualty_totals: DataFrame) -> DataFrame:
    """Find reports whose cumulative casualty total is below the incident's previous total of the same kind."""
    reports_with_id = get_timestamped_reports(reports).filter(
        f"{REPORT_ID} IS NOT NULL"
    )
    casualty_columns = [
        F.col(f"{kind}_tot").alias(kind) for kind in losses.CASUALTY_KINDS
    ]
    totals = (
        salted_join(
            reports_with_id,
            casualty_totals,
            [REPORT_ID],
            spread_by="row_id",
            how="inner",
        )
        .unpivot([INCIDENT_ID, *TIME_ORDER], casualty_columns, "kind", "total")
        .filter("total IS NOT NULL")
    )
    previous = last_before(F.struct("row_id", "total"))
    totals_with_previous = with_running_aggregates(
        materialize(totals, "totals"),
        [INCIDENT_ID, "kind"],
        TIME_ORDER,
        previous=previous,
    )
    return totals_with_previous.filter("total < previous.total").selectExpr(
        "row_id",
        "kind",
        INCIDENT_ID,
        "total",
        "previous.row_id AS previous_row_id",
        "previous.total AS previous_total",
    )


def incident_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each era C incident's report history."""
    return summarize_timelines(read_table(spark, data_dir, schemas.ERA_C_REPORTS))


def fill_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing areas, costs and locations in era C reports from the same incident's earlier reports."""
    return forward_fill_reports(read_table(spark, data_dir, schemas.ERA_C_REPORTS))


def daily_fire_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series of each incident's area and growth from era C reports."""
    return compute_daily_growth(read_table(spark, data_dir, schemas.ERA_C_REPORTS))


def structure_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose destroyed count is too low because only one line item of the final report is used."""
    return find_undercounted_incidents(
        *read_tables(spark, data_dir, schemas.ERA_C_REPORTS, schemas.ERA_C_STRUCTURES)
    )


def falling_casualty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose cumulative casualty total decreased."""
    reports, casualties, lookup = read_tables(
        spark,
        data_dir,
        schemas.ERA_C_REPORTS,
        schemas.ERA_C_CASUALTIES,
        schemas.LOOKUP_CODES,
    )
    return find_decreasing_totals(
        reports, losses.aggregate_era_c_casualties(casualties, lookup)
    )
