"""Approximate report statistics using mergeable sketches: one scan, and only the sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from emberledger.plans.reports import report_log
from emberledger.schemas import ERA_C_REPORTS
from emberledger.scratch import scratch_path
from emberledger.sources.published import KeyedTable
from emberledger.sources.tables import read_table

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4000
# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15

PLACEHOLDER_COLUMNS = ("incident_number", "incident_name", "discovery_date")
PLACEHOLDER_MIN_SHARE = 0.0015
# Tracking this many values keeps the error of each count within 0.03% of the total row count.
_MAX_TRACKED_VALUES = 10_000
# Merge large sketches in two stages, using this many groups, so that no task receives a sketch from every input task.
_N_MERGE_GROUPS = 256


def estimate_area_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate quantiles of the positive areas per era and archive year, and per era overall (null year)."""
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    partial_sketches = _by_merge_group(
        reports.filter("area_km2 > 0"), "era", "data_year"
    ).agg(F.kll_sketch_agg_double("area_km2", QUANTILE_SKETCH_SIZE).alias("sketch"))
    groups = partial_sketches.groupingSets(
        [["era", "data_year"], ["era"]], "era", "data_year"
    )
    return groups.agg(
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    ).select(
        "era",
        "data_year",
        F.kll_sketch_get_n_double("sketch").alias("n"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
            for name, rank in quantiles.items()
        ),
    )


def update_yearly_sketches(reports: DataFrame, path: str) -> DataFrame:
    """Upsert an HLL sketch of incident ids for each archive year in ``reports``, and return all stored years.

    Years missing from ``reports`` are left unchanged, so a new archive can be added without rereading the old ones.
    """
    sketches = reports.groupBy("data_year").agg(
        F.count("*").alias("n_reports"),
        F.hll_sketch_agg("ics_id", SKETCH_BITS).alias("ids"),
    )
    table = KeyedTable(reports.sparkSession, path, keys=["data_year"])
    table.upsert(sketches)
    return table.read(sketches.schema)


def estimate_incident_counts(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct incident counts from one sketch per year."""
    return yearly_sketches.selectExpr(
        "data_year",
        "n_reports",
        "hll_sketch_estimate(ids) AS n_incidents",
        "hll_sketch_estimate(hll_union_agg(ids) OVER (ORDER BY data_year)) AS n_incidents_to_date",
    )


def find_frequent_values(
    reports: DataFrame,
    columns: tuple[str, ...] = PLACEHOLDER_COLUMNS,
    min_share: float = PLACEHOLDER_MIN_SHARE,
) -> DataFrame:
    """Return the non-null values in each of ``columns`` whose estimated share of all rows is at least ``min_share``."""
    k = math.ceil(1 / min_share) * 2
    partial_sketches = _by_merge_group(reports).agg(
        F.count("*").alias("n"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {_MAX_TRACKED_VALUES}) AS {name}")
            for name in columns
        ),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}), {k}) AS top"
    )
    return (
        partial_sketches.unpivot("n", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), top_k)
        .selectExpr("column_name", "n", "inline(top) AS (value, n_rows)")
        .filter(f"value IS NOT NULL AND n_rows >= {min_share!r}D * n")
        .drop("n")
    )


def _by_merge_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "merge_group", F.spark_partition_id() % _N_MERGE_GROUPS
    ).groupBy(*keys, "merge_group")


def approx_report_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of reported area per format and archive year, as a check before a full build."""
    return estimate_area_quantiles(report_log(spark, data_dir))


def approx_distinct_incidents(
    spark: SparkSession, data_dir: str, summaries: str | None = None
) -> DataFrame:
    """Estimate distinct incident counts per archive year and cumulatively."""
    return estimate_incident_counts(
        update_yearly_sketches(
            report_log(spark, data_dir), summaries or scratch_path(spark, "years")
        )
    )


def frequent_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent numbers, names and dates in era C, which indicate placeholders and defaults."""
    return find_frequent_values(read_table(spark, data_dir, ERA_C_REPORTS))
