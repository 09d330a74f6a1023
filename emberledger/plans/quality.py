"""Yearly data quality profiles of the harmonized tables, used to detect measures broken by a format change.

Losses span many orders of magnitude, so box plot statistics are computed on the logarithms of the positive values.
Tables with one row per measure and year are broadcast: ten measures and four-digit years bound their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.numbers import finite_or_null, positive_or_null
from emberledger.operators.ordered import sum_so_far, with_running_aggregates
from emberledger.operators.quantiles import quantile, value_counts, with_ranks
from emberledger.operators.sets import union_by_name
from emberledger.plans.current import (
    build_current_incidents,
    get_current_table,
    read_current,
    refresh_current,
)
from emberledger.plans.formats import DEFAULT_AS_OF
from emberledger.plans.historical import (
    build_historical,
    build_historical_incidents,
    read_historical,
)
from emberledger.schemas import HISTORICAL_COLUMNS, IGNITION_DATE, MEASURES
from emberledger.scratch import materialize, scratch_path
from emberledger.session import run_concurrently
from emberledger.sources.published import PublishedTable
from emberledger.sources.snapshots import read_snapshots
from emberledger.sources.tables import read_archive

# The first year after each change in the incident reporting format.
FORMAT_CHANGE_YEARS = (2001, 2014, 2024)

# The first and last year in which the casualty measures were recorded. The feed has only the two totals.
RECORDED_YEARS = {
    "ics_wildfire_fatalities_tot": (2002, 9999),
    "ics_wildfire_injuries_tot": (2001, 9999),
    "ics_wildfire_fatalities_civ": (2014, 2024),
    "ics_wildfire_injuries_civ": (2014, 2024),
    "ics_wildfire_evacuation_tot": (2014, 2024),
    "ics_wildfire_evacuation_civ": (2014, 2024),
}
YEAR_WITHOUT_CASUALTY_CODES = 2016

WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point rounding from flagging a value exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-9

GROUP = ["measure", "year"]
_IS_LOW_OUTLIER = f"ln(value) < low_fence - {FENCE_TOLERANCE}"
_IS_HIGH_OUTLIER = f"ln(value) > high_fence + {FENCE_TOLERANCE}"


def union_incident_tables(historical_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union both tables and add a ``source`` column. Columns missing from the current table are null in its rows."""
    tables = {"historical": historical_df, "current": current_df}
    labelled_dfs = (
        df.withColumn("source", F.lit(source)) for source, df in tables.items()
    )
    return union_by_name(labelled_dfs).selectExpr("source", *HISTORICAL_COLUMNS)


def read_incident_rows(
    spark: SparkSession, historical_path: str, current_path: str
) -> DataFrame:
    """Read and union the historical and current tables published at the given paths."""
    if not get_current_table(spark, current_path).exists():
        raise FileNotFoundError(
            f"no current table has been published at {current_path}"
        )
    return union_incident_tables(
        read_historical(spark, historical_path), read_current(spark, current_path)
    )


def unpivot_measures(incidents: DataFrame) -> DataFrame:
    """Return one row per dated incident and measure: ``source``, ``ics_id``, ``year``, ``measure`` and ``value``."""
    dated_df = incidents.filter(f"{IGNITION_DATE} IS NOT NULL").withColumn(
        "year", F.year(IGNITION_DATE)
    )
    return dated_df.unpivot(
        ["source", "ics_id", "year"], list(MEASURES), "measure", "value"
    )


def compute_distribution(values_df: DataFrame) -> DataFrame:
    """Materialize value counts per measure and year. Non-positive and non-finite values are counted as null."""
    return materialize(
        value_counts(
            values_df.withColumn(
                "value", positive_or_null(finite_or_null(F.col("value")))
            ),
            GROUP,
        ),
        "counts",
    )


def rank_positive_values(counts_df: DataFrame) -> DataFrame:
    """Rank the positive values from ``compute_distribution`` within each measure and year."""
    return with_ranks(counts_df.filter("value IS NOT NULL"), GROUP)


def compute_log_quartiles(ranked_df: DataFrame) -> DataFrame:
    """Compute log-scale quartiles and IQR outlier fences per measure and year."""
    probabilities = {"log_q1": 0.25, "log_median": 0.5, "log_q3": 0.75}
    quartiles_df = ranked_df.groupBy(*GROUP).agg(
        *(
            quantile(probability, of="ln(value)").alias(name)
            for name, probability in probabilities.items()
        )
    )
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (log_q3 - log_q1)"
    return quartiles_df.selectExpr(
        "*",
        f"log_q1 - {fence_offset} AS low_fence",
        f"log_q3 + {fence_offset} AS high_fence",
    )


def compute_box_plot_stats(incidents: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per measure and ignition year, reported on the original scale."""
    counts_df = compute_distribution(unpivot_measures(incidents))
    inlier_expr = f"IF({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}, NULL, value)"
    agg_exprs = (
        "sum(IF(value IS NULL, 0, n_equal)) AS n",
        "sum(IF(value IS NULL, n_equal, 0)) AS n_excluded",
        "exp(max(log_q1)) AS q1",
        "exp(max(log_median)) AS median",
        "exp(max(log_q3)) AS q3",
        f"least(exp(max(log_q1)), min({inlier_expr})) AS whisker_low",
        f"greatest(exp(max(log_q3)), max({inlier_expr})) AS whisker_high",
        f"sum(IF({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}, n_equal, 0)) AS n_outliers",
    )
    with_fences_df = counts_df.join(
        F.broadcast(compute_log_quartiles(rank_positive_values(counts_df))),
        GROUP,
        "left",
    )
    return with_fences_df.groupBy(*GROUP, _period().alias("period")).agg(
        *map(F.expr, agg_exprs)
    )


def outliers(incidents: DataFrame) -> DataFrame:
    """Return the values outside the IQR fences, each with its side (low or high) and the fence it crosses."""
    values_df = materialize(
        unpivot_measures(incidents).filter(finite_or_null(F.col("value")) > 0), "values"
    )
    fences_df = compute_log_quartiles(
        rank_positive_values(compute_distribution(values_df))
    )
    return (
        values_df.join(F.broadcast(fences_df), GROUP)
        .filter(f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}")
        .selectExpr(
            *values_df.columns,
            f"IF({_IS_LOW_OUTLIER}, 'low', 'high') AS side",
            f"exp(IF({_IS_LOW_OUTLIER}, low_fence, high_fence)) AS fence",
        )
    )


def trimmed_ranges(incidents: DataFrame) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, and return the range of the remaining values.

    The values are ranked once. A group's remaining values always have consecutive ranks, so an iteration needs no
    sort: one scan looks up their quartiles and another counts the values outside the fences. The state
    between iterations is one row per measure and year.
    """
    ranked_df = materialize(
        rank_positive_values(compute_distribution(unpivot_measures(incidents))), "ranks"
    )
    remaining_df = ranked_df.withColumns(
        {"n_start": F.col("n"), "n_dropped_low": F.lit(0).cast("bigint")}
    )
    agg_exprs = (
        "max(n_start) AS n_start",
        "max(n) AS n_before",
        f"max(n_dropped_low) + sum(IF({_IS_LOW_OUTLIER}, n_equal, 0)) AS n_dropped_low",
        f"sum(IF({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}, 0, n_equal)) AS n_kept",
        f"min(IF({_IS_LOW_OUTLIER}, NULL, value)) AS lowest",
        f"max(IF({_IS_HIGH_OUTLIER}, NULL, value)) AS highest",
    )
    result_dfs = []
    while True:
        with_fences_df = remaining_df.join(
            F.broadcast(compute_log_quartiles(remaining_df)), GROUP
        )
        state_df = materialize(
            with_fences_df.groupBy(*GROUP).agg(*map(F.expr, agg_exprs)), "state"
        )
        converged_df = state_df.filter("n_kept = n_before")
        result_dfs.append(
            converged_df.selectExpr(
                *GROUP,
                "n_start AS n",
                "n_kept",
                f"{len(result_dfs)} AS n_rounds",
                "lowest",
                "highest",
            )
        )
        unconverged_df = state_df.filter("n_kept < n_before")
        if unconverged_df.isEmpty():
            return union_by_name(result_dfs)
        inliers_df = ranked_df.join(F.broadcast(unconverged_df), GROUP).filter(
            "value BETWEEN lowest AND highest"
        )
        remaining_df = inliers_df.withColumns(
            {"n_below": F.expr("n_below - n_dropped_low"), "n": F.col("n_kept")}
        )


def yearly_shifts(incidents: DataFrame) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov distance between consecutive years' positive values, per measure."""
    counts_df = compute_distribution(unpivot_measures(incidents)).filter(
        "value IS NOT NULL"
    )
    current_year_df = counts_df.selectExpr(
        *GROUP, "value", "n_equal AS now", "0L AS before"
    )
    paired_years_df = current_year_df.union(
        counts_df.selectExpr("measure", "year + 1", "value", "0L", "n_equal")
    )
    sample_sizes_df = (
        paired_years_df.groupBy(*GROUP)
        .agg(F.sum("now").alias("n"), F.sum("before").alias("n_previous"))
        .filter("n > 0 AND n_previous > 0")
    )
    frequencies_df = paired_years_df.groupBy(*GROUP, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    running_totals = {
        f"up_to_{name}": sum_so_far(F.col(name)) for name in ("now", "before")
    }
    cumulative_df = with_running_aggregates(
        materialize(frequencies_df, "steps"), GROUP, ["value"], **running_totals
    )
    return (
        cumulative_df.join(F.broadcast(sample_sizes_df), GROUP)
        .groupBy(*sample_sizes_df.columns)
        .agg(
            F.expr("max(abs(up_to_now / n - up_to_before / n_previous)) AS ks_distance")
        )
        .withColumn("at_format_change", F.col("year").isin(*FORMAT_CHANGE_YEARS))
    )


def completeness(incidents: DataFrame) -> DataFrame:
    """Compute each column's non-null count and fill rate per source and year."""
    columns = [
        name for name in HISTORICAL_COLUMNS if name not in ("ics_id", IGNITION_DATE)
    ]
    non_null_counts_df = incidents.groupBy(
        "source", F.year(IGNITION_DATE).alias("year")
    ).agg(
        F.count("*").alias("n_rows"),
        *(F.expr(f"count({name}) AS {name}") for name in columns),
    )
    return non_null_counts_df.unpivot(
        ["source", "year", "n_rows"], columns, "column_name", "n_filled"
    ).selectExpr(
        "source",
        "year",
        "column_name",
        "n_rows",
        "n_filled",
        "n_filled / n_rows AS filled_share",
    )


def findings(incidents: DataFrame) -> DataFrame:
    """Return data quality findings for review, labelled ``outlier``, ``value_in_gap`` or ``new_gap``.

    A gap is a year in which a measure has no values. Known gaps are years whose format didn't record the measure.
    """
    values_df = unpivot_measures(incidents)
    is_known_gap = _is_known_gap()
    new_gaps_df = (
        values_df.filter(~is_known_gap)
        .groupBy(*GROUP)
        .agg(F.count("value").alias("n"))
        .filter("n = 0")
    )
    unexpected_values_df = values_df.filter(is_known_gap & F.isnotnull("value"))
    findings_by_type = {
        "outlier": outliers(incidents),
        "value_in_gap": unexpected_values_df,
        "new_gap": new_gaps_df,
    }
    findings_df = union_by_name(
        df.withColumn("finding", F.lit(finding_type))
        for finding_type, df in findings_by_type.items()
    )
    return findings_df.select("finding", *GROUP, "source", "ics_id", "value", "fence")


def _is_known_gap() -> Column:
    gap_conditions = (
        f"measure = '{measure}' AND (year NOT BETWEEN {first_year} AND {last_year} OR year = {YEAR_WITHOUT_CASUALTY_CODES})"
        for measure, (first_year, last_year) in RECORDED_YEARS.items()
    )
    return F.expr(" OR ".join(gap_conditions))


def _period() -> Column:
    return F.expr(
        " + ".join(["1", *(f"int(year >= {year})" for year in FORMAT_CHANGE_YEARS)])
    )


def all_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the historical and current tables and union them without deduplicating."""
    historical_df = build_historical_incidents(
        read_archive(spark, data_dir), DEFAULT_AS_OF
    )
    return union_incident_tables(
        historical_df, build_current_incidents(read_snapshots(spark, data_dir))
    )


def publish_and_read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical and current tables and read both back."""
    target_paths = {
        build_historical: scratch_path(spark, "historical"),
        refresh_current: scratch_path(spark, "current"),
    }
    run_concurrently(
        spark, lambda job: job(spark, data_dir, target_paths[job]), target_paths
    )
    return read_incident_rows(spark, *target_paths.values())


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical and current tables and compute yearly box plot statistics for their ten measures."""
    return compute_box_plot_stats(publish_and_read_incidents(spark, data_dir))


def audit_published_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish both tables, then write a report of their outliers, undocumented gaps and values in known gaps."""
    findings_table = PublishedTable(spark, target or scratch_path(spark, "findings"))
    return findings_table.replace(findings(publish_and_read_incidents(spark, data_dir)))


def yearly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outliers for each measure and year with their incident ids."""
    return outliers(all_incident_rows(spark, data_dir))


def plausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a plausible range for each measure and year by iteratively removing outliers."""
    return trimmed_ranges(all_incident_rows(spark, data_dir))


def format_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year distribution drift of each measure."""
    return yearly_shifts(all_incident_rows(spark, data_dir))


def yearly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each harmonized column per source and year."""
    return completeness(all_incident_rows(spark, data_dir))
