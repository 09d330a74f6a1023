"""Totals and rankings over the corrected historical table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.operators.groups import top_n_per_key
from emberledger.plans.formats import DEFAULT_AS_OF
from emberledger.plans.historical import build_corrected_incidents
from emberledger.schemas import (
    AREA,
    COST,
    DESTROYED,
    FATALITIES,
    FIPS_CODES,
    IGNITION_DATE,
)
from emberledger.scratch import materialize
from emberledger.sources.tables import read_table

# Civilians have been counted separately from responders since 2014.
CIVILIAN_YEARS = range(2014, DEFAULT_AS_OF.year)

_STATE_TOTALS = {
    "area_km2": AREA,
    "destroyed": DESTROYED,
    "fatalities": FATALITIES,
    "cost": COST,
}
_COUNTY_TOTALS = {
    "area_km2": AREA,
    "destroyed": DESTROYED,
    "fatalities_civ": "ics_wildfire_fatalities_civ",
    "evacuation_civ": "ics_wildfire_evacuation_civ",
}
_RANKED_MEASURES = (AREA, DESTROYED, FATALITIES, COST)


def compute_state_totals(incidents: DataFrame) -> DataFrame:
    """Aggregate by state and year, then cube the result to add state, year and grand totals."""
    state_year_totals = incidents.groupBy(
        "ics_state", F.year(IGNITION_DATE).alias("year")
    ).agg(
        F.count("*").alias("n_incidents"),
        F.count_if("ics_complex").alias("n_complexes"),
        *(F.sum(source).alias(name) for name, source in _STATE_TOTALS.items()),
    )
    level = F.expr(
        "elt(int(grouping_id()) + 1, 'state_year', 'state', 'year', 'all') AS level"
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_incidents", "n_complexes", *_STATE_TOTALS)
    )
    return (
        state_year_totals.cube("ics_state", "year")
        .agg(level, *sum_exprs)
        .select("level", *state_year_totals.columns)
    )


def build_county_panel(
    incidents: DataFrame, fips: DataFrame, years: range = CIVILIAN_YEARS
) -> DataFrame:
    """Return totals for every county and year: 0 if it had no incidents, null if none of them reported the measure."""
    county_years = fips.withColumn("year", F.explode(F.lit(list(years))))
    keyed_incidents = incidents.selectExpr(
        "*",
        "ics_state AS state",
        "ics_county AS county",
        f"year({IGNITION_DATE}) AS year",
    )
    totals = keyed_incidents.groupBy("state", "county", "year").agg(
        F.count("*").alias("n"),
        *(F.sum(source).alias(name) for name, source in _COUNTY_TOTALS.items()),
    )
    return county_years.join(totals, ["state", "county", "year"], "left").selectExpr(
        "state_code",
        "county_code",
        "year",
        "nvl(n, 0) AS n_incidents",
        *(f"IF(n IS NULL, 0D, {name}) AS {name}" for name in _COUNTY_TOTALS),
    )


def rank_top_incidents_by_year(incidents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` incidents per year and measure, with their share of the year's total."""
    group_keys = ["year", "measure"]
    incidents_with_year = incidents.withColumn("year", F.year(IGNITION_DATE))
    unpivoted = (
        materialize(incidents_with_year, "incidents")
        .unpivot(
            ["year", "ics_id", "ics_name", "ics_state"],
            list(_RANKED_MEASURES),
            "measure",
            "value",
        )
        .filter("value > 0")
    )
    top_ranked = top_n_per_key(
        unpivoted, group_keys, [F.desc("value"), "ics_id"], limit, rank="rank"
    )
    totals = unpivoted.groupBy(*group_keys).agg(F.sum("value").alias("total"))
    return top_ranked.join(totals, group_keys).selectExpr(
        *group_keys,
        "rank",
        "ics_id",
        "ics_name",
        "ics_state",
        "value",
        "value / total AS share",
    )


def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident counts, burned area, losses and cost by state and year, with subtotals."""
    return compute_state_totals(
        build_corrected_incidents(
            spark,
            data_dir,
            "ics_state",
            IGNITION_DATE,
            "ics_complex",
            *_STATE_TOTALS.values(),
        )
    )


def county_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced county-year panel of wildfire exposure and civilian harm."""
    incidents = build_corrected_incidents(
        spark,
        data_dir,
        "ics_state",
        "ics_county",
        IGNITION_DATE,
        *_COUNTY_TOTALS.values(),
    )
    return build_county_panel(incidents, read_table(spark, data_dir, FIPS_CODES))


def top_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's ten largest, most destructive, deadliest and costliest incidents."""
    return rank_top_incidents_by_year(
        build_corrected_incidents(
            spark,
            data_dir,
            "ics_id",
            "ics_name",
            "ics_state",
            IGNITION_DATE,
            *_RANKED_MEASURES,
        )
    )
