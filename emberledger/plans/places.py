"""State and county lookups: map era C codes to names, and era B free text to codes.

The county lookup table is joined without a broadcast hint. Spark broadcasts it automatically because its files are
small, and would otherwise fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.numbers import parse_whole
from emberledger.functions.text import normalize_text, trimmed
from emberledger.operators.columns import drop_matching_columns
from emberledger.sources.tables import read_tables

MAX_COUNTY_EDITS = 2


def era_b_state() -> Column:
    """Return the reporting unit's state, falling back to the land ownership state if it is null."""
    return F.nvl("un_ustate", "ownership_state")


def build_state_lookup(fips: DataFrame) -> DataFrame:
    """Return one row per state code to prevent join fan-out."""
    return fips.groupBy("state_code").agg(F.min("state").alias("state"))


def build_county_lookup(fips: DataFrame) -> DataFrame:
    """Return one row per state and county code pair."""
    return drop_matching_columns(fips, "state(_name)?").distinct()


def with_state(reports: DataFrame, fips: DataFrame) -> DataFrame:
    """Add ``state_code`` and ``state`` to era C reports. ``06``, ``6`` and ``6.0`` parse to the same code."""
    parsed = reports.withColumn("state_code", parse_whole(F.col("poo_state_code")))
    return parsed.join(build_state_lookup(fips), "state_code", "left")


def with_places(reports: DataFrame, fips: DataFrame) -> DataFrame:
    """Add state and county codes and names to era C reports."""
    parsed = with_state(reports, fips).withColumn(
        "county_code", parse_whole(F.col("poo_county_code"))
    )
    return parsed.join(build_county_lookup(fips), ["state_code", "county_code"], "left")


def fuzzy_match_counties(
    reports: DataFrame, fips: DataFrame, max_edits: int = MAX_COUNTY_EDITS
) -> DataFrame:
    """Match each era B county spelling to the closest county name in its state by Levenshtein distance.

    Spellings are deduplicated first, and each is compared only with the counties in its own state.
    """
    spellings = (
        reports.filter("county IS NOT NULL")
        .groupBy(era_b_state().alias("state"), F.col("county").alias("county_text"))
        .agg(F.count("*").alias("n_reports"))
        .withColumn("bare_text", _normalize_county_name("county_text"))
    )
    county_struct = F.struct(
        "state_code",
        "county_code",
        "county",
        _normalize_county_name("county").alias("bare"),
    )
    counties_by_state = fips.groupBy("state").agg(
        F.collect_list(county_struct).alias("counties")
    )

    def score_candidate(candidate: Column) -> Column:
        edit_distance = F.levenshtein("bare_text", candidate.bare, max_edits)
        scored = F.struct(
            edit_distance.alias("edit_distance"),
            *(
                candidate[name].alias(name)
                for name in ("state_code", "county_code", "county")
            ),
        )
        return F.when(edit_distance >= 0, scored)

    return (
        spellings.join(counties_by_state, "state", "left")
        .withColumn("best", F.array_min(F.transform("counties", score_candidate)))
        .select(
            "state",
            "county_text",
            "n_reports",
            "best.state_code",
            "best.county_code",
            "best.county",
            "best.edit_distance",
        )
    )


def _normalize_county_name(column: str) -> Column:
    return trimmed(F.regexp_replace(normalize_text(column), r" (?:COUNTY|CO\.)\z", ""))


def report_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the state and county codes of every era C report to names."""
    enriched = with_places(
        *read_tables(spark, data_dir, schemas.ERA_C_REPORTS, schemas.FIPS_CODES)
    )
    return enriched.select("row_id", "state_code", "county_code", "state", "county")


def match_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map era B's free-text counties to county codes, so that they can be compared with era C."""
    return fuzzy_match_counties(
        *read_tables(spark, data_dir, schemas.ERA_B_REPORTS, schemas.FIPS_CODES)
    )
