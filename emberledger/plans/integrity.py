"""Data quality checks for the archive: code coverage, referential integrity, era overlap and points of origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.geo import (
    distance_km,
    has_coordinates,
    is_in_coordinate_range,
    to_western_longitude,
)
from emberledger.operators.joins import null_safe_join
from emberledger.operators.quantiles import quantile, value_counts, with_ranks
from emberledger.operators.sets import union_by_name
from emberledger.plans.formats import DEFAULT_AS_OF
from emberledger.plans.historical import build_historical_incidents
from emberledger.plans.losses import CASUALTY_CODE_TYPE, REPORT_ID
from emberledger.plans.places import with_places
from emberledger.plans.timelines import INCIDENT_ID, final_reports
from emberledger.schemas import AREA, DESTROYED, IGNITION_DATE
from emberledger.scratch import materialize
from emberledger.sources.tables import read_archive, read_tables

MAX_COUNTY_DISTANCE_KM = 150

# Each entry is (child table, parent report table, {child key column: parent key column}).
_FOREIGN_KEYS = (
    (
        schemas.ERA_A_STRUCTURES,
        schemas.ERA_A_REPORTS,
        {"ii_event_id": "event_id", "ii_repdate": "repdate"},
    ),
    (
        schemas.ERA_B_STRUCTURES,
        schemas.ERA_B_REPORTS,
        {"im_incident_number": "incident_number", "im_report_date": "report_date"},
    ),
    (schemas.ERA_C_STRUCTURES, schemas.ERA_C_REPORTS, {REPORT_ID: REPORT_ID}),
    (schemas.ERA_C_CASUALTIES, schemas.ERA_C_REPORTS, {REPORT_ID: REPORT_ID}),
)


def check_code_coverage(casualties: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify the casualty codes used each year as defined in that year, defined in another year, or unknown."""
    code_usage = casualties.groupBy("data_year", "cit_identifier").agg(
        F.count("*").alias("n_lines"), F.count_distinct(REPORT_ID).alias("n_reports")
    )
    definitions = lookup.filter(F.col("code_type") == CASUALTY_CODE_TYPE)
    codes = definitions.withColumnRenamed("lucodes_identifier", "cit_identifier")
    codes_by_year = codes.groupBy("data_year", "cit_identifier").agg(
        F.min("code_name").alias("code_name"), F.lit("defined").alias("now")
    )
    codes_any_year = codes.groupBy("cit_identifier").agg(
        F.lit("other_year").alias("ever")
    )
    return (
        code_usage.join(codes_by_year, ["data_year", "cit_identifier"], "left")
        .join(codes_any_year, "cit_identifier", "left")
        .selectExpr(
            *code_usage.columns, "coalesce(now, ever, 'unknown') AS status", "code_name"
        )
    )


def count_orphans(
    child_rows: DataFrame, reports: DataFrame, key_mapping: dict[str, str]
) -> DataFrame:
    """Count a child table's total rows, orphan rows and rows with a null join key, per archive year."""
    # Pre-aggregate so that a hot key contributes only one row per year to the join.
    key_counts = child_rows.groupBy(*key_mapping, "data_year").count()
    parent_keys = reports.selectExpr(
        *(f"{parent} AS {child}" for child, parent in key_mapping.items()),
        "true AS known",
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in key_mapping)
    return (
        null_safe_join(key_counts, parent_keys, list(key_mapping), distinct_right=True)
        .groupBy("data_year")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(known, 0, count)) AS n_orphans"),
            F.expr(f"sum(IF({has_null_key}, count, 0)) AS n_null_key"),
        )
    )


def find_era_overlaps(incidents: DataFrame) -> DataFrame:
    """Return the ids that appear in multiple eras, with statistics showing how their rows differ."""
    agg_exprs = (
        "array_join(sort_array(collect_set(era)), '') AS eras",
        "count(*) AS n_rows",
        f"min({AREA}) AS min_area",
        f"max({AREA}) AS max_area",
        f"min({DESTROYED}) AS min_destroyed",
        f"max({DESTROYED}) AS max_destroyed",
        "int(count(DISTINCT ics_state)) AS n_states",
        # The id starts with the ignition year, so the collected set holds at most 366 dates.
        f"size(collect_set({IGNITION_DATE})) AS n_dates",
    )
    return (
        incidents.groupBy("ics_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("length(eras) > 1")
    )


def find_invalid_origins(
    reports: DataFrame, fips: DataFrame, max_distance_km: float = MAX_COUNTY_DISTANCE_KM
) -> DataFrame:
    """Return incidents whose final point of origin is missing, zero, out of range or far from the county median."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    county_keys = ["state_code", "county_code"]
    invalid_reason = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when(~has_coordinates(latitude, longitude), "zero")
        .when(~is_in_coordinate_range(latitude, longitude), "off_globe")
    )
    origins = with_places(final_reports(reports), fips).withColumns(
        {
            "latitude": F.col("poo_latitude"),
            "longitude": to_western_longitude("poo_longitude"),
        }
    )
    points = materialize(
        origins.select(
            INCIDENT_ID,
            *county_keys,
            "county",
            latitude,
            longitude,
            invalid_reason.alias("flaw"),
        ),
        "points",
    )

    coordinates = points.filter("flaw IS NULL AND county IS NOT NULL").unpivot(
        county_keys, ["latitude", "longitude"], "axis", "value"
    )
    ranked = with_ranks(
        materialize(value_counts(coordinates, [*county_keys, "axis"]), "counts"),
        [*county_keys, "axis"],
    )
    medians = ranked.groupBy(*county_keys, "axis").agg(quantile(0.5).alias("median"))
    county_centres = medians.groupBy(*county_keys).agg(
        *(
            F.expr(f"max(IF(axis = {axis!r}, median, NULL)) AS centre_{axis}")
            for axis in ("latitude", "longitude")
        )
    )
    distance = F.when(
        F.isnull("flaw"),
        distance_km(
            latitude, longitude, F.col("centre_latitude"), F.col("centre_longitude")
        ),
    )
    return (
        points.join(materialize(county_centres, "centres"), county_keys, "left")
        .withColumn("distance_km", distance)
        .filter(F.isnotnull("flaw") | (F.col("distance_km") > max_distance_km))
        .selectExpr(INCIDENT_ID, "nvl(flaw, 'far') AS problem", "distance_km")
    )


def casualty_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the casualty codes used in each archive year and flag those missing from that year's lookup table."""
    return check_code_coverage(
        *read_tables(spark, data_dir, schemas.ERA_C_CASUALTIES, schemas.LOOKUP_CODES)
    )


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the structure and casualty rows that have no parent report, per archive year."""
    required_tables = {
        table.name: table
        for child, parent, _ in _FOREIGN_KEYS
        for table in (child, parent)
    }
    tables = dict(
        zip(required_tables, read_tables(spark, data_dir, *required_tables.values()))
    )
    return union_by_name(
        count_orphans(tables[child.name], tables[parent.name], keys).selectExpr(
            f"{child.name!r} AS child_table", "*"
        )
        for child, parent, keys in _FOREIGN_KEYS
    )


def era_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that appear in more than one format in the historical table."""
    columns = ("ics_id", "era", IGNITION_DATE, AREA, DESTROYED, "ics_state")
    return find_era_overlaps(
        build_historical_incidents(
            read_archive(spark, data_dir), DEFAULT_AS_OF, columns=columns
        )
    )


def misplaced_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag era C incidents whose point of origin is missing, invalid or far from other fires in the same county."""
    return find_invalid_origins(
        *read_tables(spark, data_dir, schemas.ERA_C_REPORTS, schemas.FIPS_CODES)
    )
