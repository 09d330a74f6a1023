"""Raw fields alongside their cleaned values, for validating each cleaning rule against newly delivered data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions import geo, numbers, paths, text, times, units
from emberledger.plans.feed import COMPLEX_FLAG_VALUE
from emberledger.plans.formats import ERA_C
from emberledger.plans.places import era_b_state
from emberledger.schemas import (
    ARCHIVE_FILES,
    ERA_A_REPORTS,
    ERA_B_REPORTS,
    ERA_C_REPORTS,
    Table,
)
from emberledger.sources.snapshots import (
    explode_records,
    read_snapshots,
    parse_json_records,
)
from emberledger.sources.tables import read_table


def incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the incident ID from each era C report's ignition year, incident number and name."""
    return ERA_C.identified(read_table(spark, data_dir, ERA_C_REPORTS)).select(
        "row_id", ERA_C.started, ERA_C.number, ERA_C.name, "ics_id"
    )


def normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase era C incident names."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "incident_name",
        name=text.normalize_text("incident_name"),
    )


def stripped_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading zeros from era C incident numbers."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "incident_number",
        stripped=text.without_leading_zeros("incident_number"),
    )


def file_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archive year from each export's path."""
    return _select_raw_and_cleaned(
        spark, data_dir, ARCHIVE_FILES, data_year=paths.archive_year(F.col("file_path"))
    )


def file_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table name from each export's path."""
    return _select_raw_and_cleaned(
        spark, data_dir, ARCHIVE_FILES, table_name=paths.table_name(F.col("file_path"))
    )


def report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse era C report times as timestamps."""
    return _select_raw_and_cleaned(
        spark, data_dir, ERA_C_REPORTS, ERA_C.reported, reported_at=ERA_C.reported_at()
    )


def discovery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's discovery date strings as dates."""
    return _read_feed_fields(spark, data_dir, "discovery_date").withColumn(
        "day", times.parse_date(F.col("discovery_date"))
    )


def ignition_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each era C report's ignition date, its year and the first day of that year."""
    ignition_dates = _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        day=times.parse_timestamp(F.col(ERA_C.started)).cast("date"),
    )
    return ignition_dates.withColumns(
        {"year": F.year("day"), "year_start": F.trunc("day", "year")}
    )


def feed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's costs as numbers."""
    raw_column = "projected_final_im_cost"
    return _read_feed_fields(spark, data_dir, raw_column).withColumn(
        "cost", numbers.parse_number(F.col(raw_column))
    )


def feed_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's fatality counts, truncating them to integers."""
    return _read_feed_fields(spark, data_dir, "fatalities").withColumn(
        "deaths", numbers.parse_truncated(F.col("fatalities"))
    )


def feed_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the greater of each feed record's two injury counts."""
    raw_columns = ("injuries_to_date", "injuries_this_rep_period")
    return _read_feed_fields(spark, data_dir, *raw_columns).withColumn(
        "injuries",
        F.greatest(*(numbers.parse_number(F.col(name)) for name in raw_columns)),
    )


def era_b_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each era B report's unit state, falling back to its land ownership state."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_B_REPORTS,
        "un_ustate",
        "ownership_state",
        state=era_b_state(),
    )


def era_c_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert era C areas from acres to square kilometres."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "curr_incident_area",
        area_km2=units.acres_to_km2(F.col("curr_incident_area")),
    )


def era_b_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert era B areas from their reported unit to square kilometres."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_B_REPORTS,
        "area",
        "area_measurement",
        area_km2=units.km2_from(F.col("area"), F.col("area_measurement")),
    )


def feed_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's coordinates from degrees, minutes and seconds to decimal degrees."""
    raw_df = _read_feed_fields(spark, data_dir, "poo_latitude", "poo_longitude")
    return raw_df.withColumns(
        {
            axis: geo.parse_dms(F.col(f"poo_{axis}"))
            for axis in ("latitude", "longitude")
        }
    )


def era_a_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert era A coordinates from degrees and minutes to decimal degrees."""
    latitude = geo.north_from_minutes(F.col("latdeg"), F.col("latmin"))
    longitude = geo.west_from_minutes(F.col("longdeg"), F.col("longmin"))
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_A_REPORTS,
        "latdeg",
        "latmin",
        "longdeg",
        "longmin",
        latitude=latitude,
        longitude=longitude,
    )


def western_longitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize era C longitudes to negative (western hemisphere) values."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "poo_longitude",
        longitude=geo.to_western_longitude("poo_longitude"),
    )


def era_c_complex_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse era C's single/complex flag as a boolean."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "single_complex_flag",
        is_complex=units.parse_boolean(F.col("single_complex_flag"), yes="C", no="S"),
    )


def feed_complex_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's complex flag as a boolean."""
    return _read_feed_fields(spark, data_dir, "complex_flag").withColumn(
        "is_complex", F.col("complex_flag") == COMPLEX_FLAG_VALUE
    )


def known_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set both era C coordinates to null if either is missing or zero."""
    latitude, longitude = geo.coordinates_or_null(
        F.col("poo_latitude"), F.col("poo_longitude")
    )
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "poo_latitude",
        "poo_longitude",
        latitude=latitude,
        longitude=longitude,
    )


def known_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return era C acreage, replacing zero (the placeholder for unknown) with null."""
    return _select_raw_and_cleaned(
        spark,
        data_dir,
        ERA_C_REPORTS,
        "curr_incident_area",
        acres=numbers.nonzero(F.col("curr_incident_area")),
    )


def _select_raw_and_cleaned(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    *raw_columns: str,
    **cleaned_columns: Column,
) -> DataFrame:
    key_column = next(iter(table.columns))
    return read_table(spark, data_dir, table).select(
        key_column,
        *raw_columns,
        *(expr.alias(name) for name, expr in cleaned_columns.items()),
    )


def _read_feed_fields(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    records = explode_records(
        parse_json_records(
            read_snapshots(spark, data_dir), [name.upper() for name in field_names]
        )
    )
    return records.selectExpr(
        "snapshot_id",
        "record_no",
        *(f"record.{name.upper()} AS {name}" for name in field_names),
    )
