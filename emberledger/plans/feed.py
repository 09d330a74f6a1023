"""Flatten, harmonize and validate live feed records before they are merged into the current table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.geo import parse_dms
from emberledger.functions.numbers import parse_number, parse_truncated
from emberledger.functions.text import incident_id
from emberledger.functions.times import truncate_to_month, parse_date, parse_timestamp
from emberledger.functions.units import acres_to_km2
from emberledger.operators.columns import compute_once
from emberledger.schemas import (
    AREA,
    COST,
    DESTROYED,
    FATALITIES,
    FEED_KEYS,
    IGNITION_DATE,
    INCIDENT_COLUMNS,
    INJURIES,
    LATITUDE,
    LONGITUDE,
    THREATENED,
)
from emberledger.scratch import materialize, scratch_path
from emberledger.sources.rejects import report_rejects
from emberledger.sources.snapshots import (
    key_usage,
    explode_records,
    read_snapshots,
    parse_json_records,
)

FEED_AREA_UNIT = "Acres"
COMPLEX_FLAG_VALUE = "X"


def in_acres(record: Column) -> Column:
    """Return whether a record's area unit exactly matches ``FEED_AREA_UNIT``. Never null."""
    return record["DISP_INC_AREA_UNIT"].eqNullSafe(FEED_AREA_UNIT)


def identified(records: DataFrame) -> DataFrame:
    """Add the ignition date, ``ics_id`` and ``submitted_at``, derived from the ``record`` column."""
    with_ignition_date = records.withColumn(
        IGNITION_DATE, parse_date(F.col("record.DISCOVERY_DATE"))
    )
    return with_ignition_date.withColumns(
        {
            "ics_id": incident_id(
                IGNITION_DATE, "record.INCIDENT_NUMBER", "record.INCIDENT_NAME"
            ),
            "submitted_at": parse_timestamp(F.col("record.SUBMITTED_DATE")),
        }
    )


def with_harmonized_columns(records: DataFrame) -> DataFrame:
    """Add the remaining harmonized columns to rows with a ``record`` and its ``ics_id``.

    This does most of the parsing, so jobs call it after dropping superseded records.
    """

    def get_field(key: str) -> Column:
        return F.col(f"record.{key}")

    def get_number(key: str) -> Column:
        return parse_number(get_field(key))

    return records.withColumns(
        {
            IGNITION_DATE: parse_date(get_field("DISCOVERY_DATE")),
            FATALITIES: parse_truncated(get_field("FATALITIES")).cast("double"),
            INJURIES: F.greatest(
                get_number("INJURIES_TO_DATE"), get_number("INJURIES_THIS_REP_PERIOD")
            ),
            "ics_name": get_field("INCIDENT_NAME"),
            AREA: acres_to_km2(get_number("DISP_INC_AREA")),
            DESTROYED: get_number("STRUCTURES_DESTROYED_COUNT"),
            THREATENED: get_number("STRUCTURES_THREATENED_COUNT"),
            LATITUDE: parse_dms(get_field("POO_LATITUDE")),
            LONGITUDE: parse_dms(get_field("POO_LONGITUDE")),
            "ics_state": get_field("STATE"),
            "ics_county": get_field("POO_COUNTY"),
            COST: get_number("PROJECTED_FINAL_IM_COST"),
            "ics_complex": get_field("COMPLEX_FLAG") == COMPLEX_FLAG_VALUE,
        }
    )


def parse_feed_records(snapshots: DataFrame) -> DataFrame:
    """Parse and harmonize all records in the readable snapshots."""
    return with_harmonized_columns(
        identified(explode_records(parse_json_records(snapshots)))
    )


def with_snapshot_validation(snapshots: DataFrame) -> DataFrame:
    """Validate each snapshot, adding ``records``, ``offers``, ``n_wrong_unit`` and ``status``.

    ``offers`` identifies the snapshot's updates: the last record per incident, ordered by the raw submission time
    string. A snapshot is accepted only if all its updates report their area in acres. Each snapshot is a single
    row, so no shuffle is needed.
    """

    def build_sort_key(record: Column, index: Column) -> Column:
        submitted = record["SUBMITTED_DATE"]
        ics_id = incident_id(
            parse_date(record["DISCOVERY_DATE"]),
            record["INCIDENT_NUMBER"],
            record["INCIDENT_NAME"],
        )
        return F.struct(
            ics_id.alias("ics_id"),
            submitted.isNull().alias("undated"),
            submitted.alias("submitted"),
            index.alias("index"),
            in_acres(record).alias("in_acres"),
        )

    ranked = compute_once(
        parse_json_records(snapshots),
        _ranked=F.sort_array(F.transform("records", build_sort_key)),
    )
    latest_per_id = F.expr(
        "filter(_ranked, (entry, i) -> NOT entry.ics_id <=> get(_ranked, i + 1).ics_id)"
    )
    status = "CASE WHEN records IS NULL THEN 'unreadable' WHEN n_wrong_unit > 0 THEN 'wrong_unit' ELSE 'accepted' END"
    return (
        compute_once(ranked, offers=latest_per_id)
        .drop("_ranked")
        .withColumn(
            "n_wrong_unit",
            F.expr("bigint(array_size(filter(offers, offer -> NOT offer.in_acres)))"),
        )
        .withColumn("status", F.expr(status))
    )


def get_updates_with_status(snapshots: DataFrame) -> DataFrame:
    """Return one row per accepted update, with its ``ics_id`` and ``record``.

    A snapshot without accepted updates yields one row with both set to null. Every row includes its snapshot's id,
    fetch time, dispatch area and ``status``, so one pass over the JSON serves both the merge and the report of
    rejected snapshots.
    """
    updates_expr = "transform(offers, offer -> struct(offer.ics_id AS ics_id, records[offer.index] AS record))"
    return with_snapshot_validation(snapshots).selectExpr(
        "snapshot_id",
        "fetched_at",
        "dispatch_area",
        "status",
        f"inline_outer(IF(status = 'accepted', {updates_expr}, NULL))",
    )


def get_accepted_updates(snapshots: DataFrame) -> DataFrame:
    """Return the updates from accepted snapshots: at most one per snapshot and ``ics_id``."""
    return (
        get_updates_with_status(snapshots).filter("ics_id IS NOT NULL").drop("status")
    )


def summarize_snapshot_validation(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's validation status with its record, incident and wrong-unit counts."""
    return with_snapshot_validation(snapshots).selectExpr(
        "snapshot_id",
        "status",
        "bigint(array_size(records)) AS n_records",
        "bigint(array_size(offers)) AS n_incidents",
        "n_wrong_unit",
    )


def extract_raw_records(snapshots: DataFrame, rejects: str) -> DataFrame:
    """Extract each record's declared keys as strings, in feed order. Report unreadable snapshots to ``rejects``."""
    parsed = parse_json_records(snapshots).withColumn(
        "readable", F.isnotnull("records")
    )
    fields = (f"record.{key} AS {key.lower()}" for key in FEED_KEYS)
    flattened = materialize(
        explode_records(parsed, keep_empty=True).selectExpr(
            "snapshot_id", "record_no", "fetched_at", *fields, "readable"
        )
    )
    unreadable = flattened.filter("NOT readable").selectExpr(
        "snapshot_id", "fetched_at", "'unreadable' AS status"
    )
    report_rejects(
        unreadable, rejects, keys=["snapshot_id"], what="unreadable snapshots"
    )
    return flattened.filter("record_no IS NOT NULL").drop("readable")


def count_monthly_key_usage(snapshots: DataFrame) -> DataFrame:
    """Count the records in which each JSON key is populated, null or absent, per month.

    Records are pre-aggregated by key pattern, so only the few distinct patterns are exploded.
    """
    records = explode_records(parse_json_records(snapshots, keys=None))
    month = truncate_to_month(F.col("fetched_at"))
    usage = key_usage(F.col("record"))
    patterns = records.groupBy(month.alias("month"), usage.alias("usage")).count()
    # Keep the last occurrence of a duplicate key. Each pattern also gets an entry with a null ``filled`` per declared
    # key, which includes those keys even if they were never sent and provides the month's record count.
    sent_keys = "filter(usage, (entry, i) -> NOT array_contains(slice(usage.key, i + 2, size(usage)), entry.key))"
    declared_keys = ", ".join(
        f"named_struct('key', {key!r}, 'filled', boolean(NULL))" for key in FEED_KEYS
    )
    counts = (
        patterns.selectExpr(
            "month", "count", f"inline({sent_keys} || array({declared_keys}))"
        )
        .groupBy("month", F.col("key").alias("json_key"))
        .agg(
            F.expr("sum(IF(filled, count, 0)) AS n_filled"),
            F.expr("sum(IF(NOT filled, count, 0)) AS n_null"),
            F.expr("sum(IF(filled IS NULL, count, 0)) AS n_records"),
        )
    )
    return counts.selectExpr(
        "month",
        "json_key",
        "n_records > 0 AS declared",
        "n_filled",
        "n_null",
        "max(n_records) OVER (PARTITION BY month) - n_filled - n_null AS n_absent",
    )


def scan_json_snapshots(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Flatten the downloaded snapshots into a raw table of records, reporting any unreadable snapshots."""
    return extract_raw_records(
        read_snapshots(spark, data_dir), rejects or scratch_path(spark, "unreadable")
    )


def harmonize_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every feed record to the harmonized schema."""
    return parse_feed_records(read_snapshots(spark, data_dir)).selectExpr(
        "snapshot_id", "record_no", *INCIDENT_COLUMNS
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot can be merged, with the reason for any rejection."""
    return summarize_snapshot_validation(read_snapshots(spark, data_dir))


def feed_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's JSON key usage by month to detect schema drift."""
    return count_monthly_key_usage(read_snapshots(spark, data_dir))
