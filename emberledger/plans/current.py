"""The current table: this season's incidents, merged from feed snapshots and retained after they leave the feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.operators.checks import ValidationError, assert_all
from emberledger.operators.columns import project
from emberledger.operators.groups import last_per_key
from emberledger.operators.sets import upsert
from emberledger.plans import feed
from emberledger.plans.formats import nullify_placeholders
from emberledger.plans.historical import build_corrected_incidents
from emberledger.schemas import HISTORICAL_COLUMNS, INCIDENT_COLUMNS, LONGITUDE, to_ddl
from emberledger.scratch import materialize, scratch_path, staged
from emberledger.sources.published import KeyedTable, PublishedTable
from emberledger.sources.rejects import rejects_path, report_rejects
from emberledger.sources.snapshots import (
    explode_records,
    read_snapshots,
    parse_json_records,
)

# Each stored row records its source snapshot, so that streaming jobs can detect late-arriving snapshots.
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
STORED_COLUMNS = INCIDENT_COLUMNS | {
    "fetched_at": "timestamp_ntz",
    "snapshot_id": "bigint",
}
_REPORT_ORDER = ("submitted_at", *SNAPSHOT_ORDER, "record_no")

DEFAULT_BATCH_START = datetime.datetime(2025, 8, 1)


def get_current_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path``, keyed by ``ics_id`` with the latest snapshot taking precedence."""
    return KeyedTable(
        spark,
        path,
        keys=["ics_id"],
        precedence=[F.desc(name) for name in SNAPSHOT_ORDER],
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the fourteen harmonized columns at ``path``. The result is empty if nothing has been merged yet."""
    return (
        get_current_table(spark, path)
        .read(to_ddl(STORED_COLUMNS))
        .drop(*SNAPSHOT_ORDER)
    )


def split_by_fetch_time(
    snapshots: DataFrame, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the snapshots into those fetched before ``cutoff`` and those fetched at or after it."""
    is_earlier = F.expr(f"fetched_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
    return snapshots.filter(is_earlier), snapshots.filter(~is_earlier)


def get_latest_updates(offers: DataFrame) -> DataFrame:
    """Return the latest update per incident, harmonized. Equivalent to upserting the snapshots in order."""
    return feed.with_harmonized_columns(
        last_per_key(offers, ["ics_id"], SNAPSHOT_ORDER)
    ).selectExpr(*STORED_COLUMNS)


def build_current_incidents(snapshots: DataFrame) -> DataFrame:
    """Build the current table from the given snapshots only, without persisting it."""
    return get_latest_updates(feed.get_accepted_updates(snapshots)).drop(
        *SNAPSHOT_ORDER
    )


def quarantine_rejected_snapshots(validated: DataFrame, target: str) -> DataFrame:
    """Report the rejected snapshots from ``feed.get_updates_with_status`` and return the latest accepted updates."""
    rejected = validated.filter("status != 'accepted'").select(
        *SNAPSHOT_ORDER, "dispatch_area", "status"
    )
    report_rejects(
        rejected, rejects_path(target), keys=["snapshot_id"], what="refused snapshots"
    )
    return get_latest_updates(validated.filter("ics_id IS NOT NULL"))


def require_accepted(validated: DataFrame) -> None:
    """Fail if any snapshot has a ``status`` other than accepted."""
    assert_all(
        validated.select("snapshot_id", "status"),
        F.expr("status = 'accepted'"),
        "a snapshot was refused",
    )


def upsert_updates(validated: DataFrame, target: str, batch: int) -> None:
    """Upsert a batch from ``feed.get_updates_with_status`` into ``target``. Later snapshots take precedence."""
    table = get_current_table(validated.sparkSession, target)
    updates = quarantine_rejected_snapshots(validated, target)
    _read_compatible_rows(table, updates)
    table.upsert(updates, batch)


def merge_snapshots(
    snapshots: DataFrame, target: str, strict: bool = False
) -> DataFrame:
    """Upsert the accepted snapshots into the table at ``target``, creating it if needed, and return it.

    With ``strict``, any rejected snapshot fails the run before anything is written.
    """
    table = get_current_table(snapshots.sparkSession, target)
    with staged(feed.get_updates_with_status(snapshots)) as validated:
        if strict:
            require_accepted(validated)
        updates = quarantine_rejected_snapshots(validated, target)
        merged = (
            upsert(_read_compatible_rows(table, updates), updates, ["ics_id"])
            if table.exists()
            else updates
        )
        return table.replace(merged).drop(*SNAPSHOT_ORDER)


def merge_with_actions(snapshots: DataFrame, target: str) -> DataFrame:
    """Like ``merge_snapshots``, with an ``action`` per incident: inserted, updated, unchanged or retained."""
    table = get_current_table(snapshots.sparkSession, target)
    values = f"struct({', '.join(INCIDENT_COLUMNS)})"
    action = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
        WHEN old.values = new.values THEN 'unchanged' ELSE 'updated' END AS action"""

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "ics_id",
            f"struct({values} AS values, {', '.join(SNAPSHOT_ORDER)}) AS {alias}",
        )

    with staged(feed.get_updates_with_status(snapshots)) as validated:
        updates = quarantine_rejected_snapshots(validated, target)
        joined = pack_as_struct(_read_compatible_rows(table, updates), "old").join(
            pack_as_struct(updates, "new"), "ics_id", "full"
        )
        resolved = joined.selectExpr("nvl(new, old) AS kept", action).select(
            "kept.values.*", "kept.*", "action"
        )
        merged = materialize(resolved.drop("values"), "merged")
    table.replace(merged.drop("action"))
    return merged.drop(*SNAPSHOT_ORDER)


def validate_records(snapshots: DataFrame) -> DataFrame:
    """Return one row per record and per unreadable snapshot. ``problem`` is null for valid records."""
    parsed = parse_json_records(snapshots).withColumn(
        "readable", F.isnotnull("records")
    )
    exploded = explode_records(parsed, keep_empty=True).filter(
        "record_no IS NOT NULL OR NOT readable"
    )
    reject_reason = F.when(~F.col("readable"), "unreadable").when(
        ~feed.in_acres(F.col("record")), "wrong_unit"
    )
    return exploded.select(
        *SNAPSHOT_ORDER, "record_no", "record", reject_reason.alias("problem")
    )


def get_latest_valid_reports(validated: DataFrame) -> DataFrame:
    """Return each incident's last submitted valid record, harmonized to the historical table's conventions."""
    latest = last_per_key(
        feed.identified(validated.filter("problem IS NULL")), ["ics_id"], _REPORT_ORDER
    )
    sign_corrected = feed.with_harmonized_columns(latest).withColumn(
        LONGITUDE, -F.col(LONGITUDE)
    )
    return nullify_placeholders(sign_corrected).selectExpr(
        *INCIDENT_COLUMNS, *_REPORT_ORDER
    )


def merge_records(snapshots: DataFrame, target: str) -> DataFrame:
    """Merge valid records into the corrected table at ``target``, quarantine the rest, and return the table."""
    table = PublishedTable(snapshots.sparkSession, target)
    with staged(validate_records(snapshots)) as validated:
        rejected = validated.filter("problem IS NOT NULL")
        report_rejects(
            rejected,
            rejects_path(target),
            keys=["snapshot_id", "record_no"],
            what="bad records and snapshots",
        )
        merged = get_latest_valid_reports(validated)
        if table.exists():
            merged = last_per_key(
                merged.unionByName(_read_compatible_rows(table, merged)),
                ["ics_id"],
                _REPORT_ORDER,
            )
        return table.replace(merged).drop(*SNAPSHOT_ORDER, "record_no")


def _read_compatible_rows(table: PublishedTable, updates: DataFrame) -> DataFrame:
    """Read the existing rows, if any, and fail if their columns differ from those of ``updates``.

    The uncorrected and corrected tables follow different rules and must not be mixed.
    """
    existing = table.read() if table.exists() else table.read(updates.schema)
    if existing.columns != updates.columns:
        raise ValidationError(
            f"{table.path} holds another kind of table than this job maintains"
        )
    return existing


def reconcile_incidents(archived: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join both tables on ``ics_id``, preferring feed values and filling nulls from the archive."""
    shared_columns = [name for name in INCIDENT_COLUMNS if name != "ics_id"]
    feed_incidents = current.selectExpr(
        "ics_id",
        "true AS in_feed",
        *(f"{name} AS feed_{name}" for name in shared_columns),
    )
    column_exprs = {name: f"nvl(feed_{name}, {name})" for name in shared_columns}
    column_exprs["source"] = (
        "CASE WHEN in_feed AND in_archive THEN 'both' WHEN in_feed THEN 'feed' ELSE 'archive' END"
    )
    joined = archived.withColumn("in_archive", F.lit(True)).join(
        feed_incidents, "ics_id", "full"
    )
    return project(joined, HISTORICAL_COLUMNS | {"source": "string"}, column_exprs)


def corrected_current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected current table without persisting it."""
    return get_latest_valid_reports(
        validate_records(read_snapshots(spark, data_dir))
    ).selectExpr(*INCIDENT_COLUMNS)


def refresh_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the downloaded snapshots and upsert them into the current table."""
    return merge_snapshots(
        read_snapshots(spark, data_dir), target or scratch_path(spark, "current")
    )


def refresh_current_corrected(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the corrected current table, which never reverts to an older report and validates per record."""
    return merge_records(
        read_snapshots(spark, data_dir), target or scratch_path(spark, "current")
    )


def upsert_current_batch(
    spark: SparkSession,
    data_dir: str,
    batch_start: datetime.datetime = DEFAULT_BATCH_START,
) -> DataFrame:
    """Write the table as of ``batch_start``, upsert the later snapshots, and return each row with its merge action."""
    earlier, later = split_by_fetch_time(read_snapshots(spark, data_dir), batch_start)
    target = scratch_path(spark, "current")
    merge_snapshots(earlier, target)
    return merge_with_actions(later, target)


def publish_all_incidents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one table of all incidents since 1999, reconciling those present in both the archive and the feed."""
    incidents = reconcile_incidents(
        build_corrected_incidents(spark, data_dir),
        corrected_current_incidents(spark, data_dir),
    )
    return PublishedTable(spark, target or scratch_path(spark, "incidents")).replace(
        incidents
    )
