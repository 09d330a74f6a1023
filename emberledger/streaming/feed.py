"""Streaming jobs for the live feed. The target table is the only state, so state store limits do not apply."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberledger.functions.times import seconds_between
from emberledger.operators.groups import first_per_key
from emberledger.operators.ordered import (
    last_before,
    sum_so_far,
    with_running_aggregates,
)
from emberledger.plans.current import (
    SNAPSHOT_ORDER,
    STORED_COLUMNS,
    get_current_table,
    read_current,
    upsert_updates,
)
from emberledger.plans.feed import parse_feed_records, get_updates_with_status
from emberledger.schemas import AREA, FEED_SNAPSHOTS, to_ddl, parse_ddl
from emberledger.scratch import cached, materialize, staged
from emberledger.sources.downloads import take_new_downloads
from emberledger.sources.published import KeyedTable
from emberledger.sources.tables import ensure_min_parallelism, stream_table
from emberledger.streaming.runner import StreamJob, await_queries

_DOWNLOAD_COLUMNS = parse_ddl(
    "snapshot_id bigint, fetched_at timestamp_ntz, dispatch_area string, file_path string, digest string, status string"
)
_REPORT_KEY = ["ics_id", "submitted_at"]
_FIRST_SEEN_ORDER = [*SNAPSHOT_ORDER, "record_no"]
_FIRST_SEEN_COLUMNS = parse_ddl(
    f"""ics_id string, submitted_at timestamp_ntz, fetched_at timestamp_ntz, snapshot_id bigint, record_no int,
    {AREA} double"""
)


def follow_current(snapshots: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a stream that upserts snapshots into the current table.

    Each stored row has its snapshot's fetch time and ID, and the latest takes precedence. A late or replayed batch
    therefore inserts new incidents but never overwrites a newer row.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            get_updates_with_status(ensure_min_parallelism(batch_df, "snapshot_id"))
        ) as updates:
            upsert_updates(updates, job.target, batch_id)

    return job.start(snapshots, write_batch)


def start_landing_folder_stream(
    spark: SparkSession, folder: str, job: StreamJob
) -> StreamingQuery:
    """Update the current table by polling a landing folder in which a download may overwrite the previous one."""
    return job.poll(
        spark,
        lambda: take_new_downloads(
            spark, folder, job.target, partial(store_downloads, job.target)
        ),
    )


def start_downloads_stream(downloads: DataFrame, job: StreamJob) -> StreamingQuery:
    """Update the current table from a stream of snapshots with a ``file_path``, processing each only once."""
    write_downloads = partial(store_downloads, job.target)
    return job.start(
        downloads,
        lambda batch_df, _: take_new_downloads(
            batch_df.sparkSession, batch_df, job.target, write_downloads
        ),
    )


def store_downloads(target: str, downloads: DataFrame, batch_id: int) -> None:
    """Upsert snapshots that have a ``file_path`` into the current table and log each one. Both writes are idempotent."""
    spark = downloads.sparkSession
    with staged(
        get_updates_with_status(ensure_min_parallelism(downloads, "snapshot_id"))
    ) as updates:
        upsert_updates(updates, target, batch_id)
        digests = downloads.withColumn(
            "digest", F.expr("md5(nvl(json_text, ''))")
        ).drop("json_text")
        log_entries = digests.join(
            updates.select("snapshot_id", "status").distinct(), "snapshot_id"
        )
        _download_log_table(spark, target).upsert(
            log_entries.select(*_DOWNLOAD_COLUMNS), batch_id
        )


def read_download_log(spark: SparkSession, target: str) -> DataFrame:
    """Return each download's per-path sequence number, change flag, status and row count in the current table."""
    log_entries = materialize(
        _download_log_table(spark, target).read(to_ddl(_DOWNLOAD_COLUMNS)), "downloads"
    )
    running_aggregates = {
        "download_no": sum_so_far(F.lit(1)),
        "previous": last_before(F.col("digest")),
    }
    stored_counts = (
        get_current_table(spark, target)
        .read(to_ddl(STORED_COLUMNS))
        .groupBy("snapshot_id")
        .count()
    )
    numbered = with_running_aggregates(
        log_entries, ["file_path"], ["snapshot_id"], **running_aggregates
    )
    return numbered.join(stored_counts, "snapshot_id", "left").selectExpr(
        "snapshot_id",
        "dispatch_area",
        "int(download_no) AS download_no",
        "NOT digest <=> previous AS changed",
        "status",
        "nvl(count, 0) AS n_stored",
    )


def follow_sightings(snapshots: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a stream that deduplicates reports, keeping the earliest record of each."""
    return job.start(snapshots, partial(store_sightings, job.target))


def store_sightings(target: str, snapshots: DataFrame, batch_id: int) -> None:
    """Upsert reports that are new or were seen before their stored record. Only the affected month buckets are read."""
    table = _first_seen_table(snapshots.sparkSession, target)
    records = parse_feed_records(
        ensure_min_parallelism(snapshots, "snapshot_id")
    ).selectExpr(*_FIRST_SEEN_COLUMNS)
    earliest_df = first_per_key(records, _REPORT_KEY, _FIRST_SEEN_ORDER).filter(
        "submitted_at IS NOT NULL"
    )
    if not table.exists():
        table.upsert(earliest_df, batch_id)
        return
    with cached(earliest_df):
        sort_key = f"struct({', '.join(_FIRST_SEEN_ORDER)})"
        existing_df = table.lookup(
            earliest_df.select(*_REPORT_KEY), earliest_df.schema
        ).selectExpr(*_REPORT_KEY, f"{sort_key} AS stored")
        updates = earliest_df.join(existing_df, _REPORT_KEY, "left").filter(
            f"stored IS NULL OR {sort_key} < stored"
        )
        table.upsert(updates.drop("stored"), batch_id)


def read_first_seen_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read the reports written by ``follow_sightings``, adding the delay from submission to first download."""
    delay = seconds_between(F.col("submitted_at"), F.col("fetched_at"))
    reports = _first_seen_table(spark, target).read(to_ddl(_FIRST_SEEN_COLUMNS))
    return reports.select(
        *_REPORT_KEY,
        "snapshot_id",
        F.col("fetched_at").alias("first_seen_at"),
        delay.alias("delay_seconds"),
        AREA,
    )


def _first_seen_table(spark: SparkSession, target: str) -> KeyedTable:
    month_bucket = F.expr("12 * year(submitted_at) + month(submitted_at)")
    return KeyedTable(
        spark,
        target,
        keys=_REPORT_KEY,
        precedence=_FIRST_SEEN_ORDER,
        bucket=month_bucket,
    )


def _download_log_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{str(target).rstrip('/')}-downloads", keys=["snapshot_id"]
    )


def stream_refresh_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots into a current table and return it once all input is processed."""
    job = StreamJob.temporary(spark)
    await_queries(follow_current(stream_table(spark, data_dir, FEED_SNAPSHOTS), job))
    return read_current(spark, job.target)


def follow_overwritten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots into a current table, using one download path per dispatch area, and return the download log."""
    job = StreamJob.temporary(spark)
    downloads = stream_table(spark, data_dir, FEED_SNAPSHOTS).withColumn(
        "file_path", F.col("dispatch_area")
    )
    await_queries(start_downloads_stream(downloads, job))
    return read_download_log(spark, job.target)


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports across overlapping snapshots and return them with the delay before each was first seen."""
    job = StreamJob.temporary(spark)
    await_queries(follow_sightings(stream_table(spark, data_dir, FEED_SNAPSHOTS), job))
    return read_first_seen_reports(spark, job.target)
