"""Exactly-once ingestion of downloads from a landing folder, even when downloads overwrite one another.

A download is new if its path is new or its modification time or size has changed. New downloads are first staged in
``<target>-inbox``, which keeps their ids stable and protects them from later overwrites. ``<target>-seen`` tracks the
last processed download for each path.

Downloads can also be passed as rows with preassigned ids. These can arrive out of order and share a path, timestamp
and size, so new rows are detected by id and ``<target>-seen`` tracks every id. Each target supports one source type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.scratch import temporary_scratch
from emberledger.sources.published import KeyedTable, PublishedTable
from emberledger.sources.snapshots import read_snapshot_files

_SEEN_SCHEMA = (
    "file_path string, fetched_at timestamp_ntz, length bigint, snapshot_id bigint"
)


def take_new_downloads(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, int], object],
    validate: Callable[[DataFrame], None] = lambda snapshots: None,
) -> None:
    """Call ``write_batch`` with the downloads not yet ingested into ``target`` and a batch number.

    ``source`` is a landing folder, or a DataFrame of snapshots with a ``file_path`` whose ids and timestamps are kept.
    An interrupted batch is replayed on the next run. If ``validate`` raises, no new downloads are staged or written.
    """
    prefix = str(target).rstrip("/")
    has_ids = isinstance(source, DataFrame)
    dedup_keys = ["snapshot_id"] if has_ids else ["file_path", "landed_at", "length"]
    inbox = PublishedTable(spark, f"{prefix}-inbox")
    seen = KeyedTable(spark, f"{prefix}-seen", dedup_keys[:1])

    def filter_unprocessed(downloads: DataFrame) -> DataFrame:
        processed = seen.read(_SEEN_SCHEMA).withColumnRenamed("fetched_at", "landed_at")
        return downloads.join(processed, dedup_keys, "left_anti")

    def process_pending_batch() -> None:
        if (batch := inbox.newest_batch()) != seen.newest_batch():
            snapshots = inbox.read()
            write_batch(snapshots, batch)
            seen.upsert(
                snapshots.select("file_path", "fetched_at", "length", "snapshot_id"),
                batch,
            )

    with temporary_scratch(spark):
        process_pending_batch()
        if has_ids:
            new_snapshots = filter_unprocessed(source).withColumn(
                "length", F.expr("bigint(nvl(octet_length(json_text), 0))")
            )
        else:
            (last_id,) = (
                seen.read(_SEEN_SCHEMA).selectExpr("nvl(max(snapshot_id), 0)").first()
            )
            new_snapshots = read_snapshot_files(
                spark, source, filter_unprocessed, last_id
            )
        if not new_snapshots.isEmpty():
            validate(new_snapshots)
            inbox.replace(new_snapshots, (inbox.newest_batch() or 0) + 1)
            process_pending_batch()
