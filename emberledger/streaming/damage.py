"""Incrementally join structure losses to their reports, which arrive on a separate stream.

Either side may be arbitrarily late, so Spark's stream-stream join could never evict a row from its state store, and
it would process all rows of a skewed report ID in one task. Instead, rows from earlier batches are kept in a Parquet
table, and each batch is joined against the ID ranges that it touches, with skewed IDs salted on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberledger.operators.joins import grid_join
from emberledger.operators.sets import union_by_name
from emberledger.plans.losses import REPORT_ID
from emberledger.plans.timelines import with_report_time
from emberledger.schemas import ERA_C_REPORTS, ERA_C_STRUCTURES, to_ddl, parse_ddl
from emberledger.scratch import cached, materialize, temporary_scratch
from emberledger.sources.published import KeyedTable, PublishedTable
from emberledger.sources.tables import stream_table
from emberledger.streaming.reports import id_range_bucket
from emberledger.streaming.runner import StreamJob, await_queries

_REPORT_COLUMNS = (
    "report_row_id",
    REPORT_ID,
    "inc_identifier",
    "incident_name",
    "reported_at",
)
_LOSS_COLUMNS = ("structure_row_id", REPORT_ID, "structure_type", "qty_destroyed")
_PAIR_COLUMNS = parse_ddl(
    f"""report_row_id bigint, structure_row_id bigint, {REPORT_ID} bigint, inc_identifier bigint, incident_name string,
    reported_at timestamp_ntz, structure_type string, qty_destroyed double"""
)


def follow_damage(
    reports: DataFrame, structures: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Start a stream that joins reports to their destroyed-structure rows, writing each pair once both sides arrive."""
    timestamped_reports = (
        with_report_time(reports)
        .withColumnRenamed("row_id", "report_row_id")
        .select(*_REPORT_COLUMNS)
    )
    losses = structures.filter("qty_destroyed > 0").withColumnRenamed(
        "row_id", "structure_row_id"
    )
    events = union_by_name([timestamped_reports, losses.select(*_LOSS_COLUMNS)]).filter(
        f"{REPORT_ID} IS NOT NULL"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = KeyedTable(
            batch_df.sparkSession,
            f"{job.checkpoint}/arrivals",
            keys=(),
            bucket=id_range_bucket(REPORT_ID),
        )
        pairs_table = KeyedTable(batch_df.sparkSession, job.target, keys=())
        if state_table.holds_batch(batch_id):
            return
        with cached(batch_df) as new_df, temporary_scratch(batch_df.sparkSession):
            if not pairs_table.holds_batch(batch_id):
                pairs_table.upsert(_join_incremental(new_df, state_table), batch_id)
            state_table.upsert(new_df, batch_id)

    return job.start(events, write_batch)


def read_damage_pairs(spark: SparkSession, target: str) -> DataFrame:
    """Read the report-loss pairs written by ``follow_damage``."""
    return PublishedTable(spark, target).read(to_ddl(_PAIR_COLUMNS))


def _join_incremental(new_df: DataFrame, state_table: KeyedTable) -> DataFrame:
    # Populate the cache first. Otherwise the join branches race to populate it and read the same files concurrently.
    new_df.count()
    if not state_table.exists():
        return _join_reports_to_losses(new_df, new_df)
    existing_df = materialize(
        state_table.lookup(new_df.select(REPORT_ID), new_df.schema), "earlier"
    )
    return _join_reports_to_losses(new_df, existing_df.unionByName(new_df)).union(
        _join_reports_to_losses(existing_df, new_df)
    )


def _join_reports_to_losses(
    report_source_df: DataFrame, loss_source_df: DataFrame
) -> DataFrame:
    reports = report_source_df.filter("report_row_id IS NOT NULL").select(
        *_REPORT_COLUMNS
    )
    losses = loss_source_df.filter("structure_row_id IS NOT NULL").select(
        *_LOSS_COLUMNS
    )
    pairs = grid_join(
        reports,
        losses,
        [REPORT_ID],
        "report_row_id",
        "structure_row_id",
        store_grids=True,
    )
    return pairs.select(*_PAIR_COLUMNS)


def stream_report_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the era C reports and structure rows and return each loss joined to its report."""
    job = StreamJob.temporary(spark)
    await_queries(
        follow_damage(
            stream_table(spark, data_dir, ERA_C_REPORTS),
            stream_table(spark, data_dir, ERA_C_STRUCTURES),
            job,
        )
    )
    return read_damage_pairs(spark, job.target)
