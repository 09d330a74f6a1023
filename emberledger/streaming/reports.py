"""Streaming jobs for era C reports, which may arrive out of order and arbitrarily late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberledger.functions.times import epoch_seconds
from emberledger.operators.groups import max_per_column
from emberledger.operators.sets import union_by_name
from emberledger.plans.places import with_state
from emberledger.plans.timelines import (
    INCIDENT_ID,
    TIME_ORDER,
    get_timestamped_reports,
    with_report_time,
)
from emberledger.schemas import ERA_C_REPORTS, FIPS_CODES, to_ddl, parse_ddl
from emberledger.scratch import cached
from emberledger.sources.published import KeyedTable
from emberledger.sources.rejects import rejects_path, report_rejects
from emberledger.sources.tables import read_table, stream_table
from emberledger.streaming.runner import StreamJob, await_queries

SESSION_GAP_HOURS = 72
IDS_PER_BUCKET = 10_000

_LATEST_COLUMNS = parse_ddl(
    f"""{INCIDENT_ID} bigint, row_id bigint, reported_at timestamp_ntz, incident_name string, curr_incident_area double,
    projected_final_im_cost double, n_reports bigint"""
)
_ACTIVITY_KEY = ["report_day", "state"]
_ACTIVITY_SCHEMA = "report_day date, state string, n_reports bigint, n_incidents bigint, max_acres double"
_SESSION_COLUMNS = parse_ddl(
    "started_at timestamp_ntz, ended_at timestamp_ntz, n_reports bigint, max_acres double"
)
_SESSIONS_SCHEMA = (
    f"{INCIDENT_ID} bigint, sessions array<struct<{to_ddl(_SESSION_COLUMNS)}>>"
)


def id_range_bucket(id_column: str) -> Column:
    """Bucket rows by ID range. A batch touches at most one bucket per ID, and only a few if IDs increase over time."""
    return F.expr(f"{id_column} DIV {IDS_PER_BUCKET}")


def follow_latest_reports(reports: DataFrame, job: StreamJob) -> list[StreamingQuery]:
    """Maintain each incident's latest report and report count, and quarantine rows missing an ID or a timestamp.

    The counts are kept in Spark's state store, which rolls back to the last committed batch on restart. Whole rows
    are upserted into the table, so batch writes are idempotent.
    """
    report = F.struct(
        *TIME_ORDER, "incident_name", "curr_incident_area", "projected_final_im_cost"
    )
    timestamped_reports = get_timestamped_reports(reports)
    latest_reports = timestamped_reports.groupBy(INCIDENT_ID).agg(
        F.max(report).alias("latest"), F.count("*").alias("n_reports")
    )
    invalid_reports = (
        with_report_time(reports)
        .filter(f"{INCIDENT_ID} IS NULL OR reported_at IS NULL")
        .drop("reported_at")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.select("*", "latest.*").select(*_LATEST_COLUMNS)
        KeyedTable(batch_df.sparkSession, job.target, [INCIDENT_ID]).upsert(
            updates, batch_id
        )

    def quarantine_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            report_rejects(
                batch_df,
                rejects_path(job.target),
                keys=["row_id"],
                what="reports without an id or a time",
            )

    return [
        job.start(latest_reports, write_batch),
        job.start(invalid_reports, quarantine_batch, name="rejects"),
    ]


def read_latest_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by ``follow_latest_reports``."""
    return KeyedTable(spark, target, [INCIDENT_ID]).read(to_ddl(_LATEST_COLUMNS))


def read_quarantined_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows quarantined by ``follow_latest_reports``."""
    return KeyedTable(spark, rejects_path(target), ["row_id"]).read(ERA_C_REPORTS.ddl)


def start_daily_activity_stream(
    reports: DataFrame, fips: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Maintain report counts and distinct incident counts per day and state.

    Streaming queries do not support distinct counts, so a deduplicated copy of the stream contributes one row per
    incident, day and state. The deduplication state is keyed by all three, so a busy day does not cause skew.
    """
    dated_reports = (
        with_report_time(reports)
        .filter("reported_at IS NOT NULL")
        .withColumn("report_day", F.expr("date(reported_at)"))
    )
    reports_with_state = with_state(dated_reports, fips)
    distinct_incidents = (
        reports_with_state.filter(f"{INCIDENT_ID} IS NOT NULL")
        .select(*_ACTIVITY_KEY, INCIDENT_ID)
        .dropDuplicates()
    )
    activity = (
        union_by_name(
            [
                reports_with_state.selectExpr(
                    *_ACTIVITY_KEY, "curr_incident_area AS max_acres"
                ),
                distinct_incidents,
            ]
        )
        .groupBy(*_ACTIVITY_KEY)
        .agg(
            F.count_if(F.isnull(INCIDENT_ID)).alias("n_reports"),
            F.count(INCIDENT_ID).alias("n_incidents"),
            *max_per_column("max_acres"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, job.target, _ACTIVITY_KEY).upsert(
            batch_df, batch_id
        )

    return job.start(activity, write_batch)


def read_daily_activity(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by ``start_daily_activity_stream``."""
    return KeyedTable(spark, target, _ACTIVITY_KEY).read(_ACTIVITY_SCHEMA)


def follow_sessions(
    reports: DataFrame, job: StreamJob, gap_hours: int = SESSION_GAP_HOURS
) -> StreamingQuery:
    """Sessionize each incident's reports, starting a new session after a gap of more than ``gap_hours``.

    Spark's session windows either rewrite every session in each batch or need a watermark, which would drop a late
    report that bridges two sessions. Instead, each batch is aggregated into partial sessions and merged with the stored
    sessions of the affected incidents. Regardless of report volume, an incident has at most one partial session and
    one session per ``gap_hours`` window.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(
            batch_df.sparkSession,
            job.target,
            [INCIDENT_ID],
            bucket=id_range_bucket(INCIDENT_ID),
        )
        if table.holds_batch(batch_id):
            return
        with cached(_build_partial_sessions(batch_df, gap_hours)) as partial_sessions:
            stored_sessions = table.lookup(
                partial_sessions.select(INCIDENT_ID), _SESSIONS_SCHEMA
            ).selectExpr(INCIDENT_ID, "inline(sessions)")
            table.upsert(
                _merge_sessions(
                    partial_sessions.unionByName(stored_sessions), gap_hours
                ),
                batch_id,
            )

    return job.start(
        get_timestamped_reports(reports).select(
            INCIDENT_ID, "reported_at", "curr_incident_area"
        ),
        write_batch,
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by ``follow_sessions``, with one row per session."""
    return (
        KeyedTable(spark, target, [INCIDENT_ID])
        .read(_SESSIONS_SCHEMA)
        .selectExpr(INCIDENT_ID, "inline(sessions)")
    )


def _build_partial_sessions(reports: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate by incident and tumbling window of ``gap_hours``. Reports in one such group always share a session."""
    window_id = F.floor(epoch_seconds(F.col("reported_at")) / (gap_hours * 3600)).alias(
        "stretch"
    )
    aggregates = (
        "min(reported_at) AS started_at",
        "max(reported_at) AS ended_at",
        "count(*) AS n_reports",
        "max(curr_incident_area) AS max_acres",
    )
    return (
        reports.groupBy(INCIDENT_ID, window_id)
        .agg(*map(F.expr, aggregates))
        .drop("stretch")
    )


def _merge_sessions(sessions: DataFrame, gap_hours: int) -> DataFrame:
    window_spec = f"PARTITION BY {INCIDENT_ID} ORDER BY started_at"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.withColumn(
            "opens",
            F.expr(f"started_at - {previous_end} > INTERVAL {gap_hours:d} HOURS"),
        )
        .withColumn("session", F.expr(f"count_if(opens) OVER ({window_spec})"))
        .groupBy(INCIDENT_ID, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("n_reports").alias("n_reports"),
            *max_per_column("ended_at", "max_acres"),
        )
        .groupBy(INCIDENT_ID)
        .agg(F.collect_list(F.struct(*_SESSION_COLUMNS)).alias("sessions"))
    )


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the era C reports and return the latest report for each incident."""
    job = StreamJob.temporary(spark)
    await_queries(
        *follow_latest_reports(stream_table(spark, data_dir, ERA_C_REPORTS), job)
    )
    return read_latest_reports(spark, job.target)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the era C reports and return their counts by day and state."""
    job = StreamJob.temporary(spark)
    fips = read_table(spark, data_dir, FIPS_CODES)
    await_queries(
        start_daily_activity_stream(
            stream_table(spark, data_dir, ERA_C_REPORTS), fips, job
        )
    )
    return read_daily_activity(spark, job.target)


def stream_report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the era C reports and return each incident's reporting sessions."""
    job = StreamJob.temporary(spark)
    await_queries(follow_sessions(stream_table(spark, data_dir, ERA_C_REPORTS), job))
    return read_sessions(spark, job.target)
