"""Streaming jobs that convert export files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberledger.schemas import ARCHIVE_FILES
from emberledger.scratch import temporary_scratch
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.csv_folder import read_csv_folder
from emberledger.sources.tables import stream_table
from emberledger.streaming.runner import StreamJob, await_queries


def follow_exports(files: DataFrame, job: StreamJob) -> StreamingQuery:
    """Convert each file once. Replaying a batch is a no-op, since the archive's log already lists its files."""
    return job.start(
        files,
        lambda batch_df, _: ConvertedArchive(batch_df.sparkSession, job.target).convert(
            batch_df
        ),
    )


def start_export_folder_stream(
    spark: SparkSession, folder: str, job: StreamJob
) -> StreamingQuery:
    """Poll for new or overwritten CSV files under ``folder`` and convert them, regardless of size."""
    archive = ConvertedArchive(spark, job.target)

    def convert_pending_files() -> None:
        with temporary_scratch(spark):
            archive.convert(read_csv_folder(spark, folder, archive.pending))

    return job.poll(spark, convert_pending_files)


def compute_conversion_totals(archive: ConvertedArchive) -> DataFrame:
    """Aggregate the conversion log into file and row counts per year and table."""
    return (
        archive.log()
        .groupBy("data_year", "table_name")
        .agg(
            F.expr("count_if(status = 'converted') AS n_converted"),
            F.expr("count_if(status = 'failed') AS n_failed"),
            F.expr("sum(n_stored) AS n_rows"),
            F.expr("max(landed_at) AS last_landed_at"),
        )
    )


def stream_convert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports as a stream and return the totals per year and table."""
    job = StreamJob.temporary(spark)
    await_queries(follow_exports(stream_table(spark, data_dir, ARCHIVE_FILES), job))
    return compute_conversion_totals(ConvertedArchive(spark, job.target))
