"""Harmonize wildfire incident status reports."""

from __future__ import annotations

import argparse
import datetime
import importlib
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberledger import schemas
from emberledger.operators.checks import ValidationError
from emberledger.operators.columns import MissingColumnsError
from emberledger.plans import current, historical, ingest, quality, yearly_update
from emberledger.plans.feed import summarize_snapshot_validation
from emberledger.plans.formats import Corrections
from emberledger.session import build_session
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.csv_folder import read_csv_folder
from emberledger.sources.downloads import take_new_downloads
from emberledger.sources.published import PublishedTable
from emberledger.sources.tables import (
    Archive,
    read_archive,
    read_parquet,
    stream_parquet,
)
from emberledger.sources.yearly import read_yearly_archive
from emberledger.streaming import damage, exports, feed, reports
from emberledger.streaming.runner import StreamJob, await_queries

Command = Callable[[SparkSession, argparse.Namespace], None]

AUDITS = {
    "findings": quality.findings,
    "outliers": quality.outliers,
    "ranges": quality.trimmed_ranges,
    "breaks": quality.yearly_shifts,
    "completeness": quality.completeness,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, from ``arguments`` or the process's own, in ``spark`` or a new session."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        options.command(spark or build_session(options.master), options)
    except (FileNotFoundError, MissingColumnsError, ValidationError) as error:
        raise SystemExit(f"emberledger: {error}") from error


def convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert the CSV exports that are new or have been sent again to typed Parquet."""
    files = _read_csv_exports(spark, options, options.target, options.after_year)
    ConvertedArchive(spark, options.target).convert(files, options.after_year)


def build_historical(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the historical table from the archive's tables and publish it."""
    incidents = historical.build_historical_incidents(
        _read_source_archive(spark, options), options.as_of, _build_corrections(options)
    )
    historical.get_historical_table(spark, options.target).replace(incidents)


def add_year(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a published historical table with a new archive year and count the changed rows."""
    changes = yearly_update.add_year(
        _read_source_archive(spark, options),
        options.year,
        options.target,
        _build_corrections(options),
    )
    changes.groupBy("change").count().show()


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert the CSV exports, then build and publish the historical table from them."""
    fips = read_parquet(spark, options.fips, schemas.FIPS_CODES)
    files = _read_csv_exports(spark, options, options.converted)
    ingest.rebuild(
        files,
        fips,
        options.converted,
        options.target,
        options.as_of,
        _build_corrections(options),
    )


def refresh_current(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge downloaded feed snapshots into the current table. From a folder, only new downloads are read."""
    if options.parquet:
        merge = (
            current.merge_records
            if options.corrected
            else partial(current.merge_snapshots, strict=options.strict)
        )
        merge(
            read_parquet(spark, options.source, schemas.FEED_SNAPSHOTS), options.target
        )
        return

    def check(snapshots: DataFrame) -> None:
        if options.strict:
            current.require_accepted(summarize_snapshot_validation(snapshots))

    def store(snapshots: DataFrame, batch: int) -> None:
        if options.corrected:
            current.merge_records(snapshots, options.target)
        else:
            feed.store_downloads(options.target, snapshots, batch)

    take_new_downloads(spark, options.source, options.target, store, check)


def profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give yearly box plot statistics of the published historical and current tables."""
    _publish_or_show(
        quality.compute_box_plot_stats(
            quality.read_incident_rows(spark, options.historical, options.current)
        ),
        options.target,
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit the published historical and current tables, without their raw input."""
    incidents = quality.read_incident_rows(spark, options.historical, options.current)
    _publish_or_show(AUDITS[options.report](incidents), options.target)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _publish_or_show(options.query(spark, options.source), options.target)


def stream_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert CSV exports as they land or are corrected."""
    if options.parquet:
        await_queries(
            exports.follow_exports(
                _read_landing_stream(spark, options, schemas.ARCHIVE_FILES),
                _build_stream_job(options),
            )
        )
    else:
        await_queries(
            exports.start_export_folder_stream(
                spark, options.source, _build_stream_job(options)
            )
        )


def stream_current(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the current table up to date as snapshots land, under new names or over earlier ones."""
    if options.parquet:
        await_queries(
            feed.follow_current(
                _read_landing_stream(spark, options, schemas.FEED_SNAPSHOTS),
                _build_stream_job(options),
            )
        )
    else:
        await_queries(
            feed.start_landing_folder_stream(
                spark, options.source, _build_stream_job(options)
            )
        )


def stream_sightings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a log of when each feed report was first seen."""
    if options.parquet:
        await_queries(
            feed.follow_sightings(
                _read_landing_stream(spark, options, schemas.FEED_SNAPSHOTS),
                _build_stream_job(options),
            )
        )
    else:
        store = partial(feed.store_sightings, options.target)
        await_queries(
            _build_stream_job(options).poll(
                spark,
                partial(
                    take_new_downloads, spark, options.source, options.target, store
                ),
            )
        )


def stream_latest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep each era C incident's latest report."""
    await_queries(
        *reports.follow_latest_reports(
            _read_landing_stream(spark, options), _build_stream_job(options)
        )
    )


def stream_activity(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep counts of era C reports by day and state."""
    fips = read_parquet(spark, options.fips, schemas.FIPS_CODES)
    await_queries(
        reports.start_daily_activity_stream(
            _read_landing_stream(spark, options), fips, _build_stream_job(options)
        )
    )


def stream_sessions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep each era C incident's spells of active reporting."""
    await_queries(
        reports.follow_sessions(
            _read_landing_stream(spark, options), _build_stream_job(options)
        )
    )


def stream_damage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match era C structure losses to their reports as both land."""
    structures = stream_parquet(
        spark, options.structures, schemas.ERA_C_STRUCTURES, options.files_per_batch
    )
    await_queries(
        damage.follow_damage(
            _read_landing_stream(spark, options), structures, _build_stream_job(options)
        )
    )


def _read_csv_exports(
    spark: SparkSession,
    options: argparse.Namespace,
    converted: str,
    after_year: int | None = None,
) -> DataFrame:
    if options.parquet:
        return read_parquet(spark, options.source, schemas.ARCHIVE_FILES)
    archive = ConvertedArchive(spark, converted)
    return read_csv_folder(
        spark, options.source, wanted=lambda files: archive.pending(files, after_year)
    )


def _read_source_archive(spark: SparkSession, options: argparse.Namespace) -> Archive:
    if options.yearly_with_fips:
        return read_yearly_archive(spark, options.source, options.yearly_with_fips)
    return read_archive(spark, options.source)


def _read_landing_stream(
    spark: SparkSession,
    options: argparse.Namespace,
    table: schemas.Table = schemas.ERA_C_REPORTS,
) -> DataFrame:
    return stream_parquet(spark, options.source, table, options.files_per_batch)


def _build_corrections(options: argparse.Namespace) -> Corrections:
    return Corrections(options.chronological, options.key_by_id, options.dedupe_eras)


def _build_stream_job(options: argparse.Namespace) -> StreamJob:
    return StreamJob(options.target, options.checkpoint, options.every)


def _publish_or_show(result: DataFrame, target: str | None) -> None:
    if target:
        PublishedTable(result.sparkSession, target).replace(result)
    else:
        result.show()


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(importlib.import_module(f"emberledger.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; the README lists them"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        for name, meaning in paths.items():
            options.add_argument(
                f"--{name}", required=True, metavar="PATH", help=meaning
            )
        return options

    def add_stream(command: Command, **paths: str) -> argparse.ArgumentParser:
        options = add(
            command,
            **paths,
            target="the table to maintain",
            checkpoint="the stream's own checkpoint folder",
        )
        options.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, e.g. '5 minutes'; by default stop when caught up",
        )
        options.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="applies to Parquet sources",
        )
        return options

    csv_folder = "folder of CSV exports"
    json_folder = "folder of JSON snapshots"
    tables = "folder of input tables"
    report_folder = "landing folder of era C reports"
    published = "where the historical table is published"

    converting = add(convert, source=csv_folder, target="the converted archive")
    converting.add_argument(
        "--after-year",
        type=int,
        metavar="YEAR",
        help="convert only later archive years",
    )
    building = add(build_historical, source=tables, target=published)
    adding = add(add_year, source=tables, target=published)
    adding.add_argument(
        "--year", type=int, required=True, help="the archive year that has arrived"
    )
    rebuilding = add(
        rebuild,
        source=csv_folder,
        fips="the county list",
        converted="the converted archive",
        target=published,
    )

    refreshing = add(refresh_current, source=json_folder, target="the current table")
    policy = refreshing.add_mutually_exclusive_group()
    policy.add_argument(
        "--strict", action="store_true", help="fail if any snapshot is refused"
    )
    policy.add_argument(
        "--corrected",
        action="store_true",
        help="keep the latest report and refuse single records only",
    )

    profiling = add(profile, historical=published, current="the current table")
    auditing = add(audit, historical=published, current="the current table")
    auditing.add_argument(
        "--report",
        choices=AUDITS,
        default="findings",
        help="what to list (default: findings)",
    )
    querying = add(query, source=tables)
    querying.add_argument(
        "query",
        type=_ready_made_query,
        help="module and function, e.g. quality.yearly_outliers",
    )

    file_streams = [
        add_stream(stream_exports, source=csv_folder),
        add_stream(stream_current, source=json_folder),
        add_stream(stream_sightings, source=json_folder),
    ]
    add_stream(stream_latest, source=report_folder)
    add_stream(stream_activity, source=report_folder, fips="the county list")
    add_stream(stream_sessions, source=report_folder)
    add_stream(
        stream_damage,
        source=report_folder,
        structures="landing folder of era C structure lines",
    )

    for options in (converting, rebuilding, refreshing, *file_streams):
        options.add_argument(
            "--parquet",
            action="store_true",
            help="the source is Parquet with one row per file",
        )
    for options in (building, adding):
        options.add_argument(
            "--yearly-with-fips",
            metavar="PATH",
            help="the source is <year>/<TABLE>.parquet, and this is the county list",
        )
    for options in (building, rebuilding):
        options.add_argument(
            "--as-of",
            type=datetime.date.fromisoformat,
            default=datetime.date.today(),
            metavar="DATE",
            help="keep the years completed by then (default: today)",
        )
    for options in (building, adding, rebuilding):
        options.add_argument(
            "--chronological",
            action="store_true",
            help="compare report times as times, not as text",
        )
        options.add_argument(
            "--key-by-id",
            action="store_true",
            help="keep apart era C fires that share a number",
        )
        options.add_argument(
            "--dedupe-eras",
            action="store_true",
            help="keep only the newest format's row of an id",
        )
    for options in (profiling, auditing, querying):
        options.add_argument(
            "--target",
            metavar="PATH",
            help="publish the result here instead of showing its first rows",
        )
    return parser
