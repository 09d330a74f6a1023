"""Tests that each stream matches its batch result despite out-of-order input, restarts, crashes and replays."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberledger.operators.joins import grid_join
from emberledger.plans.current import read_current
from emberledger.plans.current_sql import REFRESH_CURRENT_SQL
from emberledger.schemas import (
    ARCHIVE_FILES,
    ERA_C_REPORTS,
    ERA_C_STRUCTURES,
    FEED_SNAPSHOTS,
    FIPS_CODES,
)
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.published import PublishedTable
from emberledger.sources.tables import read_table, stream_parquet
from emberledger.streaming import damage, exports, feed, reports, results_sql
from emberledger.streaming.runner import StreamJob, await_queries
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    rows,
    write_rows,
)


class CrashingJob(StreamJob):
    """Fails after a micro-batch is written but before Spark commits it, so the next run replays the batch."""

    def start(self, stream_df, write_batch, name="main"):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        return super().start(stream_df, write_and_crash, name)


@pytest.fixture
def rough_ride(spark, hostile_dir, tmp_path):
    """Provide a runner that streams tables in three shuffled chunks, crashes on the second, and returns the target path."""
    paths = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def write_chunk(table, chunk_index: int) -> None:
        records = pq.read_table(Path(hostile_dir) / f"{table.name}.parquet").to_pylist()
        random.Random(8).shuffle(records)
        write_rows(
            tmp_path / table.name / f"{chunk_index}.parquet",
            table,
            records[chunk_index::3],
        )

    def run_with_crash_recovery(start_stream, *tables) -> str:
        def process_chunk(chunk_index: int, job: StreamJob) -> None:
            for table in tables:
                write_chunk(table, chunk_index)
            queries = start_stream(
                *(
                    stream_parquet(
                        spark, str(tmp_path / table.name), table, files_per_batch=1
                    )
                    for table in tables
                ),
                job,
            )
            await_queries(*(queries if isinstance(queries, list) else [queries]))

        process_chunk(0, StreamJob(*paths))
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            process_chunk(1, CrashingJob(*paths))
        process_chunk(2, StreamJob(*paths))
        return paths[0]

    return run_with_crash_recovery


def test_current_table_matches_batch(spark, hostile_dir, rough_ride):
    target = rough_ride(feed.follow_current, FEED_SNAPSHOTS)
    assert assert_matches_sql(
        read_current(spark, target), hostile_dir, REFRESH_CURRENT_SQL
    )


def test_first_seen_reports_match_batch(spark, hostile_dir, rough_ride):
    target = rough_ride(feed.follow_sightings, FEED_SNAPSHOTS)
    assert assert_matches_sql(
        feed.read_first_seen_reports(spark, target),
        hostile_dir,
        results_sql.FIRST_SEEN_REPORTS_SQL,
    )


def test_archive_conversion_matches_batch(spark, hostile_dir, rough_ride):
    archive = ConvertedArchive(spark, rough_ride(exports.follow_exports, ARCHIVE_FILES))
    totals_df = exports.compute_conversion_totals(archive)
    assert assert_matches_sql(totals_df, hostile_dir, results_sql.CONVERSION_TOTALS_SQL)
    stored_counts_df = archive.stored_rows().groupBy("data_year", "table_name").count()
    assert_rows(
        stored_counts_df,
        totals_df.filter("n_rows > 0").select("data_year", "table_name", "n_rows"),
    )


def test_latest_reports_match_batch_and_row_counts_reconcile(
    spark, hostile_dir, rough_ride
):
    target = rough_ride(reports.follow_latest_reports, ERA_C_REPORTS)
    assert (
        "RocksDB"
        in (Path(target).parent / "checkpoint" / "main" / "offsets" / "0").read_text()
    )
    latest_df = reports.read_latest_reports(spark, target)
    assert assert_matches_sql(latest_df, hostile_dir, results_sql.LATEST_REPORTS_SQL)
    valid_count = sum(count for (count,) in rows(latest_df, "n_reports"))
    assert (
        valid_count + reports.read_quarantined_reports(spark, target).count()
        == read_table(spark, hostile_dir, ERA_C_REPORTS).count()
    )


def test_daily_activity_matches_batch(spark, hostile_dir, rough_ride):
    fips_df = read_table(spark, hostile_dir, FIPS_CODES)
    target = rough_ride(
        lambda stream_df, job: reports.start_daily_activity_stream(
            stream_df, fips_df, job
        ),
        ERA_C_REPORTS,
    )
    assert assert_matches_sql(
        reports.read_daily_activity(spark, target),
        hostile_dir,
        results_sql.DAILY_ACTIVITY_SQL,
    )


def test_sessions_match_batch(spark, hostile_dir, rough_ride):
    target = rough_ride(reports.follow_sessions, ERA_C_REPORTS)
    assert assert_matches_sql(
        reports.read_sessions(spark, target),
        hostile_dir,
        results_sql.REPORT_SESSIONS_SQL,
    )


def test_damage_join_matches_batch(spark, hostile_dir, rough_ride):
    target = rough_ride(damage.follow_damage, ERA_C_REPORTS, ERA_C_STRUCTURES)
    assert assert_matches_sql(
        damage.read_damage_pairs(spark, target),
        hostile_dir,
        results_sql.REPORT_DAMAGE_SQL,
    )


def test_late_report_at_exact_gap_boundary_merges_two_sessions(spark, tmp_path):
    job = StreamJob(str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for days, expected_counts in [((1, 7), [(1,), (1,)]), ((4,), [(3,)])]:
        records = [
            {"inc_identifier": 1, "last_modified_date": f"7/{day}/20 6:00:00"}
            for day in days
        ]
        write_rows(tmp_path / "landing" / f"{days[0]}.parquet", ERA_C_REPORTS, records)
        await_queries(
            reports.follow_sessions(
                stream_parquet(spark, str(tmp_path / "landing"), ERA_C_REPORTS), job
            )
        )
        assert (
            rows(reports.read_sessions(spark, job.target), "n_reports")
            == expected_counts
        )


def test_damage_join_matches_batch_and_limits_versions_over_twenty_micro_batches(
    spark, hostile_dir, tmp_path
):
    tables = (ERA_C_REPORTS, ERA_C_STRUCTURES)
    job = StreamJob(str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for table in tables:
        records = pq.read_table(Path(hostile_dir) / f"{table.name}.parquet").to_pylist()
        for chunk_index in range(20):
            write_rows(
                tmp_path / table.name / f"{chunk_index}.parquet",
                table,
                records[chunk_index::20],
            )
    await_queries(
        damage.follow_damage(
            *(
                stream_parquet(spark, str(tmp_path / table.name), table, 1)
                for table in tables
            ),
            job,
        )
    )
    assert assert_matches_sql(
        damage.read_damage_pairs(spark, job.target),
        hostile_dir,
        results_sql.REPORT_DAMAGE_SQL,
    )
    assert len(PublishedTable(spark, f"{job.checkpoint}/arrivals").versions()) < 10


@pytest.fixture
def damage_batch(spark, tmp_path):
    """Provide a function that processes one micro-batch and returns all joined pairs stored so far.

    It takes report rows as (row_id, report ID) and structure rows as (row_id, report ID, qty_destroyed).
    """
    job = StreamJob(str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    file_counter = itertools.count()

    def process_batch(
        report_rows: list[tuple], structure_rows: list[tuple]
    ) -> list[tuple]:
        rows_by_table = {ERA_C_REPORTS: report_rows, ERA_C_STRUCTURES: structure_rows}
        for table, values in rows_by_table.items():
            records = [
                dict(zip(("row_id", "inc209r_identifier", "qty_destroyed"), row))
                for row in values
            ]
            write_rows(
                tmp_path / table.name / f"{next(file_counter)}.parquet", table, records
            )
        streams = (
            stream_parquet(spark, str(tmp_path / table.name), table)
            for table in rows_by_table
        )
        await_queries(damage.follow_damage(*streams, job))
        return rows(
            damage.read_damage_pairs(spark, job.target),
            "report_row_id",
            "structure_row_id",
        )

    return process_batch


def test_damage_join_keeps_duplicates_skips_null_keys_and_handles_empty_batches(
    damage_batch,
):
    assert damage_batch([], []) == []
    excluded_structures = [
        (11, None, 1.0),
        (12, 7, 0.0),
        (13, 7, None),
        (14, 7, float("nan")),
    ]
    assert damage_batch(
        [(1, 7), (2, None)],
        [(10, 7, 1.0), (15, 8, 2.0), (15, 8, 2.0), *excluded_structures],
    ) == [(1, 10)]
    pairs = damage_batch([(3, 7), (4, 8), (5, None)], [(16, 7, 3.0)])
    assert (
        pairs
        == [(1, 10), (1, 16), (3, 10), (3, 16), (4, 15), (4, 15)]
        == damage_batch([], [])
    )


def test_damage_batch_computes_shared_join_inputs_once_and_cleans_up_scratch(
    spark, damage_batch, monkeypatch
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    plans = []
    cache_loaded_flags = []

    def grid_join_spy(left, *args, **kwargs):
        leaf_node = left._jdf.queryExecution().withCachedData().collectLeaves().head()
        if leaf_node.nodeName() == "InMemoryRelation":
            cache_loaded_flags.append(
                leaf_node.cacheBuilder().isCachedColumnBuffersLoaded()
            )
        joined_df = grid_join(left, *args, **kwargs)
        plans.append(physical_plan(joined_df))
        return joined_df

    monkeypatch.setattr(damage, "grid_join", grid_join_spy)
    existing_dirs = set(scratch_dir.iterdir())
    damage_batch([(1, 7)], [(10, 8, 1.0)])
    assert damage_batch([(2, 8)], [(11, 7, 1.0)]) == [(1, 11), (2, 10)]
    assert cache_loaded_flags == [True, True]
    assert not any("Aggregate" in plan or "LeftSemi" in plan for plan in plans)
    assert set(scratch_dir.iterdir()) == existing_dirs
