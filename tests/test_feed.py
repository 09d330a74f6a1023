"""Tests for reading snapshots and maintaining the current table. All JSON, valid or malformed, is synthetic."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberledger.operators.checks import ValidationError
from emberledger.operators.groups import last_per_key
from emberledger.plans import current, feed
from emberledger.plans.current_sql import (
    REFRESH_CURRENT_CORRECTED_SQL,
    REFRESH_CURRENT_SQL,
)
from emberledger.schemas import FATALITIES, FEED_SNAPSHOTS
from emberledger.sources.downloads import take_new_downloads
from emberledger.sources.published import KeyedTable, PublishedTable
from emberledger.sources.rejects import rejects_path
from emberledger.sources.snapshots import read_snapshot_files, read_snapshots
from emberledger.streaming import feed as feed_streams
from emberledger.streaming.runner import StreamJob, await_queries
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    rows,
    settings,
    write_tables,
)


def report(
    incident_no: str, fatalities=None, submitted="07/01/2025 10:00:00", unit="Acres"
) -> dict:
    return {
        "INCIDENT_NUMBER": incident_no,
        "FATALITIES": fatalities,
        "SUBMITTED_DATE": submitted,
        "DISP_INC_AREA_UNIT": unit,
    }


def make_snapshots(spark, *payloads, first_id: int = 1):
    json_texts = (
        json.dumps(payload) if isinstance(payload, list) else payload
        for payload in payloads
    )
    return create_df(
        spark,
        FEED_SNAPSHOTS.ddl,
        [
            (i, datetime(2025, 7, 1, 0, i), "north", text)
            for i, text in enumerate(json_texts, first_id)
        ],
    )


def deaths(df) -> dict:
    return {
        ics_id.split("_")[1]: count for ics_id, count in rows(df, "ics_id", FATALITIES)
    }


def test_snapshot_must_be_single_strict_json_array_of_objects(spark):
    readable = ["[]", " [ {} ]\n", '[{"x": [1, {"y": null}]}]']
    unreadable = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]}",
        "[[{}]]",
        "[{}, null]",
        "[{}, 1]",
        '[""]',
    ]
    unreadable += [
        "[{'a': 1}]",
        "[{a: 1}]",
        '[{"a": NaN}]',
        '[{"STATE": 01.5}]',
        '[{"STATE": 1.}]',
        '[{"a": "\\q"}]',
        '[{"a": "\t"}]',
        "\N{BYTE ORDER MARK}[]",
        '[{}]],"x":[[]',
        '[{}]],"closed":true} <html>',
        "[{}],[{}]]} <html>",
        '[]],"parts":[[{}],[{}]',
        '[{"STATE": +1.5}]',
        "[{1.5: 1.5}]",
    ]
    statuses = rows(
        feed.summarize_snapshot_validation(
            make_snapshots(spark, *readable, *unreadable)
        ),
        "snapshot_id",
        "status",
    )
    assert [status for _, status in statuses] == [
        "accepted",
        "wrong_unit",
        "wrong_unit",
    ] + ["unreadable"] * len(unreadable)


def test_preserves_raw_values_and_keeps_last_duplicate_key(spark, tmp_path):
    cases = {
        '"STATE": 1.50': "1.50",
        '"STATE" :\n1E+3 ': "1E+3",
        '"STATE": -0': "-0",
        '"STATE": 123456789012345678901234567890': "123456789012345678901234567890",
        '"STATE": true': "true",
        '"ST\\u0041TE": 1.50': "1.50",
        '"STATE": {"STATE":1.50,"b":[1e1,"2.0"]}': '{"STATE":1.50,"b":[1e1,"2.0"]}',
        '"STATE": {"a":[1.5]}': '{"a":[1.5]}',
        '"STATE": " \\u00f1\\n"': " ñ\n",
        '"STATE": "\\"STATE\\": 1.50,"': '"STATE": 1.50,',
        '"STATE": "a", "STATE": ""': "",
        '"STATE": "a", "STATE": null': None,
        '"state": "a"': None,
    }
    json_text = f"[{', '.join(f'{{{member}}}' for member in cases)}]"
    records_df = feed.extract_raw_records(
        make_snapshots(spark, json_text, "<html>"), rejects=str(tmp_path)
    )
    assert rows(records_df, "record_no", "state") == list(
        enumerate(cases.values(), start=1)
    )
    assert rows(PublishedTable(spark, tmp_path).read(), "snapshot_id") == [(2,)]


def test_key_usage_counts_duplicate_key_once(spark):
    usage_df = feed.count_monthly_key_usage(
        make_snapshots(spark, '[{"STATE": "a", "STATE": null, "new": ""}, {}]')
    )
    expected = [
        ("STATE", True, 0, 1, 1),
        ("new", False, 1, 0, 1),
        ("FATALITIES", True, 0, 0, 2),
    ]
    assert_rows(
        usage_df.filter("json_key IN ('STATE', 'new', 'FATALITIES')").drop("month"),
        expected,
    )


def test_area_unit_is_validated_after_deduplication(spark):
    superseded = [
        report("1", unit="Hectares", submitted="01/02/2025 0:00:00"),
        report("1", submitted="12/31/2024 0:00:00"),
    ]
    null_timestamp = [report("1", unit=None, submitted=None), report("1")]
    tied_timestamps = [report("1"), report("1", unit="acres")]
    summary_df = feed.summarize_snapshot_validation(
        make_snapshots(spark, superseded, null_timestamp, tied_timestamps)
    )
    assert_rows(
        summary_df,
        [
            (1, "accepted", 2, 1, 0),
            (2, "wrong_unit", 2, 1, 1),
            (3, "wrong_unit", 2, 1, 1),
        ],
    )


def test_merge_upserts_full_rows_retains_unmatched_rows_and_logs_rejects(
    spark, tmp_path
):
    target = str(tmp_path / "current")
    current.merge_snapshots(
        make_snapshots(spark, [report("a", 1), report("b", 2)]), target
    )
    updates_df = make_snapshots(
        spark,
        [report("b"), report("c", 3)],
        [report("a", 9), report("d", unit="Hectares")],
        "<html>",
        first_id=2,
    )
    for _ in range(2):
        assert deaths(current.merge_snapshots(updates_df, target)) == {
            "a": 1,
            "b": None,
            "c": 3,
        }
    rejected_df = KeyedTable(spark, rejects_path(target), ["snapshot_id"]).read()
    assert rows(rejected_df, "snapshot_id", "status") == [
        (3, "wrong_unit"),
        (4, "unreadable"),
    ]


def test_strict_merge_writes_nothing_if_any_snapshot_is_rejected(spark, tmp_path):
    with pytest.raises(ValidationError, match="wrong_unit"):
        current.merge_snapshots(
            make_snapshots(spark, [report("a")], [report("b", unit=None)]),
            str(tmp_path / "current"),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_uncorrected_merge_into_corrected_table_fails(spark, tmp_path):
    batch_df = make_snapshots(spark, [report("a")])
    target = str(tmp_path / "current")
    current.merge_records(batch_df, target)
    with pytest.raises(ValidationError, match="another kind of table"):
        current.merge_snapshots(batch_df, target)


def test_merge_reports_row_actions_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "current")
    current.merge_snapshots(
        make_snapshots(spark, [report("a", 1), report("b", 2), report("c")]), target
    )
    batch_df = make_snapshots(
        spark, [report("b"), report("c"), report("d")], first_id=2
    )
    for expected in (
        ["retained", "updated", "unchanged", "inserted"],
        ["retained", *["unchanged"] * 3],
    ):
        assert [
            action
            for _, action in rows(
                current.merge_with_actions(batch_df, target), "ics_id", "action"
            )
        ] == expected
        assert deaths(current.read_current(spark, target)) == {
            "a": 1,
            "b": None,
            "c": None,
            "d": None,
        }


def test_incremental_merges_match_full_refresh(spark, hostile_dir, tmp_path):
    target = str(tmp_path / "current")
    for batch_df in current.split_by_fetch_time(
        read_snapshots(spark, hostile_dir), datetime(2025, 7, 5)
    ):
        current.merge_snapshots(batch_df, target)
    assert_matches_sql(
        current.read_current(spark, target), hostile_dir, REFRESH_CURRENT_SQL
    )


def test_corrected_table_is_independent_of_merge_order(spark, hostile_dir, tmp_path):
    target = str(tmp_path / "current")
    earlier_df, later_df = current.split_by_fetch_time(
        read_snapshots(spark, hostile_dir), datetime(2025, 7, 5)
    )
    *_, merged_df = (
        current.merge_records(batch_df, target)
        for batch_df in (later_df, earlier_df, earlier_df)
    )
    assert_matches_sql(merged_df, hostile_dir, REFRESH_CURRENT_CORRECTED_SQL)
    assert set(rows(PublishedTable(spark, rejects_path(target)).read(), "problem")) == {
        ("unreadable",),
        ("wrong_unit",),
    }


@pytest.mark.parametrize(
    "merge",
    [current.merge_records, current.merge_snapshots, current.merge_with_actions],
)
def test_records_parsed_by_one_task_are_spread_across_partitions(
    spark, tmp_path, monkeypatch, merge
):
    partition_sizes = []

    def spy_last_per_key(df, *args):
        partition_sizes.extend(
            count
            for (count,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return last_per_key(df, *args)

    monkeypatch.setattr(current, "last_per_key", spy_last_per_key)
    batch_df = make_snapshots(spark, [report(str(i), i) for i in range(4000)])
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "16k", "parquet.block.size": "8192"},
    ):
        assert deaths(merge(batch_df, str(tmp_path / "current"))) == {
            str(i): i for i in range(4000)
        }
    assert max(partition_sizes) * 2 <= sum(partition_sizes) == 4000


def write_download(path, second: int, records: list | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("" if records is None else json.dumps(records))
    os.utime(path, (1_750_000_000 + second,) * 2)


def test_path_breaks_mtime_ties_and_empty_file_is_rejected(spark, tmp_path):
    for i in range(1, 10):
        write_download(tmp_path / "in" / f"00{i}.json", 0, [report("a", i)])
    write_download(tmp_path / "in" / "010.json", 0, None)
    files_df = read_snapshot_files(spark, str(tmp_path / "in"))
    target = str(tmp_path / "current")
    with pytest.raises(ValidationError, match="unreadable"):
        current.merge_snapshots(files_df, target, strict=True)
    assert deaths(current.merge_snapshots(files_df, target)) == {"a": 9}
    assert rows(PublishedTable(spark, rejects_path(target)).read(), "snapshot_id") == [
        (10,)
    ]


def test_downloads_to_same_path_are_ingested_exactly_once_despite_crash(
    spark, tmp_path, monkeypatch
):
    job = StreamJob(str(tmp_path / "current"), str(tmp_path / "checkpoint"))
    path = tmp_path / "in" / "north" / "feed.json"
    original_store = feed_streams.store_downloads

    def write_and_ingest(mtime_offset: int, records: list | None) -> None:
        write_download(path, mtime_offset, records)
        await_queries(
            feed_streams.start_landing_folder_stream(spark, str(tmp_path / "in"), job)
        )

    def store_and_crash(*args):
        original_store(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(feed_streams, "store_downloads", store_and_crash)
        write_and_ingest(1, [report("a", 1), report("b", 1)])
    for mtime_offset, records in [
        (2, None),
        (3, [report("b", 2)]),
        (4, [report("b", 2)]),
        (4, [report("b", 2)]),
    ]:
        write_and_ingest(mtime_offset, records)
    assert deaths(current.read_current(spark, job.target)) == {"a": 1, "b": 2}
    assert rows(
        feed_streams.read_download_log(spark, job.target),
        "download_no",
        "changed",
        "status",
        "n_stored",
    ) == [
        (1, True, "accepted", 1),
        (2, True, "unreadable", 0),
        (3, True, "accepted", 0),
        (4, False, "accepted", 1),
    ]


def test_download_rows_are_ingested_once_even_if_late_or_tied_on_time_and_size(
    spark, tmp_path
):
    ingested = []
    for snapshot_ids in ([2, 4], [1, 2, 3], [4]):
        batch_df = create_df(
            spark,
            FEED_SNAPSHOTS.ddl,
            [(n, datetime(2025, 7, 1), "north", "[]") for n in snapshot_ids],
        )
        downloads_df = batch_df.selectExpr("*", "dispatch_area AS file_path")
        target = str(tmp_path / "current")
        take_new_downloads(
            spark,
            downloads_df,
            target,
            lambda new_df, _: ingested.append(rows(new_df, "snapshot_id")),
        )
    assert ingested == [[(2,), (4,)], [(1,), (3,)]]


def test_table_stream_with_new_checkpoint_does_not_reingest_downloads(
    spark, tmp_path, monkeypatch
):
    snapshot = {
        "snapshot_id": 7,
        "fetched_at": datetime(2025, 7, 1),
        "dispatch_area": "north",
        "json_text": None,
    }
    data_dir = write_tables(tmp_path / "data", feed_snapshots=[snapshot])
    ingested = []
    jobs = (
        StreamJob(str(tmp_path / "current"), str(tmp_path / f"checkpoint{i}"))
        for i in range(2)
    )
    monkeypatch.setattr(StreamJob, "temporary", lambda _: next(jobs))
    monkeypatch.setattr(
        feed_streams,
        "store_downloads",
        lambda _, df, batch: ingested.extend(rows(df, "snapshot_id")),
    )
    for _ in range(2):
        feed_streams.follow_overwritten_feed(spark, data_dir)
    assert ingested == [(7,)]
