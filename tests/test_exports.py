"""Tests for validating, parsing and converting CSV exports. All file contents, valid or malformed, are synthetic."""

import csv
import io
import os
import random
from datetime import datetime
from pathlib import Path

import pytest

from emberledger import schemas
from emberledger.plans import ingest, steps
from emberledger.plans.ingest_sql import CONVERSION_OUTCOMES_SQL
from emberledger.sources import csv_folder, csv_text
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.published import PublishedTable
from emberledger.streaming.exports import start_export_folder_stream
from emberledger.streaming.runner import StreamJob, await_queries
from tests.support import assert_matches_sql, assert_rows, create_df, rows, settings

INCIDENTS = schemas.ERA_C_INCIDENTS.source_name
INCIDENT_HEADER = "INCIDENT_IDENTIFIER,INCIDENT_NUMBER,IRWIN_IDENTIFIER"


def make_landed_files(spark, contents_by_path: dict[str, str | None], day: int = 1):
    return create_df(
        spark,
        schemas.ARCHIVE_FILES.ddl,
        [
            (path, datetime(2025, 1, day), text)
            for path, text in contents_by_path.items()
        ],
    )


def test_only_well_formed_files_are_accepted(spark):
    valid = [
        "A",
        "A,B\n",
        '\N{BYTE ORDER MARK}\r\n"A",B\r\n\r\n1,"x\n\n""y"""',
        "A\n \n",
        "A,B\n,",
    ]
    malformed = [
        None,
        "",
        "\n\n",
        "A,\n1,2",
        'A," "\n1,2',
        "A,a\n1,2",
        "A,B\n1",
        "A,B\n1,2,3",
        'A\n"cut',
        'A\nx"y"',
        'A\n"x"y',
        "A\r1",
        "A,B\n \n1,2",
    ]
    validated_df = csv_text.with_header(
        make_landed_files(spark, dict(zip(map(str, range(99)), valid + malformed)))
    )
    assert_rows(
        validated_df.selectExpr("int(file_path)", "error IS NULL"),
        enumerate([True] * len(valid) + [False] * len(malformed)),
    )


def test_large_file_round_trips_through_csv(spark):
    rng = random.Random(7)
    records = [
        ["".join(rng.choices('ab ,"\r\nñ🔥\\', k=rng.randrange(6))) for _ in "xyz"]
        for _ in range(2 * csv_text.LINES_PER_BLOCK + 5)
    ]
    records[9][1] = 'a "long", remark\r\n' * 20_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows([list("XYZ"), *records])
    blocks_df = csv_text.split_into_line_blocks(
        csv_text.filter_well_formed(
            make_landed_files(spark, {"T.csv": buffer.getvalue()})
        )
    )
    assert blocks_df.count() == 3
    parsed_df = csv_text.parse_typed_records(
        blocks_df, {name: csv_text.Field(name.upper(), "string") for name in "xyz"}
    )
    assert_rows(
        parsed_df.select("record_no", *"xyz"),
        [
            (record_no, *(value.strip(" \t") or None for value in record))
            for record_no, record in enumerate(records, start=1)
        ],
    )


def test_chunked_conversion_matches_whole_file_conversion(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    values = ["", "NA", "ñ", '"a,""b"""', '"two\r\nlines"', '"' + "many\n" * 40 + '"']
    valid_csv = "N,TEXT\n" + "\n".join(f"{i},{rng.choice(values)}" for i in range(400))
    contents = {
        "a b+%[1]": "\N{BYTE ORDER MARK}" + valid_csv,
        "late header": "\r\n" * 700 + valid_csv,
        "ragged": valid_csv + "\n1,2,3\n",
        "unclosed": 'N,TEXT\n1,"cut\n' + "2,x\n" * 400,
        "blank": "\n" * 700,
        "small": "N,TEXT\n1,x",
    }
    for office, text in contents.items():
        (tmp_path / "in" / "2020" / office).mkdir(parents=True)
        (tmp_path / "in" / "2020" / office / "T.csv").write_bytes(text.encode())
    monkeypatch.setattr(csv_folder, "LINES_PER_PIECE", 29)
    unchunked, chunked = (
        ConvertedArchive(spark, str(tmp_path / name)) for name in ("whole", "chunked")
    )
    unchunked.convert(csv_folder.read_csv_folder(spark, str(tmp_path / "in")))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        chunks_df = csv_folder.read_csv_folder(
            spark, str(tmp_path / "in"), whole_file_bytes=100
        )
    assert (
        max(len(text) for (text,) in rows(chunks_df, "file_text")) < len(valid_csv) / 2
    )
    chunked.convert(chunks_df)
    assert rows(unchunked.log(), "file_path") == sorted(
        (f"2020/{office}/T.csv",) for office in contents
    )
    assert_rows(chunked.log(), unchunked.log())
    assert unchunked.read("T").count() == 801
    assert_rows(chunked.read("T"), unchunked.read("T"))


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir", "empty_dir"])
def test_conversion_log_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log_df = ingest.convert_archive(spark, data_dir)
    assert_matches_sql(log_df.drop("error"), data_dir, CONVERSION_OUTCOMES_SQL)
    assert log_df.filter("(error IS NULL) != (status = 'converted')").isEmpty()


def test_uses_declared_column_types_and_infers_the_rest(spark, tmp_path):
    archive = ConvertedArchive(spark, str(tmp_path))
    files = {
        f"2020/{INCIDENTS}.csv": "INCIDENT_NUMBER,SIZE,INCIDENT_IDENTIFIER\n007,1.5,9007199254740993\n8,NA,x",
        "2020/UNITS.csv": "CODE,OPEN,STAFF,CLOSED,DATA_YEAR\n052, TRUE ,3,,1999",
    }
    archive.convert(make_landed_files(spark, files))
    incidents_df = archive.read(INCIDENTS).select(
        "record_no",
        "incident_number",
        "incident_identifier",
        "irwin_identifier",
        "size",
    )
    assert_rows(
        incidents_df, [(1, "007", 2**53 + 1, None, 1.5), (2, "8", None, None, None)]
    )
    assert rows(
        archive.read("UNITS"),
        "code",
        "open",
        "staff",
        "closed",
        "data_year_",
        "data_year",
    ) == [("052", True, 3.0, None, 1999.0, 2020)]
    assert list(
        tmp_path.glob("tables/UNDECLARED/*/table=UNITS/data_year=2020/*.parquet")
    )
    assert archive.read_input(schemas.ERA_C_INCIDENTS).isEmpty()
    assert rows(archive.log().filter("NOT usable"), "missing_columns") == [
        (["IRWIN_IDENTIFIER"],)
    ]


def test_conflicting_inferred_types_across_loads_widen_to_string(spark, tmp_path):
    archive = ConvertedArchive(spark, str(tmp_path))
    archive.convert(make_landed_files(spark, {"2020/ü:*.csv": "CODE\n1"}))
    archive.convert(make_landed_files(spark, {"2021/ü:*.csv": "CODE,NEW\nx,2"}))
    assert_rows(archive.read("ü:*").select("code", "new"), [("1", None), ("x", 2.0)])


def test_reruns_add_only_new_and_repaired_files(spark, tmp_path):
    archive = ConvertedArchive(spark, str(tmp_path))
    files = {"2023/T.csv": "A\n1", "2024/T.csv": "A\n2", "2024/x/T.csv": 'A\n"cut'}
    archive.convert(make_landed_files(spark, files), after_year=2023)
    assert rows(archive.read("T"), "a") == [(2.0,)]
    archive.convert(make_landed_files(spark, files))
    written_paths = sorted(tmp_path.rglob("*"))
    archive.convert(make_landed_files(spark, files))
    assert sorted(tmp_path.rglob("*")) == written_paths
    archive.convert(make_landed_files(spark, files | {"2024/x/T.csv": "A\n3"}, day=2))
    assert rows(archive.read("T"), "a") == [(1.0,), (2.0,), (3.0,)]
    assert rows(archive.log(), "status") == [("converted",)] * 3


def test_interrupted_conversion_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    archive = ConvertedArchive(spark, str(tmp_path))
    original_append = PublishedTable.append
    completed_table = INCIDENTS
    failing_table = schemas.LOOKUP_CODES.source_name
    files = {
        f"2020/{name}.csv": "A,B\n1,2"
        for name in (completed_table, failing_table, "GROWN", "CHANGED", "WITHDRAWN")
    }

    def append_or_fail(table, *args):
        if table.path.endswith(failing_table):
            raise InterruptedError
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PublishedTable, "append", append_or_fail)
        archive.convert(make_landed_files(spark, files))
    assert rows(archive.stored_rows()) == []
    del files["2020/WITHDRAWN.csv"]
    files |= {"2021/GROWN.csv": "A\n4", "2020/CHANGED.csv": "C\n5"}
    archive.convert(make_landed_files(spark, files))
    assert rows(archive.stored_rows(), "file_path") == sorted((path,) for path in files)
    assert_rows(archive.read("GROWN").select("a", "b"), [(1.0, 2.0), (4.0, None)])
    assert len(list((tmp_path / "tables" / completed_table).iterdir())) == 1


def test_redelivered_file_replaces_its_rows_and_columns_once(spark, tmp_path):
    valid_csv = f"{INCIDENT_HEADER}\n1,01,x"
    deliveries = {
        f"2020/a/{INCIDENTS}.csv": (
            "INCIDENT_NUMBER,OLD\n1,2\n3,4",
            valid_csv,
            "replaced",
            2,
            1,
        ),
        "2020/b/T.csv": ("A\n1", "A\n1", "unchanged", 1, 1),
        "2020/c/T.csv": ("", "A\n2", "repaired", 0, 1),
        "2020/d/T.csv": ("A\n3", "", "kept", 1, 1),
        "2020/e/T.csv": ("A\n4", "A\n", "replaced", 1, 0),
        "2020/f/T.csv": (None, 'A\n"cut', "failed", 0, 0),
    }
    original, redelivered = (
        {path: case[n] for path, case in deliveries.items()} for n in (0, 1)
    )
    archive = ConvertedArchive(spark, str(tmp_path))
    archive.convert(make_landed_files(spark, original))
    outcomes_df = ingest.reconvert(
        archive, make_landed_files(spark, redelivered, day=2)
    )
    expected = [(path, *case[2:]) for path, case in deliveries.items()]
    assert (
        rows(outcomes_df, "file_path", "action", "rows_before", "rows_after")
        == expected
    )
    assert archive.deliveries().filter("status = 'failed'").count() == 4
    archive.convert(
        make_landed_files(spark, original, day=3).union(
            make_landed_files(spark, redelivered, day=4)
        )
    )
    assert rows(archive.read("T"), "a") == [(1.0,), (2.0,), (3.0,)]
    assert rows(archive.read_input(schemas.ERA_C_INCIDENTS), "irwin_identifier") == [
        ("x",)
    ]
    assert "old" not in archive.read(INCIDENTS).columns


def test_folder_stream_logs_all_files_applies_corrections_and_cleans_up_temp_data(
    spark, tmp_path
):
    folder = tmp_path / "in" / "2020"
    job = StreamJob(str(tmp_path / "converted"), str(tmp_path / "checkpoint"))
    folder.mkdir(parents=True)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    batches = [
        {"T": "A\n1", "EMPTY": "", "LATE": "", "_HIDDEN": "A\n1"},
        {"T": "A\n2", "LATE": "A"},
    ]
    for mtime_offset, contents in enumerate(batches):
        for name, text in contents.items():
            (folder / f"{name}.csv").write_text(text)
            os.utime(folder / f"{name}.csv", (1_750_000_000 + mtime_offset,) * 2)
        await_queries(start_export_folder_stream(spark, str(folder.parent), job))
    archive = ConvertedArchive(spark, job.target)
    expected = [
        ("EMPTY", "failed"),
        ("LATE", "repaired"),
        ("T", "replaced"),
        ("_HIDDEN", "failed"),
    ]
    assert rows(archive.log(), "table_name", "action") == expected
    assert set(scratch_dir.iterdir()) == paths_before
    assert rows(archive.read("T"), "a") == [(2.0,)]


def test_very_wide_file_is_converted_alongside_other_files(spark, tmp_path):
    archive = ConvertedArchive(spark, str(tmp_path))
    header = ",".join(f"C{i}" for i in range(200_001))
    archive.convert(
        make_landed_files(
            spark, {"2020/WIDE.csv": f"{header}\n{header}", "2020/T.csv": "A\n1"}
        )
    )
    assert rows(archive.log(), "n_columns", "n_stored") == [(1, 1), (200_001, 1)]
    assert rows(archive.read("T"), "a") == [(1.0,)]


def test_spark_job_count_is_independent_of_table_count(spark, tmp_path):
    def count_jobs(num_offices: int) -> int:
        files = {
            f"2020/OFFICE{n}_{table}.csv": "A\n1"
            for n in range(num_offices)
            for table in (INCIDENTS, "UNITS")
        }
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{num_offices} names")
        ConvertedArchive(spark, str(tmp_path / str(num_offices))).convert(
            make_landed_files(spark, files)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{num_offices} names")
        )

    # Disable adaptive query execution, which can add or skip a job depending on which stage finishes first.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_jobs(2) == count_jobs(200) > 0


def test_only_requested_years_are_converted_and_read(spark, sample_dir, tmp_path):
    years = set(
        rows(
            steps.converted_rows(spark, sample_dir, 2005, 2006, str(tmp_path)),
            "data_year",
        )
    )
    assert (
        years
        == set(rows(ConvertedArchive(spark, str(tmp_path)).log(), "data_year"))
        == {(2005,), (2006,)}
    )


def test_declared_table_can_be_scanned_by_year_range(spark):
    files_df = make_landed_files(
        spark,
        {
            f"{year}/9_{INCIDENTS}.csv": f"{INCIDENT_HEADER}\n{year},01,x"
            for year in (2012, 2013, 2014)
        },
    )
    assert rows(
        ingest.parse_table_records(
            files_df, schemas.ERA_C_INCIDENTS, range(2000, 2014)
        ),
        "incident_identifier",
        "incident_number",
    ) == [(2013, "01")]
