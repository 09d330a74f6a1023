"""CLI tests using CSV and JSON files on disk. All contents, including the malformed files, are synthetic."""

import json
import os

import pyarrow.parquet as pq
import pytest

from emberledger import schemas
from emberledger.cli import main
from emberledger.plans.current import read_current
from emberledger.plans.historical import read_historical
from emberledger.sources.converted import ConvertedArchive
from emberledger.sources.published import PublishedTable
from tests.support import assert_rows, rows, write_rows

REPORTS_CSV = "INCIDENT_NUMBER,INCIDENT_NAME,START_DATE,AREA,AREA_MEASUREMENT\n007,Peña,7/4/05 1:00:00,2,SQ KM\n"


@pytest.fixture
def run(spark):
    def run_cli(*args: str, **options) -> None:
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ],
            spark,
        )

    return run_cli


@pytest.fixture
def csv_folder(tmp_path):
    source_dir = tmp_path / "delivery 1234"
    for subdir, content in {
        "2005/north office": REPORTS_CSV,
        "2006/south": 'A\n"cut',
    }.items():
        (source_dir / subdir).mkdir(parents=True)
        (source_dir / subdir / f"{schemas.ERA_B_REPORTS.source_name}.csv").write_text(
            content, encoding="utf-8"
        )
    return source_dir


def write_download(feed_dir, second: int, acres: int) -> None:
    path = feed_dir / "north" / f"{second}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        json.dumps(
            [
                {
                    "DISCOVERY_DATE": "7/1/25",
                    "DISP_INC_AREA": acres,
                    "DISP_INC_AREA_UNIT": "Acres",
                }
            ]
        )
    )
    os.utime(path, (1_750_000_000 + second,) * 2)


def test_end_to_end_from_raw_files_to_quality_profile(
    spark, run, csv_folder, hostile_dir, tmp_path
):
    converted_dir, historical_dir, current_dir, profile_dir = (
        tmp_path / name for name in ("converted", "historical", "current", "profile")
    )
    run("convert", source=csv_folder, target=converted_dir, after_year=2005)
    assert rows(
        ConvertedArchive(spark, str(converted_dir)).log(), "data_year", "status"
    ) == [(2006, "failed")]

    run(
        "rebuild",
        source=csv_folder,
        fips=f"{hostile_dir}/fips_codes.parquet",
        converted=converted_dir,
        target=historical_dir,
    )
    assert rows(
        read_historical(spark, str(historical_dir)), "ics_id", schemas.AREA
    ) == [("2005_007_PEÑA", 2.0)]

    write_download(tmp_path / "feed", second=2, acres=1000)
    write_download(tmp_path / "feed", second=1, acres=5)
    run("refresh-current", "--strict", source=tmp_path / "feed", target=current_dir)
    run("profile", historical=historical_dir, current=current_dir, target=profile_dir)
    assert_rows(
        PublishedTable(spark, profile_dir)
        .read()
        .filter("n > 0")
        .select("year", "median"),
        [(2005, 2.0), (2025, 4.04686)],
    )
    run(
        "audit",
        historical=historical_dir,
        current=current_dir,
        target=tmp_path / "findings",
    )
    findings_df = PublishedTable(spark, tmp_path / "findings").read()
    assert rows(findings_df.groupBy("finding", "year").count()) == [
        ("new_gap", 2005, 5),
        ("new_gap", 2025, 5),
    ]


def test_file_streams_ingest_files_regardless_of_age(spark, run, csv_folder, tmp_path):
    run(
        "stream-exports",
        source=csv_folder,
        target=tmp_path / "converted",
        checkpoint=tmp_path / "one",
    )
    assert rows(
        ConvertedArchive(spark, str(tmp_path / "converted")).log(), "status"
    ) == [("converted",), ("failed",)]
    old_file = csv_folder / "2005" / "UNITS.csv"
    old_file.write_text("A\n1")
    os.utime(old_file, (1_000_000_000,) * 2)
    run(
        "stream-exports",
        source=csv_folder,
        target=tmp_path / "converted",
        checkpoint=tmp_path / "one",
    )
    assert ConvertedArchive(spark, str(tmp_path / "converted")).log().count() == 3

    for second, acres in [(2, 1000), (1, 5)]:
        write_download(tmp_path / "feed", second, acres)
        run(
            "stream-current",
            source=tmp_path / "feed",
            target=tmp_path / "current",
            checkpoint=tmp_path / "two",
        )
        assert_rows(
            read_current(spark, str(tmp_path / "current")).select(schemas.AREA),
            [(4.04686,)],
        )


def test_builds_historical_from_yearly_parquet_and_adds_year(
    spark, run, hostile_dir, tmp_path
):
    source_dir = tmp_path / "extracts"
    target_dir = tmp_path / "historical"
    options = {
        "source": source_dir,
        "target": target_dir,
        "yearly_with_fips": f"{hostile_dir}/fips_codes.parquet",
    }

    def write_yearly_extract(year: int) -> None:
        path = source_dir / str(year) / f"{schemas.ERA_C_REPORTS.source_name}.parquet"
        write_rows(
            path,
            schemas.ERA_C_REPORTS,
            [{"incident_number": str(year), "discovery_date": f"7/1/{year} 0:00:00"}],
        )
        pq.write_table(pq.read_table(path).drop_columns(["row_id", "data_year"]), path)

    write_yearly_extract(2023)
    run("build-historical", **options, as_of="2024-06-01")
    write_yearly_extract(2024)
    run("add-year", **options, year=2024)
    assert rows(read_historical(spark, str(target_dir)), "ics_id") == [
        ("2023_2023_NA",),
        ("2024_2024_NA",),
    ]


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        ("stream-latest", {"source": "era_c_reports"}),
        ("stream-sessions", {"source": "era_c_reports"}),
        ("stream-activity", {"source": "era_c_reports", "fips": "fips_codes"}),
        (
            "stream-damage",
            {"source": "era_c_reports", "structures": "era_c_structures"},
        ),
        ("stream-sightings --parquet", {"source": "feed_snapshots"}),
    ],
)
def test_parquet_streams_populate_target_table(
    spark, run, hostile_dir, tmp_path, command, inputs
):
    paths = {
        option: f"{hostile_dir}/{table}.parquet" for option, table in inputs.items()
    }
    run(
        *command.split(),
        **paths,
        target=tmp_path / "table",
        checkpoint=tmp_path / "checkpoint",
    )
    assert not PublishedTable(spark, tmp_path / "table").read().isEmpty()


def test_runs_built_in_queries_by_name(run, hostile_dir, capsys):
    run("query", "crosswalk.build_id_crosswalk", source=hostile_dir)
    assert "irwin_identifier" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "crosswalk.nothing", source=hostile_dir)


def test_missing_table_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no current table"):
        run("profile", historical=tmp_path / "historical", current=tmp_path / "current")
