"""Tests for the historical build, using a small synthetic archive with hand-computed expected results."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from emberledger.operators.columns import MissingColumnsError
from emberledger.plans import historical, reports
from emberledger.plans.formats import DEFAULT_AS_OF, Corrections
from emberledger.plans.historical_sql import BUILD_HISTORICAL_SQL
from emberledger.plans.yearly_update import add_year
from emberledger.schemas import COST, HISTORICAL_COLUMNS
from emberledger.sources.tables import read_archive
from tests.support import assert_matches_sql, assert_rows, rows, write_tables

DECEMBER = "12/31/01 00:00:00"
JANUARY = "01/02/02 00:00:00"


def records(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [
        {"row_id": i, **defaults, **dict(zip(columns.split(), row, strict=True))}
        for i, row in enumerate(values)
    ]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        era_a_reports=records(
            "event_id ename startdate repdate acres latmin",
            ("a-1", " Oak ", "12/30/01 08:00:00", DECEMBER, 100, 30),
            ("a-1", "OAK", "12/30/01 08:00:00", JANUARY, 900, 30),
            ("a-2", "Both", "6/1/02 0:00:00", None, 0, 60),
            ("a-3", "Too Late", "1/1/03 0:00:00", JANUARY, 1, 0),
            data_year=2002,
            latdeg=45,
            longdeg=120,
            longmin=15,
            un_ustate="QA",
        ),
        era_a_structures=records(
            "ii_event_id ii_repdate dcount tcount",
            ("a-1", DECEMBER, 5, 1),
            ("a-1", DECEMBER, None, 40),
            ("a-1", JANUARY, 99, 99),
            ("a-2", None, 2, None),
            data_year=2002,
        ),
        era_b_reports=records(
            "data_year incident_number incident_name start_date report_date county fatalities est_final_costs",
            (2001, "a-1", None, None, DECEMBER, None, 1, 500),
            (2001, "a-1", None, None, DECEMBER, "Z", 3, None),
            (2001, "a-1", None, None, DECEMBER, "B", None, None),
            (2001, "a-1", None, None, JANUARY, None, None, 800),
            (2002, "a-2", "both", "6/2/02 0:00:00", "6/3/02 0:00:00", "Elm", 0, 70),
            area=300,
            area_measurement="HECTARES",
            latitude=41,
            longitude=110,
            ownership_state="QB",
            injuries_to_date=4,
        ),
        era_c_reports=records(
            "data_year inc209r_identifier incident_number incident_name discovery_date last_modified_date",
            (2014, 1, "007", "First", "7/1/14 0:00:00", "07/02/14 00:00:00"),
            (2015, 2, "7", "Second", "8/1/15 0:00:00", "08/02/15 00:00:00"),
            (2024, 3, "8", "This Year", "1/1/25 0:00:00", None),
            inc_identifier=70,
            curr_incident_area=1000,
            poo_latitude=0,
            poo_longitude=120,
            poo_state_code="06",
            poo_county_code="3.0",
            single_complex_flag="C",
        ),
        era_c_structures=records(
            "qty_destroyed qty_threatened_72",
            (5, 1),
            (2, 9),
            (None, 40),
            data_year=2015,
            inc209r_identifier=2,
        ),
        era_c_casualties=records(
            "cit_identifier responder_public_flag qty_to_date",
            (10, "P", 2),
            (10, "P", 5),
            (10, "R", 3),
            (11, "R", 4),
            (12, "P", 2),
            (12, "R", None),
            data_year=2015,
            inc209r_identifier=2,
        ),
        lookup_codes=records(
            "data_year lucodes_identifier code_name",
            (2014, 10, "Fatalities"),
            (2015, 10, "Evacuated"),
            (2015, 11, "Fatalities"),
            (2015, 12, "With Injuries/Illness"),
            code_type="CASUALTY_ILLNESS_TYPE",
        ),
        era_c_incidents=records(
            "data_year incident_number",
            (2014, "007"),
            (2015, "7"),
            incident_identifier=70,
            irwin_identifier="ID",
        ),
        fips_codes=records(
            "state state_code state_name county_code county",
            ("QC", 6, "Quercia", 3, "Ash County"),
        ),
    )


def test_build_returns_expected_schema_and_values_for_all_eras(spark, tiny_dir):
    historical_df = historical.build_historical(spark, tiny_dir)
    assert dict(historical_df.dtypes) == HISTORICAL_COLUMNS
    nulls = (None,) * 5
    oak = (
        date(2001, 12, 30),
        3.0,
        None,
        " Oak ",
        0.404686,
        5.0,
        40.0,
        45.5,
        -120.25,
        "QA",
        "Z",
        500.0,
        None,
    )
    both_era_a = (
        date(2002, 6, 1),
        None,
        None,
        "Both",
        None,
        2.0,
        None,
        None,
        None,
        "QA",
        None,
        None,
        None,
    )
    both_era_b = (
        date(2002, 6, 2),
        0.0,
        4.0,
        "both",
        3.0,
        None,
        None,
        41.0,
        -110.0,
        "QB",
        "Elm",
        70.0,
        None,
    )
    second = (
        date(2015, 8, 1),
        4.0,
        None,
        "Second",
        4.04686,
        5.0,
        1.0,
        None,
        None,
        "QC",
        "Ash County",
        None,
        True,
    )
    expected = [
        ("2001_a-1_OAK", *oak, *nulls),
        ("2002_a-2_BOTH", *both_era_a, *nulls),
        ("2002_a-2_BOTH", *both_era_b, *nulls),
        ("2015_7_SECOND", *second, "ID", 0.0, None, 8.0, 5.0),
    ]
    assert_rows(historical_df, expected)


@pytest.mark.parametrize(
    ("correction", "gained", "lost"),
    [
        (
            "chronological",
            {("A", "2001_a-1_OAK", 800.0)},
            {("A", "2001_a-1_OAK", 500.0)},
        ),
        ("key_by_id", {("C", "2014_007_FIRST", None)}, set()),
        ("dedupe_eras", set(), {("A", "2002_a-2_BOTH", None)}),
    ],
)
def test_each_correction_applies_independently(
    spark, tiny_dir, correction, gained, lost
):
    archive = read_archive(spark, tiny_dir)
    baseline, corrected = (
        set(
            rows(
                historical.build_historical_incidents(
                    archive, DEFAULT_AS_OF, corrections, ["era", "ics_id", COST]
                )
            )
        )
        for corrections in (Corrections(), Corrections(**{correction: True}))
    )
    assert (corrected - baseline, baseline - corrected) == (gained, lost)


def test_as_of_date_determines_complete_years(spark, tiny_dir):
    assert (
        historical.harmonize_era_c(spark, tiny_dir, as_of=date(2015, 12, 31)).count()
        == 0
    )
    assert (
        historical.harmonize_era_c(spark, tiny_dir, as_of=date(2026, 1, 1)).count() == 2
    )


def test_missing_column_fails_only_jobs_that_require_it(spark, tmp_path):
    data_dir = write_tables(tmp_path / "input")
    path = Path(data_dir) / "era_b_reports.parquet"
    pq.write_table(pq.read_table(path).drop_columns("county"), path)
    assert historical.harmonize_era_b(spark, data_dir).isEmpty()
    with pytest.raises(MissingColumnsError, match="county"):
        historical.harmonize_era_a(spark, data_dir)
    with pytest.raises(MissingColumnsError, match="county"):
        historical.build_historical(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir"])
def test_add_year_matches_full_rebuild_and_is_idempotent(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    archive = read_archive(spark, data_dir)
    table = historical.get_historical_table(spark, str(tmp_path / "table"))
    table.replace(
        historical.build_historical_incidents(archive.through(2023), date(2024, 1, 1))
    )
    assert not add_year(archive, 2024, table.path).isEmpty()
    assert_matches_sql(
        historical.read_historical(spark, table.path).drop("era"),
        data_dir,
        BUILD_HISTORICAL_SQL,
    )
    versions_before = table.versions()
    assert add_year(archive, 2024, table.path).isEmpty()
    assert table.versions() == versions_before


def test_failed_update_can_be_retried_without_prior_year_reports(
    spark, sample_dir, tmp_path
):
    archive = read_archive(spark, sample_dir)
    target = str(tmp_path / "table")
    add_year(archive.through(2023), 2023, target)
    rows_before = rows(historical.read_historical(spark, target))
    incremental_archive = replace(
        archive, era_c_reports=archive.era_c_reports.filter("data_year >= 2024")
    )
    failing_df = archive.era_c_incidents.filter(
        "IF(data_year = 2024, raise_error('bad block'), true)"
    )
    with pytest.raises(PySparkException, match="bad block"):
        add_year(replace(incremental_archive, era_c_incidents=failing_df), 2024, target)
    assert rows(historical.read_historical(spark, target)) == rows_before
    add_year(incremental_archive, 2024, target)
    assert_matches_sql(
        historical.read_historical(spark, target).drop("era"),
        sample_dir,
        BUILD_HISTORICAL_SQL,
    )


def test_sorted_reports_are_written_in_full_and_ordered_across_files(
    spark, hostile_dir, small_slices, tmp_path
):
    row_count = reports.sorted_reports(spark, hostile_dir, str(tmp_path)).count()
    files = [
        pq.ParquetFile(path).read() for path in sorted(tmp_path.glob("*/*.parquet"))
    ]
    assert len(files) > 1 and "remarks" in files[0].column_names
    assert [
        position for file in files for position in file["position"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_add_year_after_skipped_year_matches_full_rebuild(spark, sample_dir, tmp_path):
    archive = read_archive(spark, sample_dir)
    target = str(tmp_path / "table")
    for year in (2012, 2014):
        add_year(archive.through(year), year, target)
    rebuilt_df = historical.build_historical_incidents(
        archive.through(2014), date(2015, 1, 1)
    )
    assert_rows(historical.read_historical(spark, target), rebuilt_df)
