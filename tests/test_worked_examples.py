"""Small test cases with hand-computed expected results. All reports, files and feed snapshots are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.plans import (
    feed_history,
    ingest,
    integrity,
    places,
    quality,
    steps,
    timelines,
)
from emberledger.plans.formats import ERA_A, ERAS
from emberledger.plans.reports import copies
from emberledger.schemas import (
    AREA,
    FATALITIES,
    HISTORICAL_COLUMNS,
    IGNITION_DATE,
    to_ddl,
)
from tests.support import assert_rows, create_df, rows, write_tables

FIPS = [
    ("QA", 6, "Quarry", 1, "Ash County"),
    ("QA", 6, "Quarry", 3, "Asp County"),
    ("ZE", 8, "Zed", 1, "Elm County"),
]


def incidents(spark, measure: str, values_by_year: dict[int, list[float]]):
    records = [
        {
            "source": "historical",
            "ics_id": "x",
            IGNITION_DATE: date(year, 7, 1),
            measure: float(value),
        }
        for year, values in values_by_year.items()
        for value in values
    ]
    return create_df(spark, f"source string, {to_ddl(HISTORICAL_COLUMNS)}", records)


def season(spark):
    """Build feed snapshots for two incidents.

    Incident A reports 1, 1, 2 and then 1 fatality. Incident B drops out of the feed after January.
    The 2 March snapshot is rejected.
    """

    def make_snapshot(
        snapshot_id: int,
        month: int,
        day: int,
        unit: str = "Acres",
        area: str = "north",
        **fatalities: int,
    ) -> tuple:
        common_fields = {"STATE": "QA", "DISP_INC_AREA_UNIT": unit}
        records = [
            {"INCIDENT_NUMBER": name, "FATALITIES": count, **common_fields}
            for name, count in fatalities.items()
        ]
        return snapshot_id, datetime(2025, month, day), area, json.dumps(records)

    snapshots = [
        make_snapshot(1, 1, 1, A=1, B=5),
        make_snapshot(2, 1, 2, A=1, B=5),
        make_snapshot(6, 3, 1, A=2),
        make_snapshot(3, 3, 2, unit="Hectares", A=9),
        make_snapshot(4, 4, 1, A=1),
        make_snapshot(5, 4, 2, area="south"),
    ]
    return create_df(spark, schemas.FEED_SNAPSHOTS.ddl, snapshots)


def test_outliers_are_trimmed_until_convergence(spark):
    # On a log2 scale the quartiles are 1.25 and 6, so 30 is removed. They then become 1 and 3, so 7 is removed.
    incidents_df = incidents(
        spark,
        AREA,
        {2010: [2**power for power in (0, 1, 2, 3, 7, 30)], 2011: [5, 0, -1]},
    )
    assert_rows(
        quality.trimmed_ranges(incidents_df),
        [(AREA, 2010, 6, 4, 2, 1.0, 8.0), (AREA, 2011, 1, 1, 0, 5.0, 5.0)],
    )
    assert_rows(
        quality.outliers(incidents_df).select("value", "side", "fence"),
        [(2.0**30, "high", 2**13.125)],
    )


def test_yearly_shift_is_kolmogorov_smirnov_distance(spark):
    incidents_df = incidents(spark, AREA, {2013: [1, 2, 2, 4], 2014: [2, 5], 2016: [1]})
    assert_rows(quality.yearly_shifts(incidents_df), [(AREA, 2014, 2, 4, 0.5, True)])


def test_findings_distinguish_known_and_new_coverage_gaps(spark):
    incidents_df = incidents(spark, FATALITIES, {2001: [0], 2002: [1], 2016: [2]})
    incidents_df = incidents_df.union(incidents(spark, AREA, {2000: [1], 2003: [1]}))
    findings_df = (
        quality.findings(incidents_df)
        .filter(f"measure = '{FATALITIES}'")
        .select("finding", "year", "value")
    )
    assert_rows(
        findings_df,
        [
            ("value_in_gap", 2001, 0.0),
            ("value_in_gap", 2016, 2.0),
            ("new_gap", 2003, None),
        ],
    )


def test_schema_drift_compares_with_nearest_earlier_year(spark):
    csv_by_path = {
        "2001/T.csv": "A,B,C\n1,TRUE,x",
        "2002/T.csv": 'A\n"cut',
        "2004/T.csv": "A,B,D\n01,FALSE,NA",
    }
    files_df = create_df(
        spark,
        schemas.ARCHIVE_FILES.ddl,
        [(path, datetime(2025, 1, 1), csv_by_path[path]) for path in csv_by_path],
    )
    assert rows(ingest.detect_schema_drift(files_df).drop("table_name")) == [
        (2001, "A", "number", None, None, "first"),
        (2001, "B", "boolean", None, None, "first"),
        (2001, "C", "text", None, None, "first"),
        (2004, "A", "text", 2001, "number", "retyped"),
        (2004, "B", "boolean", 2001, "boolean", "same"),
        (2004, "C", None, 2001, "text", "dropped"),
        (2004, "D", "empty", 2001, None, "added"),
    ]


def test_every_change_creates_a_version_including_reverts(spark):
    january, march, april = (datetime(2025, month, 1) for month in (1, 3, 4))
    columns = "ics_id", "version", FATALITIES, "snapshot_id", "valid_from", "valid_to"
    assert rows(feed_history.versions(season(spark)), *columns) == [
        ("NA_A_NA", 1, 1.0, 1, january, march),
        ("NA_A_NA", 2, 2.0, 6, march, april),
        ("NA_A_NA", 3, 1.0, 4, april, None),
        ("NA_B_NA", 1, 5.0, 1, january, None),
    ]


def test_departed_incidents_count_only_accepted_snapshots_from_same_area(spark):
    expected = [("NA_B_NA", "north", datetime(2025, 1, 2), datetime(2025, 3, 1), 2)]
    assert rows(feed_history.find_departed_incidents(season(spark))) == expected


def test_month_end_totals_forward_fill_departed_incidents_and_missing_months(spark):
    fatalities_by_month = {1: 6.0, 2: 6.0, 3: 7.0, 4: 6.0}
    expected = [
        (date(2025, month, 1), "QA", 2, None, None, total)
        for month, total in fatalities_by_month.items()
    ]
    assert rows(feed_history.compute_month_end_totals(season(spark))) == expected


def test_daily_growth_uses_last_positive_area_per_day(spark):
    areas = [
        ("7/1/20 9", 5),
        ("7/1/20 18", 10),
        ("7/3/20 9", 30),
        ("7/4/20 9", 0),
        ("7/8/20 9", 20),
        ("7/10/20 9", 20),
    ]
    reports = [
        {
            "row_id": row_id,
            "inc_identifier": 1,
            "last_modified_date": f"{date_hour}:00:00",
            "curr_incident_area": float(acres),
        }
        for row_id, (date_hour, acres) in enumerate(areas)
    ]
    assert rows(
        timelines.compute_daily_growth(
            create_df(spark, schemas.ERA_C_REPORTS.ddl, reports)
        )
    ) == [
        (1, date(2020, 7, 1), 10.0, None, None, None),
        (1, date(2020, 7, 3), 30.0, 2, 10.0, None),
        (1, date(2020, 7, 8), 20.0, 5, -2.0, 10.0),
        (1, date(2020, 7, 10), 20.0, 2, 0.0, 30.0),
    ]


def test_origin_distance_uses_county_median_of_valid_coordinates(spark):
    common_fields = {
        "last_modified_date": "7/1/20 9:00:00",
        "poo_state_code": "06",
        "poo_county_code": "1.0",
    }
    reports = [
        {
            "row_id": row_id,
            "inc_identifier": row_id,
            "poo_latitude": latitude,
            "poo_longitude": 120.0,
            **common_fields,
        }
        for row_id, latitude in enumerate([40.0, 40.0, 41.0, 43.5, None, 0.0, 95.0])
    ]
    input_dfs = create_df(spark, schemas.ERA_C_REPORTS.ddl, reports), create_df(
        spark, schemas.FIPS_CODES.ddl, FIPS
    )
    expected = [
        (3, "far", 6371 * math.radians(3)),
        (4, "missing", None),
        (5, "zero", None),
        (6, "off_globe", None),
    ]
    assert_rows(integrity.find_invalid_origins(*input_dfs), expected)


def test_counties_match_within_edit_distance_two_in_same_state(spark):
    reports = [
        {"un_ustate": "QA", "county": county}
        for county in (" asp co. ", " asp co. ", "As", "Elm")
    ]
    reports.append({"ownership_state": "ZE", "county": "Élms"})
    input_dfs = create_df(spark, schemas.ERA_B_REPORTS.ddl, reports), create_df(
        spark, schemas.FIPS_CODES.ddl, FIPS
    )
    assert rows(places.fuzzy_match_counties(*input_dfs)) == [
        ("QA", " asp co. ", 2, 6, 3, "Asp County", 0),
        ("QA", "As", 1, 6, 1, "Ash County", 1),
        ("QA", "Elm", 1, None, None, None, None),
        ("ZE", "Élms", 1, 8, 1, "Elm County", 2),
    ]


def test_unused_casualty_code_is_listed_with_zero_count(spark, tmp_path):
    codes = [
        {
            "lucodes_identifier": code,
            "data_year": 2020,
            "code_type": "CASUALTY_ILLNESS_TYPE",
            "code_name": name,
        }
        for code, name in enumerate(["Fatalities", "Evacuated", "Missing"])
    ]
    data_dir = write_tables(
        tmp_path,
        lookup_codes=codes,
        era_c_casualties=[{"data_year": 2020, "cit_identifier": 0}] * 2,
    )
    assert rows(
        steps.casualty_codes_in_use(spark, data_dir), "cit_identifier", "n_lines"
    ) == [(0, 2), (1, 0)]


@pytest.mark.parametrize("era", ERAS, ids=lambda era: era.letter)
def test_reports_differing_in_any_exported_field_are_not_duplicates(spark, era):
    values_by_type = {
        "string": ["", " ", "a", "A", "a ", "null"],
        "double": [0.0, 0.3, 0.1 + 0.2, 5e-324],
        "bigint": [0, 2**53, 2**53 + 1],
    }
    variants = [
        {},
        *(
            {name: value}
            for name, data_type in era.table.exported.items()
            for value in values_by_type[data_type]
        ),
    ]
    records = [
        {"row_id": 2 * index + offset, "data_year": 2001 + offset, **fields}
        for index, fields in enumerate(variants)
        for offset in (1, 0)
    ]
    expected = [
        (era.letter, 2 * index, 2, 2001, 2002) for index in range(len(variants))
    ]
    assert_rows(copies(era, create_df(spark, era.table.ddl, records)), expected)


def test_deduplication_ignores_sign_of_zero_but_respects_field_boundaries(spark):
    records = [
        {"row_id": 1, "data_year": 2000, "acres": 0.0},
        {"row_id": 2, "data_year": None, "acres": -0.0},
        *[{"row_id": 3, "data_year": 2001, "event_id": "a,b", "repdate": "c"}] * 2,
        {"row_id": 3, "data_year": None, "event_id": "a", "repdate": "b,c"},
    ]
    expected = [
        ("A", 1, 2, 2000, 2000),
        ("A", 3, 2, 2001, 2001),
        ("A", 3, 1, None, None),
    ]
    assert_rows(copies(ERA_A, create_df(spark, ERA_A.table.ddl, records)), expected)


def test_deduplication_compares_invalid_utf8_bytewise(spark):
    # Synthetic hex-encoded names: invalid UTF-8 bytes and the Unicode replacement character (U+FFFD).
    records = [
        {"row_id": row_id, "ename": hex_name}
        for row_id, hex_name in enumerate(["FE", "FF", "EFBFBD", "FE"])
    ]
    invalid_utf8_df = create_df(spark, ERA_A.table.ddl, records).withColumn(
        "ename", F.unhex("ename").cast("string")
    )
    assert rows(copies(ERA_A, invalid_utf8_df), "row_id", "n_copies") == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]


def test_orphan_check_is_null_safe_across_years_and_ignores_duplicate_reports(
    spark, tmp_path
):
    def make_records(column_names: str, *values: tuple) -> list[dict]:
        return [dict(zip(["data_year", *column_names.split()], row)) for row in values]

    era_a_structure_rows = [
        (2000, "x", None),
        (2000, "x", None),
        (2000, "x", ""),
        (2000, "x", "0"),
        (2001, None, "x"),
    ]
    data_dir = write_tables(
        tmp_path,
        era_a_reports=make_records(
            "event_id repdate", (1999, "x", None), (1999, "x", None), (2001, "0", "x")
        ),
        era_a_structures=make_records("ii_event_id ii_repdate", *era_a_structure_rows),
        era_b_structures=make_records(
            "im_incident_number im_report_date", (2005, None, None), (None, "x", "y")
        ),
        era_c_reports=make_records("inc209r_identifier", (2015, 0), (2016, 0)),
        era_c_structures=make_records(
            "inc209r_identifier",
            (2015, 0),
            (2015, None),
            (2015, 9),
            (2016, 9),
            (2016, 9),
        ),
    )
    expected = [
        ("era_a_structures", 2000, 4, 2, 2),
        ("era_a_structures", 2001, 1, 1, 1),
        ("era_b_structures", 2005, 1, 1, 1),
        ("era_b_structures", None, 1, 1, 0),
        ("era_c_structures", 2015, 3, 2, 1),
        ("era_c_structures", 2016, 2, 2, 0),
    ]
    assert_rows(integrity.orphan_children(spark, data_dir), expected)
