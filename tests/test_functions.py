"""Edge case tests for each cleaning rule, with ANSI mode on and off."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from emberledger.functions import geo, numbers, paths, text, times, units
from tests.hostile import NBSP
from tests.support import assert_rows, create_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper that checks a column function against (*inputs, expected) cases with the given input types."""

    def assert_cases(func, input_types: str, cases: list[tuple]):
        fields = [
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        ]
        input_df = create_df(
            spark,
            ", ".join(["number int", *fields]),
            [(case_id, *case[:-1]) for case_id, case in enumerate(cases)],
        )
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            result_df = input_df.repartition(1).select(
                "number", func(*map(F.col, input_df.columns[1:]))
            )
            assert_rows(
                result_df, [(case_id, case[-1]) for case_id, case in enumerate(cases)]
            )

    return assert_cases


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.trimmed,
        "string",
        [
            (f"\t{NBSP}a  b\N{IDEOGRAPHIC SPACE}\r\n", "a  b"),
            (text.WHITESPACE, ""),
            ("\N{ZERO WIDTH SPACE}a", "\N{ZERO WIDTH SPACE}a"),
            (None, None),
        ],
    )


def test_incident_id_uses_na_for_null_components(check):
    cases = [
        (date(1999, 7, 4), " ca-1 ", " Peña Hill\t", "1999_ca-1_PEÑA HILL"),
        (None, "007", None, "NA_007_NA"),
        (None, " ", "", "NA__"),
    ]
    check(text.incident_id, "date string string", cases)


def test_leading_zeros_are_stripped_without_trimming(check):
    check(
        text.without_leading_zeros,
        "string",
        [("00120", "120"), ("000", ""), (" 07", " 07"), (None, None)],
    )


def test_two_digit_years_pivot_at_69(check):
    years = {"99": 1999, "69": 1969, "68": 2068, "00": 2000, "2014": 2014, "1000": 1000}
    check(
        times.parse_timestamp,
        "string",
        [
            (f"7/4/{raw_year} 1:02:03", datetime(year, 7, 4, 1, 2, 3))
            for raw_year, year in years.items()
        ],
    )


def test_timestamp_in_dst_gap_is_preserved(check):
    check(
        times.parse_timestamp,
        "string",
        [(f"{NBSP}03/10/24 02:30:00\t", datetime(2024, 3, 10, 2, 30))],
    )


def test_invalid_or_malformed_timestamps_are_null(check):
    invalid_values = [
        "02/30/14 00:00:00",
        "13/1/14 0:00:00",
        "0/1/14 0:00:00",
        "1/1/14 24:00:00",
        "1/1/14 1:00:60",
        "1/1/14 1:00",
        "1/1/14",
        "1/1/014 1:00:00",
        "1/1/0999 1:00:00",
        "1/1/14  1:00:00",
        "2014-01-01 01:00:00",
        "",
        None,
    ]
    check(times.parse_timestamp, "string", [(value, None) for value in invalid_values])


def test_parse_date_accepts_only_valid_dates_without_time(check):
    check(
        times.parse_date,
        "string",
        [(" 2/29/24 ", date(2024, 2, 29)), ("2/29/23", None), ("2/1/24 0:00:00", None)],
    )


def test_seconds_between_rounds_down(check):
    start = datetime(2024, 3, 10, 1, 0, 0, 500)
    check(
        times.seconds_between,
        "timestamp_ntz timestamp_ntz",
        [
            (start, datetime(2024, 3, 10, 1), -1),
            (start, datetime(2024, 3, 10, 4), 10799),
        ],
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"06": 6.0, f" 6.0{NBSP}": 6.0, "-.5": -0.5, "+1e1": 10.0, "7.": 7.0}
    invalid = [
        "1,000",
        "$500",
        "2f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "٣",
        "",
        None,
    ]
    check(
        numbers.parse_number,
        "string",
        [*valid.items(), *((value, None) for value in invalid)],
    )


def test_parse_truncated_rounds_toward_zero(check):
    check(
        numbers.parse_truncated,
        "string",
        [
            ("3.7", 3),
            ("-3.7", -3),
            ("2147483647", 2**31 - 1),
            ("2147483648", None),
            ("-2147483648", None),
        ],
    )


def test_integers_are_parsed_without_precision_loss(check):
    valid = {
        "06": 6,
        "6.0": 6,
        " 60e-1 ": 6,
        "0e999999999": 0,
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "6.5",
        "9007199254740993.5",
        "9223372036854775808",
        "1e-30",
        "1e999999999",
        "UNK",
    ]
    check(
        numbers.parse_whole,
        "string",
        [*valid.items(), *((value, None) for value in invalid)],
    )


def test_integral_doubles_are_formatted_as_integers(check):
    check(
        numbers.plain_digits,
        "double",
        [
            (1e7, "10000000"),
            (123.0, "123"),
            (1.5, "1.5"),
            (math.nan, None),
            (None, None),
        ],
    )


def test_area_units_are_case_sensitive(check):
    km2_by_unit = {
        "ACRES": 0.404686,
        "HECTARES": 1.0,
        "SQ MILES": 258.999,
        "SQ KM": 100.0,
        "Acres": None,
        None: None,
    }
    check(
        units.km2_from,
        "double string",
        [(100.0, unit, km2) for unit, km2 in km2_by_unit.items()],
    )


def test_unknown_flags_are_null(check):
    check(
        lambda code: units.parse_boolean(code, "Y", "N"),
        "string",
        [("Y", True), ("N", False), ("y", None), (None, None)],
    )


def test_parse_dms_requires_three_leading_numbers(check):
    check(
        geo.parse_dms,
        "string",
        [
            ("45 30 36.9 N", 45.51),
            ("120° 15' 00\"\n", 120.25),
            ("-120 15 00", None),
            (" 1 2 3", None),
            ("45.5", None),
            (None, None),
        ],
    )


def test_coordinate_is_null_when_minutes_are_60_or_more(check):
    check(
        geo.north_from_minutes,
        "double double",
        [
            (45.0, 30.0, 45.5),
            (45.0, -30.0, 44.5),
            (45.0, 60.0, None),
            (45.0, None, None),
        ],
    )
    check(
        geo.west_from_minutes,
        "double double",
        [(120.0, 15.0, -120.25), (-120.0, 15.0, -120.25), (120.0, 61.0, None)],
    )


def test_both_coordinates_are_null_if_either_is_zero_or_null(check):
    cases = [
        (45.0, -120.0, 45.0),
        (0.0, -120.0, None),
        (45.0, 0.0, None),
        (45.0, None, None),
        (None, -120.0, None),
    ]
    check(
        lambda latitude, longitude: F.nvl(
            *geo.coordinates_or_null(latitude, longitude)
        ),
        "double double",
        cases,
    )


def test_distance_handles_antimeridian_crossing(check):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    check(
        geo.distance_km,
        "double " * 4,
        [
            (0.0, 179.5, 0.0, -179.5, km_per_degree),
            (90.0, 0.0, -90.0, 0.0, 180 * km_per_degree),
            (None, 0.0, 0.0, 0.0, None),
        ],
    )


def test_extracts_year_and_table_name_from_path(check):
    check(
        paths.archive_year,
        "string",
        [("x/201/y20145/T_2099.csv", 2014), ("x/209/T.csv", None)],
    )
    check(
        paths.table_name,
        "string",
        [
            ("a/12_34_T.csv", "34_T"),
            ("a/T.csv.csv", "T.csv"),
            ("a/.csv", ""),
            ("a/T.CSV", None),
        ],
    )


def test_table_names_may_have_any_prefix_but_only_one_suffix(check):
    name = "IMSR_IMSR_209_INCIDENTS"
    cases = [
        (f"OLD_{name}", 1999, "era_b_reports"),
        (f"{name}_T", 2013, "era_b_reports"),
        (f"{name}_T", 2012, None),
        (name, 2014, None),
    ]
    check(paths.fed_table, "string int", cases)
