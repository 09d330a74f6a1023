"""DuckDB SQL equivalents of the column functions, used to build the ``*_sql`` modules."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DATE_PATTERN = r"(\d{1,2})/(\d{1,2})/([1-9]\d{3}|\d{2})"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DMS_PATTERN = r"^(\d+)\D+(\d+)\D+(\d+)"

KM2_PER_ACRE = "0.00404686::DOUBLE"


def trim_text(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    # DuckDB's case mapping is one-to-one, whereas full Unicode case mapping uppercases sharp s to "SS".
    return f"upper(replace({trim_text(text)}, chr(223), 'SS'))"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nullify_non_finite(table: str, *double_cols: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in double_cols)}) FROM {table})"


def number(text: str) -> str:
    value = finite_or_null(f"TRY_CAST({trim_text(text)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trim_text(text)}, '{_DECIMAL_PATTERN}') THEN {value} END"


def whole(text: str) -> str:
    return f"CASE WHEN {number(text)} % 1 = 0 THEN TRY_CAST(TRY_CAST({trim_text(text)} AS DECIMAL(38, 0)) AS BIGINT) END"


def _parse_datetime(text: str, time_pattern: str, data_type: str) -> str:
    pattern = f"^{_DATE_PATTERN}({time_pattern})$"
    year = f"TRY_CAST(regexp_extract({trim_text(text)}, '{pattern}', 3) AS INTEGER)"
    month_day_time = rf"regexp_replace({trim_text(text)}, '{pattern}', '-\1-\2\4')"
    century = f"CASE WHEN {year} < 69 THEN 2000 WHEN {year} < 100 THEN 1900 ELSE 0 END"
    return f"TRY_CAST(({year} + {century}) || {month_day_time} AS {data_type})"


def parse_timestamp(text: str) -> str:
    return _parse_datetime(text, r" (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP")


def date(text: str) -> str:
    return _parse_datetime(text, "", "DATE")


def incident_id(ignition_date: str, incident_number: str, name: str) -> str:
    parts = (
        f"year({ignition_date})::VARCHAR",
        trim_text(incident_number),
        normalize_text(name),
    )
    return " || '_' || ".join(f"coalesce({part}, 'NA')" for part in parts)


def parse_dms(text: str) -> str:
    degrees, minutes, seconds = (
        f"TRY_CAST(regexp_extract({text}, '{_DMS_PATTERN}', {group}) AS DOUBLE)"
        for group in (1, 2, 3)
    )
    return finite_or_null(f"({degrees} + {minutes} / 60 + {seconds} / 3600)")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""
