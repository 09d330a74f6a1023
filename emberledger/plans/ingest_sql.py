"""DuckDB SQL for ingesting the CSV exports and building the tables derived from them."""

from emberledger.functions import values_sql as sql
from emberledger.plans.historical_sql import BUILD_HISTORICAL_SQL
from emberledger.schemas import ERA_B_REPORTS, EXPORTED_TABLES, Table

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_LINE_PATTERN = r'(?:[^"\r\n]|"[^"]*")+'

_TARGET_TABLE_CASES = " ".join(
    f"WHEN ends_with(table_name, '{table.source_name}')"
    f" AND data_year BETWEEN {table.years[0]} AND {table.years[-1]} THEN '{table.name}'"
    for table in EXPORTED_TABLES
)

_FILES = rf"""
SELECT *, TRY_CAST(regexp_extract(file_path, '\d{{4}}') AS INTEGER) AS data_year,
    CASE WHEN ends_with(file_path, '.csv')
        THEN regexp_replace(split_part(file_path, '/', -1), '^\d+_|\.csv$', '', 'g') END AS table_name,
    CASE WHEN table_name = 'IMSR_IMSR_209_INCIDENTS_T' AND data_year = 2013 THEN 'era_b_reports' {_TARGET_TABLE_CASES} END AS feeds
FROM archive_files
"""

ARCHIVE_MANIFEST_SQL = f"""
SELECT file_path, data_year, table_name, coalesce(table_name IS NOT NULL AND data_year > 2023, false) AS due, feeds,
    strlen(file_text) AS n_bytes
FROM ({_FILES})
"""

_EXPORTS = rf"""
WITH opened AS (
    SELECT *, regexp_replace(file_text, '^\x{{feff}}', '') AS body FROM ({_FILES})
    WHERE table_name IS NOT NULL AND data_year IS NOT NULL
), split AS MATERIALIZED (
    SELECT * EXCLUDE (file_text, body), regexp_full_match(body, '{_FIELD_PATTERN}((,|\r?\n){_FIELD_PATTERN})*') AS tidy,
        list_transform(regexp_extract_all(body, '{_LINE_PATTERN}'), lambda line:
            list_transform(regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1), lambda field:
                trim(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END,
                    ' ' || chr(9)))) AS lines
    FROM opened
), headed AS (SELECT * EXCLUDE (lines), lines[1] AS header, lines[2:] AS records FROM split)
SELECT *, coalesce(tidy AND NOT list_contains(header, '')
    AND list_unique(list_transform(header, lambda name: upper(name))) = len(header)
    AND len(list_filter(records, lambda record: len(record) <> len(header))) = 0, false) AS sound
FROM headed
"""

_COLUMNS = f"""
SELECT * EXCLUDE (records),
    list_filter(list_transform(records, lambda record: record[column_no]), lambda v: v NOT IN ('', 'NA')) AS filled
FROM (SELECT *, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name FROM ({_EXPORTS})
    WHERE sound)
"""

EXPORT_RECORDS_SQL = f"""
SELECT file_path, data_year, table_name, feeds, header, generate_subscripts(records, 1) AS record_no,
    unnest(records) AS record
FROM ({_EXPORTS})
WHERE sound
"""

# The conversion log, excluding error messages because their wording is implementation-specific.
CONVERSION_OUTCOMES_SQL = f"""
SELECT file_path, data_year, table_name, CASE WHEN sound THEN 'converted' ELSE 'failed' END AS status,
    CASE WHEN sound THEN len(records) END AS n_rows, CASE WHEN sound THEN len(header)::INTEGER END AS n_columns,
    CASE WHEN sound THEN len(list_filter(flatten(records), lambda v: v IN ('', 'NA'))) END AS n_missing
FROM ({_EXPORTS})
"""

SCHEMA_INVENTORY_SQL = f"""
SELECT file_path, column_no, data_year, table_name, column_name, len(filled) AS n_filled FROM ({_COLUMNS})
"""

SCHEMA_DRIFT_SQL = rf"""
WITH types AS (
    SELECT table_name, data_year, column_name,
        CASE WHEN count(v) = 0 THEN 'empty' WHEN bool_and(v IN ('TRUE', 'FALSE')) THEN 'boolean'
            WHEN count({sql.number("v")}) = count(v) AND NOT bool_or(regexp_matches(v, '^0\d')) THEN 'number'
            ELSE 'text' END AS column_type
    FROM (SELECT table_name, data_year, column_name, unnest(list_append(filled, NULL)) AS v FROM ({_COLUMNS}))
    GROUP BY ALL
), years AS (
    SELECT DISTINCT table_name, data_year,
        (SELECT max(data_year) FROM types o
            WHERE o.table_name = t.table_name AND o.data_year < t.data_year) AS previous_year
    FROM types t
), compared AS (
    SELECT y.table_name, y.data_year, column_name, max(column_type) FILTER (t.data_year = y.data_year) AS column_type,
        previous_year, max(column_type) FILTER (t.data_year = previous_year) AS previous_type
    FROM years y JOIN types t ON t.table_name = y.table_name AND t.data_year IN (y.data_year, previous_year)
    GROUP BY y.table_name, y.data_year, column_name, previous_year
)
SELECT *, CASE WHEN previous_year IS NULL THEN 'first' WHEN previous_type IS NULL THEN 'added'
    WHEN column_type IS NULL THEN 'dropped' WHEN column_type = previous_type THEN 'same' ELSE 'retyped' END AS change
FROM compared
"""

_EXPECTED_COLUMN_CASES = " ".join(
    f"WHEN '{table.name}' THEN {[name.upper() for name in table.expected]}"
    for table in EXPORTED_TABLES
)

VALIDATE_EXPORT_COLUMNS_SQL = f"""
WITH checked AS (
    SELECT *, list_sort(list_filter(expected, lambda name: NOT list_contains(header, name))) AS missing,
        list_sort(list_filter(header, lambda name: NOT list_contains(expected, name))) AS extra
    FROM (SELECT *, CASE feeds {_EXPECTED_COLUMN_CASES} END AS expected FROM ({_EXPORTS}) WHERE sound AND feeds IS NOT NULL)
)
SELECT file_path, feeds, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    CASE WHEN feeds <> 'era_b_reports' THEN len(missing) = 0 ELSE data_year > 2002 OR NOT list_has_any(
        missing, ['INCIDENT_NUMBER', 'REPORT_DATE', 'FATALITIES', 'INJURIES', 'COUNTY',
            'EST_FINAL_COSTS']) END AS usable
FROM checked
"""


def _cast_columns_sql(table: Table, column_names: list[str]) -> str:
    parsers = {"string": str, "double": sql.number, "bigint": sql.whole}
    raw_exprs = {
        name: f"nullif(nullif(record[list_position(header, '{name.upper()}')], ''), 'NA')"
        for name in column_names
    }
    return ", ".join(
        f"{parsers[table.columns[name]](expr)} AS {name}"
        for name, expr in raw_exprs.items()
    )


def table_records_sql(table: Table, years: range, column_names: list[str]) -> str:
    return f"""
SELECT file_path, record_no, data_year, {_cast_columns_sql(table, column_names)} FROM ({EXPORT_RECORDS_SQL})
WHERE feeds = '{table.name}' AND data_year BETWEEN {years[0]} AND {years[-1]}
"""


SCAN_TABLE_FAMILY_SQL = table_records_sql(
    ERA_B_REPORTS,
    range(2002, 2014),
    [name for name in ERA_B_REPORTS.expected if name != "injuries"],
)

_INPUT_TABLES = ", ".join(
    f"{table.name} AS MATERIALIZED (SELECT row_id, data_year, {_cast_columns_sql(table, list(table.exported))}"
    f" FROM usable_records WHERE feeds = '{table.name}')"
    for table in EXPORTED_TABLES
)

REBUILD_FROM_EXPORTS_SQL = f"""
WITH usable_records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY data_year, file_path, record_no) AS row_id FROM ({EXPORT_RECORDS_SQL})
    WHERE file_path IN (SELECT file_path FROM ({VALIDATE_EXPORT_COLUMNS_SQL}) WHERE usable)
), {_INPUT_TABLES}
{BUILD_HISTORICAL_SQL}
"""
