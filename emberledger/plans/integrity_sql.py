"""DuckDB SQL for the integrity checks."""

from emberledger.functions import values_sql as sql
from emberledger.plans.historical_sql import HISTORICAL_WITH_ERA_SQL
from emberledger.plans.places_sql import REPORT_PLACES_SQL
from emberledger.plans.timelines_sql import FINAL_REPORTS_SQL

CASUALTY_CODE_COVERAGE_SQL = """
WITH used AS (
    SELECT data_year, cit_identifier, count(*) AS n_lines, count(DISTINCT inc209r_identifier) AS n_reports
    FROM era_c_casualties GROUP BY ALL
)
SELECT used.*,
    CASE bool_or(code.data_year = used.data_year) WHEN true THEN 'defined' WHEN false THEN 'other_year'
        ELSE 'unknown' END AS status,
    min(code_name) FILTER (code.data_year = used.data_year) AS code_name
FROM used LEFT JOIN lookup_codes code ON lucodes_identifier = cit_identifier AND code_type = 'CASUALTY_ILLNESS_TYPE'
GROUP BY 1, 2, 3, 4
"""


def _orphan_counts_sql(child: str, parent: str, **key_mapping: str) -> str:
    join_condition = " AND ".join(
        f"report.{parent_key} IS NOT DISTINCT FROM line.{child_key}"
        for child_key, parent_key in key_mapping.items()
    )
    return f"""
SELECT '{child}' AS child_table, data_year, count(*) AS n_rows, count(*) FILTER (orphan) AS n_orphans,
    count(*) FILTER ({" OR ".join(f"{key} IS NULL" for key in key_mapping)}) AS n_null_key
FROM (SELECT *, NOT EXISTS (FROM {parent} report WHERE {join_condition}) AS orphan FROM {child} line)
GROUP BY data_year
"""


ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    [
        _orphan_counts_sql(
            "era_a_structures",
            "era_a_reports",
            ii_event_id="event_id",
            ii_repdate="repdate",
        ),
        _orphan_counts_sql(
            "era_b_structures",
            "era_b_reports",
            im_incident_number="incident_number",
            im_report_date="report_date",
        ),
        _orphan_counts_sql(
            "era_c_structures", "era_c_reports", inc209r_identifier="inc209r_identifier"
        ),
        _orphan_counts_sql(
            "era_c_casualties", "era_c_reports", inc209r_identifier="inc209r_identifier"
        ),
    ]
)

ERA_OVERLAP_SQL = f"""
SELECT ics_id, string_agg(DISTINCT era, '' ORDER BY era) AS eras, count(*) AS n_rows,
    min(ics_wildfire_area) AS min_area, max(ics_wildfire_area) AS max_area,
    min(ics_wildfire_struct_destroyed) AS min_destroyed, max(ics_wildfire_struct_destroyed) AS max_destroyed,
    count(DISTINCT ics_state)::INTEGER AS n_states, count(DISTINCT ics_wildfire_ignition_date)::INTEGER AS n_dates
FROM ({HISTORICAL_WITH_ERA_SQL})
GROUP BY ics_id
HAVING count(DISTINCT era) > 1
"""

MISPLACED_ORIGINS_SQL = f"""
WITH points AS (
    SELECT inc_identifier, state_code, county_code, county, lat, lon,
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' WHEN lat = 0 OR lon = 0 THEN 'zero'
            WHEN abs(lat) > 90 OR lon < -180 THEN 'off_globe' END AS problem
    FROM ({FINAL_REPORTS_SQL}) JOIN ({REPORT_PLACES_SQL}) USING (row_id)
), centred AS (
    SELECT *, median(lat) OVER place AS centre_lat, median(lon) OVER place AS centre_lon
    FROM points WHERE problem IS NULL AND county IS NOT NULL
    WINDOW place AS (PARTITION BY state_code, county_code)
)
SELECT inc_identifier, problem, NULL::DOUBLE AS distance_km FROM points WHERE problem IS NOT NULL
UNION ALL
SELECT inc_identifier, 'far', {sql.distance_km("lat", "lon", "centre_lat", "centre_lon")} AS km FROM centred
WHERE km > 150
"""
