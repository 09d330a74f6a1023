"""DuckDB SQL for comparing raw fields with their cleaned values."""

from emberledger.functions import values_sql as sql
from emberledger.plans.feed_sql import FEED_RECORDS_SQL
from emberledger.plans.formats_sql import (
    ERA_A_REPORTS_SQL,
    ERA_B_ROWS,
    ERA_C_REPORTS_SQL,
)
from emberledger.plans.ingest_sql import ARCHIVE_MANIFEST_SQL


def _select_era_c_sql(columns: str) -> str:
    return f"SELECT row_id, {columns} FROM ({ERA_C_REPORTS_SQL})"


def _select_feed_sql(columns: str) -> str:
    return f"SELECT snapshot_id, record_no, {columns} FROM ({FEED_RECORDS_SQL})"


INCIDENT_IDS_SQL = _select_era_c_sql(
    "discovery_date, incident_number, incident_name, ics_id"
)
NORMALIZED_NAMES_SQL = _select_era_c_sql(
    f"incident_name, {sql.normalize_text('incident_name')} AS name"
)
STRIPPED_NUMBERS_SQL = _select_era_c_sql("incident_number, group_key AS stripped")
REPORT_TIMES_SQL = _select_era_c_sql("last_modified_date, reported_at")
IGNITION_DATE_PARTS_SQL = _select_era_c_sql(
    "ignited AS day, year(day)::INTEGER AS year, make_date(year, 1, 1) AS year_start"
)
ERA_C_AREAS_SQL = _select_era_c_sql("curr_incident_area, km2 AS area_km2")
WESTERN_LONGITUDES_SQL = _select_era_c_sql("poo_longitude, lon AS longitude")
ERA_C_COMPLEX_FLAGS_SQL = _select_era_c_sql(
    "single_complex_flag, CASE single_complex_flag WHEN 'C' THEN true WHEN 'S' THEN false END AS is_complex"
)
KNOWN_AREAS_SQL = _select_era_c_sql(
    "curr_incident_area, nullif(curr_incident_area, 0) AS acres"
)
KNOWN_ORIGINS_SQL = _select_era_c_sql(
    """poo_latitude, poo_longitude, CASE WHEN poo_longitude <> 0 THEN nullif(poo_latitude, 0) END AS latitude,
    CASE WHEN poo_latitude <> 0 THEN nullif(poo_longitude, 0) END AS longitude"""
)

FILE_YEARS_SQL = f"SELECT file_path, data_year FROM ({ARCHIVE_MANIFEST_SQL})"
FILE_TABLES_SQL = f"SELECT file_path, table_name FROM ({ARCHIVE_MANIFEST_SQL})"

DISCOVERY_DATES_SQL = _select_feed_sql(
    "discovery_date, ics_wildfire_ignition_date AS day"
)
FEED_COSTS_SQL = _select_feed_sql("projected_final_im_cost, ics_wildfire_cost AS cost")
FEED_FATALITIES_SQL = _select_feed_sql(
    "fatalities, ics_wildfire_fatalities_tot::INTEGER AS deaths"
)
FEED_INJURIES_SQL = _select_feed_sql(
    "injuries_to_date, injuries_this_rep_period, ics_wildfire_injuries_tot AS injuries"
)
FEED_COORDINATES_SQL = _select_feed_sql(
    "poo_latitude, poo_longitude, ics_wildfire_poo_lat AS latitude, ics_wildfire_poo_lon AS longitude"
)
FEED_COMPLEX_FLAGS_SQL = _select_feed_sql("complex_flag, ics_complex AS is_complex")

ERA_A_COORDINATES_SQL = f"""
SELECT row_id, latdeg, latmin, longdeg, longmin, lat AS latitude, lon AS longitude FROM ({ERA_A_REPORTS_SQL})
"""

ERA_B_STATES_SQL = """
SELECT row_id, un_ustate, ownership_state, coalesce(un_ustate, ownership_state) AS state FROM era_b_reports
"""

ERA_B_AREAS_SQL = f"""
SELECT row_id, area, area_measurement, area * factor AS area_km2
FROM {ERA_B_ROWS}
LEFT JOIN (VALUES ('ACRES', {sql.KM2_PER_ACRE}), ('HECTARES', 0.01), ('SQ MILES', 2.58999), ('SQ KM', 1))
    units (area_measurement, factor) USING (area_measurement)
"""
