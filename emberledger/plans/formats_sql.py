"""DuckDB SQL for deriving the common report fields from each of the three archive formats."""

from emberledger.functions import values_sql as sql

ERA_A_ROWS = sql.nullify_non_finite(
    "era_a_reports", "acres", "latdeg", "latmin", "longdeg", "longmin"
)
ERA_B_ROWS = sql.nullify_non_finite(
    "era_b_reports",
    "area",
    "latitude",
    "longitude",
    "fatalities",
    "injuries",
    "injuries_to_date",
    "est_final_costs",
)
ERA_C_ROWS = sql.nullify_non_finite(
    "era_c_reports",
    "curr_incident_area",
    "poo_latitude",
    "poo_longitude",
    "projected_final_im_cost",
)

ERA_A_REPORTS_SQL = f"""
SELECT *, 'A' AS era, {sql.parse_timestamp("startdate")}::DATE AS ignited,
    {sql.incident_id("ignited", "event_id", "ename")} AS ics_id, ics_id AS group_key,
    repdate AS report_text, {sql.parse_timestamp("repdate")} AS reported_at, DATE '2003-01-01' AS cutoff,
    acres * {sql.KM2_PER_ACRE} AS km2,
    CASE WHEN latmin < 60 THEN latdeg + latmin / 60 END AS lat,
    CASE WHEN longmin < 60 THEN -abs(longdeg) - longmin / 60 END AS lon
FROM {ERA_A_ROWS}
"""

ERA_B_REPORTS_SQL = f"""
SELECT *, 'B' AS era, {sql.parse_timestamp("start_date")}::DATE AS ignited,
    {sql.incident_id("ignited", "incident_number", "incident_name")} AS ics_id, ics_id AS group_key,
    report_date AS report_text, {sql.parse_timestamp("report_date")} AS reported_at, DATE '2014-01-01' AS cutoff,
    area * CASE area_measurement WHEN 'ACRES' THEN {sql.KM2_PER_ACRE} WHEN 'HECTARES' THEN 0.01
        WHEN 'SQ MILES' THEN 2.58999 WHEN 'SQ KM' THEN 1 END AS km2,
    latitude AS lat, -abs(longitude) AS lon
FROM {ERA_B_ROWS}
WHERE data_year >= 2002
"""

ERA_C_REPORTS_SQL = f"""
SELECT *, 'C' AS era, {sql.parse_timestamp("discovery_date")}::DATE AS ignited,
    {sql.incident_id("ignited", "incident_number", "incident_name")} AS ics_id,
    ltrim(incident_number, '0') AS group_key,
    last_modified_date AS report_text, {sql.parse_timestamp("last_modified_date")} AS reported_at,
    DATE '2025-01-01' AS cutoff,
    curr_incident_area * {sql.KM2_PER_ACRE} AS km2, poo_latitude AS lat, -abs(poo_longitude) AS lon
FROM {ERA_C_ROWS}
"""

TEXT_ORDER_WINDOW = (
    "PARTITION BY era, group_key ORDER BY report_text DESC NULLS FIRST, row_id DESC"
)
CHRONOLOGICAL_ID_WINDOW = (
    "PARTITION BY era, ics_id ORDER BY reported_at DESC NULLS LAST, row_id DESC"
)
