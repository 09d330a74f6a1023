"""Feed record parsing and snapshot validation, in DuckDB SQL."""

from emberledger.functions import values_sql as sql
from emberledger.schemas import FEED_KEYS, INCIDENT_COLUMNS

INCIDENT_SELECT_LIST = ", ".join(INCIDENT_COLUMNS)

_READABLE_SNAPSHOTS = """
SELECT snapshot_id, fetched_at, dispatch_area, json_extract(document, '$[*]') AS records
FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json_text ELSE 'null' END AS document FROM feed_snapshots)
WHERE json_type(document) = 'ARRAY' AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
"""

_RECORDS = f"""
SELECT snapshot_id, generate_subscripts(records, 1)::INTEGER AS record_no, fetched_at, unnest(records) AS record
FROM ({_READABLE_SNAPSHOTS})
"""

SCAN_JSON_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, record_no, fetched_at,
    {", ".join(f"json_extract_string(record, '{key}') AS {key.lower()}" for key in FEED_KEYS)}
FROM ({_RECORDS})
"""

FEED_RECORDS_SQL = f"""
SELECT *, {sql.date("discovery_date")} AS ics_wildfire_ignition_date,
    {sql.incident_id("ics_wildfire_ignition_date", "incident_number", "incident_name")} AS ics_id,
    trunc({sql.number("fatalities")}) AS truncated,
    CASE WHEN abs(truncated) <= 2147483647 THEN truncated END AS ics_wildfire_fatalities_tot,
    greatest({sql.number("injuries_to_date")}, {sql.number("injuries_this_rep_period")}) AS ics_wildfire_injuries_tot,
    incident_name AS ics_name, {sql.number("disp_inc_area")} * {sql.KM2_PER_ACRE} AS ics_wildfire_area,
    {sql.number("structures_destroyed_count")} AS ics_wildfire_struct_destroyed,
    {sql.number("structures_threatened_count")} AS ics_wildfire_struct_threatened,
    {sql.parse_dms("poo_latitude")} AS ics_wildfire_poo_lat, {sql.parse_dms("poo_longitude")} AS ics_wildfire_poo_lon,
    state AS ics_state, poo_county AS ics_county, {sql.number("projected_final_im_cost")} AS ics_wildfire_cost,
    complex_flag = 'X' AS ics_complex, {sql.parse_timestamp("submitted_date")} AS submitted_at
FROM ({SCAN_JSON_SNAPSHOTS_SQL})
"""

HARMONIZE_FEED_RECORDS_SQL = (
    f"SELECT snapshot_id, record_no, {INCIDENT_SELECT_LIST} FROM ({FEED_RECORDS_SQL})"
)

UPDATES_SQL = f"""
SELECT *, disp_inc_area_unit IS DISTINCT FROM 'Acres' AS wrong_unit FROM ({FEED_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY snapshot_id, ics_id ORDER BY submitted_date DESC NULLS FIRST,
    record_no DESC) = 1
"""

ACCEPTED_UPDATES_SQL = f"""
SELECT {INCIDENT_SELECT_LIST}, snapshot_id, fetched_at FROM ({UPDATES_SQL})
QUALIFY NOT bool_or(wrong_unit) OVER (PARTITION BY snapshot_id)
"""

VALIDATE_SNAPSHOTS_SQL = f"""
WITH counts AS (
    SELECT snapshot_id, any_value(n_records) AS n_records, count(ics_id) AS n_incidents,
        count(*) FILTER (wrong_unit) AS n_wrong_unit
    FROM (SELECT snapshot_id, len(records) AS n_records FROM ({_READABLE_SNAPSHOTS})) LEFT JOIN ({UPDATES_SQL}) USING (snapshot_id)
    GROUP BY snapshot_id
)
SELECT snapshot_id,
    CASE WHEN n_records IS NULL THEN 'unreadable' WHEN n_wrong_unit > 0 THEN 'wrong_unit' ELSE 'accepted' END AS status,
    n_records, n_incidents, n_wrong_unit
FROM feed_snapshots LEFT JOIN counts USING (snapshot_id)
"""

FEED_KEY_INVENTORY_SQL = f"""
WITH records AS (SELECT date_trunc('month', fetched_at)::DATE AS month, record FROM ({_RECORDS})),
months AS (SELECT month, count(*) AS n FROM records GROUP BY month),
sent AS (
    SELECT month, json_key,
        json_type(record, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) <> 'NULL' AS filled
    FROM (SELECT month, record, unnest(list_distinct(json_keys(record))) AS json_key FROM records)
    UNION ALL
    SELECT month, unnest({list(FEED_KEYS)}), NULL FROM months
)
SELECT month, json_key, json_key IN {FEED_KEYS} AS declared, count(*) FILTER (filled) AS n_filled,
    count(*) FILTER (NOT filled) AS n_null, any_value(n) - count(filled) AS n_absent
FROM sent JOIN months USING (month)
GROUP BY month, json_key
"""
