"""The report log and its audits, in DuckDB SQL."""

from emberledger.plans.formats_sql import (
    TEXT_ORDER_WINDOW,
    ERA_A_REPORTS_SQL,
    ERA_A_ROWS,
    ERA_B_REPORTS_SQL,
    ERA_B_ROWS,
    ERA_C_REPORTS_SQL,
    ERA_C_ROWS,
)

ALL_REPORTS_SQL = " UNION ALL ".join(
    "SELECT era, row_id, data_year, ics_id, group_key, ignited, cutoff, report_text, reported_at, km2, lat, lon"
    f" FROM ({reports_sql})"
    for reports_sql in (ERA_A_REPORTS_SQL, ERA_B_REPORTS_SQL, ERA_C_REPORTS_SQL)
)

REPORT_LOG_SQL = f"""
SELECT era, row_id, data_year, ics_id, ignited AS ignition_date, reported_at, nullif(km2, 0) AS area_km2,
    CASE WHEN lon <> 0 THEN nullif(lat, 0) END AS latitude, CASE WHEN lat <> 0 THEN nullif(lon, 0) END AS longitude
FROM ({ALL_REPORTS_SQL})
"""

REPORT_LINEAGE_SQL = f"""
SELECT era, row_id, data_year, count(*) OVER (PARTITION BY era, group_key) AS group_size,
    first_value(row_id) OVER ({TEXT_ORDER_WINDOW}) AS winner_row_id,
    CASE WHEN row_id <> winner_row_id THEN 'superseded' WHEN ignited IS NULL THEN 'no_date'
        WHEN ignited >= cutoff THEN 'past_cutoff' ELSE 'kept' END AS outcome
FROM ({ALL_REPORTS_SQL})
"""

LATEST_ORDER_AUDIT_SQL = f"""
WITH reports AS ({ALL_REPORTS_SQL}),
winners AS (FROM reports QUALIFY row_number() OVER ({TEXT_ORDER_WINDOW}) = 1),
latest AS (
    FROM reports WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY era, group_key ORDER BY reported_at DESC, row_id DESC) = 1
)
SELECT w.era, w.row_id AS winner_row_id, l.row_id AS true_row_id, w.reported_at AS winner_time,
    l.reported_at AS true_time, nullif(w.km2, 0) AS winner_area_km2, nullif(l.km2, 0) AS true_area_km2,
    CASE WHEN w.reported_at IS NULL THEN 'no_time' ELSE 'text_order' END AS cause
FROM winners w JOIN latest l ON l.era = w.era AND l.group_key IS NOT DISTINCT FROM w.group_key
WHERE w.reported_at IS NULL OR w.reported_at < l.reported_at
"""

DISTINCT_REPORTS_SQL = " UNION ALL ".join(f"""
SELECT '{era}' AS era, lowest AS row_id, n_copies, first_year, last_year
FROM (SELECT * EXCLUDE (row_id, data_year), min(row_id) AS lowest, count(*) AS n_copies,
    min(data_year) AS first_year, max(data_year) AS last_year FROM {relation} GROUP BY ALL)
""" for era, relation in zip("ABC", (ERA_A_ROWS, ERA_B_ROWS, ERA_C_ROWS)))

NUMBER_COLLISIONS_SQL = """
SELECT ltrim(incident_number, '0') AS incident_number, count(DISTINCT inc_identifier) AS n_incidents,
    count(*) AS n_reports, count(DISTINCT data_year)::INTEGER AS n_years,
    first(inc_identifier ORDER BY last_modified_date DESC NULLS FIRST, row_id DESC) AS kept_identifier
FROM era_c_reports
GROUP BY 1
HAVING n_incidents > 1
"""

SORTED_REPORTS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY last_modified_date NULLS LAST, row_id) AS position, incident_number,
    last_modified_date
FROM era_c_reports
"""

ACTIVE_INCIDENTS_DAILY_SQL = f"""
WITH incidents AS (
    SELECT min(reported_at)::DATE AS opened, max(reported_at)::DATE AS closed FROM ({REPORT_LOG_SQL})
    WHERE reported_at IS NOT NULL AND ignition_date IS NOT NULL
    GROUP BY ics_id
), days AS (SELECT unnest(generate_series(min(opened), max(closed), INTERVAL 1 DAY))::DATE AS day FROM incidents)
SELECT day, count(opened) AS n_active, count(*) FILTER (opened = day) AS n_opened,
    count(*) FILTER (closed = day) AS n_closed
FROM days LEFT JOIN incidents ON day BETWEEN opened AND closed
GROUP BY day
"""
