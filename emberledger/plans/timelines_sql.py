"""Era C incident timelines, in DuckDB SQL."""

from emberledger.plans.formats_sql import ERA_C_REPORTS_SQL
from emberledger.plans.losses_sql import CASUALTY_TOTALS_SQL, STRUCTURE_LINES

TIMED_REPORTS_SQL = f"SELECT * FROM ({ERA_C_REPORTS_SQL}) WHERE inc_identifier IS NOT NULL AND reported_at IS NOT NULL"

FINAL_REPORTS_SQL = f"""
SELECT * FROM ({TIMED_REPORTS_SQL})
QUALIFY row_number() OVER (PARTITION BY inc_identifier ORDER BY reported_at DESC, row_id DESC) = 1
"""

INCIDENT_TIMELINES_SQL = f"""
SELECT inc_identifier, count(*) AS n_reports, first(row_id ORDER BY reported_at, row_id) AS first_row_id,
    min(reported_at) AS first_at, last(row_id ORDER BY reported_at, row_id) AS final_row_id,
    max(reported_at) AS final_at,
    max(gap) AS longest_gap_seconds, max(curr_incident_area) AS peak_acres,
    first(reported_at ORDER BY curr_incident_area DESC, reported_at) FILTER (curr_incident_area IS NOT NULL) AS peak_at,
    last(curr_incident_area ORDER BY reported_at, row_id) AS final_acres
FROM (
    SELECT *, date_diff('second', lag(reported_at) OVER (PARTITION BY inc_identifier ORDER BY reported_at),
        reported_at) AS gap
    FROM ({TIMED_REPORTS_SQL})
)
GROUP BY inc_identifier
"""

FILL_REPORT_GAPS_SQL = f"""
WITH own AS (
    SELECT row_id, inc_identifier, reported_at,
        CASE WHEN curr_incident_area > 0 THEN curr_incident_area END AS own_acres,
        CASE WHEN projected_final_im_cost > 0 THEN projected_final_im_cost END AS own_cost,
        CASE WHEN lon <> 0 THEN nullif(lat, 0) END AS own_lat, CASE WHEN lat <> 0 THEN nullif(lon, 0) END AS own_lon
    FROM ({TIMED_REPORTS_SQL})
)
SELECT row_id, inc_identifier, last_value(own_acres IGNORE NULLS) OVER history AS acres,
    last_value(own_cost IGNORE NULLS) OVER history AS cost, last_value(own_lat IGNORE NULLS) OVER history AS latitude,
    last_value(own_lon IGNORE NULLS) OVER history AS longitude,
    (acres IS DISTINCT FROM own_acres)::INTEGER + (cost IS DISTINCT FROM own_cost)::INTEGER
        + (latitude IS DISTINCT FROM own_lat)::INTEGER AS n_filled
FROM own
WINDOW history AS (PARTITION BY inc_identifier ORDER BY reported_at, row_id)
"""

DAILY_FIRE_GROWTH_SQL = f"""
WITH days AS (
    SELECT inc_identifier, reported_at::DATE AS report_day,
        last(curr_incident_area ORDER BY reported_at, row_id) AS acres
    FROM ({TIMED_REPORTS_SQL}) WHERE curr_incident_area > 0 GROUP BY 1, 2
)
SELECT today.*, (today.report_day - previous.report_day)::INTEGER AS gap_days,
    (today.acres - previous.acres) / gap_days AS acres_per_day, last_week.acres AS acres_week_before
FROM days today
ASOF LEFT JOIN days previous
    ON previous.inc_identifier = today.inc_identifier AND today.report_day > previous.report_day
ASOF LEFT JOIN days last_week
    ON last_week.inc_identifier = today.inc_identifier AND today.report_day - 7 >= last_week.report_day
"""

STRUCTURE_UNDERCOUNT_SQL = f"""
WITH totals AS (
    SELECT inc209r_identifier, max(line) AS line, sum(line) AS total
    FROM (SELECT inc209r_identifier, max(qty_destroyed) AS line FROM {STRUCTURE_LINES}
        GROUP BY inc209r_identifier, structure_type)
    GROUP BY inc209r_identifier
)
SELECT inc_identifier, last(line ORDER BY reported_at, row_id) AS final_line,
    last(total ORDER BY reported_at, row_id) AS final_total, max(total) AS peak_total
FROM ({TIMED_REPORTS_SQL}) LEFT JOIN totals USING (inc209r_identifier)
GROUP BY inc_identifier
HAVING peak_total > 0 AND (final_line IS NULL OR final_line < peak_total)
"""

FALLING_CASUALTY_COUNTS_SQL = f"""
WITH totals AS (
    SELECT inc209r_identifier, unnest(['fatalities', 'injuries', 'evacuation']) AS kind,
        unnest([fatalities_tot, injuries_tot, evacuation_tot]) AS total
    FROM ({CASUALTY_TOTALS_SQL})
)
SELECT row_id, kind, inc_identifier, total, lag(row_id) OVER history AS previous_row_id,
    lag(total) OVER history AS previous_total
FROM ({TIMED_REPORTS_SQL}) JOIN totals USING (inc209r_identifier)
WHERE total IS NOT NULL
WINDOW history AS (PARTITION BY inc_identifier, kind ORDER BY reported_at, row_id)
QUALIFY total < previous_total
"""
