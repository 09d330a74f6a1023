"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from emberledger.plans.feed_sql import (
    ACCEPTED_UPDATES_SQL,
    FEED_RECORDS_SQL,
    VALIDATE_SNAPSHOTS_SQL,
)
from emberledger.plans.formats_sql import ERA_C_REPORTS_SQL
from emberledger.plans.ingest_sql import CONVERSION_OUTCOMES_SQL
from emberledger.plans.losses_sql import STRUCTURE_LINES
from emberledger.plans.places_sql import REPORT_PLACES_SQL
from emberledger.plans.timelines_sql import TIMED_REPORTS_SQL

CONVERSION_TOTALS_SQL = f"""
SELECT data_year, table_name, count(*) FILTER (status = 'converted') AS n_converted,
    count(*) FILTER (status = 'failed') AS n_failed, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    max(landed_at) AS last_landed_at
FROM ({CONVERSION_OUTCOMES_SQL}) JOIN archive_files USING (file_path)
GROUP BY data_year, table_name
"""

DOWNLOAD_LOG_SQL = f"""
WITH stored AS (
    SELECT snapshot_id FROM ({ACCEPTED_UPDATES_SQL})
    QUALIFY row_number() OVER (PARTITION BY ics_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT snapshot_id, dispatch_area, (row_number() OVER path)::INTEGER AS download_no,
    coalesce(json_text, '') IS DISTINCT FROM lag(coalesce(json_text, '')) OVER path AS changed, status,
    coalesce(n_stored, 0) AS n_stored
FROM feed_snapshots JOIN ({VALIDATE_SNAPSHOTS_SQL}) USING (snapshot_id)
LEFT JOIN (SELECT snapshot_id, count(*) AS n_stored FROM stored GROUP BY ALL) USING (snapshot_id)
WINDOW path AS (PARTITION BY dispatch_area ORDER BY snapshot_id)
"""

FIRST_SEEN_REPORTS_SQL = f"""
SELECT ics_id, submitted_at, snapshot_id, fetched_at AS first_seen_at,
    floor((epoch_us(fetched_at) - epoch_us(submitted_at)) / 1e6)::BIGINT AS delay_seconds, ics_wildfire_area
FROM ({FEED_RECORDS_SQL})
WHERE submitted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ics_id, submitted_at ORDER BY fetched_at, snapshot_id, record_no) = 1
"""

LATEST_REPORTS_SQL = f"""
SELECT inc_identifier, row_id, reported_at, incident_name, curr_incident_area, projected_final_im_cost,
    count(*) OVER (PARTITION BY inc_identifier) AS n_reports
FROM ({TIMED_REPORTS_SQL})
QUALIFY row_number() OVER (PARTITION BY inc_identifier ORDER BY reported_at DESC, row_id DESC) = 1
"""

DAILY_ACTIVITY_SQL = f"""
SELECT reported_at::DATE AS report_day, state, count(*) AS n_reports, count(DISTINCT inc_identifier) AS n_incidents,
    max(curr_incident_area) AS max_acres
FROM ({ERA_C_REPORTS_SQL}) JOIN ({REPORT_PLACES_SQL}) USING (row_id)
WHERE reported_at IS NOT NULL
GROUP BY 1, 2
"""

REPORT_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY inc_identifier ORDER BY reported_at)
        + INTERVAL 72 HOUR AS opens
    FROM ({TIMED_REPORTS_SQL})
), numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY inc_identifier ORDER BY reported_at) AS spell
FROM marked)
SELECT inc_identifier, min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS n_reports,
    max(curr_incident_area) AS max_acres
FROM numbered
GROUP BY inc_identifier, spell
"""

REPORT_DAMAGE_SQL = f"""
SELECT report.row_id AS report_row_id, line.row_id AS structure_row_id, inc209r_identifier, inc_identifier,
    incident_name, reported_at, structure_type, qty_destroyed
FROM ({ERA_C_REPORTS_SQL}) report JOIN {STRUCTURE_LINES} line USING (inc209r_identifier)
WHERE qty_destroyed > 0
"""
