"""The current table, in DuckDB SQL."""

from emberledger.plans.feed_sql import (
    ACCEPTED_UPDATES_SQL,
    FEED_RECORDS_SQL,
    INCIDENT_SELECT_LIST,
)
from emberledger.plans.historical_sql import BUILD_HISTORICAL_CORRECTED_SQL
from emberledger.schemas import HISTORICAL_COLUMNS, INCIDENT_COLUMNS


def _current_table_sql(predicate: str) -> str:
    return f"""
SELECT {INCIDENT_SELECT_LIST} FROM ({ACCEPTED_UPDATES_SQL}) WHERE {predicate}
QUALIFY row_number() OVER (PARTITION BY ics_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
"""


REFRESH_CURRENT_SQL = _current_table_sql("true")
PREVIOUS_TABLE_SQL = _current_table_sql("fetched_at < TIMESTAMP '2025-08-01'")
FRESH_TABLE_SQL = _current_table_sql("fetched_at >= TIMESTAMP '2025-08-01'")

UPSERT_CURRENT_BATCH_SQL = f"""
WITH previous AS ({PREVIOUS_TABLE_SQL}), fresh AS ({FRESH_TABLE_SQL})
SELECT fresh.*, CASE WHEN previous.ics_id IS NULL THEN 'inserted'
    WHEN fresh IS NOT DISTINCT FROM previous THEN 'unchanged' ELSE 'updated' END AS action
FROM fresh LEFT JOIN previous ON previous.ics_id = fresh.ics_id
UNION ALL
SELECT *, 'retained' FROM previous ANTI JOIN fresh USING (ics_id)
"""

REFRESH_CURRENT_CORRECTED_SQL = f"""
SELECT * REPLACE (
    nullif(ics_wildfire_area, 0) AS ics_wildfire_area,
    CASE WHEN ics_wildfire_poo_lon <> 0 THEN nullif(ics_wildfire_poo_lat, 0) END AS ics_wildfire_poo_lat,
    CASE WHEN ics_wildfire_poo_lat <> 0 THEN -nullif(ics_wildfire_poo_lon, 0) END AS ics_wildfire_poo_lon)
FROM (
    SELECT {INCIDENT_SELECT_LIST}, submitted_at FROM ({FEED_RECORDS_SQL}) WHERE disp_inc_area_unit = 'Acres'
    QUALIFY row_number() OVER (
        PARTITION BY ics_id ORDER BY submitted_at DESC NULLS LAST, fetched_at DESC, snapshot_id DESC,
        record_no DESC) = 1
)
"""

_RECONCILED_SELECT_LIST = ", ".join(
    (
        f"coalesce(feed.{name}, archive.{name}) AS {name}"
        if name in INCIDENT_COLUMNS
        else name
    )
    for name in HISTORICAL_COLUMNS
)

PUBLISH_ALL_INCIDENTS_SQL = f"""
SELECT {_RECONCILED_SELECT_LIST},
    CASE WHEN feed.ics_id IS NULL THEN 'archive' WHEN archive.ics_id IS NULL THEN 'feed' ELSE 'both' END AS source
FROM ({BUILD_HISTORICAL_CORRECTED_SQL}) archive
FULL JOIN ({REFRESH_CURRENT_CORRECTED_SQL}) feed ON feed.ics_id = archive.ics_id
"""
