"""The history of the current table, in DuckDB SQL."""

from emberledger.plans.feed_sql import (
    ACCEPTED_UPDATES_SQL,
    INCIDENT_SELECT_LIST,
    VALIDATE_SNAPSHOTS_SQL,
)

DEPARTED_INCIDENTS_SQL = f"""
WITH accepted AS (
    SELECT snapshot_id, fetched_at, dispatch_area FROM feed_snapshots
    JOIN ({VALIDATE_SNAPSHOTS_SQL}) USING (snapshot_id)
    WHERE status = 'accepted'
), last_seen AS (
    SELECT ics_id, accepted.* FROM ({ACCEPTED_UPDATES_SQL}) JOIN accepted USING (snapshot_id, fetched_at)
    QUALIFY row_number() OVER (PARTITION BY ics_id ORDER BY accepted.fetched_at DESC, accepted.snapshot_id DESC) = 1
)
SELECT ics_id, seen.dispatch_area, seen.fetched_at AS last_seen_at, min(later.fetched_at) AS missing_since,
    count(*) AS n_missed
FROM last_seen seen JOIN accepted later
    ON later.dispatch_area = seen.dispatch_area
        AND (later.fetched_at, later.snapshot_id) > (seen.fetched_at, seen.snapshot_id)
GROUP BY ALL
"""

INCIDENT_VERSIONS_SQL = f"""
WITH changes AS (
    SELECT * FROM (SELECT *, struct_pack({INCIDENT_SELECT_LIST}) AS offered FROM ({ACCEPTED_UPDATES_SQL}))
    QUALIFY offered IS DISTINCT FROM lag(offered) OVER (PARTITION BY ics_id ORDER BY fetched_at, snapshot_id)
)
SELECT {INCIDENT_SELECT_LIST}, (row_number() OVER history)::INTEGER AS version, snapshot_id,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY ics_id ORDER BY fetched_at, snapshot_id)
"""

CURRENT_MONTH_ENDS_SQL = f"""
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(fetched_at)), max(fetched_at),
        INTERVAL 1 MONTH))::DATE AS month
    FROM feed_snapshots
), known AS (
    SELECT * FROM months JOIN ({ACCEPTED_UPDATES_SQL}) ON fetched_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, ics_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT month, ics_state, count(*) AS n_incidents, sum(ics_wildfire_area) AS area_km2,
    sum(ics_wildfire_struct_destroyed) AS destroyed, sum(ics_wildfire_fatalities_tot) AS fatalities
FROM known
GROUP BY ALL
"""
