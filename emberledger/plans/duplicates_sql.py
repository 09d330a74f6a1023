"""Duplicate detection and clustering, in DuckDB SQL. These queries compare all pairs, so they suit small tables only."""

from emberledger.functions import values_sql as sql
from emberledger.plans.formats_sql import ERA_C_REPORTS_SQL
from emberledger.plans.historical_sql import BUILD_HISTORICAL_CORRECTED_SQL

IGNITIONS_SQL = f"""
SELECT ics_id, ics_wildfire_ignition_date AS day, ics_wildfire_poo_lat AS lat, ics_wildfire_poo_lon AS lon
FROM ({BUILD_HISTORICAL_CORRECTED_SQL})
WHERE abs(ics_wildfire_poo_lat) <= 90 AND abs(ics_wildfire_poo_lon) <= 180
"""

_NEIGHBOURS = f"""
SELECT a.ics_id AS ics_id_a, b.ics_id AS ics_id_b,
    round(1000 * {sql.distance_km("a.lat", "a.lon", "b.lat", "b.lon")})::INTEGER AS distance_m,
    abs(a.day - b.day)::INTEGER AS days_apart
FROM points a JOIN points b ON b.day BETWEEN a.day - 2 AND a.day + 2
WHERE a.ics_id < b.ics_id AND distance_m <= 5000
"""

NEARBY_INCIDENTS_SQL = f"WITH points AS MATERIALIZED ({IGNITIONS_SQL}) {_NEIGHBOURS}"

FIRE_CLUSTERS_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED ({IGNITIONS_SQL}),
links AS MATERIALIZED (SELECT unnest([ics_id_a, ics_id_b]) AS one, unnest([ics_id_b, ics_id_a]) AS other
    FROM ({_NEIGHBOURS})),
reached AS (SELECT ics_id, ics_id AS other FROM points UNION SELECT ics_id, links.other FROM reached
    JOIN links ON one = reached.other)
SELECT ics_id, cluster_id, count(*) OVER outbreak AS cluster_size,
    min(day) OVER outbreak AS first_ignition, max(day) OVER outbreak AS last_ignition
FROM (SELECT ics_id, min(other) AS cluster_id FROM reached GROUP BY ics_id) JOIN points USING (ics_id)
WINDOW outbreak AS (PARTITION BY cluster_id)
"""

SIMILAR_INCIDENT_NAMES_SQL = f"""
WITH named AS MATERIALIZED (
    SELECT ics_id, ics_state, ics_wildfire_ignition_date AS day,
        list_distinct(list_transform(range(1, length(name) - 1), lambda i: substr(name, i, 3))) AS trigrams
    FROM (SELECT *, {sql.normalize_text("ics_name")} AS name FROM ({BUILD_HISTORICAL_CORRECTED_SQL}))
    WHERE length(name) >= 3
)
SELECT a.ics_id AS ics_id_a, b.ics_id AS ics_id_b,
    len(list_intersect(a.trigrams, b.trigrams)) / list_unique(a.trigrams || b.trigrams) AS similarity
FROM named a JOIN named b ON a.ics_state = b.ics_state AND b.day BETWEEN a.day - 3 AND a.day + 3 AND a.ics_id < b.ics_id
WHERE similarity >= 0.5
"""

LINK_INCIDENTS_SQL = f"""
WITH RECURSIVE claims AS MATERIALIZED (
    SELECT inc_identifier AS id,
        [year(ignited)::VARCHAR, ltrim({sql.trim_text("incident_number")}, '0'),
            {sql.normalize_text("incident_name")}] AS evidence
    FROM ({ERA_C_REPORTS_SQL})
    UNION
    SELECT incident_identifier, [{sql.normalize_text("irwin_identifier")}] FROM era_c_incidents
), links AS MATERIALIZED (
    SELECT DISTINCT a.id AS one, b.id AS other FROM claims a JOIN claims b USING (evidence)
    WHERE len(list_filter(evidence, lambda part: coalesce(part, '') = '')) = 0 AND a.id <> b.id
), reached AS (
    SELECT id, id AS other FROM claims WHERE id IS NOT NULL
    UNION
    SELECT id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT id AS inc_identifier, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""
