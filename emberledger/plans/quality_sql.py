"""The yearly data quality profiles, in DuckDB SQL."""

from emberledger.plans.current_sql import REFRESH_CURRENT_SQL
from emberledger.plans.historical_sql import BUILD_HISTORICAL_SQL
from emberledger.schemas import HISTORICAL_COLUMNS, MEASURES

_PROFILED = list(HISTORICAL_COLUMNS)[2:]

ALL_INCIDENT_ROWS_SQL = f"""
SELECT 'historical' AS source, * FROM ({BUILD_HISTORICAL_SQL})
UNION ALL BY NAME
SELECT 'current' AS source, * FROM ({REFRESH_CURRENT_SQL})
"""

MEASUREMENTS_SQL = f"""
SELECT source, ics_id, year(ics_wildfire_ignition_date)::INTEGER AS year, unnest({list(MEASURES)}) AS measure,
    unnest([{", ".join(MEASURES)}]) AS value
FROM ({ALL_INCIDENT_ROWS_SQL})
WHERE ics_wildfire_ignition_date IS NOT NULL
"""

_FENCED = f"""
SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY measure, year) AS q,
    q[1] - 1.5 * (q[3] - q[1]) AS low_fence, q[3] + 1.5 * (q[3] - q[1]) AS high_fence,
    x < low_fence - 1e-9 OR x > high_fence + 1e-9 AS outlier
FROM (SELECT *, ln(CASE WHEN value > 0 THEN value END) AS x FROM ({MEASUREMENTS_SQL}))
"""

QUALITY_PROFILE_SQL = f"""
SELECT measure, year,
    CASE WHEN year <= 2000 THEN 1 WHEN year <= 2013 THEN 2 WHEN year <= 2023 THEN 3 ELSE 4 END AS period,
    count(x) AS n, count(*) - count(x) AS n_excluded,
    exp(min(q[1])) AS q1, exp(min(q[2])) AS median, exp(min(q[3])) AS q3,
    exp(least(min(q[1]), min(x) FILTER (NOT outlier))) AS whisker_low,
    exp(greatest(min(q[3]), max(x) FILTER (NOT outlier))) AS whisker_high, count(*) FILTER (outlier) AS n_outliers
FROM ({_FENCED})
GROUP BY measure, year
"""

YEARLY_OUTLIERS_SQL = f"""
SELECT source, ics_id, year, measure, value, CASE WHEN x < low_fence THEN 'low' ELSE 'high' END AS side,
    exp(CASE WHEN x < low_fence THEN low_fence ELSE high_fence END) AS fence
FROM ({_FENCED})
WHERE outlier
"""

AUDIT_FINDINGS_SQL = f"""
WITH marked AS MATERIALIZED (
    SELECT *, CASE
        WHEN measure LIKE '%_civ' OR measure LIKE '%evacuation%' THEN year < 2014 OR year >= 2025 OR year = 2016
        WHEN measure LIKE '%fatalities%' THEN year <= 2001 OR year = 2016
        WHEN measure LIKE '%injuries%' THEN year <= 2000 OR year = 2016 ELSE false END AS known_gap
    FROM ({_FENCED})
)
SELECT 'outlier' AS finding, measure, year, source, ics_id, value,
    exp(CASE WHEN x < low_fence THEN low_fence ELSE high_fence END) AS fence
FROM marked WHERE outlier
UNION ALL
SELECT 'value_in_gap', measure, year, source, ics_id, value, NULL FROM marked WHERE known_gap AND value IS NOT NULL
UNION ALL
SELECT 'new_gap', measure, year, NULL, NULL, NULL, NULL FROM marked WHERE NOT known_gap
GROUP BY measure, year HAVING count(value) = 0
"""

PLAUSIBLE_RANGES_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT measure, year, 0 AS n_rounds, list(value) AS kept FROM ({MEASUREMENTS_SQL}) WHERE value > 0
    GROUP BY measure, year
    UNION ALL
    SELECT measure, year, n_rounds + 1, list_filter(kept, lambda value:
        ln(value) BETWEEN q[1] - 1.5 * (q[2] - q[1]) - 1e-9 AND q[2] + 1.5 * (q[2] - q[1]) + 1e-9) AS remaining
    FROM (SELECT *, list_aggregate(list_transform(kept, lambda value: ln(value)), 'quantile_cont', [0.25, 0.75]) AS q
        FROM passes)
    WHERE len(remaining) < len(kept)
)
SELECT measure, year, max(len(kept)) AS n, min(len(kept)) AS n_kept, max(n_rounds) AS n_rounds,
    max(list_min(kept)) AS lowest, min(list_max(kept)) AS highest
FROM passes
GROUP BY measure, year
"""

FORMAT_BREAKS_SQL = f"""
WITH positives AS (SELECT measure, year, value FROM ({MEASUREMENTS_SQL}) WHERE value > 0),
pooled AS (SELECT *, 1 AS own FROM positives UNION ALL SELECT measure, year + 1, value, 0 FROM positives),
gaps AS (
    SELECT *, abs(sum(own) OVER rising / sum(own) OVER whole
        - sum(1 - own) OVER rising / sum(1 - own) OVER whole) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY measure, year), rising AS (PARTITION BY measure, year ORDER BY value)
)
SELECT measure, year, sum(own)::BIGINT AS n, sum(1 - own)::BIGINT AS n_previous, max(gap) AS ks_distance,
    year IN (2001, 2014, 2024) AS at_format_change
FROM gaps
GROUP BY measure, year
HAVING n > 0 AND n_previous > 0
"""

YEARLY_COMPLETENESS_SQL = f"""
SELECT *, n_filled / n_rows AS filled_share
FROM (
    SELECT source, year(ics_wildfire_ignition_date)::INTEGER AS year, unnest({_PROFILED}) AS column_name,
        count(*) AS n_rows,
        unnest([{", ".join(f"count({name})" for name in _PROFILED)}]) AS n_filled
    FROM ({ALL_INCIDENT_ROWS_SQL})
    GROUP BY 1, 2
)
"""
