"""Totals and rankings, in DuckDB SQL."""

from emberledger.plans.historical_sql import BUILD_HISTORICAL_CORRECTED_SQL

_INCIDENTS = f"SELECT *, year(ics_wildfire_ignition_date)::INTEGER AS year FROM ({BUILD_HISTORICAL_CORRECTED_SQL})"
_RANKED_MEASURES = [
    "ics_wildfire_area",
    "ics_wildfire_struct_destroyed",
    "ics_wildfire_fatalities_tot",
    "ics_wildfire_cost",
]

STATE_YEAR_SUMMARY_SQL = f"""
SELECT ['state_year', 'state', 'year', 'all'][grouping(ics_state, year) + 1] AS level, ics_state, year,
    count(*) AS n_incidents, count(*) FILTER (ics_complex) AS n_complexes, sum(ics_wildfire_area) AS area_km2,
    sum(ics_wildfire_struct_destroyed) AS destroyed, sum(ics_wildfire_fatalities_tot) AS fatalities,
    sum(ics_wildfire_cost) AS cost
FROM ({_INCIDENTS})
GROUP BY CUBE (ics_state, year)
HAVING count(*) > 0
"""

COUNTY_YEAR_PANEL_SQL = f"""
SELECT state_code, county_code, cell.year, count(ics_id) AS n_incidents,
    sum(CASE WHEN ics_id IS NULL THEN 0 ELSE ics_wildfire_area END) AS area_km2,
    sum(CASE WHEN ics_id IS NULL THEN 0 ELSE ics_wildfire_struct_destroyed END) AS destroyed,
    sum(CASE WHEN ics_id IS NULL THEN 0 ELSE ics_wildfire_fatalities_civ END) AS fatalities_civ,
    sum(CASE WHEN ics_id IS NULL THEN 0 ELSE ics_wildfire_evacuation_civ END) AS evacuation_civ
FROM (SELECT *, unnest(range(2014, 2025))::INTEGER AS year FROM fips_codes) cell
LEFT JOIN ({_INCIDENTS}) fire ON ics_state = state AND ics_county = county AND fire.year = cell.year
GROUP BY 1, 2, 3
"""

TOP_INCIDENTS_SQL = f"""
SELECT year, measure, (row_number() OVER (PARTITION BY year, measure ORDER BY value DESC, ics_id))::INTEGER AS rank,
    ics_id, ics_name, ics_state, value, value / sum(value) OVER (PARTITION BY year, measure) AS share
FROM (SELECT *, unnest({_RANKED_MEASURES}) AS measure, unnest([{", ".join(_RANKED_MEASURES)}]) AS value FROM ({_INCIDENTS}))
WHERE value > 0
QUALIFY rank <= 10
"""
