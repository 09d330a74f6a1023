"""DuckDB SQL for building the historical table."""

from emberledger.plans.crosswalk_sql import BUILD_ID_CROSSWALK_SQL
from emberledger.plans.formats_sql import (
    TEXT_ORDER_WINDOW,
    CHRONOLOGICAL_ID_WINDOW,
    ERA_A_REPORTS_SQL,
    ERA_B_REPORTS_SQL,
    ERA_C_REPORTS_SQL,
)
from emberledger.plans.losses_sql import (
    CASUALTY_TOTALS_SQL,
    ERA_A_CASUALTY_FIGURES_SQL,
    ERA_A_STRUCTURE_FIGURES_SQL,
    ERA_B_STRUCTURE_FIGURES_SQL,
    WORST_STRUCTURE_ROWS_SQL,
)
from emberledger.plans.places_sql import REPORT_PLACES_SQL


def _era_a_sql(window_spec: str) -> str:
    return f"""
SELECT ics_id, ignited AS ics_wildfire_ignition_date, c.fatalities AS ics_wildfire_fatalities_tot,
    c.injuries AS ics_wildfire_injuries_tot, ename AS ics_name, km2 AS ics_wildfire_area,
    s.destroyed AS ics_wildfire_struct_destroyed, s.threatened AS ics_wildfire_struct_threatened,
    lat AS ics_wildfire_poo_lat, lon AS ics_wildfire_poo_lon, un_ustate AS ics_state, c.county AS ics_county,
    c.est_final_costs AS ics_wildfire_cost, NULL::BOOLEAN AS ics_complex
FROM (FROM ({ERA_A_REPORTS_SQL}) QUALIFY row_number() OVER ({window_spec}) = 1) r
LEFT JOIN ({ERA_A_STRUCTURE_FIGURES_SQL}) s
    ON s.event_id IS NOT DISTINCT FROM r.event_id AND s.repdate IS NOT DISTINCT FROM r.repdate
LEFT JOIN ({ERA_A_CASUALTY_FIGURES_SQL}) c
    ON c.event_id IS NOT DISTINCT FROM r.event_id AND c.repdate IS NOT DISTINCT FROM r.repdate
WHERE ignited < cutoff
"""


def _era_b_sql(window_spec: str) -> str:
    return f"""
SELECT ics_id, ignited AS ics_wildfire_ignition_date, fatalities AS ics_wildfire_fatalities_tot,
    injuries_to_date AS ics_wildfire_injuries_tot, incident_name AS ics_name, km2 AS ics_wildfire_area,
    s.destroyed AS ics_wildfire_struct_destroyed, s.threatened AS ics_wildfire_struct_threatened,
    lat AS ics_wildfire_poo_lat, lon AS ics_wildfire_poo_lon, coalesce(un_ustate, ownership_state) AS ics_state,
    county AS ics_county, est_final_costs AS ics_wildfire_cost,
    CASE complex WHEN 'Y' THEN true WHEN 'N' THEN false END AS ics_complex
FROM (FROM ({ERA_B_REPORTS_SQL}) QUALIFY row_number() OVER ({window_spec}) = 1) r
LEFT JOIN ({ERA_B_STRUCTURE_FIGURES_SQL}) s
    ON s.incident_number IS NOT DISTINCT FROM r.incident_number AND s.report_date IS NOT DISTINCT FROM r.report_date
WHERE ignited < cutoff
"""


def _era_c_sql(window_spec: str, as_of_year: int) -> str:
    return f"""
SELECT DISTINCT ics_id, ignited AS ics_wildfire_ignition_date, c.fatalities_tot AS ics_wildfire_fatalities_tot,
    c.injuries_tot AS ics_wildfire_injuries_tot, incident_name AS ics_name, km2 AS ics_wildfire_area,
    s.destroyed AS ics_wildfire_struct_destroyed, s.threatened AS ics_wildfire_struct_threatened,
    lat AS ics_wildfire_poo_lat, lon AS ics_wildfire_poo_lon, p.state AS ics_state, p.county AS ics_county,
    projected_final_im_cost AS ics_wildfire_cost,
    CASE single_complex_flag WHEN 'C' THEN true WHEN 'S' THEN false END AS ics_complex,
    x.irwin_identifier AS ics_irwin_id, c.fatalities_civ AS ics_wildfire_fatalities_civ,
    c.injuries_civ AS ics_wildfire_injuries_civ, c.evacuation_tot AS ics_wildfire_evacuation_tot,
    c.evacuation_civ AS ics_wildfire_evacuation_civ
FROM (FROM ({ERA_C_REPORTS_SQL}) QUALIFY row_number() OVER ({window_spec}) = 1) r
JOIN ({REPORT_PLACES_SQL}) p ON p.row_id = r.row_id
LEFT JOIN ({WORST_STRUCTURE_ROWS_SQL}) s ON s.inc209r_identifier IS NOT DISTINCT FROM r.inc209r_identifier
LEFT JOIN ({CASUALTY_TOTALS_SQL}) c ON c.inc209r_identifier IS NOT DISTINCT FROM r.inc209r_identifier
LEFT JOIN ({BUILD_ID_CROSSWALK_SQL}) x ON x.incident_identifier IS NOT DISTINCT FROM r.inc_identifier
    AND x.incident_number IS NOT DISTINCT FROM ltrim(r.incident_number, '0')
WHERE year(ignited) < {as_of_year}
"""


def all_eras_sql(window_spec: str, as_of_year: int) -> str:
    has_coordinates = "ics_wildfire_poo_lat <> 0 AND ics_wildfire_poo_lon <> 0"
    return f"""
SELECT * EXCLUDE (era) REPLACE (
    nullif(ics_wildfire_area, 0) AS ics_wildfire_area,
    CASE WHEN {has_coordinates} THEN ics_wildfire_poo_lat END AS ics_wildfire_poo_lat,
    CASE WHEN {has_coordinates} THEN ics_wildfire_poo_lon END AS ics_wildfire_poo_lon), era
FROM (SELECT *, 'A' AS era FROM ({_era_a_sql(window_spec)})
    UNION ALL BY NAME SELECT *, 'B' AS era FROM ({_era_b_sql(window_spec)})
    UNION ALL BY NAME SELECT *, 'C' AS era FROM ({_era_c_sql(window_spec, as_of_year)}))
"""


HARMONIZE_ERA_A_SQL = _era_a_sql(TEXT_ORDER_WINDOW)
HARMONIZE_ERA_B_SQL = _era_b_sql(TEXT_ORDER_WINDOW)
HARMONIZE_ERA_C_SQL = _era_c_sql(TEXT_ORDER_WINDOW, 2025)
HISTORICAL_WITH_ERA_SQL = all_eras_sql(TEXT_ORDER_WINDOW, 2025)
BUILD_HISTORICAL_SQL = f"SELECT * EXCLUDE (era) FROM ({HISTORICAL_WITH_ERA_SQL})"

BUILD_HISTORICAL_CORRECTED_SQL = f"""
SELECT * FROM ({all_eras_sql(CHRONOLOGICAL_ID_WINDOW, 2025)}) QUALIFY era = max(era) OVER (PARTITION BY ics_id)
"""
