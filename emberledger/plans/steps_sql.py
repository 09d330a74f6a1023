"""The individual build steps, in DuckDB SQL."""

from emberledger.functions import values_sql as sql
from emberledger.plans.crosswalk_sql import BUILD_ID_CROSSWALK_SQL
from emberledger.plans.current_sql import FRESH_TABLE_SQL, PREVIOUS_TABLE_SQL
from emberledger.plans.feed_sql import UPDATES_SQL
from emberledger.plans.formats_sql import (
    TEXT_ORDER_WINDOW,
    ERA_A_REPORTS_SQL,
    ERA_A_ROWS,
    ERA_B_REPORTS_SQL,
    ERA_B_ROWS,
    ERA_C_REPORTS_SQL,
    ERA_C_ROWS,
)
from emberledger.plans.ingest_sql import (
    EXPORT_RECORDS_SQL,
    VALIDATE_EXPORT_COLUMNS_SQL,
    table_records_sql,
)
from emberledger.plans.losses_sql import (
    CASUALTY_TOTALS_SQL,
    ERA_B_STRUCTURE_FIGURES_SQL,
    STRUCTURE_LINES,
    WORST_STRUCTURE_ROWS_SQL,
)
from emberledger.plans.places_sql import REPORT_PLACES_SQL
from emberledger.plans.quality_sql import MEASUREMENTS_SQL
from emberledger.schemas import ERA_B_REPORTS, ERA_C_CASUALTIES, ERA_C_REPORTS

_IDENTITY_COLUMNS = "row_id, ics_id, ignited AS ics_wildfire_ignition_date"


def _latest_reports_sql(reports_sql: str) -> str:
    return f"(FROM ({reports_sql}) QUALIFY row_number() OVER ({TEXT_ORDER_WINDOW}) = 1)"


CONVERTED_ROWS_SQL = f"""
SELECT file_path, record_no, data_year, table_name FROM ({EXPORT_RECORDS_SQL}) WHERE data_year BETWEEN 2002 AND 2013
"""

CONVERTED_CASUALTY_LINES_SQL = f"""
SELECT * FROM ({table_records_sql(ERA_C_CASUALTIES, ERA_C_CASUALTIES.years, ERA_C_CASUALTIES.expected)})
WHERE file_path IN (SELECT file_path FROM ({VALIDATE_EXPORT_COLUMNS_SQL}) WHERE usable)
"""

TYPED_ERA_B_REPORTS_SQL = f"SELECT * FROM {ERA_B_ROWS}"
REQUIRED_ERA_A_COLUMNS_SQL = f"SELECT * EXCLUDE (data_year, remarks) FROM {ERA_A_ROWS}"
OPTIONAL_ERA_B_COLUMNS_SQL = table_records_sql(
    ERA_B_REPORTS, ERA_B_REPORTS.years, ERA_B_REPORTS.expected
)
SHAREABLE_REPORTS_SQL = (
    f"SELECT * EXCLUDE (remarks, poo_latitude, poo_longitude) FROM {ERA_C_ROWS}"
)
KEYED_ERA_C_REPORTS_SQL = (
    f"SELECT {_IDENTITY_COLUMNS}, group_key FROM ({ERA_C_REPORTS_SQL})"
)

HARMONIZED_ERA_A_REPORTS_SQL = f"""
SELECT {_IDENTITY_COLUMNS}, ename AS ics_name, km2 AS ics_wildfire_area, lat AS ics_wildfire_poo_lat,
    lon AS ics_wildfire_poo_lon, un_ustate AS ics_state
FROM ({ERA_A_REPORTS_SQL})
"""

DECODED_CASUALTIES_SQL = f"""
SELECT data_year, cit_identifier, inc209r_identifier, responder_public_flag, qty_to_date,
    list_contains(meanings, 'Fatalities') AS is_fatalities,
    list_contains(meanings, 'With Injuries/Illness') AS is_injuries,
    list_contains(meanings, 'Evacuated') AS is_evacuation
FROM {sql.nullify_non_finite("era_c_casualties", "qty_to_date")}
JOIN (
    SELECT data_year, lucodes_identifier AS cit_identifier, list(code_name) AS meanings
    FROM lookup_codes WHERE code_type = 'CASUALTY_ILLNESS_TYPE' GROUP BY ALL
) USING (data_year, cit_identifier)
WHERE is_fatalities OR is_injuries OR is_evacuation
"""

CASUALTY_CODES_IN_USE_SQL = """
SELECT data_year, lucodes_identifier AS cit_identifier, bool_or(code_name = 'Fatalities') AS is_fatalities,
    bool_or(code_name = 'With Injuries/Illness') AS is_injuries, bool_or(code_name = 'Evacuated') AS is_evacuation,
    (SELECT count(*) FROM era_c_casualties line
        WHERE line.data_year = code.data_year AND line.cit_identifier = code.lucodes_identifier) AS n_lines
FROM lookup_codes code
WHERE code_type = 'CASUALTY_ILLNESS_TYPE' AND code_name IN ('Fatalities', 'With Injuries/Illness', 'Evacuated')
GROUP BY data_year, lucodes_identifier
"""

COUNTED_STRUCTURES_SQL = (
    f"SELECT * FROM {STRUCTURE_LINES} WHERE qty_destroyed IS NOT NULL"
)
REGISTERED_INCIDENTS_SQL = "SELECT * FROM era_c_incidents WHERE irwin_identifier <> ''"
FINAL_ERA_A_REPORTS_SQL = f"SELECT {_IDENTITY_COLUMNS} FROM {_latest_reports_sql(ERA_A_REPORTS_SQL)} WHERE ignited < cutoff"
FINAL_ERA_C_REPORTS_SQL = f"SELECT {_IDENTITY_COLUMNS} FROM {_latest_reports_sql(ERA_C_REPORTS_SQL)} WHERE ignited < cutoff"
LAST_ERA_C_REPORTS_SQL = f"SELECT row_id, data_year, {', '.join(ERA_C_REPORTS.expected)} FROM {_latest_reports_sql(ERA_C_REPORTS_SQL)}"
UNIT_VIOLATIONS_SQL = (
    f"SELECT snapshot_id, record_no, ics_id FROM ({UPDATES_SQL}) WHERE wrong_unit"
)

YEARLY_QUARTILES_SQL = f"""
SELECT measure, year, quantile_cont(ln(value), 0.25) AS log_q1, median(ln(value)) AS log_median,
    quantile_cont(ln(value), 0.75) AS log_q3,
    log_q1 - 1.5 * (log_q3 - log_q1) AS low_fence, log_q3 + 1.5 * (log_q3 - log_q1) AS high_fence
FROM ({MEASUREMENTS_SQL})
WHERE value > 0
GROUP BY measure, year
"""

LAST_ERA_B_REPORTS_WITH_STRUCTURES_SQL = f"""
SELECT {_IDENTITY_COLUMNS}, destroyed, threatened
FROM {_latest_reports_sql(ERA_B_REPORTS_SQL)} r LEFT JOIN ({ERA_B_STRUCTURE_FIGURES_SQL}) s
    ON s.incident_number IS NOT DISTINCT FROM r.incident_number AND s.report_date IS NOT DISTINCT FROM r.report_date
"""

FIGURES_BY_REPORT_SQL = f"""
SELECT coalesce(s.inc209r_identifier, c.inc209r_identifier) AS inc209r_identifier, destroyed, threatened,
    c.* EXCLUDE (inc209r_identifier)
FROM ({WORST_STRUCTURE_ROWS_SQL}) s
FULL JOIN ({CASUALTY_TOTALS_SQL}) c ON s.inc209r_identifier IS NOT DISTINCT FROM c.inc209r_identifier
"""

REPORT_STATES_SQL = f"SELECT row_id, state_code, state FROM ({REPORT_PLACES_SQL})"

LAST_REPORTS_WITH_OUTSIDE_ID_SQL = f"""
SELECT row_id, ics_id, irwin_identifier AS ics_irwin_id
FROM {_latest_reports_sql(ERA_C_REPORTS_SQL)} r LEFT JOIN ({BUILD_ID_CROSSWALK_SQL}) x
    ON incident_identifier IS NOT DISTINCT FROM inc_identifier AND x.incident_number IS NOT DISTINCT FROM group_key
"""

RETAINED_INCIDENTS_SQL = (
    f"SELECT * FROM ({PREVIOUS_TABLE_SQL}) ANTI JOIN ({FRESH_TABLE_SQL}) USING (ics_id)"
)
CIVILIAN_CASUALTIES_SQL = (
    f"SELECT inc209r_identifier, COLUMNS('_civ$') FROM ({CASUALTY_TOTALS_SQL})"
)
TOTAL_CASUALTIES_SQL = (
    f"SELECT inc209r_identifier, COLUMNS('_tot$') FROM ({CASUALTY_TOTALS_SQL})"
)

DISTINCT_LINKS_SQL = """
SELECT DISTINCT incident_identifier, ltrim(incident_number, '0') AS incident_number, irwin_identifier
FROM era_c_incidents
WHERE irwin_identifier IS NOT NULL
"""

UNSHARED_OUTSIDE_IDS_SQL = f"""
SELECT irwin_identifier, any_value(incident_identifier) AS incident_identifier
FROM ({REGISTERED_INCIDENTS_SQL}) registered
GROUP BY irwin_identifier
HAVING count(DISTINCT registered.incident_identifier) = 1
"""
