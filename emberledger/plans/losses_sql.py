"""DuckDB SQL for the per-report loss metrics."""

from emberledger.functions import values_sql as sql
from emberledger.plans.formats_sql import ERA_B_ROWS

STRUCTURE_LINES = sql.nullify_non_finite(
    "era_c_structures", "qty_destroyed", "qty_threatened_72"
)

ERA_A_STRUCTURE_FIGURES_SQL = f"""
SELECT ii_event_id AS event_id, ii_repdate AS repdate, max(dcount) AS destroyed, max(tcount) AS threatened
FROM {sql.nullify_non_finite("era_a_structures", "dcount", "tcount")}
GROUP BY ALL
"""

ERA_A_CASUALTY_FIGURES_SQL = f"""
SELECT incident_number AS event_id, report_date AS repdate, max(fatalities) AS fatalities, max(injuries) AS injuries,
    max(est_final_costs) AS est_final_costs, first(county ORDER BY row_id) FILTER (county IS NOT NULL) AS county
FROM {ERA_B_ROWS}
WHERE data_year <= 2002
GROUP BY ALL
"""

ERA_B_STRUCTURE_LINES_SQL = f"""
SELECT im_incident_number AS incident_number, data_year, im_report_date AS report_date, destroyed, threatened,
    structure_type
FROM {sql.nullify_non_finite("era_b_structures", "destroyed", "threatened")}
WHERE data_year >= 2002
"""

ERA_B_STRUCTURE_FIGURES_SQL = f"""
SELECT incident_number, report_date, max(destroyed) AS destroyed, max(threatened) AS threatened
FROM ({ERA_B_STRUCTURE_LINES_SQL})
GROUP BY ALL
"""

WORST_STRUCTURE_ROWS_SQL = f"""
SELECT inc209r_identifier, row_id, qty_destroyed AS destroyed, qty_threatened_72 AS threatened
FROM {STRUCTURE_LINES}
WHERE qty_destroyed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inc209r_identifier ORDER BY qty_destroyed DESC, row_id DESC) = 1
"""

CASUALTY_TOTALS_SQL = f"""
WITH by_kind AS (
    SELECT inc209r_identifier, code_name,
        count(*) = count(qty_to_date) AND count(*) = count(responder_public_flag) AS complete,
        max(CASE WHEN responder_public_flag = 'P' THEN qty_to_date ELSE 0 END) AS civilians,
        max(CASE WHEN responder_public_flag = 'R' THEN qty_to_date ELSE 0 END) AS responders
    FROM {sql.nullify_non_finite("era_c_casualties", "qty_to_date")} line
    JOIN lookup_codes code ON code.data_year = line.data_year AND lucodes_identifier = cit_identifier
    WHERE code_type = 'CASUALTY_ILLNESS_TYPE' AND code_name IN ('Fatalities', 'With Injuries/Illness', 'Evacuated')
    GROUP BY inc209r_identifier, code_name
)
SELECT inc209r_identifier,
    max(civilians) FILTER (complete AND code_name = 'Fatalities') AS fatalities_civ,
    max(civilians + responders) FILTER (complete AND code_name = 'Fatalities') AS fatalities_tot,
    max(civilians) FILTER (complete AND code_name = 'With Injuries/Illness') AS injuries_civ,
    max(civilians + responders) FILTER (complete AND code_name = 'With Injuries/Illness') AS injuries_tot,
    max(civilians) FILTER (complete AND code_name = 'Evacuated') AS evacuation_civ,
    max(civilians + responders) FILTER (complete AND code_name = 'Evacuated') AS evacuation_tot
FROM by_kind
GROUP BY inc209r_identifier
"""

ASSEMBLE_REPORTS_SQL = f"""
WITH structures AS ({WORST_STRUCTURE_ROWS_SQL}), casualties AS ({CASUALTY_TOTALS_SQL}),
everything AS (
    SELECT row_id, inc209r_identifier, inc_identifier, true AS has_report FROM era_c_reports
    UNION ALL
    SELECT NULL, inc209r_identifier, NULL, false
    FROM ((SELECT inc209r_identifier FROM structures UNION SELECT inc209r_identifier FROM casualties)
        EXCEPT SELECT inc209r_identifier FROM era_c_reports)
)
SELECT r.*, s.destroyed, s.threatened, c.* EXCLUDE (inc209r_identifier)
FROM everything r
LEFT JOIN structures s ON s.inc209r_identifier IS NOT DISTINCT FROM r.inc209r_identifier
LEFT JOIN casualties c ON c.inc209r_identifier IS NOT DISTINCT FROM r.inc209r_identifier
"""
