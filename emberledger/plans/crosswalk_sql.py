"""The IRWIN id crosswalk queries, in DuckDB SQL."""

from emberledger.functions import values_sql as sql

_LINKS = f"""
SELECT incident_identifier, ltrim(incident_number, '0') AS stripped, irwin_identifier,
    count(*) OVER incident AS n_ids, min(data_year) AS first_year, max(data_year) AS last_year,
    count(DISTINCT {sql.normalize_text("irwin_identifier")}) OVER incident = 1 AS spelling_only
FROM era_c_incidents
WHERE irwin_identifier IS NOT NULL
GROUP BY incident_identifier, stripped, irwin_identifier
WINDOW incident AS (PARTITION BY incident_identifier, stripped)
"""

BUILD_ID_CROSSWALK_SQL = f"""
SELECT incident_identifier, stripped AS incident_number, irwin_identifier FROM ({_LINKS}) WHERE n_ids = 1
"""

CROSSWALK_CONFLICTS_SQL = f"""
SELECT incident_identifier, stripped AS incident_number, irwin_identifier, n_ids, first_year, last_year, spelling_only
FROM ({_LINKS})
WHERE n_ids > 1
"""
