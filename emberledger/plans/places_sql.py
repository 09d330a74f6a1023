"""DuckDB SQL for the state and county lookups."""

from emberledger.functions import values_sql as sql

REPORT_PLACES_SQL = f"""
SELECT row_id, state_code, county_code, states.state, counties.county
FROM (SELECT row_id, {sql.whole("poo_state_code")} AS state_code, {sql.whole("poo_county_code")} AS county_code
    FROM era_c_reports)
LEFT JOIN (SELECT state_code, min(state) AS state FROM fips_codes GROUP BY state_code) states USING (state_code)
LEFT JOIN (SELECT DISTINCT state_code, county_code, county FROM fips_codes) counties USING (state_code, county_code)
"""


def _normalize_county_sql(column: str) -> str:
    return sql.trim_text(
        rf"regexp_replace({sql.normalize_text(column)}, ' (COUNTY|CO\.)$', '')"
    )


def _to_single_byte_sql(column: str) -> str:
    """Map a name pair's non-ASCII characters to unused lowercase letters, because DuckDB counts edits in bytes."""
    non_ascii_chars = (
        r"regexp_replace(bare_text || bare_county, '[\x00-\x7f]', '', 'g')"
    )
    return f"translate({column}, {non_ascii_chars}, 'abcdefghijklmnopqrstuvwxyz')"


MATCH_COUNTY_NAMES_SQL = f"""
WITH spellings AS (
    SELECT coalesce(un_ustate, ownership_state) AS state, county AS county_text, count(*) AS n_reports
    FROM era_b_reports WHERE county IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT *, {_normalize_county_sql("county_text")} AS bare_text, {_normalize_county_sql("county")} AS bare_county,
        levenshtein({_to_single_byte_sql("bare_text")}, {_to_single_byte_sql("bare_county")})::INTEGER AS edit_distance
    FROM spellings JOIN fips_codes USING (state)
), best AS (
    SELECT * FROM candidates WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY state, county_text ORDER BY edit_distance, state_code, county_code) = 1
)
SELECT spellings.*, state_code, county_code, county, edit_distance FROM spellings
LEFT JOIN best USING (state, county_text)
"""
