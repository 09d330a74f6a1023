"""Rows changed by archive year 2024, computed as the diff of two full builds in DuckDB SQL."""

from emberledger.plans.formats_sql import TEXT_ORDER_WINDOW
from emberledger.plans.historical_sql import BUILD_HISTORICAL_SQL, all_eras_sql
from emberledger.schemas import EXPORTED_TABLES

_ARCHIVE_THROUGH_2023 = ", ".join(
    f"{table.name} AS (FROM main.{table.name} WHERE data_year <= 2023)"
    for table in EXPORTED_TABLES
)

ADD_ARCHIVE_YEAR_SQL = f"""
WITH earlier AS (WITH {_ARCHIVE_THROUGH_2023} SELECT * EXCLUDE (era) FROM ({all_eras_sql(TEXT_ORDER_WINDOW, 2024)})),
later AS ({BUILD_HISTORICAL_SQL})
SELECT 'added' AS change, * FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
"""
