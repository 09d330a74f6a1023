"""Check that sketch-based estimates are within their stated error bounds of the exact values."""

import math
from collections import Counter, defaultdict

import pytest

from emberledger.plans import estimates
from emberledger.plans.reports_sql import REPORT_LOG_SQL
from tests.support import assert_rows, rows, run_sql, settings


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_values(result_df, source_table) -> None:
    n_rows = source_table.num_rows
    exact_counts = Counter(
        (column, value)
        for column in estimates.PLACEHOLDER_COLUMNS
        for value in source_table[column].to_pylist()
        if value is not None
    )
    estimated_counts = {
        (column, value): count for column, value, count in rows(result_df)
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * n_rows
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.001 * n_rows
        and abs(exact_counts[key] - count) <= 0.001 * n_rows
        for key, count in estimated_counts.items()
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    areas = defaultdict(list)
    for area, era, year in rows(
        run_sql(
            data_dir,
            f"SELECT area_km2, era, data_year FROM ({REPORT_LOG_SQL}) WHERE area_km2 > 0",
        )
    ):
        areas[era, year].append(area)
        areas[era, None].append(area)
    result = rows(estimates.approx_report_quartiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in areas.items()],
    )
    for era, year, n, *quantiles in result:
        values = sorted(areas[era, year])
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_quantiles_are_accurate_when_row_count_exceeds_sketch_capacity(spark):
    report_log_df = spark.range(1, 1_000_001).selectExpr(
        "'C' AS era", "int(id % 2) AS data_year", "double(id) AS area_km2"
    )
    result = rows(estimates.estimate_area_quantiles(report_log_df))
    assert [row[1:3] for row in result] == [
        (None, 1_000_000),
        (0, 500_000),
        (1, 500_000),
    ]
    assert all(
        row[3:] == pytest.approx((250_000, 500_000, 750_000, 990_000), abs=5000)
        for row in result
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    reports = rows(run_sql(data_dir, REPORT_LOG_SQL), "data_year", "ics_id")
    result = rows(estimates.approx_distinct_incidents(spark, data_dir))
    assert_rows(
        [row[:2] for row in result], Counter(year for year, _ in reports).items()
    )
    for year, _, *estimated_counts in result:
        exact_counts = len(
            {ics_id for data_year, ics_id in reports if data_year == year}
        ), len({ics_id for data_year, ics_id in reports if data_year <= year})
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_yearly_sketch_update_is_incremental_and_idempotent(spark, tmp_path):
    def make_yearly_reports(year: int, first_id: int):
        return spark.range(first_id, first_id + 200_000).selectExpr(
            f"{year} AS data_year", "string(id) AS ics_id"
        )

    estimates.update_yearly_sketches(make_yearly_reports(2023, 0), str(tmp_path))
    for _ in range(2):
        counts = rows(
            estimates.estimate_incident_counts(
                estimates.update_yearly_sketches(
                    make_yearly_reports(2024, 100_000), str(tmp_path)
                )
            )
        )
        assert counts[-1] == (
            2024,
            200_000,
            pytest.approx(200_000, rel=0.05),
            pytest.approx(300_000, rel=0.05),
        )


def test_detects_frequent_placeholders(spark, data_dir):
    assert_frequent_values(
        estimates.frequent_placeholders(spark, data_dir),
        run_sql(data_dir, "FROM era_c_reports"),
    )


def test_detects_placeholders_when_cardinality_exceeds_sketch_capacity(spark):
    reports_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '999999' WHEN id % 300 = 1 THEN '' ELSE string(id) END AS incident_number",
        "IF(id < 801, 'early', string(id)) AS incident_name",
        "IF(id % 2 = 0, NULL, string(id % 1300)) AS discovery_date",
    )
    # With adaptive query execution disabled, some merge tasks receive no sketches.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequent_values(
            estimates.find_frequent_values(reports_df), reports_df.toArrow()
        )
