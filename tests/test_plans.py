"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from emberledger.operators.joins import MAX_HOT_KEYS, grid_join, null_safe_join
from emberledger.plans import (
    feed,
    historical,
    ingest,
    integrity,
    losses,
    quality,
    reports,
    timelines,
)
from emberledger.plans.duplicates import ORIGIN_COLUMNS
from tests.support import assert_rows, physical_plan, settings

LAZY_QUERIES = [
    quality.all_incident_rows,
    losses.assemble_reports,
    reports.report_lineage,
    timelines.incident_timelines,
    feed.harmonize_feed_records,
    ingest.scan_table_family,
    ingest.schema_inventory,
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_single_partition_or_global_sort(
    spark, sample_dir, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|rangepartitioning",
        physical_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, sample_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_last_report_per_incident_uses_partial_window_limit_before_shuffle(
    spark, sample_dir
):
    plan = physical_plan(historical.harmonize_era_b(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(ics_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_scans_prune_remarks_and_push_down_year_filters(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = physical_plan(quality.all_incident_rows(spark, sample_dir))
    assert "remarks" not in plan
    assert (
        "LessThanOrEqual(data_year,2002)" in plan
        and "GreaterThanOrEqual(data_year,2002)" in plan
    )


def test_child_tables_are_scanned_only_when_their_columns_are_selected(
    spark, sample_dir
):
    assert (
        physical_plan(
            historical.build_corrected_incidents(spark, sample_dir, *ORIGIN_COLUMNS)
        ).count("FileScan")
        == 3
    )


def test_snapshots_are_parsed_once_and_validated_without_a_shuffle(spark, sample_dir):
    plan = physical_plan(
        feed.get_accepted_updates(
            spark.read.parquet(f"{sample_dir}/feed_snapshots.parquet")
        )
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_unbounded_tables_have_no_broadcast_hints(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in physical_plan(
            quality.all_incident_rows(spark, sample_dir)
        )


def test_aqe_splits_skewed_null_safe_join_with_an_aggregate(spark):
    left = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 2 = 0, NULL, id)")
    )
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_threshold_conf):
        joined_df = null_safe_join(left, left.groupBy("key").count(), ["key"])
        joined_df.toArrow()
        assert "skew=true" in physical_plan(joined_df)


def test_timeline_shuffle_by_incident_excludes_report_times(spark, sample_dir, capsys):
    timelines.incident_timelines(spark, sample_dir).explain("formatted")
    exchange_pattern = r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(inc_identifier#\d+L, \d+\)"
    (shuffled_columns,) = re.findall(exchange_pattern, capsys.readouterr().out)
    assert "seconds" not in shuffled_columns


def test_filter_on_cleaned_numeric_column_is_pushed_down(spark, sample_dir):
    assert "IsNotNull(qty_destroyed)" in physical_plan(
        losses.worst_structure_rows(spark, sample_dir)
    )


@pytest.mark.parametrize("sizes", [(100, 30_000), (30_000, 100), (2, 1_500_000)])
def test_grid_join_partitions_hold_at_most_a_quarter_of_hot_key_pairs(spark, sizes):
    left, right = (
        spark.range(-5, size).selectExpr("least(id, 0) AS key", f"id AS {name}")
        for size, name in zip(sizes, "ab")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        partition_counts = (
            grid_join(left, right, ["key"], "a", "b")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        max(row["count"] for row in partition_counts) * 4
        <= sum(row["count"] for row in partition_counts)
        == sizes[0] * sizes[1] + 5
    )


def test_grid_join_selects_hot_keys_without_a_global_sort(spark):
    left, right = (
        spark.range(2 * MAX_HOT_KEYS).selectExpr("id % 3 AS key", f"id AS {name}")
        for name in "ab"
    )
    assert "rangepartitioning" not in physical_plan(
        grid_join(left, right, ["key"], "a", "b")
    )


def test_materialized_grids_distribute_hot_key_without_recomputing_counts(spark):
    left, right = (
        spark.range(-5, 100).selectExpr("least(id, 0) AS key", f"id AS {name}")
        for name in "ab"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        pairs_df = grid_join(
            left, right, ["key"], "a", "b", pairs_per_tile=100, store_grids=True
        )
        assert "Aggregate" not in physical_plan(pairs_df)
        assert_rows(pairs_df, left.join(right, "key"))
        partition_counts = pairs_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) * 4 <= 100 * 100


def test_deduplication_shuffles_digest_instead_of_report_columns(
    spark, sample_dir, capsys
):
    reports.distinct_reports(spark, sample_dir).explain("formatted")
    # Each era shuffles five columns: the digest, a row ID, a count and two years.
    assert (
        re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == ["5"] * 3
    )


def test_count_orphans_deduplicates_parent_keys_map_side_and_shuffles_them_once(spark):
    child_df = spark.range(100).selectExpr(
        "nullif(id % 7, 0) AS report", "id % 3 AS data_year"
    )
    parent_df = spark.range(100).selectExpr("nullif(id % 5, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            integrity.count_orphans(child_df, parent_df, {"report": "key"})
        )
    child_plan, parent_plan, _ = plan.split("Range (")
    assert parent_plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit.*Partial", parent_plan)
    assert re.search(r"Exchange .*\n.*partial_count", child_plan)
