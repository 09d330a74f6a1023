"""Tests for input table readers, published output tables, and the shared scratch directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.operators.columns import MissingColumnsError
from emberledger.scratch import materialize, scratch_path
from emberledger.sources.published import KeyedTable, PublishedTable
from emberledger.sources.tables import read_parquet
from emberledger.sources.yearly import read_yearly_table
from tests.support import assert_rows, create_df, rows

KEY_VALUE_SCHEMA = "key int, value int"


def write(path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_replace_accepts_rows_read_from_same_table(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert rows(table.read()) == [(10,), (11,), (12,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            spark.range(8).selectExpr(
                "IF(id = 7, raise_error('disk on fire'), id) AS id"
            )
        )
    assert rows(table.read()) == [(0,)]


def test_uncommitted_files_are_ignored_and_not_deleted(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(1))
    uncommitted_file = tmp_path / "version=00000002-full" / "part-0.parquet"
    write(uncommitted_file, id=[99])
    assert rows(table.read()) == [(0,)]
    assert table.obsolete_paths() == []
    table.replace(spark.range(5, 6))
    assert rows(table.read()) == [(5,)]
    assert len(table.obsolete_paths()) == 2
    assert uncommitted_file.exists()


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    table = PublishedTable(spark, tmp_path / "absent")
    assert rows(table.read(KEY_VALUE_SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_parts=2)
    expected = {}
    for batch_id in range(5):
        changes = {None: batch_id, batch_id: batch_id, batch_id + 1: None}
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, changes.items()), batch_id)
        expected |= changes
        assert_rows(table.read(), expected.items())
        assert len(table.versions()) <= 3
    assert_rows(
        table.lookup(create_df(spark, "key int", [(4,), (9,)]), KEY_VALUE_SCHEMA),
        [(4, 4)],
    )


def test_compaction_skips_large_old_version_and_lookup_prunes_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["key"], max_parts=2, bucket=F.expr("key DIV 10000")
    )
    table.upsert(spark.range(50_000).selectExpr("int(id) AS key", "hash(id) AS value"))
    for value in range(6):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(value % 3, value)]))
    assert table.versions()[0].number == 1 and len(table.versions()) <= 3
    assert table.read().count() == 50_000
    for file in tmp_path.glob("*/key_bucket=[1-4]/*.parquet"):
        file.write_text("corrupted on purpose")
    assert rows(
        table.lookup(create_df(spark, "key int", [(0,), (2,)]), KEY_VALUE_SCHEMA)
    ) == [(0, 3), (2, 5)]


def test_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["key"], precedence=[F.desc("value")], max_parts=1
    )
    for value in (5, 3, 4):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
        assert rows(table.read()) == [(1, 5)]


def test_rejects_batch_from_different_checkpoint(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.append(spark.range(1), batch=3)
    assert table.holds_batch(3) and not table.holds_batch(4)
    with pytest.raises(ValueError, match="checkpoint"):
        table.holds_batch(0)


def test_reads_optional_column_present_in_only_some_files(spark, tmp_path):
    write(tmp_path / "a.parquet", row_id=[1], data_year=[2003])
    write(tmp_path / "b.parquet", row_id=[2], data_year=[2009], complex=["Y"])
    assert_rows(
        read_parquet(spark, str(tmp_path), schemas.ERA_B_REPORTS).select(
            "row_id", "complex", "area"
        ),
        [(1, None, None), (2, "Y", None)],
    )


def test_yearly_files_are_cast_to_schema_before_union(spark, tmp_path):
    name = schemas.ERA_B_REPORTS.source_name
    write(
        tmp_path / "2005" / f"{name}.parquet",
        INCIDENT_NUMBER=[1e7, 12.0],
        AREA=["3", "n/a"],
    )
    write(tmp_path / "2012" / f"{name}_T.parquet", INCIDENT_NUMBER=["ignored"])
    write(
        tmp_path / "2013" / f"{name}_T.parquet",
        INCIDENT_NUMBER=["007"],
        AREA=[2],
        COUNTY=pa.array([None], pa.bool_()),
    )
    write(tmp_path / "2014" / f"{name}.parquet", INCIDENT_NUMBER=["ignored"])
    reports_df = read_yearly_table(spark, str(tmp_path), schemas.ERA_B_REPORTS).orderBy(
        "row_id"
    )
    assert reports_df.select("data_year", "incident_number", "area").collect() == [
        (2005, "10000000", 3.0),
        (2005, "12", None),
        (2013, "007", 2.0),
    ]


def test_missing_columns_error_identifies_yearly_file(spark, tmp_path):
    write(
        tmp_path / "2015" / f"{schemas.ERA_C_INCIDENTS.source_name}.parquet",
        INCIDENT_NUMBER=["1"],
    )
    with pytest.raises(
        MissingColumnsError, match="2015.*incident_identifier, irwin_identifier"
    ):
        read_yearly_table(spark, str(tmp_path), schemas.ERA_C_INCIDENTS)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "rows")
