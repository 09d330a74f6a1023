"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from emberledger.filesystem import make_temporary_folder, temporary_folder

_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "enclosing_folder", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. It lasts until the application or ``temporary_scratch`` ends."""
    if scratch_dir := _current_scratch_dir.get():
        return f"{scratch_dir}/{uuid.uuid4().hex}/{label}"
    return f"{make_temporary_folder(spark, _default_scratch_root(spark))}/{label}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables this thread creates in the block on exit, so long-running streams don't leak them."""
    with temporary_folder(spark, _default_scratch_root(spark)) as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and read it back, so that it is computed only once.

    This truncates lineage, enables column pruning downstream, and gives the planner accurate size statistics, so that
    the table is broadcast only if it really is small.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` in a temporary Parquet table for reuse by the actions in the block.

    Use this when the data is far larger than the files it was parsed from. A cached partition is read in full by one
    task regardless of its size, whereas Parquet is compressed, splittable and columnar.
    """
    spark = df.sparkSession
    with temporary_folder(spark, _default_scratch_root(spark)) as staging_dir:
        yield _write_and_reload(df, f"{staging_dir}/staged")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
