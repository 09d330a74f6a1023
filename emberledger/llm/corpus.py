"""Corpus readers, the train/holdout split and bounded sampling of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.operators.groups import top_n_per_key, get_unambiguous_values

NUM_FOLDS = 4
HELD_OUT_FOLD = 2
MAX_LABELS = 2000
_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if needed to process the texts in parallel."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the table is too small for one file split per core. Larger tables are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores, key)
        if size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int, per_label: bool = False
) -> DataFrame:
    """Sample up to ``limit`` documents, overall or per label, returning ``doc_id``, ``label`` and the full ``text``.

    ``documents`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``label``. Sampling uses a hash of the
    id, so it is deterministic and only the sampled texts are shuffled. Null ids, null labels and ids with conflicting
    labels are excluded. If an id has several texts, the one that sorts first is used.
    """
    valid_labels = get_unambiguous_values(
        labels.filter(F.col("doc_id").isNotNull()), ["doc_id"], "label"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    if per_label:
        sampled_labels = top_n_per_key(
            _prefilter_by_hash(valid_labels, limit),
            ["label"],
            sort_keys,
            limit,
            "place",
        )
    else:
        sampled_labels = valid_labels.orderBy(*sort_keys).limit(limit)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(num_cores, "doc_id")
    )


def _prefilter_by_hash(labels: DataFrame, limit: int) -> DataFrame:
    """Keep each label's lowest-hash rows: comfortably more than ``limit``, but few enough to rank in one task."""
    counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"cannot draw a sample for each of more than {MAX_LABELS} labels"
        )
    label_count = F.lit(list(counts.values()))[
        F.array_position(F.lit(list(counts)), F.col("label")) - 1
    ]
    return (
        labels.filter(
            (F.xxhash64("doc_id") / 2.0**64 + 0.5) * label_count <= 2 * limit + 100
        )
        if counts
        else labels
    )


def read_quality_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all documents, and the quality labels (1 is good) for the training split only."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return read_corpus_table(spark, data_dir, "documents"), labels.select(
        "doc_id", F.col("quality").alias("label")
    )
