"""Build packed training sequences from raw documents: quality filtering, near-deduplication, PII masking and packing.

Each stage takes the session, the previous stage's output and the input table directory. Both quality stages train on
the labelled documents in that directory, because few negative examples remain after the first filter. Every stage
except the last preserves extra columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.corpus import (
    read_quality_training_data,
    read_corpus_table,
    repartition_if_small,
)
from emberledger.llm.packing import assemble_sequences, pack_documents
from emberledger.llm.pii import detect_pii, mask_spans
from emberledger.llm.quality_classifier import fit_quality_classifier, score_quality
from emberledger.llm.quality_rules import apply_quality_rules, learn_quality_rules
from emberledger.llm.simhash import drop_near_duplicates
from emberledger.scratch import scratch_path
from emberledger.session import build_session
from emberledger.sources.published import PublishedTable


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is scored as an empty string."""
    model = fit_quality_classifier(*read_quality_training_data(spark, sf_dir))
    return (
        score_quality(_wrap_documents(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a fixed or learned quality rule. Null or empty text always fails."""
    rules = learn_quality_rules(*read_quality_training_data(spark, sf_dir))
    return (
        apply_quality_rules(_wrap_documents(docs), rules)
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Identical rows share a cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its type and update ``n_chars``. Documents with no PII or null text are unchanged."""
    masked_df = detect_pii(_wrap_documents(docs)).withColumn(
        "text", mask_spans(F.col("text"), F.col("spans"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.expr("IF(size(spans) > 0, length(text), document.n_chars)")
        )
    return masked_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's tokens and position in a training sequence. Null text is packed as an empty string."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", keep_rule_abiding),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back for the next stage.

    By default, outputs go to the checkpoint directory and last until the application exits. With a ``workspace``, they
    persist and an interrupted run resumes after its last completed stage. Use a separate workspace for each input.
    """
    workspace = workspace or scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        stage_table = PublishedTable(spark, f"{workspace}/{name}")
        resuming = resuming and stage_table.exists()
        if resuming:
            docs = spark.read.parquet(stage_table.versions()[-1].path)
        else:
            docs = stage_table.replace(
                stage(spark, repartition_if_small(docs, "doc_id"), sf_dir)
            )
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source",
        required=True,
        metavar="PATH",
        help="folder with documents and labels",
    )
    parser.add_argument(
        "--target", required=True, metavar="PATH", help="new folder for the sequences"
    )
    parser.add_argument(
        "--workspace",
        metavar="PATH",
        help="folder that keeps finished stages, so a run can resume",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args = parser.parse_args()
    packed_df = run(build_session(args.master), args.source, args.workspace)
    assemble_sequences(packed_df).write.parquet(args.target)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in ``document`` so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
