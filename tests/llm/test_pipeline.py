import pytest

import corpus_pipeline
from tests.llm.support import junk, prose, with_conflicting_columns
from tests.support import create_df, rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs_df, sample_dir):
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, sample_dir)
        assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.toArrow())
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "n_chars > 900 AND NOT text RLIKE '[0-9#|!]'"
    )
    high_quality_df = sample_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    first, second = (text for _, text in rows(high_quality_df, "doc_id", "text")[:2])
    # The email address is synthetic.
    texts = [
        first,
        first,
        f"{second} ada@mail.example",
        junk(1),
        prose(2, 30),
        None,
        "",
        first * 40,
    ]
    records = [(n, text, None, None, len(text or "")) for n, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        create_df(spark, CORPUS_SCHEMA, records + records[:1]),
        "score",
        "kept",
        "spans",
        "document",
        "n_words",
    )
    score_filtered_df, rule_filtered_df, deduplicated_df, masked_df, packed_df = (
        run_stages(spark, docs_df, sample_dir)
    )
    assert (3,) not in rows(score_filtered_df, "doc_id") and (4,) in rows(
        score_filtered_df, "doc_id"
    )
    assert rows(rule_filtered_df, "doc_id") == [(0,), (0,), (1,), (2,)]
    assert rows(deduplicated_df, "doc_id") == [(0,), (2,)]
    expected = [
        (0, first, len(first), "clash"),
        (2, f"{second} [EMAIL]", len(second) + 8, "clash"),
    ]
    assert rows(masked_df, "doc_id", "text", "n_chars", "spans") == expected
    assert set(rows(packed_df, "doc_id")) == {(0,), (2,)}


def test_empty_input_returns_no_rows_at_every_stage(spark, sample_dir):
    assert [
        df.count()
        for df in run_stages(spark, create_df(spark, CORPUS_SCHEMA, []), sample_dir)
    ] == [0] * 5


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def filter_documents(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, filter_documents

    source_dir = str(tmp_path)
    work_dir = str(tmp_path / "stages")
    docs_df = create_df(
        spark, "doc_id long, version string", [(n, "own") for n in range(4)]
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    first_stage = make_stage("first", "doc_id > 0")
    failing_stage = make_stage("second", "assert_true(doc_id < 3, 'stopped') IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, source_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id < 3")]
    )
    assert rows(corpus_pipeline.run(spark, source_dir, work_dir)) == [
        (1, "own"),
        (2, "own"),
    ]
    assert started_stages == ["first", "second", "second"]


def test_pipeline_retains_most_sample_documents(spark, sample_dir):
    n_packed_docs = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
    )
    assert n_packed_docs / spark.read.parquet(
        f"{sample_dir}/documents.parquet"
    ).count() == pytest.approx(0.72, abs=0.1)
