import numpy as np
import pyarrow as pa
import pytest

from emberledger.llm import language
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, rows

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
EXAMPLES = [
    (n, prose(n, 5 + n, name), name) for n, name in enumerate(list(SYLLABLES) * 12)
]


def reference_kernel(texts, landmarks):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        }

    return np.array(
        [
            [
                len(a & b) / (len(a) * len(b)) ** 0.5
                for b in map(extract_ngrams, landmarks)
            ]
            for a in map(extract_ngrams, texts)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_examples = [
        (100, None, "xx"),
        (101, "123", "xx"),
        (102, "text", None),
        (None, "text", "xx"),
        EXAMPLES[0],
    ]
    return language.fit_language_model(
        create_df(spark, LABELLED_SCHEMA, EXAMPLES + ignored_examples)
    )


def test_kernel_matches_reference_ngram_overlap():
    landmarks = [prose(1), "a", "Öl 😀", prose(2, 30, "ru")]
    texts = ["", "a", "aaaa", "öL", prose(3, 40_000), "中"]
    kernel = language.Landmarks.of(pa.array(landmarks), 3).kernel(pa.array(texts))
    assert kernel == pytest.approx(reference_kernel(texts, landmarks))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    train_texts = [text for _, text, _ in EXAMPLES]
    test_texts = [prose(500, 4, lang) for lang in SYLLABLES]
    targets = np.equal.outer([lang for _, _, lang in EXAMPLES], model.languages)
    weights = np.linalg.solve(
        reference_kernel(train_texts, train_texts)
        + language.RIDGE_PENALTY * np.eye(len(train_texts)),
        targets,
    )
    scores = (reference_kernel(test_texts, train_texts) @ weights).clip(0)
    assert model.predict(pa.array(test_texts)).field("score").tolist() == pytest.approx(
        scores.max(1) / scores.sum(1)
    )


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ?! 😀",
        prose(7, 100_000, "de"),
        prose(8, 3, "ru"),
        prose(8, 3, "ru"),
        "中文",
    ]
    result_df = language.identify_languages(
        with_conflicting_columns(documents(spark, texts), "score", "lang_pred", "lang"),
        model,
    )
    predictions = [row[1:] for row in rows(result_df, "doc_id", "lang_pred", "score")]
    assert predictions[:3] == [("und", 0.0)] * 3 and [
        lang for lang, _ in predictions[3:6]
    ] == ["de", "ru", "ru"]
    assert predictions[6][0] in SYLLABLES and all(
        0 <= score <= 1 for _, score in predictions
    )


def test_ties_are_broken_alphabetically(model):
    zero_weight_model = language.LanguageModel(
        model.languages, model.order, model.grams, np.zeros_like(model.weights)
    )
    assert zero_weight_model.predict(pa.array(["text"])).tolist() == [
        {"lang_pred": "de", "score": pytest.approx(1 / 3)}
    ]


def test_handles_empty_inference_and_training_data(spark, model):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    assert rows(language.identify_languages(empty_df, model)) == []
    untrained_model = language.fit_language_model(empty_df)
    assert rows(
        language.identify_languages(documents(spark, ["text"]), untrained_model)
    ) == [(0, "text", "und", 0.0)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(
        rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "lang")
    )
    predictions = rows(language.document_languages(spark, sample_dir))
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.97
    )
