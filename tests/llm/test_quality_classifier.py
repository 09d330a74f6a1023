import zlib

import numpy as np
import pyarrow as pa
import pytest

from emberledger.llm import quality_classifier as classifier
from emberledger.llm.corpus import sample_labelled_documents, read_quality_training_data
from emberledger.llm.trees import fit_trees
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def model(spark):
    return classifier.fit_quality_classifier(*make_labelled_corpus(spark, range(200)))


def test_ensemble_learns_xor_and_matches_reference_tree_traversal():
    points = np.random.default_rng(1).uniform(size=(3000, 4))
    labels = ((points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)).astype(float)
    ensemble = fit_trees(points[:2000], labels[:2000])
    assert np.mean((ensemble.probability(points[2000:]) > 0.5) == labels[2000:]) > 0.97
    for point in points[:20]:
        margin = ensemble.prior
        for features, thresholds, leaves in zip(
            ensemble.features, ensemble.thresholds, ensemble.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert ensemble.probability(point[None])[0] == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


def test_text_features_match_expected_values_regardless_of_adjacent_rows():
    text = "Go go go 12!\nété.\nété."
    expected = [1 / 22, 11 / 22, 2 / 22, 5 / 22, 2 / 22, 1 / 22]
    expected += [np.log(7), 17 / 6, 4 / 6, 4 / 6, 2 / 6, 2 / 5, 1, 2, 2 / 3]
    features = classifier.extract_text_features(
        pa.array(["Go Go", None, text, "été.", ""])
    )
    assert features[2] == pytest.approx(expected) and len(expected) == len(
        classifier.FEATURE_NAMES
    )
    assert not features[1].any() and not features[4].any()


def test_scores_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1001, 200_000),
        junk(1002),
        prose(1003),
        prose(1003),
    ]
    result = classifier.score_quality(
        with_conflicting_columns(documents(spark, texts), "score", "predicted"), model
    )
    _, scores, predicted = zip(*rows(result, "doc_id", "score", "predicted"))
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and predicted[-4:] == (1, 0, 1, 1)
    assert rows(
        classifier.score_quality(documents(spark, texts[-1:]), model, scores[-1]),
        "predicted",
    ) == [(1,)]


def test_handles_empty_input(spark, model):
    empty_df, empty_labels_df = make_labelled_corpus(spark, range(0))
    assert rows(classifier.score_quality(empty_df, model)) == []
    untrained_model = classifier.fit_quality_classifier(empty_df, empty_labels_df)
    assert rows(
        classifier.score_quality(documents(spark, ["text"]), untrained_model)
    ) == [(0, "text", 0.5, 0)]


def test_training_sample_is_bounded_and_excludes_null_or_conflicting_labels(spark):
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e"), (4, None)],
    )
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)],
    )
    assert rows(sample_labelled_documents(documents_df, labels_df, 10)) == [
        (1, 1, "a"),
        (4, 0, None),
    ]
    assert (
        sample_labelled_documents(*make_labelled_corpus(spark, range(50)), 7).count()
        == 7
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(
        rows(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality")
    )
    result = rows(classifier.document_quality(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in result
    )
    predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in true_labels
    }
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, predicted in predictions.items()
            ]
        )
        >= 0.95
    )
    assert (
        not predictions.keys()
        & dict(rows(read_quality_training_data(spark, sample_dir)[1])).keys()
    )
