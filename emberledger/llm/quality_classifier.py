"""Score text quality with boosted trees trained on character, word and line features."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.batches import (
    all_characters,
    make_batch_udf,
    to_code_points,
    sanitize_utf8,
)
from emberledger.llm.corpus import (
    is_held_out,
    sample_labelled_documents,
    read_quality_training_data,
    read_documents,
)
from emberledger.llm.expressions import with_column_once
from emberledger.llm.trees import BoostingParams, TreeEnsemble, fit_trees

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.7
PUNCTUATION = ".,;:'\"()-"
CHAR_CLASSES = ("upper_case", "other_letter", "digit", "space", "prose_mark", "symbol")
FEATURE_NAMES = (
    *(f"{char_class}_share" for char_class in CHAR_CLASSES),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a binary classifier on at most ``max_rows`` documents from ``sample_labelled_documents``.

    ``label`` 1 is the positive class. Features are extracted on the executors, so no text is collected to the driver.
    """

    def extract_batch_features(texts: pa.Array) -> pa.Array:
        return pa.array(extract_text_features(texts).tolist(), pa.list_(pa.float64()))

    features = make_batch_udf(
        documents.sparkSession, extract_batch_features, "array<double>"
    )(sanitize_utf8("text"))
    examples = sorted(
        sample_labelled_documents(documents, labels, max_rows)
        .select("doc_id", "label", features)
        .collect()
    )
    feature_matrix = np.array([values for _, _, values in examples]).reshape(
        -1, len(FEATURE_NAMES)
    )
    return fit_trees(
        feature_matrix,
        np.array([label == 1 for _, label, _ in examples], float),
        params,
    )


def score_quality(
    documents: DataFrame,
    model: TreeEnsemble,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and the ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``min_score`` and 0 otherwise. The score depends only on the text, and
    null text is treated as empty. All rows are preserved, including duplicates, so empty input gives empty output.
    Existing columns with the same names are replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    probability = make_batch_udf(documents.sparkSession, score_batch, "double")(
        sanitize_utf8(text_col)
    )
    scored = with_column_once(documents, "score", probability)
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    scored = score_quality(
        read_documents(spark, data_dir),
        fit_quality_classifier(*read_quality_training_data(spark, data_dir)),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Ratios with a zero denominator are 0."""
    texts, num_texts = texts.fill_null(""), len(texts)
    char_classes = [
        _build_char_class_table().take(to_code_points(text))
        for text in texts.to_pylist()
    ]
    class_counts = np.array(
        [
            np.bincount(text_classes, minlength=len(CHAR_CLASSES))
            for text_classes in char_classes
        ]
    )
    word_text_ids, word_ids, word_lengths = _dictionary_encode(
        pc.ascii_split_whitespace(texts)
    )
    line_text_ids, line_ids, _ = _dictionary_encode(pc.split_pattern(texts, "\n"))
    same_text = word_text_ids[1:] == word_text_ids[:-1]
    bigram_text_ids = word_text_ids[1:][same_text]
    left_ids = word_ids[:-1][same_text]
    right_ids = word_ids[1:][same_text]

    def count_per_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, num_texts)

    word_counts = count_per_text(word_text_ids)
    line_counts = count_per_text(line_text_ids)
    bigram_counts = count_per_text(bigram_text_ids)
    distinct_word_counts, top_word_counts = _count_distinct_and_mode(
        word_text_ids, word_ids, num_texts
    )
    ratios = [
        *((column, class_counts.sum(axis=1)) for column in class_counts.T),
        (np.log1p(word_counts), 1),
        (count_per_text(word_text_ids, word_lengths), word_counts),
        (count_per_text(word_text_ids, word_lengths <= 3), word_counts),
        (distinct_word_counts, word_counts),
        (top_word_counts, word_counts),
        (count_per_text(bigram_text_ids, left_ids == right_ids), bigram_counts),
        (
            _count_distinct_and_mode(
                bigram_text_ids,
                left_ids * (word_ids.max(initial=0) + 1) + right_ids,
                num_texts,
            )[0],
            bigram_counts,
        ),
        (word_counts, line_counts),
        (_count_distinct_and_mode(line_text_ids, line_ids, num_texts)[0], line_counts),
    ]
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios]
    )


def _dictionary_encode(
    string_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent list index, dictionary code and length of each non-empty string in a list array."""
    encoded = string_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    is_nonempty = lengths > 0
    return (
        pc.list_parent_indices(string_lists).to_numpy()[is_nonempty],
        codes[is_nonempty],
        lengths[is_nonempty],
    )


def _count_distinct_and_mode(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct value count and the frequency of its most common value."""
    radix = values.max(initial=0) + 1
    keys, counts = np.unique(group_ids * radix + values, return_counts=True)
    mode_counts = np.zeros(num_groups, np.int64)
    np.maximum.at(mode_counts, keys // radix, counts)
    return np.bincount(keys // radix, minlength=num_groups), mode_counts


@functools.cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    masks = [
        predicate(characters)
        for predicate in (
            pc.utf8_is_upper,
            pc.utf8_is_alpha,
            pc.utf8_is_alnum,
            pc.utf8_is_space,
        )
    ]
    masks.append(pc.is_in(characters, pa.array(list(PUNCTUATION))))
    return np.select(
        [np.array(mask) for mask in masks], list(range(len(masks))), len(masks)
    ).astype(np.uint8)
