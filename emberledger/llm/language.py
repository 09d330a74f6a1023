"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams shared by two texts, up to a maximum order,
normalized so that self-similarity is 1. It is approximated from a small set of landmark texts (the Nystroem method),
and a one-vs-rest regression is fitted for each language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.batches import (
    make_batch_udf,
    to_code_points,
    flatten_bytes,
    ship_library,
    split_by_bytes,
    sanitize_utf8,
)
from emberledger.llm.corpus import (
    is_held_out,
    sample_labelled_documents,
    read_corpus_table,
    read_documents,
)
from emberledger.llm.expressions import with_struct_fields
from emberledger.operators.groups import top_n_per_key
from emberledger.scratch import materialize

UNDETERMINED = "und"
ORDER = 3
NUM_LANDMARKS = 256
ROWS_PER_LANGUAGE = 1000
RIDGE_PENALTY = 0.05
# Longer texts are used as landmarks only as a fallback, since the model stores every landmark's n-grams.
PREFERRED_LANDMARK_CHARS = 20_000

# N-grams are hashed to 48 bits, leaving room in the sort key for the text's row index within a slice.
_NGRAM_HASH_BITS = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 17
_FITTING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one row of ``weights`` per n-gram in ``grams``.

    ``weights`` is the product of the landmarks' presence matrix and their coefficients, so multiplying a text's
    presence vector by it is equivalent to a weighted sum of the text's kernel values against all landmarks.
    """

    languages: tuple[str, ...]
    order: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, scored as its fraction of the summed positive regression outputs.

        Null texts are undetermined.
        """
        presence, columns = _build_presence_vectors(
            texts.fill_null(""), self.order, self.grams
        )
        outputs = presence @ self.weights[columns]
        clipped = np.maximum(outputs, np.finfo(float).tiny)
        can_predict = np.array(texts.is_valid()) & bool(len(self.grams))
        language = np.where(
            can_predict,
            np.array(self.languages, object)[outputs.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(can_predict, clipped.max(axis=1) / clipped.sum(axis=1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), pa.array(score)], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class Landmarks:
    """The landmarks' presence matrix in sparse COO format: ``values[i]`` is at ``(rows[i], columns[i])``."""

    order: int
    grams: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Landmarks:
        hashes_per_text = [
            _hash_ngrams(texts[row : row + 1], order)[1] for row in range(len(texts))
        ]
        sizes = np.array([len(hashes) for hashes in hashes_per_text])
        ngrams, columns = np.unique(
            np.concatenate(hashes_per_text), return_inverse=True
        )
        return cls(
            order,
            ngrams,
            np.repeat(np.arange(len(texts)), sizes),
            columns,
            np.repeat(sizes**-0.5, sizes),
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return np.vstack(
            [
                self._kernel_of_slice(chunk)
                for chunk in split_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    def _kernel_of_slice(self, texts: pa.Array) -> np.ndarray:
        presence, columns = _build_presence_vectors(texts, self.order, self.grams)
        is_shared = np.isin(self.columns, columns)
        dense = np.zeros((len(columns), self.rows[-1] + 1))
        dense[
            np.searchsorted(columns, self.columns[is_shared]), self.rows[is_shared]
        ] = self.values[is_shared]
        return presence @ dense


def fit_language_model(
    documents: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    num_landmarks: int = NUM_LANDMARKS,
    order: int = ORDER,
    ridge_penalty: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Up to ``rows_per_language`` documents per language are sampled by ``doc_id``, and landmarks are split evenly across
    languages. Texts with no letters are ignored. With no training data, the model predicts ``und`` for every text.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sampled_df = sample_labelled_documents(
        documents, labels, rows_per_language, per_label=True
    )
    train_df = materialize(
        sampled_df.filter(_has_letter("text")).withColumn(
            "text", sanitize_utf8("text")
        ),
        "examples",
    )
    languages = tuple(
        sorted(row.label for row in train_df.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), order, np.zeros(0, np.uint64), np.zeros((0, 1))
        )

    sort_keys = [
        F.greatest(F.length("text"), F.lit(PREFERRED_LANDMARK_CHARS)),
        F.xxhash64("text"),
    ]
    landmarks_df = top_n_per_key(
        train_df,
        ["label"],
        sort_keys,
        math.ceil(num_landmarks / len(languages)),
        "place",
    )
    texts = pa.array(
        sorted({row.text for row in landmarks_df.select("text").collect()})
    )
    basis = Landmarks.of(texts, order)
    products = _compute_kernel_products(train_df, basis, languages).reshape(
        len(texts), -1
    )

    # Whitening by the landmark kernel reduces this to ordinary ridge regression, even for linearly dependent landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(texts))
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    covariance = whitening.T @ products[
        :, : len(texts)
    ] @ whitening + ridge_penalty * np.eye(whitening.shape[1])
    coefficients = whitening @ np.linalg.solve(
        covariance, whitening.T @ products[:, len(texts) :]
    )
    weights = [
        np.bincount(basis.columns, basis.values * column[basis.rows])
        for column in coefficients.T
    ]
    return LanguageModel(languages, order, basis.grams, np.column_stack(weights))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and a ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0. Ties are broken alphabetically. All rows are
    preserved, including duplicates, and empty input gives empty output. Existing columns with the same names are
    replaced.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double"
    predict_udf = make_batch_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        result_schema,
        _SLICE_BYTES,
    )
    return with_struct_fields(
        documents, predict_udf(F.when(_has_letter(text_col), sanitize_utf8(text_col)))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the language of every document."""
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _compute_kernel_products(
    train_df: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute K'[K Y], flattened, for kernel matrix K and one-hot targets Y. Each task returns one partial sum."""
    sc = train_df.sparkSession.sparkContext
    ship_library(sc)
    broadcast_basis = sc.broadcast(basis)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            kernel = broadcast_basis.value.kernel(batch["text"])
            targets = np.equal.outer(
                batch["label"].to_numpy(zero_copy_only=False),
                np.array(languages, object),
            )
            total = total + (kernel.T @ np.hstack([kernel, targets])).ravel()
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        train_df.coalesce(_FITTING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total) for row in partial_sums)


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the distinct n-grams of each lowercased, space-padded text. Return parallel arrays of rows and hashes."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = (
        to_code_points(str(flatten_bytes(padded)[0], "utf-8")).astype(np.uint64) + 1
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _NGRAM_HASH_BITS, lengths
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    unique_keys = []
    for offset in range(min(order, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        keys = np.sort(
            (rows[offset:] | hashes >> (64 - _NGRAM_HASH_BITS))[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
        unique_keys += [keys[:1], keys[1:][keys[1:] != keys[:-1]]]
    keys = np.concatenate(unique_keys)
    return (keys >> _NGRAM_HASH_BITS).astype(np.intp), keys & (
        (1 << _NGRAM_HASH_BITS) - 1
    )


def _build_presence_vectors(
    texts: pa.Array, order: int, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build L2-normalized presence vectors, then keep only the columns for ``ngrams`` that occur in ``texts``.

    Return the vectors and the indices of those columns in ``ngrams``.
    """
    rows, hashes = _hash_ngrams(texts, order)
    indices = np.searchsorted(ngrams, hashes)
    in_vocab = np.append(ngrams, np.uint64(1 << _NGRAM_HASH_BITS))[indices] == hashes
    is_present = np.zeros(len(ngrams), bool)
    is_present[indices[in_vocab]] = True
    presence = np.zeros((len(texts), is_present.sum()))
    presence[rows[in_vocab], (is_present.cumsum() - 1)[indices[in_vocab]]] = (
        np.bincount(rows) ** -0.5
    )[rows[in_vocab]]
    return presence, np.flatnonzero(is_present)
