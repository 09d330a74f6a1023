"""Filter text by quality with two fixed rules and a learned, interpretable decision list, all as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.corpus import (
    sample_labelled_documents,
    read_quality_training_data,
    read_documents,
)
from emberledger.llm.decision_lists import Rule, first_matching_rule, learn_rules
from emberledger.llm.expressions import (
    bind,
    unique_column_name,
    with_column_once,
    with_struct_fields,
)
from emberledger.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 10_000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to learned rules in addition to the word count, as (numerator, denominator) columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts, ``RATIO_COLUMNS`` and the ``base_failed`` flag, computed over each document's full text.

    ``base_failed`` is true if the text has too few words or too many repeated words. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram. Null text has
    no words, and ratios with a zero denominator are 0. Spark prunes unused columns, so they are never computed.
    """
    text = F.coalesce(text_col, F.lit(""))
    words_col = unique_column_name(documents, "_words")
    trigrams_col = unique_column_name(documents, "_windows")
    tokenized = with_column_once(
        documents, words_col, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(F.col(trigrams_col)),
        "n_distinct_words": F.size(F.array_distinct(words_col)),
        "n_lines": F.size(nonblank_lines),
        "n_upper_case": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")),
    }
    stats = with_column_once(
        tokenized, trigrams_col, _sorted_trigrams(F.col(words_col))
    )
    stats = stats.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop(words_col, trigrams_col)
    ratios = {
        name: F.expr(f"{numerator} / greatest({denominator}, 1)")
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    }
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return stats.withColumns({**ratios, "base_failed": base_failed})


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but have a ``label`` other than 1.

    Trains on at most ``max_rows`` documents from ``sample_labelled_documents``. An empty sample yields no rules.
    """
    sample_stats = with_statistics(
        sample_labelled_documents(documents, labels, max_rows)
    )
    feature_cols = ["n_words", *RATIO_COLUMNS]
    training_exprs = (
        "label != 1 AS target",
        "pmod(xxhash64(doc_id, 1), 3) = 0 AS pruning",
    )
    examples = materialize(
        sample_stats.selectExpr(*feature_cols, "base_failed", *training_exprs),
        "examples",
    )
    # The sample is bounded and has only a few numeric columns, so aggregating in one partition is faster than a shuffle.
    return learn_rules(examples.filter("NOT base_failed").coalesce(1), feature_cols)


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Add the ``with_statistics`` columns, ``failed_rule`` (the first rule that rejects the text) and ``kept``.

    ``kept`` is true if the text passes the fixed rules and ``failed_rule`` is null, so it is always false for null or
    empty text. A value equal to a threshold does not exceed it. All rows are preserved, including duplicates, so empty
    input gives empty output. Existing columns with the same names are replaced.
    """
    rule_results = F.struct(
        "base_failed", first_matching_rule(rules).alias("failed_rule")
    )
    evaluated = with_struct_fields(with_statistics(documents, text_col), rule_results)
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("failed_rule"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and apply the fixed rules and those learned from the quality labels."""
    rules = learn_quality_rules(*read_quality_training_data(spark, data_dir))
    evaluated = apply_quality_rules(read_documents(spark, data_dir), rules)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rule"
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = [
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *shifted_words,
            F.slice(F.sequence(F.lit(0), num_trigrams), 1, num_trigrams).alias(
                "position"
            ),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        return (
            (trigram.third == previous.third)
            & (trigram.second == previous.second)
            & (trigram.first == previous.first)
        )

    def get_repeated_positions(trigram: Column, index: Column) -> Column:
        starts = trigram.position, F.get(trigrams, index - 1).position
        word_positions = F.array(
            *(start + offset for start in starts for offset in range(3))
        )
        return F.when(equals_previous(trigram, index), word_positions)

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(trigrams, get_repeated_positions)))
        )
    )
