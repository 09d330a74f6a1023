import random
import re
from collections import Counter

from emberledger.llm import quality_rules
from emberledger.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    prose,
    uses_python,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, rows


def reference_counts(text):
    words = re.findall(quality_rules.WORD_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(quality_rules.WORD_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeated_words > 50 * len(words)


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#😀  \n\r", k=rng.randint(0, 200))) for _ in range(200)
    ]
    half_repeated = " ".join(map(str, [*range(30), *["x"] * 30]))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        half_repeated,
        f"{half_repeated} x",
        prose(1, 100_000),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, texts),
        "n_words",
        "_words",
        "_windows",
        "kept",
        "base_failed",
        "position",
    )
    result = quality_rules.apply_quality_rules(documents_df, [])
    expected = [
        (doc_id, *reference_counts(text or ""), not reference_counts(text or "")[-1])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(result, "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept")
        == expected
    )


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels(
    spark,
):
    rng = random.Random(2)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    true_labels = [a > 0.6 and b <= 0.4 or c > 0.9 for a, b, c in points]
    noisy_rows = [
        (*point, label != (rng.random() < 0.03), rng.random() < 1 / 3)
        for point, label in zip(points, true_labels)
    ]
    examples_df = create_df(
        spark,
        "a double, b double, c double, target boolean, pruning boolean",
        noisy_rows,
    )
    rules = learn_rules(examples_df.coalesce(1), ["a", "b", "c"])
    predictions = dict(
        rows(
            examples_df.select(
                "a", first_matching_rule(rules).isNotNull().alias("matched")
            )
        )
    )
    assert 2 <= len(rules) <= 5
    assert sum(
        predictions[point[0]] == label for point, label in zip(points, true_labels)
    ) > 0.97 * len(points)


def test_reports_first_matching_rule_with_exclusive_threshold(spark):
    rules = [
        Rule((Condition("n_words", True, 61.0),)),
        Rule((Condition("n_words", True, 60.0),)),
    ]
    result = quality_rules.apply_quality_rules(
        documents(spark, [prose(1, n) for n in (60, 61, 62)]), rules
    )
    expected = [
        (0, True, None),
        (1, False, "n_words > 60.0"),
        (2, False, "n_words > 61.0"),
    ]
    assert rows(result, "doc_id", "kept", "failed_rule") == expected


def test_learned_rules_generalize_to_unseen_documents(spark):
    rules = quality_rules.learn_quality_rules(*make_labelled_corpus(spark, range(240)))
    documents_df, labels_df = make_labelled_corpus(spark, range(1000, 1100))
    assert rows(
        quality_rules.apply_quality_rules(documents_df, rules), "doc_id", "kept"
    ) == rows(labels_df)


def test_handles_empty_input(spark):
    empty_df, empty_labels_df = make_labelled_corpus(spark, range(0))
    assert quality_rules.learn_quality_rules(empty_df, empty_labels_df) == []
    assert rows(quality_rules.apply_quality_rules(empty_df, [])) == []


def test_held_out_accuracy_and_single_pass_native_plan_on_sample_data(
    spark, sample_dir
):
    true_labels = dict(
        rows(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality")
    )
    result = quality_rules.document_verdicts(spark, sample_dir)
    predictions = rows(
        result.filter("crc32(string(doc_id)) % 4 = 2 AND NOT base_failed"),
        "doc_id",
        "kept",
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, predicted in predictions
        if doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
    assert (
        not uses_python(result)
        and physical_plan(result.filter("kept")).count("sort_array") == 1
    )
