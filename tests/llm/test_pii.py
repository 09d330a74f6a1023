"""Tests for PII detection and masking. All addresses, numbers, credentials and identifiers are synthetic."""

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from emberledger.llm import pii
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python,
    with_conflicting_columns,
)
from tests.support import create_df, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    matches = [
        (*match.span(), kind, match[0])
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text or "")
    ]
    return sorted(
        (span[:3] for span in matches if is_valid(*span[2:])), key=lambda span: span[0]
    )


def collect_spans(df):
    return [
        [tuple(span) for span in row.spans]
        for row in df.select("doc_id", "spans").orderBy("doc_id").collect()
    ]


def collect_masked_texts(df):
    masked_df = df.select(
        "doc_id", pii.mask_spans(F.col("text"), F.col("spans")).alias("text")
    )
    return [text for _, text in rows(masked_df)]


def test_builtin_detectors_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "256",
        "+1 (555) 010-0000",
        "4111111111111111",
        *"_@0. -😀é\n",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    texts += ["0000000000001.2.3.4", "99999999999.2.3.4", "a@b.c_d@e.f"]
    df = with_conflicting_columns(
        documents(spark, texts),
        "spans",
        "_document",
        "_discovered",
        "value",
        "start",
        "kind",
    )
    assert collect_spans(pii.detect_pii(df, min_confidence=2)) == list(
        map(plain_spans, texts)
    )


def test_long_inputs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    non_pii_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 200_000,
        "1" * 200_000 + "x",
    ]
    non_pii_texts += ["a/" * 100_000, "Aa1/" * 50_000]
    texts = [*non_pii_texts, "a@" + "b." * 100_000 + "c", "😀 a@b.cd " * 20_000]
    assert collect_masked_texts(pii.detect_pii(documents(spark, texts))) == [
        *non_pii_texts,
        "[EMAIL]",
        "😀 [EMAIL] " * 20_000,
    ]


def test_pattern_bootstrapping_detects_new_formats_over_multiple_passes(spark):
    seed_texts = [f"{prose(n, 5)}. Ring me on +1 (555) 010-{n:04d}" for n in range(300)]
    new_format_texts = [f"{prose(n, 5)}. Ring me on 555 01{n:02d}" for n in range(30)]
    new_context_texts = [f"Pager: 555 01{n:02d}" for n in range(30)]
    unrelated_texts = [f"Order number {70000 + n} shipped" for n in range(30)]
    unrelated_texts += ["Order number +1 (555) 010-0001 shipped"] * 50
    df = documents(
        spark,
        [
            "Pager: PX-99120.",
            *new_format_texts,
            *new_context_texts,
            *unrelated_texts,
            *seed_texts,
        ],
    )
    texts = collect_masked_texts(pii.detect_pii(df))
    assert texts[0] == "Pager: [CONTEXT_PHONE]."
    assert all(text.endswith(" [CONTEXT_PHONE]") for text in texts[1:61])
    assert texts[61:91] == unrelated_texts[:30] and all(
        text.endswith(" on [PHONE]") for text in texts[-300:]
    )
    assert (
        collect_masked_texts(pii.detect_pii(df, max_passes=1))[0] == "Pager: PX-99120."
    )


def test_custom_seeds_define_new_pii_type(spark):
    seeds_df = create_df(
        spark,
        "value string, kind string",
        [*((f"B-{n}000", "badge") for n in range(9)), (None, "badge")],
    )
    df = documents(spark, [f"Their badge is B-{n}000" for n in range(10)])
    assert (
        collect_spans(pii.detect_pii(df, seeds_df))
        == [[(15, 21, "context_badge")]] * 10
    )


def test_masks_identifiers_when_adjacent_digits_invalidate_regex_match(spark):
    card = "4111111111111111"
    phone = "+1 (555) 010-0000"
    cases = {
        f"a {card} 5555555555554444 b": "a [CONTEXT_CARD] [CONTEXT_CARD] b",
        f"a {phone} 192.0.2.204 b": "a [CONTEXT_PHONE] [IP] b",
        f"a {phone}. {card} b": "a [CONTEXT_PHONE]. [CARD] b",
        f"a 192.0.2.17 {card} 192.0.2.18": "a [IP] [CONTEXT_CARD] [IP]",
        f"row 7 {card}": "row 7 [CONTEXT_CARD]",
        "4111 1111 1111 1111 12/25": "[CONTEXT_CARD] 12/25",
        "4111111111111112 4111111111111113 in 1999 2000 2001 2002 2003": None,
    }
    result_df = pii.detect_pii(documents(spark, cases))
    assert collect_masked_texts(result_df) == [
        masked or original for original, masked in cases.items()
    ]
    assert list(map(len, collect_spans(result_df))) == [
        (masked or "").count("[") for masked in cases.values()
    ]


def test_labelled_credentials_seed_patterns_and_checksums_are_not_masked(spark):
    digests = [hashlib.sha1(bytes(n)).hexdigest() for n in range(24)]
    credential_texts = [
        f"API_KEY={digest}\nSign in with {digest}" for digest in digests[:12]
    ]
    non_pii_texts = [
        f"Fixed in commit {digest}, see key 20250" for digest in digests[12:]
    ]
    non_pii_texts += [f"Press key F-{n}000" for n in range(20)]
    texts = collect_masked_texts(
        pii.detect_pii(
            documents(
                spark, ["Sign in with hunter22!", *credential_texts, *non_pii_texts]
            )
        )
    )
    assert texts[0] == "Sign in with [CONTEXT_SECRET]!"
    assert (
        set(texts[1:13]) == {"API_KEY=[CONTEXT_SECRET]\nSign in with [CONTEXT_SECRET]"}
        and texts[13:] == non_pii_texts
    )


def test_base64_credentials_are_fully_masked_at_every_occurrence(spark):
    keys = [
        base64.b64encode(random.Random(n).randbytes(45 + n % 3)).decode()
        for n in range(40)
    ]
    keys += ["/" + keys[0], "12/" + keys[3], keys[6] + "+", keys[9] + "/"]
    df = documents(
        spark,
        [f'ACCESS_KEY="{key}"\n{prose(n, 9)} {key}.' for n, key in enumerate(keys)],
    )
    expected = [
        f'ACCESS_KEY="[CONTEXT_SECRET]"\n{prose(n, 9)} [CONTEXT_SECRET].'
        for n in range(len(keys))
    ]
    assert collect_masked_texts(pii.detect_pii(df)) == expected


def test_detects_identifier_in_url_or_path_segment(spark):
    seeds_df = create_df(spark, "value string, kind string", [("B77120", "badge")])
    texts = [
        "https://staff.example/People/Current/B77120/Photo",
        "/srv/people/current/B77120/photo.png",
    ]
    result_df = pii.detect_pii(documents(spark, texts), seeds_df)
    assert collect_masked_texts(result_df) == [
        text.replace("B77120", "[CONTEXT_BADGE]") for text in texts
    ]


def test_masking_merges_overlapping_spans_and_preserves_all_rows(spark):
    records = [
        (1, "é +378282246310005 x 1.2.3.4@b.cd!"),
        (2, None),
        (3, ""),
        *[(3, "10.0.0.1")] * 2,
        (None, "x@y.z"),
    ]
    expected = ["[EMAIL]", "é [PHONE] x [EMAIL]!", None, "", "[IP]", "[IP]"]
    assert (
        collect_masked_texts(pii.detect_pii(create_df(spark, DOCUMENT_SCHEMA, records)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(pii.detect_pii(create_df(spark, DOCUMENT_SCHEMA, []))) == []


def reference_extra_spans(text, spans):
    """Yield spans for the sample data's credentials, plus card and phone numbers missed when a regex overmatches."""
    patterns = {
        "secret": r'(?i)token\W+"([0-9a-f]{40})',
        "card": r"\b([0-9]{16})\b",
        "phone": r"(\+1 \(\d+\) \d+-\d+)",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            is_covered = any(
                start <= match.start(1) and match.end(1) <= end
                for start, end, _ in spans
            )
            if not is_covered and (kind == "secret" or is_valid(kind, match[1])):
                yield *match.span(1), f"context_{kind}"


def test_sample_data_matches_reference_without_python_udfs(spark, sample_dir):
    def serialize_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(spans, key=lambda span: span[0])
        )

    expected = []
    for doc_id, text in rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        spans = plain_spans(text)
        counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                serialize_spans([*spans, *reference_extra_spans(text, spans)]),
            )
        )
    result_df = pii.document_personal_data(spark, sample_dir)
    assert rows(result_df) == expected and not uses_python(result_df)
