import base64
import hashlib
import os
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from emberledger.llm import bpe
from emberledger.llm.batches import flatten_bytes
from emberledger.llm.pretokenizer import find_slice_offsets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("'stremvld S\n\t1²é! \x1c\x85中😀", max_size=12), max_size=5))
def test_slices_match_pretokenizer_regex(texts):
    data, text_offsets = flatten_bytes(pa.array(texts, pa.string()))
    actual = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_slice_offsets(data, text_offsets))
    ]
    assert actual == [
        match for text in texts for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_ids_offsets_and_decoded_bytes_match_tiktoken(spark, library):
    bpe_edge_cases = [
        "it's we'll ''s  'd\n\n x ",
        "a" * 5000,
        "=" * 3001,
        " " * 999,
        "<|endoftext|>",
        "Ᲊ's",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *bpe_edge_cases,
        prose(1, 200_000, "de"),
        "again",
        "again",
    ]
    encoded_df = bpe.encode_texts(
        with_conflicting_columns(
            documents(spark, texts), "ids", "offsets", "decoded", "_fields"
        )
    )
    actual = bpe.decode_ids(encoded_df).toArrow().sort_by("doc_id").to_pylist()
    for row, text in zip(actual, texts, strict=True):
        assert row["ids"] == library.encode_ordinary(text or "")
        assert (
            row["offsets"]
            == [0, *accumulate(map(len, library.decode_tokens_bytes(row["ids"])))][:-1]
        )
        assert (row["decoded"], row["_fields"]) == ((text or "").encode(), "clash")


def test_decode_skips_null_and_unknown_ids(spark, library):
    partial_ids = library.encode_ordinary("😀")[:1]
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, []), (2, [64, None, -1, 10**6, 65]), (3, partial_ids)],
    )
    assert rows(bpe.decode_ids(ids_df), "n", "decoded") == list(
        enumerate([b"", b"", b"ab", library.decode_bytes(partial_ids)])
    )


def test_full_cache_does_not_affect_encoding():
    encoder = bpe.SliceEncoder(
        lambda slices: [len(part).to_bytes(4, "little") for part in slices], capacity=4
    )
    for seed in range(3):
        ids, _ = encoder.encode(pa.array([prose(seed)]))
        assert ids.tolist() == [
            len(part) for part in regex.findall(PRETOKENIZER_PATTERN, prose(seed))
        ]
        assert len(encoder._cache) <= 4


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(bpe.decode_ids(bpe.encode_texts(create_df(spark, DOCUMENT_SCHEMA, []))))
        == []
    )


def test_token_round_trip_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc_id, text in rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(bpe.token_round_trip(spark, sample_dir), expected)


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    encoded_df = bpe.encode_texts(
        spark.sql("SELECT string(X'61FF62') AS text"), decoded=True
    )
    assert rows(encoded_df.select("decoded")) == [
        ("a\N{REPLACEMENT CHARACTER}b".encode(),)
    ]
