import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from emberledger.llm import packing
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, rows


def expected_pieces(texts, capacity, tokenizer_file=packing.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    tokenizer.encode_special_tokens = True
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(packed):
    """Return the length of each sequence, asserting that its chunks have no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_brute_force_best_fit(limit):
    rng, bins, loads = random.Random(limit), packing.OpenBins(40, limit), []
    for _ in range(3000):
        length = rng.randint(1, 40)
        offset = max((load for load in loads if load + length <= 40), default=0)
        assert bins.place(length)[1] == offset
        if offset:
            loads.remove(offset)
        if offset + length < 40:
            loads = [*sorted(loads)[: limit - 1], offset + length]
    with pytest.raises(ValueError, match="does not fit"):
        bins.place(41)


def test_edge_case_documents_are_chunked_packed_and_assembled(spark):
    texts = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, "<|endoftext|>", prose(1, 3000)]
        ),
        (3, "one"),
        (None, "x"),
    ]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, texts), "piece", "ids", "length"
        ),
        capacity=32,
    )
    packed_df = packing.pack_chunks(
        with_conflicting_columns(chunks_df, "offset", "_wave"), 32, open_sequences=8
    )
    assert_rows(packed_df.select(chunks_df.columns), expected_pieces(texts, 32))
    assert max(sequence_lengths(packed_df)) == 32
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_normalizing_tokenizer_receives_unsplit_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(2)]
    tokenizer_file = "word_bpe_49k.json"
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, texts),
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file)),
        32,
    )
    assert_rows(chunks_df, expected_pieces(enumerate(texts), 32, tokenizer_file))


def test_multi_stream_packing_is_efficient_and_independent_of_partitioning(spark):
    chunks_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(xxhash64(id, 7), 900) AS length"
    )
    packed = packing.pack_chunks(chunks_df).toArrow()
    lengths = sequence_lengths(packed)
    assert len(lengths) <= 1.005 * sum(lengths) / 1024
    assert rows(packed) == rows(packing.pack_chunks(chunks_df.repartition(3)))


def test_empty_input_returns_no_rows(spark):
    assert rows(packing.pack_documents(create_df(spark, DOCUMENT_SCHEMA, []))) == []


def test_sequence_count_is_near_optimal_on_sample_data(spark, sample_dir):
    packed = packing.packed_documents(spark, sample_dir).toArrow()
    texts = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected_pieces(texts, 1024)
    ]
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 1024 and len(lengths) <= math.ceil(
        1.005 * sum(lengths) / 1024
    )
