"""Byte-level BPE encoding and decoding, using a vocabulary file of ranked byte strings.

Each batch of texts is pre-tokenized into slices with vectorized operations. Each distinct slice is encoded once and
cached, and the token ids for the whole batch are gathered in one step, so Python never loops over the words of a text.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Callable, Iterable
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.batches import (
    make_batch_udf,
    unflatten_bytes,
    flatten_bytes,
    sanitize_utf8,
    value_offsets,
)
from emberledger.llm.corpus import read_documents
from emberledger.llm.expressions import with_struct_fields
from emberledger.llm.pretokenizer import find_slice_offsets

RANKS_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = 4
MAX_CACHED_SLICES = 600_000
MAX_CACHED_SLICE_LENGTH = 64


def encode_texts(
    documents: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without special tokens.

    If ``offsets`` is set, also add a column of that name with each token's UTF-8 start offset, so that any token span
    maps back to its text. If ``decoded`` is set, also add the decoded bytes in the same pass.

    Null and empty texts produce no tokens, and long texts are not truncated. Pairs with equal rank merge leftmost
    first. All rows are preserved, including duplicates, and empty input gives empty output. Existing columns with the
    same names are replaced.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, ranks_path, RANKS_FILE)
    fields = [
        "ids array<int>",
        *["offsets array<int>"] * offsets,
        *["decoded binary"] * decoded,
    ]

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary.value)
        ids, row_offsets = codec.encoder.encode(texts)
        columns = {"ids": pa.ListArray.from_arrays(row_offsets, ids)}
        data, token_offsets = codec.spell(ids)
        if offsets:
            text_starts = np.repeat(
                token_offsets[row_offsets[:-1]], np.diff(row_offsets)
            )
            columns["offsets"] = pa.ListArray.from_arrays(
                row_offsets, (token_offsets[:-1] - text_starts).astype(np.int32)
            )
        if decoded:
            columns["decoded"] = unflatten_bytes(data, token_offsets[row_offsets])
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    encode_udf = make_batch_udf(documents.sparkSession, encode_batch, ", ".join(fields))
    return with_struct_fields(documents, encode_udf(sanitize_utf8(text_col)))


def decode_ids(
    encoded_df: DataFrame, ranks_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``, the bytes for each list of token ids. The bytes may end mid-character.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids are skipped.
    """
    vocabulary = broadcast_vocabulary(encoded_df.sparkSession, ranks_path, RANKS_FILE)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary.value)
        row_offsets = value_offsets(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, token_offsets = codec.spell(
            pa.array(ids, mask=(ids < 0) | (ids >= len(codec.tokens)))
        )
        return unflatten_bytes(data, token_offsets[row_offsets - row_offsets[0]])

    ids = F.coalesce(F.col(ids_col), F.array()).cast("array<bigint>")
    return encoded_df.withColumn(
        "decoded", make_batch_udf(encoded_df.sparkSession, decode_batch, "binary")(ids)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded bytes."""
    return encode_texts(
        read_documents(spark, data_dir), offsets=False, decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the contents of a vocabulary file. ``path`` defaults to ``default_name`` in ``$TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(
        Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
    )


class SliceEncoder:
    """Batch text encoder with a bounded slice cache. Only cache misses are passed to ``merge``.

    ``merge`` maps slices to their token ids, packed as little-endian 32-bit integers.
    """

    def __init__(
        self,
        merge: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = MAX_CACHED_SLICES,
    ) -> None:
        self._merge = merge
        self._capacity = capacity
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        data, text_offsets = flatten_bytes(texts)
        offsets = find_slice_offsets(data, text_offsets)
        slices = unflatten_bytes(data, offsets).dictionary_encode()
        packed_ids = self._lookup(
            slices.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(slices.indices)
        )
        return (
            ids.view("<i4"),
            id_offsets[np.searchsorted(offsets, text_offsets)] // ID_BYTES,
        )

    def _lookup(self, slices: list[bytes]) -> list[bytes]:
        cache = self._cache
        packed_ids = list(map(cache.get, slices))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses, self._merge([slices[index] for index in cache_misses])
        ):
            packed_ids[index] = ids
            if len(slices[index]) <= MAX_CACHED_SLICE_LENGTH:
                cache[slices[index]] = ids
        if len(cache) > self._capacity:
            # Evict the newest entries, since frequent slices tend to be cached early.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return packed_ids


class _Codec:
    """Bidirectional mapping between tokens and ids. A token's rank is its id."""

    def __init__(self, ranks_data: bytes) -> None:
        fields = ranks_data.split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)],
            pa.large_binary(),
        )
        self.encoder = SliceEncoder(lambda slices: map(self._merge, slices))

    def spell(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids, returning the concatenated bytes and the offsets of the token boundaries."""
        return flatten_bytes(self.tokens.take(ids))

    def _merge(self, data: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair until no merges remain. A heap keeps long slices at O(n log n)."""
        get_rank, size = self.ranks.get, len(data)
        if data in self.ranks:
            return pack("<i", get_rank(data))
        # Tokens form a linked list indexed by byte offset. For an offset inside a token, the end is None.
        ends = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))
        pairs = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if middle is None or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, None, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(pairs, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
        ids = [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        return pack(f"<{len(ids)}i", *ids)


@functools.lru_cache(maxsize=1)
def _get_codec(ranks_data: bytes) -> _Codec:
    """Return one codec per worker process, so its slice cache is reused across tasks."""
    return _Codec(ranks_data)
