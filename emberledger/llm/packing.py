"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. Chunks are hash-partitioned into evenly sized streams regardless of
source, and each stream is packed in a single pass with a bounded number of open sequences.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Callable, Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from emberledger.llm.batches import (
    make_batch_udf,
    unflatten_bytes,
    ship_library,
    sanitize_utf8,
)
from emberledger.llm.bpe import ID_BYTES, SliceEncoder, broadcast_vocabulary
from emberledger.llm.corpus import read_documents
from emberledger.llm.expressions import unique_column_name
from emberledger.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MAX_OPEN_SEQUENCES = 4096
BATCHES_PER_STREAM = 4


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: the document id, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian 32-bit integers). Only a document's first chunk can be partial.
    Null or empty text yields only ``end_id``, and special token strings are encoded as ordinary text. Rows with null
    or duplicate ids are processed normally. Other columns are ignored, and empty input produces no chunks.
    """
    tokenizer_broadcast = broadcast_vocabulary(
        documents_df.sparkSession, tokenizer_path, TOKENIZER_FILE
    )

    def chunk_batch(texts: pa.Array) -> pa.Array:
        ids, doc_offsets = _make_batch_encoder(tokenizer_broadcast.value)(texts)
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        chunk_offsets = np.append(0, np.cumsum(chunk_counts))
        chunk_indices = np.arange(chunk_offsets[-1]) - np.repeat(
            chunk_offsets[:-1], chunk_counts
        )
        ends = (
            np.repeat((doc_lengths - 1) % capacity + 1, chunk_counts)
            + chunk_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        chunk_bytes = unflatten_bytes(ids, np.append(0, np.cumsum(lengths)) * ID_BYTES)
        columns = {
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": chunk_bytes,
        }
        return pa.ListArray.from_arrays(
            chunk_offsets, pa.StructArray.from_arrays(columns.values(), list(columns))
        )

    result_type = (
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    chunks = make_batch_udf(documents_df.sparkSession, chunk_batch, result_type)(
        sanitize_utf8(text_col)
    )
    return documents_df.select(id_col, F.inline_outer(chunks))


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each chunk from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Each stream is processed in batches of about ``open_sequences`` chunks, each sorted by descending length, so short
    chunks arrive while the sequences they can fill are still open. Ties are broken by id and chunk index, and the
    result is independent of input partitioning. Other columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced.
    """
    ship_library(chunks_df.sparkSession.sparkContext)
    materialized_df = materialize(chunks_df.drop("sequence_id", "offset"), "pieces")
    num_batches = max(1, math.ceil(materialized_df.count() / open_sequences))
    batch_col = unique_column_name(materialized_df, "_wave")
    stream_col = unique_column_name(materialized_df, "_stream")
    bucketed_df = materialized_df.withColumn(
        batch_col, F.pmod(F.xxhash64(id_col, "piece", "length"), F.lit(num_batches))
    )
    num_streams = math.ceil(num_batches / BATCHES_PER_STREAM)
    # Assign streams to partitions round-robin. They are few and large, so hash partitioning would cause skew.
    num_partitions = min(
        num_streams,
        int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucketed_df = bucketed_df.withColumn(
        stream_col, (F.col(batch_col) % num_streams).cast("int")
    ).repartitionById(num_partitions, stream_col)
    sorted_df = bucketed_df.sortWithinPartitions(
        stream_col, batch_col, F.desc("length"), id_col, "piece"
    )

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_bins = functools.lru_cache(maxsize=1)(
            lambda stream_id: OpenBins(capacity, open_sequences, stream_id << 32)
        )
        for record_batch in record_batches:
            chunks = zip(
                record_batch[stream_col].to_pylist(), record_batch["length"].to_pylist()
            )
            placements = np.array(
                [get_bins(stream_id).place(length) for stream_id, length in chunks],
                np.int64,
            ).reshape(-1, 2)
            packed_batch = record_batch.append_column(
                "sequence_id", pa.array(placements[:, 0])
            )
            yield packed_batch.append_column(
                "offset", pa.array(placements[:, 1])
            ).drop_columns([batch_col, stream_col])

    output_schema_df = materialized_df.withColumns(
        {name: F.lit(None).cast("long") for name in ("sequence_id", "offset")}
    )
    return sorted_df.mapInArrow(pack_partition, output_schema_df.schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated token ``ids`` and the start ``offsets`` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), chunks["offset"].alias("offsets")
    )


def pack_documents(documents_df: DataFrame, with_ids: bool = True) -> DataFrame:
    """Chunk and pack documents, adding an ``ids_crc32`` checksum. ``with_ids=False`` avoids shuffling tokens."""
    chunks_df = tokenize_and_chunk(documents_df).withColumn("ids_crc32", F.crc32("ids"))
    return pack_chunks(chunks_df if with_ids else chunks_df.drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk's placement."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)


class OpenBins:
    """Tracks up to ``limit`` partially filled bins. Bit ``n`` of a bitmask is set if any bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int, first_bin_id: int = 0) -> None:
        self._capacity = capacity
        self._limit = limit
        self._next_number = first_bin_id
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._rooms = 0
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit open bin, or a new bin if none fits, and return the bin id and offset.

        Ties go to the most recently used bin. If a new bin would exceed the limit, the fullest other bin is closed.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if self._rooms >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id = self._next_number
            free_space = self._capacity
            self._next_number += 1
        if free_space > length:
            if self._open == self._limit:
                self._take_tightest(0)
            self._with_room[free_space - length].append(bin_id)
            self._rooms |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, required_space: int) -> tuple[int, int]:
        fit_mask = self._rooms >> required_space
        free_space = required_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


@functools.lru_cache(maxsize=1)
def _make_batch_encoder(
    tokenizer_json: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat array of token ids and the offsets between texts.

    A plain byte-level tokenizer never merges across pre-tokenized slices, so it is only called for uncached slices.
    """
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each task has one core, so threads only add memory overhead.
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_slices(slices: list[bytes]) -> list[bytes]:
        return [
            pack(f"<{len(ids)}i", *ids)
            for ids in tokenize([data.decode() for data in slices])
        ]

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = tokenize(texts.to_pylist())
        return np.fromiter(chain.from_iterable(ids_per_text), "<i4"), np.cumsum(
            [0, *map(len, ids_per_text)]
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    all_added_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        SliceEncoder(encode_slices).encode
        if is_plain_byte_level and all_added_special and tokenizer.normalizer is None
        else encode_full_texts
    )
