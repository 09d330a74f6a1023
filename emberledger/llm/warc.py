"""Read and write WARC 1.1 archives as a table of chunks, so that no record has to fit in memory.

For each ``record_id``, a chunk table stores consecutive slices of the payload in ``data``, numbered from 0 by
``chunk_no``. Every row repeats the record's WARC ``headers``, the ``http_head`` that precedes the payload, and the
total payload size in ``payload_bytes``. An empty payload has one empty chunk.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberledger.filesystem import qualify_path
from emberledger.llm.batches import ship_library

# Small enough that a Spark reader batch of thousands of rows fits in task memory.
CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28
CHUNK_COLUMNS = (
    "record_id",
    "chunk_no",
    "headers",
    "http_head",
    "payload_bytes",
    "data",
)
_READ_SCHEMA = (
    "archive string, record_id string, chunk_no int, headers map<string, string>, http_head binary, "
    "payload_bytes bigint, data binary, running_sha256 string, last boolean"
)
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22
_ROW_BYTES = 1024
_ROWS_PER_BATCH = 16
_GZIP_LEVEL = 1
_GZIP_WBITS = 31


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records with ``record_id``, ``headers``, ``http_head`` and a binary ``payload`` into chunks.

    A null payload is treated as empty.
    """
    payload_df = records.select(
        "record_id",
        "headers",
        "http_head",
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    )
    indices_sql = (
        f"sequence(0, int(greatest(length(payload) - 1, 0) DIV {chunk_bytes}))"
    )
    chunks_sql = f"posexplode(transform({indices_sql}, n -> substr(payload, n * {chunk_bytes} + 1, {chunk_bytes})))"
    payload_df = payload_df.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    return payload_df.selectExpr("*", f"{chunks_sql} AS (chunk_no, data)").select(
        *CHUNK_COLUMNS
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a chunk table to a new shared directory, one gzip member per record, and return the manifest.

    Set ``in_order`` to skip a shuffle if each record's chunks are already contiguous and ordered, as in the output of
    ``to_chunks`` and ``read_chunks``. Missing or out-of-order chunks fail the job. Each task attempt writes uniquely
    named files, and the manifest lists only those from committed attempts, so a lost executor can leave orphaned
    files but never causes missing or duplicate records.
    """
    spark = chunks.sparkSession
    ship_library(spark.sparkContext)
    output_uri = qualify_path(spark, output_dir)
    chunks = chunks.select(*CHUNK_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        for first_row in rows:
            path = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_archive(path, chain([first_row], rows), archive_bytes)]
            )

    framed_df = chunks.select(
        "record_id",
        "chunk_no",
        "payload_bytes",
        _build_record_header().alias("opening"),
        "data",
    )
    framed_df.mapInArrow(
        write, "path string, records bigint, bytes bigint"
    ).write.parquet(f"{output_uri}/manifest")
    return read_manifest(spark, output_uri)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``path`` and the ``records`` and ``bytes`` counts of each archive written to ``archive_dir``."""
    return spark.read.parquet(f"{archive_dir}/manifest")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each archive matching a glob pattern. Use this for archives without a manifest."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Stream the plain or gzipped archives at ``path`` into a chunk table, one task per archive.

    Each row also has its source ``archive``, the ``running_sha256`` of the payload through that chunk, and a ``last``
    flag marking the record's final chunk, whose digest covers the whole payload. If ``with_data`` is false, sizes and
    digests are still computed but ``data`` is null. A malformed or truncated archive fails the job with an error that
    includes its path.
    """
    ship_library(archives.sparkSession.sparkContext)
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for chunk in _iter_archive_chunks(path, chunk_bytes):
                buffer.append(chunk if with_data else chunk | {"data": None})
                buffered_bytes += (
                    len(chunk["data"]) + len(chunk["http_head"]) + _ROW_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        archives.select("path")
        .repartition(max(1, archives.count()))
        .mapInArrow(read, schema)
    )


def _build_record_header() -> Column:
    """Build the WARC and HTTP headers that precede a payload. Line breaks within WARC headers are percent-encoded."""
    other_headers = "map_filter(headers, (name, value) -> lower(name) NOT IN ('warc-record-id', 'content-length'))"
    lines = (
        f"concat(array('WARC/1.1', 'WARC-Record-ID: ' || record_id), "
        f"nvl(transform(map_entries({other_headers}), field -> field.key || ': ' || field.value), array()), "
        f"array('Content-Length: ' || (nvl(length(http_head), 0) + payload_bytes), '', ''))"
    )
    escaped_lines = (
        rf"transform({lines}, line -> replace(replace(line, '\r', '%0D'), '\n', '%0A'))"
    )
    return F.expr(
        rf"IF(chunk_no = 0, concat(binary(concat_ws('\r\n', {escaped_lines})), nvl(http_head, X'')), NULL)"
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@") if ":/" in path else path
    )


def _write_archive(path: str, rows: Iterator[dict], archive_bytes: int) -> dict:
    """Write records until ``rows`` is exhausted or the file reaches ``archive_bytes``. Return its manifest entry."""
    filesystem, fs_path = _resolve_path(path)
    num_records = 0
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        while file.tell() < archive_bytes and (first_row := next(rows, None)):
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
            for data in _iter_record_bytes(first_row, rows):
                file.write(compressor.compress(data))
            file.write(compressor.flush())
            num_records += 1
        return {"path": path, "records": num_records, "bytes": file.tell()}


def _iter_record_bytes(
    first_row: dict, remaining_rows: Iterable[dict]
) -> Iterator[bytes]:
    """Yield the bytes of the record starting at ``first_row``, consuming only that record's rows."""
    remaining_bytes = first_row["payload_bytes"]
    for index, row in enumerate(chain([first_row], remaining_rows)):
        if (row["record_id"], row["chunk_no"]) != (first_row["record_id"], index):
            break
        yield from filter(None, (row["opening"], row["data"]))
        remaining_bytes -= len(row["data"] or b"")
        if remaining_bytes == 0:
            yield _END_OF_RECORD
            return
    raise ValueError(
        f"the chunks of record {first_row['record_id']} are incomplete or out of order"
    )


def _iter_archive_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, fs_path = _resolve_path(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression="detect"), CHUNK_BYTES
    ) as file:
        try:
            while line := file.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        {"archive": path} | chunk
                        for chunk in _iter_record_chunks(file, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError("a record does not start with its version")
        except (OSError, ValueError, KeyError) as error:
            raise ValueError(f"cannot read {path}: {error!r}") from error


def _iter_record_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one record. ``file`` must be positioned just after the record's version line."""
    unfolded = re.sub(
        r"\r?\n[ \t]+",
        " ",
        _read_header(file, _MAX_HEADER_BYTES).decode(errors="replace"),
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    headers = {name: value.strip(" \t\r") for name, colon, value in fields if colon}
    normalized = {name.lower(): value for name, value in headers.items()}
    block_bytes = int(normalized["content-length"])
    is_http = normalized.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header(file, min(block_bytes, _MAX_HEADER_BYTES)) if is_http else b""
    )
    remaining = block_bytes - len(http_head)
    record = dict(
        record_id=normalized["warc-record-id"],
        headers=headers,
        http_head=http_head,
        payload_bytes=remaining,
    )
    digest = hashlib.sha256()
    for index in count():
        data = file.read(max(0, min(remaining, chunk_bytes)))
        if remaining and not data:
            raise ValueError("a record is cut off")
        digest.update(data)
        remaining -= len(data)
        yield record | {
            "chunk_no": index,
            "data": data,
            "running_sha256": digest.hexdigest(),
            "last": not remaining,
        }
        if not remaining:
            return


def _read_header(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most ``max_bytes``."""
    header = bytearray()
    while line := file.readline(max(0, max_bytes - len(header))):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
