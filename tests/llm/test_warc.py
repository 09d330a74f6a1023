import gzip
import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.errors import PythonException

from emberledger.llm import warc
from emberledger.llm.page_archive import (
    archive_pages,
    read_archived_pages,
    page_round_trip,
)
from emberledger.llm.page_archive_sql import PAGE_RECORDS_SQL
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_rows, create_df, rows, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = (
    "record_id string, headers map<string, string>, http_head binary, payload binary"
)


def digest(data):
    return hashlib.sha256(data).hexdigest()


def reference_records(archive_dir):
    """Yield each WARC record's header text and content block, parsed independently of the library."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            content_length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[content_length : content_length + 4] == b"\r\n\r\n"
            )
            yield header.decode(), remaining[:content_length]
            remaining = remaining[content_length + 4 :]


def test_pages_round_trip_with_large_payloads_deduplicated(spark, tmp_path):
    long_text = prose(1, 50_000, "de")
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    cases = [
        (7, "http://a.example/7", long_text, 3),
        (3, "http://a.example/3", long_text, None),
        (3, "http://a.example/3", long_text, None),
        (None, None, long_text, 3),
        (10, "http://a.example/\r\nWARC-Type: revisit", fake_header, None),
        *(
            (page_id, "u", "é" * 50, 11 if page_id > 11 else None)
            for page_id in (11, 12)
        ),
        *((page_id, "u", "x" * 99, None) for page_id in (13, 14)),
        (15, "u", None, None),
        (16, "", "", None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [case[:3] for case in cases]),
        "payload",
        "record_id",
        "refers_to",
    )
    manifest_df = archive_pages(
        pages_df, str(tmp_path / "my archives"), chunk_bytes=4096
    )
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            digest(payload),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in cases
    ]
    assert_rows(
        read_archived_pages(manifest_df, chunk_bytes=1000).drop("url"), expected
    )
    stored_records = list(reference_records(tmp_path / "my archives"))
    assert (
        len(stored_records) == len(cases)
        and sum(long_text.encode() in block for _, block in stored_records) == 2
    )
    assert all(
        ("\nWARC-Type: revisit" in header) == ("\nWARC-Refers-To: <urn:uuid:" in header)
        for header, _ in stored_records
    )


def test_shuffled_chunks_round_trip_with_archive_rollover_and_running_digests(
    spark, tmp_path
):
    payloads = {
        f"<urn:test:{n}>": random.Random(n).randbytes(n * 50) for n in range(30)
    }
    records_df = create_df(
        spark,
        RECORD_SCHEMA,
        [(record_id, None, None, payload) for record_id, payload in payloads.items()],
    )
    manifest_df = warc.write_archives(
        warc.to_chunks(records_df, 64).repartition(5),
        str(tmp_path / "a"),
        archive_bytes=900,
    )
    warc.write_archives(
        warc.read_chunks(manifest_df, 33), str(tmp_path / "b"), in_order=True
    )
    assert manifest_df.count() > 8
    chunks = warc.read_chunks(
        warc.list_archives(spark, f"{tmp_path}/b/*.warc.gz"), 100
    ).collect()
    assert sorted(chunk.record_id for chunk in chunks if chunk.last) == sorted(payloads)
    for chunk in chunks:
        payload_prefix = payloads[chunk.record_id][: 100 * (chunk.chunk_no + 1)]
        assert (chunk.data, chunk.running_sha256) == (
            payload_prefix[100 * chunk.chunk_no :],
            digest(payload_prefix),
        )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    path = str(tmp_path / "large.warc.gz")
    block = bytes(1 << 18)
    n_blocks = 256
    header = (
        b"WARC/1.1\r\nWARC-Record-ID: <urn:test:1>\r\nContent-Length: %d\r\n\r\n"
        % (len(block) * n_blocks)
    )
    record = {
        "record_id": "<urn:test:1>",
        "payload_bytes": len(block) * n_blocks,
        "data": block,
    }
    tracemalloc.start()
    warc._write_archive(
        path,
        (
            record | {"chunk_no": n, "opening": None if n else header}
            for n in range(n_blocks)
        ),
        1,
    )
    digests = [
        chunk["running_sha256"] for chunk in warc._iter_archive_chunks(path, len(block))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        digests[-1] == digest(block * n_blocks)
        and peak_bytes < len(block) * n_blocks / 10
    )


def test_raises_on_missing_chunks_and_truncated_archives(spark, tmp_path):
    chunks_df = warc.to_chunks(
        create_df(spark, RECORD_SCHEMA, [("<urn:test:1>", None, None, b"abcdef")]), 2
    )
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "a"))
    # This archive is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.0\r\nwarc-record-id: <urn:test:1>\r\ncontent-length: 9\r\n\r\nabc"
    )
    with pytest.raises(PythonException, match="cut.warc.*cut off"):
        warc.read_chunks(
            warc.list_archives(spark, str(tmp_path / "cut.warc"))
        ).collect()


def test_ignores_orphan_files_from_failed_attempts(spark, tmp_path):
    archive_pages(create_df(spark, PAGE_SCHEMA, [(1, "u", "x")]), str(tmp_path))
    (tmp_path / "stray.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    assert read_archived_pages(warc.read_manifest(spark, str(tmp_path))).count() == 1


def test_handles_empty_input(spark, tmp_path):
    assert (
        rows(
            read_archived_pages(
                archive_pages(create_df(spark, PAGE_SCHEMA, []), str(tmp_path))
            )
        )
        == []
    )


def test_round_trip_on_sample_data(spark, sample_dir):
    pages = rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html", "url"
    )
    expected = [
        (page_id, len(html.encode()), digest(html.encode()), "response", None, url)
        for page_id, html, url in pages
    ]
    assert (
        rows(page_round_trip(spark, sample_dir))
        == rows(run_sql(sample_dir, PAGE_RECORDS_SQL))
        == expected
    )
