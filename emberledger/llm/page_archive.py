"""Write web pages to WARC archives with payload deduplication, and read the archived records back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.corpus import read_corpus_table
from emberledger.llm.warc import CHUNK_BYTES, read_chunks, to_chunks, write_archives
from emberledger.operators.joins import salted_join
from emberledger.scratch import materialize, scratch_path

MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response
    record and the rest become revisit records that refer to it. Null IDs sort last, and ties are broken by record ID.
    Exact duplicate rows produce duplicate records. Null HTML is treated as empty and a null URL as ``about:blank``.
    Other columns are ignored, and empty input produces no archive. ``captured_at`` defaults to the current time.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    records = payloads.join(
        _find_revisits(payloads.filter(F.length("payload") >= min_revisit_bytes)),
        "record_id",
        "left",
    )

    is_revisit = F.isnotnull("refers_to")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    records = records.select(
        "record_id",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(HTTP_HEAD, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    return write_archives(to_chunks(records, chunk_bytes), output_dir, in_order=True)


def read_archived_pages(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives and return one row of page metadata per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Sizes and SHA-256 digests are computed from the bytes read. A revisit takes both from the response it refers to,
    and its ``refers_to`` is that response's page ID.
    """
    headers = F.col("headers")
    last_chunks = read_chunks(archives, chunk_bytes, with_data=False).filter("last")
    records = last_chunks.select(
        "record_id",
        F.struct(
            headers[PAGE_ID_HEADER].cast("long").alias("page_id"),
            "payload_bytes",
            "running_sha256",
        ).alias("own"),
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Refers-To"].alias("target"),
        headers["WARC-Target-URI"].alias("url"),
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS target", "own AS original"
    )
    return salted_join(
        records, responses.distinct(), ["target"], "record_id"
    ).selectExpr(
        "own.page_id",
        "IF(target IS NULL, own, original).payload_bytes AS payload_bytes",
        "IF(target IS NULL, own, original).running_sha256 AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
    )


def page_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to the checkpoint directory, read them back, and return each page's record metadata."""
    return read_archived_pages(
        archive_pages(
            read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
        )
    )


def _record_id() -> Column:
    """Build a name-based UUID, so a page's record ID is deterministic across passes and retries."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each duplicate payload's ``record_id`` to its original (``refers_to``) without shuffling payloads."""
    digests = materialize(payloads.select("page_id", "record_id", "digest"), "digests")
    first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ].alias("refers_to")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(first_record_id, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    revisits = salted_join(
        digests, duplicate_digests, ["digest"], "record_id", "inner"
    ).filter("record_id != refers_to")
    return materialize(revisits.select("record_id", "refers_to").distinct(), "revisits")
