"""Read a folder of CSV files of any size into rows small enough for a single task.

A small file becomes one row. A large file is read in parallel and split into *chunks*, each a standalone CSV text:
the file's header followed by complete records. Spark's multi-line CSV reader would read such a file in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.operators.joins import salted_join
from emberledger.operators.ordered import (
    last_so_far,
    sum_after,
    sum_so_far,
    with_running_aggregates,
)
from emberledger.operators.sets import union_by_name
from emberledger.scratch import materialize
from emberledger.sources.csv_text import first_line
from emberledger.sources.files import LandingFolder, file_provenance

WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Use a prime so that records with a fixed line count don't put every split inside a quoted field.
LINES_PER_PIECE = 4999

_FRAGMENT_KEY = ["file_path", "piece"]


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    wanted: Callable[[DataFrame], DataFrame] = lambda files: files,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the CSV files under ``folder`` as ``file_path``, ``landed_at`` and ``file_text``.

    ``wanted`` can filter files by path and timestamp before any are opened. If a remaining file is larger than
    ``whole_file_bytes``, all rows also get a ``chunk_no``, starting at 1 for each file.
    """
    landing = LandingFolder(spark, folder, ".csv")
    files = materialize(wanted(landing.listing()), "files")
    is_large = F.isnotnull("path") & (F.col("length") > whole_file_bytes)
    small_files = landing.with_texts(files.filter(~is_large)).select(
        "file_path", "landed_at", "file_text"
    )
    # Spark's reader needs a list of paths. Collecting it is safe: Spark has just built a larger listing itself.
    large_paths = [
        file.path for file in files.filter(is_large).select("path").collect()
    ]
    return (
        small_files.withColumn("chunk_no", F.lit(1)).unionByName(
            _read_chunks(spark, folder, large_paths)
        )
        if large_paths
        else small_files
    )


def merge_chunk_blocks(blocks: DataFrame) -> DataFrame:
    """Roll up ``split_into_line_blocks`` metadata from chunks to files. One malformed chunk fails the whole file."""
    chunks = blocks.filter("is_first").select(
        "file_path", "chunk_no", "error", "n_rows", "n_missing", "digest"
    )
    totals = (
        f"IF(count(error) = 0, sum({name}), NULL) AS {name}"
        for name in ("n_rows", "n_missing")
    )
    digest = (
        "IF(count(*) = 1, max(digest), bit_xor(xxhash64(chunk_no, digest))) AS digest"
    )
    file_stats = chunks.groupBy("file_path").agg(
        F.min("error").alias("error"), *map(F.expr, (*totals, digest))
    )
    running_counts = with_running_aggregates(
        chunks, ["file_path"], ["chunk_no"], rows_so_far=sum_so_far(F.col("n_rows"))
    )
    offsets = running_counts.selectExpr(
        "file_path", "chunk_no", "rows_so_far - n_rows AS offset"
    )
    chunk_metadata = materialize(
        salted_join(offsets, file_stats, ["file_path"], spread_by="chunk_no"),
        "verdicts",
    )
    return (
        blocks.drop("error", "n_rows", "n_missing", "digest")
        .join(chunk_metadata, ["file_path", "chunk_no"])
        .withColumns(
            {
                "rows_before": F.expr("offset + rows_before"),
                "is_first": F.expr("is_first AND chunk_no = 1"),
            }
        )
        .withColumn("header", F.expr("IF(error IS NULL, header, NULL)"))
        .drop("offset", "chunk_no")
    )


def _read_chunks(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    fragments = materialize(_pieces(spark, folder, paths), "pieces")
    assigned = fragments.join(_assign_chunk_numbers(fragments), _FRAGMENT_KEY)

    def concat_fragments(df: DataFrame) -> DataFrame:
        return df.groupBy("file_path", "landed_at", "chunk_no").agg(
            _concat_ordered("text", "piece")
        )

    # Most fragments are already complete chunks, so only the rest need another shuffle.
    chunks = union_by_name(
        [assigned.filter("is_whole"), concat_fragments(assigned.filter("NOT is_whole"))]
    )
    header_chunks = (
        assigned.filter("has_line")
        .groupBy("file_path")
        .agg(F.min("chunk_no").alias("chunk_no"))
    )
    headers = concat_fragments(
        assigned.join(materialize(header_chunks, "openings"), ["file_path", "chunk_no"])
    ).select(
        "file_path",
        F.col("chunk_no").alias("header_chunk"),
        first_line(F.col("text")).alias("header_line"),
    )
    return salted_join(
        chunks, materialize(headers, "headers"), ["file_path"], spread_by="chunk_no"
    ).selectExpr(
        "file_path",
        "landed_at",
        "IF(chunk_no != header_chunk, header_line || chr(10) || text, text) AS file_text",
        "chunk_no",
    )


def _pieces(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """Split files into fragments of consecutive lines, ignoring quoting. ``piece`` orders them within each file.

    Line numbering is deterministic because a retried task reads the same bytes in the same order.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "_metadata",
        "monotonically_increasing_id() AS line_no",
        "make_valid_utf8(value) || chr(10) AS line",
    )
    fragment_id = F.expr(
        f"struct(_metadata.file_block_start, line_no div {LINES_PER_PIECE} AS run) AS piece"
    )
    quote_count = F.expr(
        """octet_length(text) - octet_length(replace(text, '"')) AS quotes"""
    )
    has_line = F.col("text").rlike(r"[^\r\n]").alias("has_line")
    fragments = lines.groupBy("_metadata", fragment_id).agg(
        _concat_ordered("line", "line_no")
    )
    return fragments.select(
        *file_provenance(spark, folder), "piece", "text", quote_count, has_line
    )


def _assign_chunk_numbers(fragments: DataFrame) -> DataFrame:
    """Assign fragments to chunks. After an odd quote count, a fragment starts mid-field and extends the prior chunk."""
    quote_count = F.col("quotes")
    aggregates = {
        "number": sum_so_far(F.lit(1)),
        "so_far": sum_so_far(quote_count),
        "later": sum_after(quote_count),
    }
    # A file with an unclosed quote is malformed regardless, so avoid merging the rest of it into one huge chunk.
    is_malformed = "(so_far + later) % 2 = 1"
    boundaries = with_running_aggregates(
        fragments.select(*_FRAGMENT_KEY, quote_count),
        ["file_path"],
        ["piece"],
        **aggregates,
    ).selectExpr(
        *_FRAGMENT_KEY,
        "number",
        f"{is_malformed} OR (so_far - quotes) % 2 = 0 AS opens",
        f"{is_malformed} OR so_far % 2 = 0 AS closes",
    )
    chunk_start = last_so_far(F.expr("IF(opens, number, NULL)"))
    numbered = with_running_aggregates(
        materialize(boundaries, "edges"), ["file_path"], ["piece"], chunk_no=chunk_start
    )
    return materialize(
        numbered.selectExpr(*_FRAGMENT_KEY, "chunk_no", "opens AND closes AS is_whole"),
        "numbers",
    )


def _concat_ordered(text: str, order_by: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({order_by}, {text}))).{text}, '') AS text"
    )
