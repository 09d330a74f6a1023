"""Read folders of text files as DataFrames with one row per file."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from emberledger.filesystem import list_files_recursive, qualify_path

_LANDED_AT = "TIMESTAMP_NTZ '1970-01-01' + {} * INTERVAL 1 MILLISECOND AS landed_at"
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^/]*/)")


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default, Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class LandingFolder:
    """A point-in-time view of the files with a given extension in a folder and its subfolders."""

    def __init__(self, spark: SparkSession, folder: str, extension: str):
        self.spark = spark
        self.folder = folder
        self.extension = extension
        self._scan = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{extension}",
        )

    def listing(self) -> DataFrame:
        """List each file's ``file_path``, ``landed_at``, ``length`` and full ``path`` without opening it.

        Spark's readers skip files that are empty or whose name starts with ``_``. These have a null ``path``.
        """
        skipped_files = [
            file._asdict()
            for file in list_files_recursive(self.spark, self.folder)
            if file.file_path.endswith(self.extension)
            and not _HIDDEN_PATH_PATTERN.search(file.file_path)
            if file.length == 0 or file.file_path.rpartition("/")[2].startswith("_")
        ]
        skipped_array = F.from_json(
            F.lit(json.dumps(skipped_files)),
            "array<struct<file_path string, length long, millis long>>",
        )
        skipped = self.spark.range(1, numPartitions=1).select(F.inline(skipped_array))
        readable = self._scan.select(
            *file_provenance(self.spark, self.folder), "length", "path"
        )
        return readable.union(
            skipped.selectExpr(
                "file_path", _LANDED_AT.format("millis"), "length", "NULL"
            )
        )

    def with_texts(self, files: DataFrame) -> DataFrame:
        """Add ``file_text`` to a materialized listing. Files older or larger than all listed files are not opened.

        Invalid UTF-8 bytes become U+FFFD. Files that Spark skips get null, or an empty string if they are empty.
        """
        readable = files.filter("path IS NOT NULL")
        skipped = files.filter("path IS NULL")
        min_millis_expr = (
            "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', min(landed_at))"
        )
        min_millis, max_length = readable.selectExpr(
            f"nvl({min_millis_expr}, 0)", "nvl(max(length), 0)"
        ).first()
        pruned_scan = self._scan.filter(
            f"modificationTime >= timestamp_millis({min_millis}) AND length <= {max_length}"
        )
        file_path, _ = file_provenance(self.spark, self.folder)
        contents = pruned_scan.select(
            file_path, F.expr("make_valid_utf8(string(content)) AS file_text")
        )
        placeholders = skipped.selectExpr("*", "IF(length = 0, '', NULL) AS file_text")
        return readable.join(contents, "file_path").unionByName(placeholders)


def file_provenance(spark: SparkSession, folder: str) -> tuple[Column, Column]:
    """Return the ``file_path`` and ``landed_at`` (UTC) columns for a scanned row's source file.

    The path is relative to ``folder``, so digits in the folder's own name are never mistaken for a year.
    """
    depth = qualify_path(spark, folder).rstrip("/").count("/") + 1
    relative_path = f"regexp_replace(replace(_metadata.file_path, ':///', ':/'), '^([^/]*/){{{depth}}}', '')"
    return (
        F.expr(f"url_decode(replace({relative_path}, '+', '%2B')) AS file_path"),
        F.expr(_LANDED_AT.format("unix_millis(_metadata.file_modification_time)")),
    )
