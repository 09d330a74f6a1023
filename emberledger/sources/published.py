"""Versioned Parquet tables that stay readable during replaces and appends.

Overwriting a folder deletes the old table before the new one exists. Instead, every write goes to a new numbered
subfolder, which is committed only once Spark has written its ``_SUCCESS`` marker::

    <path>/version=00000001-full/       a full snapshot
    <path>/version=00000002-part-17/    rows appended by batch 17
    <path>/version=00000009-from2-24/   rows appended by batch 24, compacted with versions 2 to 8

The table consists of all committed versions that have not been superseded. Nothing is ever overwritten or deleted.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberledger.filesystem import glob_paths, size_in_bytes
from emberledger.operators.groups import first_per_key

MAX_BUCKETS = 4096

_BUCKET_COLUMN = "key_bucket"
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<path>.*/version=(?P<number>\d+)-(?P<kind>full|part|from(?P<first>\d+))(?:-(?P<batch>\d+))?)(?:/_SUCCESS)?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for one write, parsed from its folder name. It supersedes earlier versions from ``first`` onward."""

    path: str
    number: int
    first: int
    batch: int | None


class PublishedTable:
    """A versioned table with atomic replace and append."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current table, oldest first."""
        active: list[Version] = []
        for version in reversed(self._list("version=*/_SUCCESS")):
            if not active or version.number < active[-1].first:
                active.append(version)
        return active[::-1]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions())

    def obsolete_paths(self) -> list[str]:
        """List superseded and aborted version paths, which a retention policy may delete once no reader uses them."""
        active = self.versions()
        return [
            version.path
            for version in self._list("version=*")
            if active and version.number < active[-1].number and version not in active
        ]

    def newest_batch(self) -> int | None:
        """Return the batch number of the latest committed write, if any."""
        versions = self.versions()
        return versions[-1].batch if versions else None

    def holds_batch(self, batch: int) -> bool:
        """Return whether a streaming batch is already committed, such as when it is replayed after a restart."""
        latest_batch = self.newest_batch()
        if latest_batch is not None and batch < latest_batch:
            raise ValueError(
                f"{self.path} is at batch {latest_batch}, so batch {batch} is from another stream's checkpoint"
            )
        return batch == latest_batch

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current table. If a schema is given, a table that was never written reads as empty."""
        return self.read_versions(self.versions(), schema)

    def read_versions(
        self, versions: Sequence[Version], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read only the given versions."""
        return self._scan(versions, schema).drop("version")

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the stored rows. ``df`` may be derived from the table itself."""
        return self.spark.read.schema(df.schema).parquet(self._write(df, "full", batch))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, "part", batch)

    def _write(self, df: DataFrame, kind: str, batch: int | None) -> str:
        next_version = (
            max((version.number for version in self._list("version=*")), default=0) + 1
        )
        folder = f"{self.path}/version={next_version:08d}-{kind}" + (
            "" if batch is None else f"-{batch}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            folder, mode="errorifexists", partitionBy=list(self.partition_by) or None
        )
        return folder

    def _scan(
        self, versions: Sequence[Version], schema: StructType | str | None
    ) -> DataFrame:
        if not versions and schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if versions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(version.path for version in versions))

    def _list(self, pattern: str) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            glob_paths(self.spark, f"{self.path}/{pattern}"),
        )
        return [
            Version(
                match["path"],
                int(match["number"]),
                (
                    0
                    if match["kind"] == "full"
                    else int(match["first"] or match["number"])
                ),
                int(match["batch"]) if match["batch"] else None,
            )
            for match in matches
            if match
        ]


class KeyedTable(PublishedTable):
    """A merge-on-read table with one row per key, for streams that update few keys per batch.

    An upsert writes only the changed rows. Readers deduplicate by key, keeping the first row in ``precedence`` order
    and breaking ties by latest write. Without keys, all rows are kept. Above ``max_parts`` versions, an upsert also
    compacts the newest ones. Older versions are included only once the newer ones reach their combined size threshold
    (see ``_worth_folding``), so each row is rewritten a logarithmic number of times.

    ``bucket`` is a numeric expression over the lookup columns. The table is partitioned by it, modulo
    ``MAX_BUCKETS``, so lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[Column | str] = (),
        max_parts: int = 16,
        bucket: Column | None = None,
    ):
        super().__init__(
            spark, path, partition_by=() if bucket is None else [_BUCKET_COLUMN]
        )
        self.keys = keys
        self.precedence = precedence
        self.max_parts = max_parts
        self.bucket = (
            None if bucket is None else F.pmod(bucket, F.lit(MAX_BUCKETS)).cast("int")
        )

    def read_versions(
        self, versions: Sequence[Version], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read only the given versions, deduplicated by key."""
        return self._winners(self._scan(versions, schema), len(versions))

    def lookup(self, lookup_keys: DataFrame, schema: StructType | str) -> DataFrame:
        """Return the rows matching ``lookup_keys``. If the table has keys, it may contain only key columns."""
        versions = self.versions()
        df = self._scan(versions, schema)
        if self.bucket is not None and _BUCKET_COLUMN in df.columns:
            df = df.filter(
                F.col(_BUCKET_COLUMN).isin(
                    lookup_keys.agg(F.collect_set(self.bucket)).first()[0]
                )
            )
        return self._winners(
            df.join(lookup_keys.distinct(), lookup_keys.columns, "left_semi"),
            len(versions),
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        versions = self.versions()
        kind = "part" if versions else "full"
        if len(versions) > self.max_parts:
            to_compact = self._worth_folding(versions)
            # Stored version names start with a digit, so a letter sorts after all of them.
            updates = df.withColumn("version", F.lit("new"))
            df = self._winners(
                self._scan(to_compact, df.schema)
                .drop(_BUCKET_COLUMN)
                .unionByName(updates),
                len(to_compact) + 1,
            )
            kind = f"from{to_compact[0].first}"
        if self.bucket is not None:
            df = df.withColumn(_BUCKET_COLUMN, self.bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
        self._write(df, kind, batch)

    def _worth_folding(self, versions: list[Version]) -> list[Version]:
        """Select at least two versions to compact, starting at the oldest no larger than all later ones combined."""
        sizes = [size_in_bytes(self.spark, version.path) for version in versions]
        start_indices = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        return versions[next(start_indices, -2) :]

    def _winners(self, df: DataFrame, n_versions: int) -> DataFrame:
        if self.keys and n_versions > 1:
            df = first_per_key(df, self.keys, [*self.precedence, F.desc("version")])
        return df.drop("version", _BUCKET_COLUMN)
