"""The converted archive: CSV exports stored as typed Parquet, partitioned by table and year, with a delivery log.

::

    <path>/tables/<FAMILY>/version=.../table=<TABLE>/data_year=<YEAR>/    rows with source file and record number
    <path>/log/version=.../                                               one row per file delivery

A *family* groups all tables whose names end in the same declared table name, which keeps the number of schemas fixed
as new table names and columns arrive. Undeclared columns are stored in one map column per inferred type.

Each ``convert`` call is a numbered *load* that writes each family separately and commits by writing the log. An
interrupted load can be rerun and reuses the files it already completed. Stored rows are immutable: the log's
``replaces`` column marks rows superseded by a later delivery, and readers filter them out.
"""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.numbers import plain_digits
from emberledger.operators.columns import project
from emberledger.operators.groups import last_per_key
from emberledger.operators.sets import union_by_name
from emberledger.schemas import EXPORTED_TABLES, Table, to_ddl, parse_ddl
from emberledger.scratch import materialize, temporary_scratch
from emberledger.session import run_concurrently
from emberledger.sources import csv_text, exports
from emberledger.sources.csv_folder import merge_chunk_blocks
from emberledger.sources.published import KeyedTable, PublishedTable
from emberledger.sources.tables import Archive, ensure_min_parallelism

logger = logging.getLogger(__name__)

UNDECLARED = Table("undeclared", {}, source_name="UNDECLARED")
LOG_COLUMNS = parse_ddl(
    """file_path string, data_year int, table_name string, status string, n_rows bigint, n_columns int,
    n_missing bigint, error string, feeds string, usable boolean, missing_columns array<string>,
    landed_at timestamp_ntz, action string, n_stored bigint"""
)
_JOURNAL_COLUMNS = LOG_COLUMNS | parse_ddl(
    "load int, digest bigint, rows_id bigint, replaces bigint"
)
_JOURNAL_COLUMNS["inferred"] = (
    "array<struct<column_no: int, column_name: string, column_type: string>>"
)
_ROW_COLUMNS = parse_ddl(
    "table string, table_name string, data_year int, rows_id bigint, feeds string, usable boolean"
)
_PROVENANCE_COLUMNS = parse_ddl("file_path string, record_no bigint") | _ROW_COLUMNS
_TABLES_BY_SOURCE_NAME = {
    table.source_name: table for table in (*EXPORTED_TABLES, UNDECLARED)
}
_DELIVERY_KEY = ["file_path", "landed_at", "digest"]
_DELIVERY_ORDER = ["load", "landed_at", "digest"]
_STORED_ROWS_KEY = ["file_path", "rows_id"]


class ConvertedArchive:
    """Converts CSV exports to Parquet under ``path`` and reads them back."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = KeyedTable(spark, f"{path}/log", keys=())

    def convert(self, files: DataFrame, after_year: int | None = None) -> None:
        """Incrementally convert new or redelivered exports for years after ``after_year``.

        ``files`` contains whole files or chunks from ``read_csv_folder``. A well-formed file replaces all existing rows
        for its path. A malformed file is logged and leaves the existing rows unchanged.
        """
        load_id = (self._journal.newest_batch() or 0) + 1
        with temporary_scratch(self.spark):
            blocks = _stage_blocks(self.pending(files, after_year))
            if load_id > 1 and blocks.isEmpty():
                return
            observation = Observation()
            metrics = (
                "collect_set(IF(is_new AND n_rows > 0, family, NULL)) AS families",
                "count(error) AS failed",
                "count_if(NOT usable) AS unusable",
            )
            outcomes = materialize(
                self._outcomes(blocks, load_id).observe(
                    observation, *map(F.expr, metrics)
                ),
                "outcomes",
            )
            log_entries, to_write = project(
                outcomes, _JOURNAL_COLUMNS
            ), outcomes.filter("is_new")
            families = observation.get["families"]
            if (written := self._written_before_a_stop(load_id)) is not None:
                orphaned = written.join(
                    to_write, _STORED_ROWS_KEY, "left_anti"
                ).withColumnRenamed("rows_id", "replaces")
                log_entries = log_entries.union(project(orphaned, _JOURNAL_COLUMNS))
                to_write = to_write.join(written, _STORED_ROWS_KEY, "left_anti")
                families = (
                    to_write.filter("n_rows > 0")
                    .agg(F.collect_set("family"))
                    .first()[0]
                )
            run_concurrently(
                self.spark,
                lambda name: self._store(
                    _TABLES_BY_SOURCE_NAME[name], blocks, to_write, load_id
                ),
                families,
            )
            self._journal.upsert(log_entries, batch=load_id)
        if observation.get["failed"] or observation.get["unusable"]:
            counts = observation.get["failed"], observation.get["unusable"]
            logger.warning(
                "%d files are broken and %d lack a column; see %s",
                *counts,
                self._journal.path,
            )

    def pending(self, files: DataFrame, after_year: int | None = None) -> DataFrame:
        """Return the new or redelivered exports for years after ``after_year``."""
        candidates = exports.filter_pending_exports(files, after_year)
        if not self._journal.exists():
            return candidates
        processed = self.deliveries().selectExpr(
            "file_path AS seen_path", "landed_at AS seen_at"
        )
        return candidates.join(
            processed,
            F.expr("file_path = seen_path AND landed_at <= seen_at"),
            "left_anti",
        )

    def deliveries(self) -> DataFrame:
        """Return the outcome of every logged delivery.

        ``action`` is ``unchanged`` if the content matches the previous delivery. Otherwise it is ``added``,
        ``repaired`` or ``replaced`` for a converted file, and ``kept`` (existing rows retained) or ``failed`` for a
        malformed one. ``n_stored`` is the row count for the path after the delivery.
        """
        return self._entries().filter("status IS NOT NULL")

    def log(self) -> DataFrame:
        """Return the outcome of each file's latest delivery."""
        return last_per_key(self.deliveries(), ["file_path"], _DELIVERY_ORDER).select(
            *LOG_COLUMNS
        )

    def read(self, table_name: str) -> DataFrame:
        """Read all columns of an exported table. Columns with conflicting inferred types are read as strings."""
        name_literal = F.lit(table_name)
        family = _TABLES_BY_SOURCE_NAME[
            self.spark.range(1).select(_base_table_name(name_literal)).first()[0]
        ]
        converted = self.deliveries().filter(
            (F.col("table_name") == name_literal) & F.isnotnull("rows_id")
        )
        inferred = last_per_key(converted, ["file_path"], ["load"]).select(
            F.inline("inferred")
        )
        types_by_header = defaultdict(set)
        for header, column_type in sorted(
            inferred.select("column_name", "column_type").distinct().collect()
        ):
            types_by_header[header].add(column_type)

        base_columns = (
            "file_path",
            "record_no",
            "data_year",
            "feeds",
            "usable",
            *family.exported,
        )
        columns = {column: F.col(column) for column in base_columns}
        for header, column_types in types_by_header.items():
            column = header.lower()
            while column in columns:
                column += "_"
            columns[column] = _undeclared_value(header, column_types).alias(column)
        table_filter = (F.col("table") == _safe_folder_name(name_literal)) & (
            F.col("table_name") == name_literal
        )
        return (
            self._rows(family, self._replaced())
            .filter(table_filter)
            .select(*columns.values())
        )

    def read_input(self, table: Table) -> DataFrame:
        """Read an input table from its usable source files, with each row's year, file path and record number."""
        return self._feeding(table, self._replaced())

    def read_archive(self, fips: DataFrame) -> Archive:
        """Read the historical build's inputs. ``row_id`` is (year, file, record) to avoid global row numbering."""
        replaced = self._replaced()
        row_id = F.struct("data_year", "file_path", "record_no")

        def read_table(table: Table) -> tuple[str, DataFrame]:
            return table.name, self._feeding(table, replaced).withColumn(
                "row_id", row_id
            ).selectExpr(*table.columns)

        return Archive(
            **dict(run_concurrently(self.spark, read_table, EXPORTED_TABLES)),
            fips_codes=fips,
        )

    def stored_rows(self) -> DataFrame:
        """Return the provenance of stored rows across all tables: file path, record number, year and ``table_name``."""
        replaced = self._replaced()
        provenance = ("file_path", "record_no", "data_year", "table_name")
        return union_by_name(
            self._rows(family, replaced).select(*provenance)
            for family in _TABLES_BY_SOURCE_NAME.values()
        )

    def _outcomes(self, blocks: DataFrame, load_id: int) -> DataFrame:
        """Build a log entry per delivery. ``is_new`` flags each path's latest valid content if not already stored."""
        files = (
            blocks.filter("is_first")
            .drop("lines")
            .join(_infer_column_types(blocks), _DELIVERY_KEY, "left")
        )
        column_exprs = {
            "status": "IF(error IS NULL, 'converted', 'failed')",
            "n_columns": "array_size(header)",
        }
        history = project(
            files, _JOURNAL_COLUMNS, column_exprs | {"load": str(load_id)}
        )
        if load_id > 1:
            history = history.union(
                self.deliveries().join(
                    blocks.filter("is_first"), "file_path", "left_semi"
                )
            )

        path_window = f"PARTITION BY file_path ORDER BY {', '.join(_DELIVERY_ORDER)}"
        over_preceding = (
            f"OVER ({path_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        action = """CASE WHEN digest = previous THEN 'unchanged'
            WHEN error IS NOT NULL THEN IF(had_rows, 'kept', 'failed')
            WHEN had_rows THEN 'replaced' WHEN previous IS NULL THEN 'added' ELSE 'repaired' END"""
        compared = history.selectExpr(
            "*",
            f"lag(digest) OVER ({path_window}) AS previous",
            f"count(n_rows) {over_preceding} > 0 AS had_rows",
            f"last(IF(rows_id IS NULL, NULL, struct(digest, rows_id)), true) {over_preceding} AS stored",
            f"n_rows IS NOT NULL AND lead(n_rows) IGNORE NULLS OVER ({path_window}) IS NULL AS counts",
            f"nvl(last(n_rows, true) OVER ({path_window}), 0) AS rows_left",
        ).withColumn("is_new", F.expr("counts AND NOT digest <=> stored.digest"))
        outcome_exprs = {
            "action": action,
            "n_stored": "rows_left",
            "rows_id": "CASE WHEN is_new THEN xxhash64(digest, load) WHEN counts THEN stored.rows_id END",
            "replaces": "IF(is_new, stored.rows_id, NULL)",
            "family": _base_table_name(F.col("table_name")),
        }
        columns = _JOURNAL_COLUMNS | {"is_new": "boolean", "family": "string"}
        return project(compared.filter(f"load = {load_id}"), columns, outcome_exprs)

    def _written_before_a_stop(self, load_id: int) -> DataFrame | None:
        """Return the keys of deliveries written by interrupted attempts at this load, or ``None``."""
        written = [
            table.read_versions(versions, "file_path string, rows_id bigint").select(
                *_STORED_ROWS_KEY
            )
            for table in map(self._table, _TABLES_BY_SOURCE_NAME.values())
            if (
                versions := [
                    version for version in table.versions() if version.batch == load_id
                ]
            )
        ]
        return (
            materialize(union_by_name(written).distinct(), "written")
            if written
            else None
        )

    def _store(
        self, family: Table, blocks: DataFrame, deliveries: DataFrame, load_id: int
    ) -> None:
        family_filter = F.expr(f"family = '{family.source_name}' AND n_rows > 0")
        family_blocks = blocks.filter(family_filter).join(
            deliveries.filter(family_filter).select(
                *_DELIVERY_KEY, "rows_id", "inferred"
            ),
            _DELIVERY_KEY,
        )
        # Rebalance to write one file per small year partition and split large ones across tasks.
        rebalanced = family_blocks.withColumn(
            "table", _safe_folder_name(F.col("table_name"))
        ).hint("rebalance", "table", "data_year")
        records = csv_text.parse_typed_records(
            rebalanced, exports.declared_fields(family), list(_ROW_COLUMNS), "inferred"
        )
        self._table(family).append(records, load_id)

    def _entries(self) -> DataFrame:
        return self._journal.read(to_ddl(_JOURNAL_COLUMNS))

    def _replaced(self) -> DataFrame | None:
        replaced = (
            self._entries()
            .filter("replaces IS NOT NULL")
            .selectExpr("file_path", "replaces AS rows_id")
        )
        return None if replaced.isEmpty() else materialize(replaced, "replaced")

    def _rows(self, family: Table, replaced: DataFrame | None) -> DataFrame:
        table = self._table(family)
        last_load_id = self._journal.newest_batch() or 0
        schema = to_ddl(_PROVENANCE_COLUMNS | family.exported | csv_text.VALUE_MAPS)
        df = table.read_versions(
            [version for version in table.versions() if version.batch <= last_load_id],
            schema,
        )
        return (
            df if replaced is None else df.join(replaced, _STORED_ROWS_KEY, "left_anti")
        )

    def _feeding(self, table: Table, replaced: DataFrame | None) -> DataFrame:
        usable = self._rows(table, replaced).filter(
            f"usable AND feeds = '{table.name}'"
        )
        return usable.select("file_path", "record_no", "data_year", *table.exported)

    def _table(self, family: Table) -> PublishedTable:
        return PublishedTable(
            self.spark,
            f"{self.path}/tables/{family.source_name}",
            ["table", "data_year"],
        )


def _stage_blocks(pending_files: DataFrame) -> DataFrame:
    """Validate files, split them into line blocks and materialize the blocks for reuse downstream."""
    digest = F.expr("xxhash64(nvl(file_text, ''))")
    annotated = ensure_min_parallelism(pending_files, "file_path").withColumns(
        {"family": _base_table_name(F.col("table_name")), "digest": digest}
    )
    # Sort by family so that each family's job can skip the row groups of other families.
    blocks = materialize(
        csv_text.split_into_line_blocks(
            csv_text.with_header(annotated)
        ).sortWithinPartitions("family"),
        "blocks",
    )
    return exports.with_header_validation(
        merge_chunk_blocks(blocks) if "chunk_no" in blocks.columns else blocks
    )


def _base_table_name(table_name: Column) -> Column:
    declared_pattern = "|".join(table.source_name for table in EXPORTED_TABLES)
    return F.nvl(
        F.regexp_substr(table_name, F.lit(rf"(?:{declared_pattern})(?=(?:_T)?\z)")),
        F.lit(UNDECLARED.source_name),
    )


def _safe_folder_name(table_name: Column) -> Column:
    """Hash unsafe table names. Names come from the data, so they may be invalid in a path or differ only in case."""
    is_safe = table_name.rlike(r"\A[A-Z][A-Z0-9_]{0,99}\z")
    return F.when(is_safe, table_name).otherwise(
        F.concat(F.lit("sha256-"), F.sha2(table_name, 256))
    )


def _infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the types of each delivery's undeclared columns and collect them in the ``inferred`` array."""
    declared = exports.header_names(
        {f"family = '{table.source_name}'": table.exported for table in EXPORTED_TABLES}
    )
    annotated = blocks.withColumn("declared", F.coalesce(declared, F.array()))
    cells = csv_text.cells(
        annotated.filter("array_size(array_except(header, declared)) > 0")
    )
    cells_by_column = cells.filter("NOT array_contains(declared, column_name)").groupBy(
        *_DELIVERY_KEY, "column_no", "column_name"
    )
    column_types = cells_by_column.agg(
        csv_text.infer_type(F.col("value")).alias("column_type")
    )
    column_info = F.struct("column_no", "column_name", "column_type")
    return column_types.groupBy(*_DELIVERY_KEY).agg(
        F.collect_list(column_info).alias("inferred")
    )


def _undeclared_value(header: str, column_types: set[str]) -> Column:
    values = {
        column_type: F.col(f"{column_type}_values")[header]
        for column_type in csv_text.INFERRED_TYPES
    }
    if len(non_empty_types := column_types & values.keys()) == 1:
        return values[non_empty_types.pop()]
    return F.coalesce(
        values["text"],
        plain_digits(values["number"]),
        F.upper(values["boolean"].cast("string")),
    )
