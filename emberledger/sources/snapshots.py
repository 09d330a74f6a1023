"""Read and parse live feed snapshots, each a JSON array of flat report objects."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.operators.columns import compute_once
from emberledger.operators.ordered import with_global_row_number
from emberledger.schemas import FEED_KEYS, FEED_SNAPSHOTS
from emberledger.scratch import materialize
from emberledger.sources.files import LandingFolder
from emberledger.sources.tables import ensure_min_parallelism, read_table

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Marks values injected into the JSON before parsing. Random, so that it cannot collide with feed content.
_NUMBER_SENTINEL = secrets.token_hex(8)

# Spark normalizes some JSON numbers when reading them as strings: 1.50 to 1.5, 1e3 to 1000.0 and -0 to 0.
_LOSSY_NUMBER_PATTERN = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0)(?=\s*+[,}\]])"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++|(?!{_LOSSY_NUMBER_PATTERN})[0-9-][0-9.eE+-]*+)*+)({_LOSSY_NUMBER_PATTERN})'
_NUMBER_PREFILTER_PATTERN = r"[0-9]\s*+[,\]\x7D]"


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed snapshots table, which has one full response per row."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, FEED_SNAPSHOTS), "snapshot_id"
    )


def read_snapshot_files(
    spark: SparkSession,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame] = lambda files: files,
    last_id: int = 0,
) -> DataFrame:
    """Read the ``<folder>/<dispatch area>/<name>.json`` files selected by ``file_filter`` as snapshots.

    Empty files are included. A file's modification time is used as its fetch time. IDs start after ``last_id`` and are
    ordered by fetch time, then path. Each row also includes ``file_path`` and ``length``.
    """
    landing = LandingFolder(spark, folder, ".json")
    numbered = with_global_row_number(
        materialize(file_filter(landing.listing()), "files"),
        ["landed_at", "file_path"],
        "position",
    )
    return landing.with_texts(materialize(numbered, "numbered")).selectExpr(
        f"position + {last_id} AS snapshot_id",
        "landed_at AS fetched_at",
        "regexp_extract(file_path, '^(.*)/', 1) AS dispatch_area",
        "file_text AS json_text",
        "file_path",
        "length",
    )


def parse_json_records(
    snapshots: DataFrame, keys: Sequence[str] | None = FEED_KEYS
) -> DataFrame:
    """Replace ``json_text`` with a ``records`` array, which is null unless the text is one valid JSON array of objects.

    Each record is a struct of ``keys``, or a map of all its fields if no keys are given.

    On its own, ``from_json`` accepts a bare object, ignores trailing content and returns partial results for malformed
    JSON. To validate strictly, the text is wrapped between two sentinel arrays, which must parse as its neighbours.
    Structs preserve the original number formatting at any depth by parsing those numbers as sentinel-prefixed strings.
    """
    text = F.col("json_text")
    records = F.expr("get(_json.parts, 1)")
    record_type, sentinel_key = "map<string, string>", "seal"
    if keys:
        record_type, sentinel_key = (
            f"struct<{', '.join(f'{key}: string' for key in keys)}>",
            keys[0],
        )
        quoted = F.regexp_replace(
            text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
        )
        snapshots = compute_once(
            snapshots, _quoted=F.when(text.rlike(_NUMBER_PREFILTER_PATTERN), quoted)
        )
        records = F.when(
            F.col("_quoted") != text,
            _strip_number_sentinels("get(_json.parts, 1)", keys),
        ).otherwise(records)
        text = F.nvl("_quoted", text)
    sentinel_array = f'[{{"{sentinel_key}":"{_NUMBER_SENTINEL}"}}]'
    wrapped_json = F.concat(
        F.lit(f'{{"parts":[{sentinel_array},'), text, F.lit(f",{sentinel_array}]}}")
    )
    schema = f"parts array<array<{record_type}>>, broken string"
    sentinels_match = " AND ".join(
        f"get(get(_json.parts, {index}), 0)['{sentinel_key}'] = '{_NUMBER_SENTINEL}'"
        for index in (0, 2)
    )
    is_valid = F.expr(
        f"_json.broken IS NULL AND {sentinels_match} AND forall(get(_json.parts, 1), r -> r IS NOT NULL)"
    )
    parsed = compute_once(
        snapshots, _json=F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    return compute_once(parsed, records=F.when(is_valid, records)).drop(
        "_json", "_quoted", "json_text"
    )


def _strip_number_sentinels(records_expr: str, keys: Sequence[str]) -> Column:
    """Strip the number sentinels from an array of records, both in scalar values and in nested JSON text."""
    fields = (
        f"IF(contains(r.{key}, '{_NUMBER_SENTINEL}'), "
        f"""replace(regexp_replace(r.{key}, '"{_NUMBER_SENTINEL}([^"]*)"', '$1'), '{_NUMBER_SENTINEL}'), r.{key}) AS {key}"""
        for key in keys
    )
    return F.expr(f"transform({records_expr}, r -> struct({', '.join(fields)}))")


def explode_records(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``records`` into one ``record`` per row, with a 1-based ``record_no``.

    With ``keep_empty``, a snapshot without records produces one row in which both are null.
    """
    exploded = snapshots.selectExpr(
        "*", "posexplode_outer(records) AS (_index, record)"
    )
    numbered = exploded.withColumn("record_no", F.expr("_index + 1")).drop(
        "_index", "records"
    )
    return numbered if keep_empty else numbered.filter("record_no IS NOT NULL")


def key_usage(record: Column) -> Column:
    """Return a map record's keys in source order, each with a non-null flag. The result has low cardinality."""
    return F.transform(
        F.map_entries(record),
        lambda entry: F.struct(
            entry.key.alias("key"), entry.value.isNotNull().alias("filled")
        ),
    )
