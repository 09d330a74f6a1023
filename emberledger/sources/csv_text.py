"""Parse CSV files stored as ``file_path`` and ``file_text`` rows, using each file's own header.

Spark's CSV reader applies one schema to all files and silently repairs malformed ones. These files have different
columns and must be rejected when malformed, so they are parsed with column expressions instead: files are split into
line blocks, which can be distributed across the cluster, and lines are split into values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberledger.functions.numbers import parse_as, parse_number
from emberledger.operators.columns import compute_once

LINES_PER_BLOCK = 2000
INFERRED_TYPES = {"boolean": "boolean", "number": "double", "text": "string"}
VALUE_MAPS = {
    f"{name}_values": f"map<string, {spark_type}>"
    for name, spark_type in INFERRED_TYPES.items()
}

# Quantifiers are possessive so that Java can match input of any length without backtracking or recursion.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_MISSING_FIELD = r'(?:"[ \t]*+(?:NA)?+[ \t]*+"|[ \t]*+(?:NA)?+[ \t]*+)'
_LINE = r'(?:[^"\r\n]++|"[^"]*+")++'
_LINE_END = r"(?:\r?\n)"
_NO_RECORDS = rf"\A{_LINE_END}*+\z"
_ANY_RECORDS = rf"\A{_FIELD}(?:(?:,|{_LINE_END}){_FIELD})*+\z"
_RECORDS_WITH_N_COMMAS = (
    rf"\A{_LINE_END}*+(?:(?!\z){_FIELD}(?:,{_FIELD}){{%d}}+(?:{_LINE_END}++|\z))*+\z"
)


class Field(NamedTuple):
    """A typed column's exact name in the CSV header and its Spark type."""

    header: str
    kind: str


def first_line(text: Column) -> Column:
    """Extract the first non-empty line, including any line breaks inside quotes."""
    return F.regexp_extract(text, _LINE, 0)


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``, or an ``error`` message if the file is not well-formed CSV."""
    text, header = F.col("file_text"), F.col("header")
    text_without_bom = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    column_names = F.transform(_fields(first_line(text)), _unquote)
    valid_csv_pattern = F.format_string(_RECORDS_WITH_N_COMMAS, F.size(header) - 1)
    error = (
        F.when(text.isNull(), "the file's text is not available")
        .when(text.rlike(_NO_RECORDS), "the file is empty")
        .when(F.array_contains(header, ""), "the header has an empty name")
        .when(
            F.size(F.array_distinct(F.transform(header, F.upper))) < F.size(header),
            "the header repeats a name",
        )
        .when(F.rlike(text, valid_csv_pattern), F.lit(None))
        .when(
            text.rlike(_ANY_RECORDS),
            "a record has more or fewer fields than the header",
        )
        .otherwise("a quote or line break is misplaced")
    )
    validated = compute_once(
        files.withColumn("file_text", text_without_bom),
        header=column_names,
        error=error,
    )
    return validated.withColumn("header", F.when(F.isnull("error"), header))


def filter_well_formed(files: DataFrame) -> DataFrame:
    """Keep only well-formed CSV files and add their ``header``."""
    return with_header(files).filter("error IS NULL").drop("error")


def split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with blocks of record ``lines``, each with its row offset in ``rows_before``.

    Every block includes its file's ``n_rows`` and ``n_missing``. Each file has one block flagged ``is_first``, whose
    ``lines`` is empty for a header-only file and null for a file with no ``header``.
    """
    all_lines = F.when(
        F.isnotnull("header"), F.regexp_extract_all("file_text", F.lit(_LINE), 0)
    )
    all_fields = F.expr(
        "IF(size(_lines) = 1, '', array_join(slice(_lines, 2, size(_lines)), ',') || ',')"
    )
    next_missing_pattern = rf"\G(?:(?!{_MISSING_FIELD},){_FIELD},)*+{_MISSING_FIELD},"
    counts = {
        "n_rows": F.expr("array_size(_lines) - 1L"),
        "n_missing": F.array_size(
            F.regexp_extract_all(all_fields, F.lit(next_missing_pattern), 0)
        ).cast("bigint"),
    }
    block_starts = f"sequence(2, greatest(size(_lines), 2), {LINES_PER_BLOCK})"
    blocks = (
        f"transform({block_starts}, start -> slice(_lines, start, {LINES_PER_BLOCK}))"
    )
    return (
        compute_once(files, _lines=all_lines)
        .withColumns(counts)
        .selectExpr("*", f"posexplode({blocks}) AS (_block, lines)")
        .selectExpr(
            "*", f"_block * {LINES_PER_BLOCK}L AS rows_before", "_block = 0 AS is_first"
        )
        .drop("_block", "_lines", "file_text")
    )


def spread(blocks: DataFrame) -> DataFrame:
    """Repartition blocks evenly so that a large file is parsed in parallel."""
    return blocks.repartition("file_path", "rows_before")


def parse_typed_records(
    blocks: DataFrame,
    fields: Mapping[str, Field],
    keep: Sequence[str] = (),
    extra_fields_col: str | None = None,
) -> DataFrame:
    """Parse blocks into one row per record with ``file_path``, ``record_no``, the ``keep`` columns and ``fields``.

    Fields absent from a file's header are null, as are missing or unparseable values. ``extra_fields_col`` optionally
    names an array of (``column_no``, ``column_name``, ``column_type``) structs for columns to store in ``VALUE_MAPS``.
    """
    # Field names come from the data, so apply them only as final aliases, where no expression references them.
    temp_names = {name: f"_field_{index}" for index, name in enumerate(fields)}
    positions = {
        temp_names[name]: F.array_position("header", field.header)
        for name, field in fields.items()
    }
    raw_values = {
        temp_name: F.expr(f"get(_values, int({temp_name}) - 1)")
        for temp_name in temp_names.values()
    }
    typed_columns = (
        parse_as(F.col(temp_names[name]), field.kind).alias(name)
        for name, field in fields.items()
    )
    value_maps = (
        [_value_map(extra_fields_col, name) for name in INFERRED_TYPES]
        if extra_fields_col
        else []
    )
    records = _parse_records(blocks.withColumns(positions)).withColumns(raw_values)
    return records.select("file_path", "record_no", *keep, *typed_columns, *value_maps)


def cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per field, with its ``column_no``, ``column_name`` and ``value``.

    A header-only file yields one null per column so that its columns still appear in the output.
    """
    padded = blocks.withColumn(
        "lines", F.expr("IF(n_rows = 0, array(repeat(',', size(header) - 1)), lines)")
    )
    return (
        _parse_records(padded)
        .selectExpr("*", "posexplode_outer(_values) AS (_index, value)")
        .selectExpr(
            "*", "_index + 1 AS column_no", "get(header, _index) AS column_name"
        )
    )


def infer_type(value: Column) -> Column:
    """Aggregate values to a type: ``empty``, ``boolean``, ``number`` or ``text``. Zero-padded codes count as text."""
    is_number = parse_number(value).isNotNull() & ~value.rlike(r"\A0[0-9]")
    return (
        F.when(F.count(value) == 0, "empty")
        .when(F.bool_and(value.isin("TRUE", "FALSE")), "boolean")
        .when(F.bool_and(value.isNull() | is_number), "number")
        .otherwise("text")
    )


def _parse_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line with ``record_no`` and ``_values``. Empty and ``NA`` values become null."""
    line, tokens = F.col("_line"), F.col("_pieces")
    # A plain split is much faster, and correct unless a quoted field contains a comma, which yields too many tokens.
    fields = F.when(F.size(tokens) == F.size("header"), tokens).otherwise(_fields(line))
    values = F.transform(
        F.transform(fields, _unquote), lambda text: F.when(~text.isin("", "NA"), text)
    )
    return (
        blocks.selectExpr("*", "posexplode(lines) AS (_line_no, _line)")
        .selectExpr(
            "*",
            "rows_before + _line_no + 1 AS record_no",
            "split(_line, ',') AS _pieces",
        )
        .withColumn("_values", values)
    )


def _value_map(fields_col: str, inferred_type: str) -> Column:
    """Build a map of column name to parsed value for the fields in ``fields_col`` with the given inferred type."""
    matching_fields = f"filter({fields_col}, c -> c.column_type = '{inferred_type}')"
    spark_type = INFERRED_TYPES[inferred_type]
    raw_values = F.expr(
        f"map_from_entries(transform({matching_fields}, c -> (c.column_name, _values[c.column_no - 1])))"
    )
    return F.transform_values(
        raw_values, lambda _, text: parse_as(text, spark_type)
    ).alias(f"{inferred_type}_values")


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.btrim(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit(" \t")
    )
