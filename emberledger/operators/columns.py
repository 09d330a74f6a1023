"""Helpers for selecting, casting and deriving columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberledger.functions.numbers import parse_as, plain_digits

_FRACTIONAL_TYPES = ("float", "double", "decimal")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Check that ``df`` has all of ``names``, ignoring case. The error names ``source`` and every missing column."""
    present = {name.lower() for name in df.columns}
    missing = sorted({name for name in names if name.lower() not in present})
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Conform raw data to the declared lowercase column names and types.

    Missing columns are added as null, columns whose type has drifted are cast, and NaN and infinities become null.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    casts = {
        name: _cast_column(name, dtypes.get(name), dtype)
        for name, dtype in columns.items()
        if dtypes.get(name) != dtype
    }
    typed_df = df.withColumns(casts) if casts else df
    # Multiplication propagates nulls, so Spark can infer a not-null scan filter from a filter on the result.
    finite_sql = "{0} * IF(abs({0}) < double('Infinity'), 1D, NULL) AS {0}"
    return typed_df.selectExpr(
        *(
            finite_sql.format(name) if dtype == "double" else f"{name} AS {name}"
            for name, dtype in columns.items()
        )
    )


def project(
    df: DataFrame,
    columns: Mapping[str, str],
    sources: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Select ``columns`` in order and cast them to their declared types.

    Each column comes from its entry in ``sources``, falling back to the input column of the same name, then to null.
    """
    sources = sources or {}
    computed = {
        f"_{name}": source
        for name, source in sources.items()
        if isinstance(source, Column)
    }
    source_names = {name: name for name in df.columns}
    source_names |= {
        name: source if isinstance(source, str) else f"_{name}"
        for name, source in sources.items()
    }
    extended_df = df.withColumns(computed) if computed else df
    return extended_df.selectExpr(
        *(
            f"CAST({source_names.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name fully matches a regular expression."""
    return df.drop(*(name for name in df.columns if re.fullmatch(pattern, name)))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them. Each may reference earlier ones.

    Predicate pushdown inlines a projected expression into every filter, so a parser would run once per reference.
    Catalyst does not inline the output of a generator.
    """
    for name, value in columns.items():
        df = df.withColumn(name, F.explode(F.array(value)))
    return df


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    value = F.col(name)
    if source_type.startswith(_FRACTIONAL_TYPES) and target_type != "double":
        return parse_as(plain_digits(value), target_type)
    return (
        parse_as(value, target_type)
        if source_type == "string"
        else value.try_cast(target_type)
    )
