"""Row-level data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Raised when a row violates a validation rule."""


def find_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return the rows for which ``rule`` is false or null."""
    return df.filter(~rule.eqNullSafe(True))


def assert_all(df: DataFrame, rule: Column, message: str) -> None:
    """Raise ``ValidationError`` with a sample invalid row unless ``rule`` is true for all rows."""
    invalid_row = find_violations(df, rule).first()
    if invalid_row is not None:
        raise ValidationError(f"{message}: {invalid_row.asDict()}")


def filter_valid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose string column ``key`` is neither null nor empty."""
    return df.filter(F.col(key) != "")
