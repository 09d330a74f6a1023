"""Quarantine tables for rejected input, so that no rows are dropped silently."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberledger.sources.published import KeyedTable

logger = logging.getLogger(__name__)


def rejects_path(target: str) -> str:
    """Return the quarantine path for the table at ``target``."""
    return f"{str(target).rstrip('/')}-rejects"


def report_rejects(
    rejected_df: DataFrame, path: str, keys: Sequence[str], what: str
) -> None:
    """Upsert rejected rows into the table at ``path`` and log their count. The write is idempotent."""
    count = rejected_df.count()
    if count:
        KeyedTable(rejected_df.sparkSession, path, keys).upsert(rejected_df)
        logger.warning("set aside %d %s in %s", count, what, path)
