"""Dealing rows to tasks so that a larger table gets more tasks, not larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def deal_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in tasks of about ``ROWS_PER_TASK`` rows.

    A grouping by these and further columns then needs no other shuffle. Rows are
    not combined before it, so this suits keys that few rows share.
    """
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *keys)
