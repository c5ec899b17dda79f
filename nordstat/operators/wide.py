"""Reshaping wide period tables into long rows.

Period columns are found by name: ``yYYYY`` is the year ``YYYY`` and
``mYYYY_MM`` the month ``YYYY-MM``; every other column is an identifier. The
melt is one ``stack`` generator with literal period labels (no per-row string
work), followed by a NULL/NaN filter, so it stays inside whole-stage codegen
and needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_YEAR = re.compile(r"^y(\d{4})$")
_MONTH = re.compile(r"^m(\d{4})_(\d{2})$")


def period_columns(columns: list[str]) -> dict[str, str]:
    """Column name -> period label, for the columns that are periods."""
    found = {}
    for name in columns:
        if m := _YEAR.match(name):
            found[name] = m.group(1)
        elif m := _MONTH.match(name):
            found[name] = f"{m.group(1)}-{m.group(2)}"
    return found


def unpivot_periods(df: DataFrame, value_name: str = "value", period_name: str = "period") -> DataFrame:
    """One row per input row and period column whose value is neither NULL nor NaN."""
    periods = period_columns(df.columns)
    ids = [c for c in df.columns if c not in periods]
    if not periods:
        return df.select(*ids, F.lit(None).cast("string").alias(period_name),
                         F.lit(None).cast("double").alias(value_name)).limit(0)
    args = ", ".join(f"'{label}', CAST(`{name}` AS DOUBLE)" for name, label in periods.items())
    melted = df.select(*ids, F.expr(f"stack({len(periods)}, {args}) AS (`{period_name}`, `{value_name}`)"))
    value = F.col(value_name)
    return melted.filter(value.isNotNull() & ~F.isnan(value))
