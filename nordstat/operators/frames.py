"""Decoding column/row frames (``{"columns": [...], "data": [[...], ...]}``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.operators.payloads import pin

FRAME_SCHEMA = "struct<columns:array<string>,data:array<array<string>>>"


def with_frame(df: DataFrame, body: str = "body") -> DataFrame:
    return pin(df.withColumn("_frame", F.from_json(F.col(body), FRAME_SCHEMA)), "_frame")


def frame_ok(first_column: str | None = None, width: int | None = None) -> Column:
    cond = "_frame.columns IS NOT NULL AND _frame.data IS NOT NULL"
    if first_column is not None:
        cond += f" AND get(_frame.columns, 0) = '{first_column}'"
    if width is not None:
        cond += f" AND size(_frame.columns) = {width}"
    return F.coalesce(F.expr(cond), F.lit(False))


def melt_frame(df: DataFrame, keep: list[str], drop: tuple[str, ...] = ("isPartial",)) -> DataFrame:
    """Wide frame -> one row per data row and remaining non-key column.

    Output ``keep``, ``key`` (the row's first cell), ``name`` (column name,
    exactly as sent) and ``cell`` (text; NULL and zero kept).
    """
    dropped = " AND ".join(f"_frame.columns[j] != '{d}'" for d in drop) or "true"
    expr = F.expr(f"""
        flatten(transform(_frame.data, r -> transform(
            filter(CASE WHEN size(_frame.columns) > 1 THEN sequence(1, size(_frame.columns) - 1)
                        ELSE CAST(array() AS array<int>) END, j -> {dropped}),
            j -> named_struct('key', get(r, 0), 'name', _frame.columns[j], 'cell', get(r, j)))))""")
    return df.select(*keep, F.inline(expr))


def frame_pairs(df: DataFrame, keep: list[str]) -> DataFrame:
    """Two-column frame -> rows of (``first``, ``second``, ``name`` of the second column)."""
    expr = F.expr("transform(_frame.data, r -> named_struct('first', get(r, 0), "
                  "'second', get(r, 1), 'name', _frame.columns[1]))")
    return df.select(*keep, F.inline(expr))
