"""Choosing one code per variable from table metadata (``variables`` with ``code``/``values``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

META_SCHEMA = "struct<variables:array<struct<code:string,values:array<string>>>>"


def parse_meta(body: str = "body") -> Column:
    return F.from_json(F.col(body), META_SCHEMA).getField("variables")


def chosen_code(variables: Column, code: str, preferred: str | None = None) -> Column:
    """``preferred`` if the variable offers it, else its first value (NULL if absent)."""
    values = F.filter(variables, lambda v: v.getField("code") == F.lit(code))
    first_var = F.get(values, 0).getField("values")
    first = F.get(first_var, 0)
    if preferred is None:
        return first
    return F.when(F.array_contains(first_var, F.lit(preferred)), F.lit(preferred)).otherwise(first)
