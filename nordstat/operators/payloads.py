"""Common checks on landed API responses.

``body_is_json`` is the "does it parse" test shared by every decoder and the
payload inventory; ``first_problem`` turns a list of (reason, failed) tests into
the first reason that applies, or NULL for a usable payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def body_is_json(body: str | Column = "body") -> Column:
    """True when the body is one complete JSON value, white space around it allowed.

    The body must be the only element of an array and the only member of an
    object, which rules out joined values and anything left over. Spark's JSON
    reader also takes single-quoted names and strings, so a single quote outside
    double-quoted strings is refused. Bodies of any length are checked.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    complete = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), b, F.lit("}")))) == 1
    unescaped = F.regexp_replace(b, r"\\.", "")
    quoted = F.contains(b, F.lit("'")) & F.contains(F.regexp_replace(unescaped, '"[^"]*+"', ""), F.lit("'"))
    return F.coalesce(alone & complete & ~quoted, F.lit(False))


def first_problem(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check (``failed`` true), else NULL."""
    out = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def request_param(name: str, request: str | Column = "request") -> Column:
    """Value of ``name=`` in an ``a=1&b=2`` request text ('' becomes NULL)."""
    r = F.col(request) if isinstance(request, str) else request
    value = F.regexp_extract(r, rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def pin(df: DataFrame, *names: str) -> DataFrame:
    """Evaluate the named columns once per row and hand later steps the result.

    Catalyst collapses consecutive projections by inlining column definitions
    into every reference. For a parsed payload that would re-run ``from_json``
    for each reference, including references inside per-element lambdas. A
    one-element ``explode`` is a generator the optimizer does not inline
    through, so the parse runs once and the row count is unchanged.
    """
    others = [c for c in df.columns if c not in names]
    packed = F.struct(*[F.col(n) for n in names])
    out = df.select(*others, F.explode(F.array(packed)).alias("_pinned"))
    return out.select(*others, *[F.col("_pinned").getField(n).alias(n) for n in names])
