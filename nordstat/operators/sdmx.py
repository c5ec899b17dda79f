"""Decoding SDMX-JSON data messages (series keyed by dimension positions).

A series key ``"i:j:k"`` holds positions into the series dimensions' value
lists; each observation key is a position into the observation dimension's
values, and the observation is an array whose first element is the value.
Only the first structure and the first data set are read. One generator
(``inline``) emits every kept observation of a payload; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.operators.payloads import pin

_VALUES = "array<struct<id:string,values:array<struct<id:string>>>>"
SDMX_SCHEMA = (f"struct<data:struct<structures:array<struct<dimensions:struct<series:{_VALUES},"
               f"observation:{_VALUES}>>>,dataSets:array<struct<series:map<string,"
               f"struct<observations:map<string,array<string>>>>>>>>")


def with_sdmx(df: DataFrame, body: str = "body") -> DataFrame:
    parsed = F.from_json(F.col(body), SDMX_SCHEMA)
    return pin(df.withColumn("_sdmx", parsed.getField("data")), "_sdmx")


def sdmx_shape_ok() -> Column:
    return F.coalesce(F.expr(
        "_sdmx.structures IS NOT NULL AND _sdmx.dataSets IS NOT NULL "
        "AND size(_sdmx.structures) > 0 AND size(_sdmx.dataSets) > 0"), F.lit(False))


def sdmx_observations(df: DataFrame, keep: list[str], series_filter: dict[int, str]) -> DataFrame:
    """One row per observation of series whose dimension ``p`` has id ``series_filter[p]``.

    Output: ``keep``, ``series_key`` (dimension ids of the series), ``period``
    and ``value``. NULL values and positions past a value list give no row.
    """
    dims = "get(_sdmx.structures, 0).dimensions"
    series_ids = (f"zip_with(split(e.key, ':'), {dims}.series, "
                  f"(p, d) -> get(d.values, try_cast(p AS INT)).id)")
    match = " AND ".join(f"get(s.ids, {p}) = '{code}'"
                         for p, code in sorted(series_filter.items())) or "true"
    obs_values = f"get({dims}.observation, 0).values"
    expr = F.expr(f"""
        flatten(transform(
            filter(transform(map_entries(get(_sdmx.dataSets, 0).series),
                             e -> named_struct('ids', {series_ids}, 'obs', e.value.observations)),
                   s -> coalesce({match}, false)),
            s -> transform(map_entries(s.obs),
                           o -> named_struct('series_key', s.ids,
                                             'period', get({obs_values}, try_cast(o.key AS INT)).id,
                                             'value', try_cast(get(o.value, 0) AS DOUBLE)))))""")
    return (df.filter(sdmx_shape_ok())
            .select(*keep, F.inline(expr))
            .filter(F.col("period").isNotNull() & F.col("value").isNotNull()))
