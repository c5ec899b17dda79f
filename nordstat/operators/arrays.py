"""Decoding parallel-array responses (one array per variable, aligned by position)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.operators.payloads import pin

WEATHER_MEASURES = ("temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
                    "precipitation_sum", "snowfall_sum", "wind_speed_10m_max")


def with_daily(df: DataFrame, body: str = "body", field: str = "daily",
               measures: tuple[str, ...] = WEATHER_MEASURES, code: str = "weathercode") -> DataFrame:
    """Parse ``<field>`` both as typed arrays (``_arr``) and as raw JSON per key (``_raw``)."""
    typed = ", ".join([f"{m}:array<double>" for m in measures] + [f"{code}:array<double>"])
    return pin(df.withColumn("_arr", F.from_json(F.col(body), f"struct<{field}:struct<time:array<string>,{typed}>>")
                          .getField(field))
            .withColumn("_raw", F.from_json(F.col(body), f"struct<{field}:map<string,string>>")
                        .getField(field)), "_arr", "_raw")


def arrays_aligned() -> Column:
    """``time`` is an array and every other array in the object is exactly as long.

    Spark's ``arrays_zip`` would pad a short array with NULLs, so lengths are
    checked on the raw JSON of every key instead.
    """
    return F.coalesce(F.expr(
        "_arr.time IS NOT NULL AND forall(map_values(_raw), "
        "v -> json_array_length(v) IS NULL OR json_array_length(v) = size(_arr.time))"), F.lit(False))


def array_rows(df: DataFrame, keep: list[str], measures: tuple[str, ...] = WEATHER_MEASURES,
               code: str = "weathercode", time_name: str = "date") -> DataFrame:
    """One row per position of ``time``; NULL elements stay NULL, a missing array gives NULL."""
    fields = ", ".join([f"'{time_name}', _arr.time[i]"]
                       + [f"'{m}', get(_arr.{m}, i)" for m in measures]
                       + [f"'{code}', CAST(get(_arr.{code}, i) AS BIGINT)"])
    expr = F.expr(f"transform(CASE WHEN size(_arr.time) > 0 THEN sequence(0, size(_arr.time) - 1) "
                  f"ELSE CAST(array() AS array<int>) END, i -> named_struct({fields}))")
    return df.filter(arrays_aligned()).select(*keep, F.inline(expr))
