"""Checks a data team runs around the marts: tests, revisions, and what is still to fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordstat.functions.periods import date_at_offset
from nordstat.lookups import FIRST_YEAR
from nordstat.operators.arrays import WEATHER_MEASURES
from nordstat.operators.catalog import SEARCH_KEYWORDS
from nordstat.plans.reports import union_all

# Key columns and measure of each mart.
MART_KEYS = {
    "mart_retail_index": (("country_code", "period"), "retail_index"),
    "mart_weather_retail": (("country_code", "year", "month"), "retail_index"),
    "mart_consumer_trends": (("country_code", "period"), "confidence_value"),
    "mart_consumer_behavior": (("country_code", "year", "month"), "confidence_value"),
    "mart_nicotine_profiles": (("country_code", "year", "age_group", "gender", "product"), "pct_users"),
    "mart_search_weekly": (("country_code", "week_start", "keyword"), "search_interest"),
    "mart_search_regional": (("country_code", "region", "keyword"), "search_interest"),
}


def mart_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """Failing rows per mart and test: repeated keys, missing measures, unnamed countries.

    Each mart is read once: rows are combined per key before the shuffle, and
    all three counts come from the combined rows.
    """
    def results(name: str) -> DataFrame:
        keys, measure = MART_KEYS[name]
        per_key = marts[name].groupBy(*keys).agg(
            F.count("*").alias("rows"), F.count_if(F.col(measure).isNull()).alias("unmeasured"),
            F.count_if(F.col("country_name").isNull()).alias("unnamed"))
        counts = per_key.agg(F.sum(F.col("rows") - 1).alias("unique_key"), F.sum("unmeasured").alias("measure_not_null"),
                             F.sum("unnamed").alias("country_named"))
        tests = counts.unpivot([], counts.columns, "test", "failing_rows")
        return tests.select(F.lit(name).alias("table_name"), "test", F.coalesce("failing_rows", F.lit(0)).alias("failing_rows"))

    return union_all([results(name) for name in MART_KEYS]).withColumn("passed", F.col("failing_rows") == 0)


def eurostat_revisions(wide_long: DataFrame) -> DataFrame:
    """First and latest published value of every figure over the bulk extracts that hold it.

    A figure given several times in one extract counts with the mean of its values there.
    """
    figure = [c for c in wide_long.columns if c not in ("extracted_at", "value")]
    versions = wide_long.groupBy(*figure, "extracted_at").agg(F.avg("value").alias("value"))
    return versions.groupBy(*figure).agg(
        F.count("*").alias("versions"), F.min_by("value", "extracted_at").alias("first_value"),
        F.max_by("value", "extracted_at").alias("latest_value"),
    ).withColumn("revision", F.col("latest_value") - F.col("first_value"))


def search_series_missing(payloads: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Requested country and keyword pairs without a row, per fetch run and dataset.

    ``landed`` holds the decoded rows of each dataset. Keywords are compared
    exactly, so one that landed in another spelling is missing.
    """
    requested = F.array(*[F.struct(F.lit(country).alias("country_code"), F.lit(keyword).alias("keyword"))
                          for country, keywords in SEARCH_KEYWORDS.items() for keyword in keywords])
    runs = (payloads.where((F.col("provider") == "trends") & F.col("dataset").isin(*landed))
            .groupBy("batch_id", "dataset").agg(F.min("requested_at").alias("requested_at")))
    pairs = runs.select("batch_id", "dataset", "requested_at", F.inline(requested))
    keys = ["batch_id", "dataset", "country_code", "keyword"]
    found = union_all([rows.select("batch_id", F.lit(dataset).alias("dataset"), "country_code", "keyword")
                       for dataset, rows in landed.items()]).distinct()
    return pairs.join(found, keys, "left_anti").select(*keys, "requested_at")


def weather_fetch_plan(weather_daily: DataFrame, first_day: dt.date = dt.date(FIRST_YEAR, 1, 1)) -> DataFrame:
    """Ranges of days without usable data per station, from ``first_day`` to the run's date at UTC+1.

    A day that landed without any value is to be fetched again. The run time is
    the newest load time of the table.
    """
    station = ["city", "country_code"]
    last_day = weather_daily.agg(date_at_offset(F.max("ingested_at"))).first()[0]
    if last_day is None or last_day < first_day:
        last_day = first_day - dt.timedelta(days=1)
    measured = F.greatest(*[F.col(c).isNotNull() & ~F.isnan(c) for c in WEATHER_MEASURES], F.col("weathercode").isNotNull())
    day = F.col("date").cast("date")
    usable = weather_daily.where(measured & day.between(first_day, last_day)).select(*station, day.alias("day")).distinct()
    # A day before the first and one after the last close the ranges at both ends.
    ends = weather_daily.select(*station).distinct().select(*station, F.explode(F.array(
        F.lit(first_day - dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=1)))).alias("day"))
    # At most one row per station and calendar day is left to sort.
    following = F.lead("day").over(Window.partitionBy(*station).orderBy("day"))
    gaps = usable.unionByName(ends).withColumn("next", following).where(F.date_diff("next", "day") > 1)
    return gaps.select(*station, F.date_add("day", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"),
                       (F.date_diff("next", "day") - 1).cast("bigint").alias("days"))
