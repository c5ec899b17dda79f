"""Mart models: the analysis tables combined from staging.

Shuffle notes (per mart, at scale):
- ``mart_retail_index``: one left-anti join on (country_code, period). Both
  sides are monthly national series (rows grow with countries x months, not
  with raw volume), so AQE normally broadcasts the national side.
- ``mart_weather_retail``: the daily -> monthly aggregate is the only large
  shuffle; partial aggregation runs map-side, so each task ships at most one
  row per (country, year, month) it saw. The join then sees monthly rows only.
- The other marts are projections, or joins of monthly/yearly tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.functions import country_name, product_category, search_type, survey_country_name
from nordstat.lookups import FIRST_YEAR
from nordstat.operators.joins import join_counted

RETAIL_INDEX_COLUMNS = ("country_code", "country_name", "period", "year", "month",
                        "retail_index", "data_source")


def priority_union(primary: DataFrame, fallback: DataFrame, keys: list[str]) -> DataFrame:
    """All primary rows, plus fallback rows whose key the primary lacks.

    Preference is by key presence (not by value), and duplicates on either
    side stay; the anti join never multiplies fallback rows.
    """
    missing = fallback.join(primary.select(*keys), on=keys, how="left_anti")
    return primary.unionByName(missing)


def mart_retail_index(stg_national: DataFrame, stg_retail: DataFrame,
                      first_year: int = FIRST_YEAR) -> DataFrame:
    """Best available monthly retail index: national rows win, Eurostat fills the gaps."""
    cols = ["country_code", "period", "year", "month", "retail_index", "data_source"]
    national = stg_national.filter(F.col("year") >= first_year).select(*cols)
    eurostat = stg_retail.select("country_code", "period", "year", "month", "retail_index",
                                 F.lit("Eurostat").alias("data_source"))
    combined = priority_union(national, eurostat, ["country_code", "period"])
    return (combined.filter(F.col("year") >= first_year)
            .select("country_code", country_name().alias("country_name"), "period", "year",
                    "month", "retail_index", "data_source"))


def monthly_weather(stg_weather: DataFrame, keys: list[str] | None = None,
                    first_year: int | None = FIRST_YEAR) -> DataFrame:
    """Daily weather -> monthly per country: two means and two sums of non-null values."""
    keys = keys or ["country_code", "year", "month"]
    df = stg_weather
    if first_year is not None:
        df = df.filter(F.col("year") >= first_year)
    return df.groupBy(*keys).agg(
        F.avg("temp_mean").alias("avg_temp_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.sum("snowfall_cm").alias("total_snowfall_cm"),
        F.avg("wind_speed_max").alias("avg_wind_speed"))


def mart_weather_retail(stg_weather: DataFrame, retail_index: DataFrame,
                        first_year: int = FIRST_YEAR) -> DataFrame:
    """Monthly weather per country from ``first_year`` with that month's best retail index."""
    weather = monthly_weather(stg_weather, first_year=first_year)
    retail = retail_index.select("country_code", "year", "month", "retail_index")
    joined = weather.join(retail, on=["country_code", "year", "month"], how="left")
    return joined.select("country_code", country_name().alias("country_name"), "year", "month",
                         "avg_temp_c", "total_precipitation_mm", "total_snowfall_cm",
                         "avg_wind_speed", "retail_index")


def mart_consumer_trends(stg_retail: DataFrame, stg_confidence: DataFrame,
                         first_year: int = FIRST_YEAR) -> DataFrame:
    """Eurostat retail index from ``first_year`` beside the same month's confidence."""
    retail = stg_retail.filter(F.col("year") >= first_year).select(
        "country_code", "year", "month", "period", "retail_index", "industry_code")
    confidence = stg_confidence.select("country_code", "period", "confidence_value")
    joined = retail.join(confidence, on=["country_code", "period"], how="left")
    return joined.select("country_code", "year", "month", "period", "retail_index",
                         "industry_code", "confidence_value",
                         country_name().alias("country_name"))


def mart_consumer_behavior(stg_buying: DataFrame, stg_confidence: DataFrame,
                           first_year: int = FIRST_YEAR) -> DataFrame:
    """Yearly mean online-buying share beside each month's confidence from ``first_year``.

    Only the monthly side is cut by year, so earlier years survive with NULL
    month, period and confidence.
    """
    yearly = stg_buying.groupBy("country_code", "year").agg(
        F.avg("ecommerce_pct").alias("ecommerce_pct"))
    monthly = stg_confidence.filter(F.col("year") >= first_year).select(
        "country_code", "year", "month", "period", "confidence_value")
    joined = yearly.join(monthly, on=["country_code", "year"], how="left")
    return joined.select("country_code", country_name().alias("country_name"), "year", "month",
                         "period", "confidence_value", "ecommerce_pct")


def mart_nicotine_profiles(stg_demographics: DataFrame) -> DataFrame:
    """Survey shares of daily users, flagging each country and product's latest year.

    The greatest year per (country, product) is computed with a grouped
    aggregate and joined back, instead of a window: a window would put every
    row of one country and product into a single task, while the aggregate is
    combined map-side and the joined side (one row per group) is counted, then
    broadcast, so the survey rows are never shuffled.
    """
    latest = stg_demographics.groupBy("country_code", "product").agg(
        F.max("year").alias("_latest_year")).select(
        F.col("country_code").alias("_cc"), F.col("product").alias("_product"), "_latest_year")
    joined = join_counted(
        stg_demographics, latest,
        on=(F.col("country_code").eqNullSafe(F.col("_cc"))
            & F.col("product").eqNullSafe(F.col("_product"))),
        how="left")
    return joined.select("country_code", survey_country_name().alias("country_name"), "year",
                         "age_group", "gender", "product", "pct_users",
                         (F.col("year") == F.col("_latest_year")).alias("is_latest_year"))


def mart_search_weekly(stg_search_weekly: DataFrame) -> DataFrame:
    """Weekly search interest labelled with product category and search type."""
    return stg_search_weekly.select(
        "country_code", country_name().alias("country_name"), "week_start", "year", "month",
        "week_of_year", "keyword", product_category().alias("product_category"),
        search_type().alias("search_type"), "search_interest")


def mart_search_regional(stg_search_regional: DataFrame) -> DataFrame:
    """Regional search interest labelled like the weekly mart."""
    return stg_search_regional.select(
        "country_code", country_name().alias("country_name"), "region", "keyword",
        product_category().alias("product_category"), search_type().alias("search_type"),
        "search_interest")


# Sort order of each stored mart (``None``: unsorted).
MART_ORDER: dict[str, tuple[str, ...] | None] = {
    "mart_retail_index": ("country_code", "period"),
    "mart_weather_retail": ("country_code", "year", "month"),
    "mart_consumer_trends": None,
    "mart_consumer_behavior": ("country_code", "year", "month"),
    "mart_nicotine_profiles": None,
    "mart_search_weekly": None,
    "mart_search_regional": None,
}
