"""Staging models: raw table -> cleaned, renamed, calendar-keyed table.

Every model is a narrow projection plus filter, so it fuses into the scan's
whole-stage-codegen span; country and not-null filters on stored columns are
pushed into the Parquet scan. Duplicates are never removed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.functions import (nan_to_null, period_month, period_normalize, period_year,
                                sunday_week_of_year)
from nordstat.lookups import FIRST_YEAR, NORDIC


def stg_retail_trade(raw: DataFrame) -> DataFrame:
    """Eurostat retail volume index, Nordic rows with a value."""
    return (raw.filter(F.col("country_code").isin(*NORDIC) & F.col("index_value").isNotNull())
            .select("country_code", "period",
                    F.col("nace_r2").alias("industry_code"),
                    F.col("s_adj").alias("seasonal_adjustment"),
                    F.col("unit").alias("unit_measure"),
                    F.col("index_value").alias("retail_index"),
                    period_year("period").alias("year"),
                    period_month("period").alias("month"),
                    "ingested_at"))


def stg_national_retail(raw: DataFrame) -> DataFrame:
    """National statistics offices' retail index with periods normalised to ``YYYY-MM``."""
    period = period_normalize("period")
    return (raw.filter(F.col("country_code").isin(*NORDIC) & F.col("index_value").isNotNull())
            .select("country_code", period.alias("period"),
                    F.col("index_value").alias("retail_index"),
                    F.col("source").alias("data_source"),
                    period_year(period).alias("year"),
                    period_month(period).alias("month"),
                    "ingested_at"))


def stg_confidence(raw: DataFrame) -> DataFrame:
    """Monthly consumer confidence balance, Nordic rows with a value."""
    return (raw.filter(F.col("country_code").isin(*NORDIC) & F.col("pct_value").isNotNull())
            .select("country_code", "period",
                    F.col("pct_value").alias("confidence_value"),
                    period_year("period").alias("year"),
                    period_month("period").alias("month"),
                    "ingested_at"))


def stg_ecommerce(raw: DataFrame) -> DataFrame:
    """Enterprise e-commerce share; other dimensions dropped, keys may repeat."""
    return (raw.filter(F.col("pct_value").isNotNull() & F.col("country_code").isin(*NORDIC))
            .select("country_code", "period",
                    F.col("pct_value").alias("ecommerce_pct"),
                    period_year("period").alias("year"),
                    "ingested_at"))


def stg_buying_online(raw: DataFrame) -> DataFrame:
    """Share of individuals buying online per year (two source datasets may overlap)."""
    return (raw.filter(F.col("country_code").isin(*NORDIC) & F.col("pct_value").isNotNull())
            .select("country_code",
                    F.col("period").cast("bigint").alias("year"),
                    F.col("pct_value").cast("double").alias("ecommerce_pct"),
                    "ingested_at"))


def stg_purchase_frequency(raw: DataFrame) -> DataFrame:
    """Online purchase frequency share per period, Nordic rows with a value."""
    return (raw.filter(F.col("country_code").isin(*NORDIC) & F.col("pct_value").isNotNull())
            .select("country_code", "period",
                    F.col("pct_value").cast("double").alias("pct_value"),
                    period_year("period").alias("year"),
                    "ingested_at"))


def stg_weather(raw: DataFrame) -> DataFrame:
    """Daily station weather: typed date, renamed measures, all countries kept."""
    day = F.col("date").cast("date")
    return (raw.filter(F.col("date").isNotNull())
            .select(day.alias("date"), "city", "country_code",
                    nan_to_null("temperature_2m_mean").alias("temp_mean"),
                    nan_to_null("temperature_2m_max").alias("temp_max"),
                    nan_to_null("temperature_2m_min").alias("temp_min"),
                    nan_to_null("precipitation_sum").alias("precipitation_mm"),
                    nan_to_null("snowfall_sum").alias("snowfall_cm"),
                    nan_to_null("wind_speed_10m_max").alias("wind_speed_max"),
                    "weathercode",
                    F.year(day).cast("bigint").alias("year"),
                    F.month(day).cast("bigint").alias("month"),
                    "ingested_at"))


def stg_search_weekly(raw: DataFrame) -> DataFrame:
    """Weekly search interest with calendar parts and a Sunday-based week number; zeros kept."""
    week = F.col("date").cast("date")
    return (raw.filter(F.col("search_interest").isNotNull())
            .select("country_code", week.alias("week_start"),
                    F.year(week).cast("bigint").alias("year"),
                    F.month(week).cast("bigint").alias("month"),
                    sunday_week_of_year(week).alias("week_of_year"),
                    "keyword", "search_interest", "ingested_at"))


def stg_search_regional(raw: DataFrame) -> DataFrame:
    """Regional search interest with positive interest only (zeros and NULLs removed)."""
    return (raw.filter(F.col("search_interest") > 0)
            .select("country_code", "region", "keyword", "search_interest", "ingested_at"))


def stg_top_terms(raw: DataFrame) -> DataFrame:
    """Top search terms: Nordic rows with a dated week, terms lower-cased (no trimming).

    Every character maps to one character: a dotted capital I becomes i, and a
    final capital sigma the same letter as elsewhere.
    """
    week = F.col("week").cast("date")
    return (raw.filter(F.col("country_code").isin(*NORDIC) & F.col("week").isNotNull())
            .select(week.alias("week"), "country_code", F.lower(F.translate("term", "\u0130\u03a3", "i\u03c3")).alias("term"),
                    "rank", "score",
                    F.year(week).cast("bigint").alias("year"),
                    F.month(week).cast("bigint").alias("month"),
                    "ingested_at"))


SURVEY_COLUMNS = ("country_code", "year", "age_group", "gender", "product", "pct_users")


def stg_demographics(swedish: DataFrame, norwegian: DataFrame,
                     first_year: int = FIRST_YEAR) -> DataFrame:
    """Swedish and Norwegian survey rows in one table; only Norwegian rows are cut by year."""
    se = swedish.select(*SURVEY_COLUMNS)
    no = norwegian.filter(F.col("year") >= first_year).select(*SURVEY_COLUMNS)
    return se.unionByName(no)


def stg_demographics_from_survey(raw: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """The same model over one combined survey table with a ``source`` column.

    One scan and one filter: drop Norwegian-survey rows before ``first_year``.
    """
    early_norwegian = (F.coalesce(F.col("source") == F.lit("SSB"), F.lit(False))
                       & F.coalesce(F.col("year") < F.lit(first_year), F.lit(False)))
    return raw.filter(~early_norwegian).select(*SURVEY_COLUMNS)
