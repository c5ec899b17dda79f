"""Analysis tables that set several sources side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.functions import period_month, period_year
from nordstat.lookups import FIRST_YEAR, NORDIC
from nordstat.plans.marts import monthly_weather, priority_union

MONTH = ["country_code", "year", "month"]
BASE_YEAR = 2021


def country_month_panel(retail_index: DataFrame, stg_confidence: DataFrame, stg_weather: DataFrame,
                        search_weekly: DataFrame, stg_buying: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Retail, confidence, weather, search interest and online buying per Nordic country and month.

    Every source is brought to one row per month first, so repeated source rows
    never repeat a row of the panel. Yearly online buying adds no months.
    """
    def interest(category: str):
        return F.avg(F.when(F.col("product_category") == category, F.col("search_interest")))

    def kept(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("country_code").isin(*NORDIC) & (F.col("year") >= first_year))

    monthly = [
        kept(retail_index).groupBy(*MONTH).agg(F.avg("retail_index").alias("retail_index")),
        kept(stg_confidence).groupBy(*MONTH).agg(F.avg("confidence_value").alias("confidence_value")),
        monthly_weather(kept(stg_weather)).select(*MONTH, "avg_temp_c", "total_precipitation_mm"),
        kept(search_weekly).where(F.col("product_category").isNotNull()).groupBy(*MONTH).agg(
            interest("Snus").alias("snus_interest"), interest("Nicotine Pouches").alias("pouch_interest")),
    ]
    panel = reduce(lambda left, right: left.join(right, MONTH, "full_outer"), monthly)
    buying = stg_buying.groupBy("country_code", "year").agg(F.avg("ecommerce_pct").alias("online_buying_pct"))
    return panel.join(buying, ["country_code", "year"], "left").select(
        *MONTH, "retail_index", "confidence_value", "avg_temp_c", "total_precipitation_mm", "snus_interest",
        "pouch_interest", "online_buying_pct")


def _rebased(rows: DataFrame, series: list[str], base_year: int) -> DataFrame:
    """Add ``rebased_index``: 100 is the series' mean in the base year. Series without such a mean are left out."""
    base = (rows.where(F.col("year") == base_year).groupBy(*series).agg(F.avg("retail_index").alias("base"))
            .where("base != 0"))
    return rows.join(base, series).select(
        "country_code", "period", "year", "month", "retail_index",
        (100 * F.col("retail_index") / F.col("base")).alias("rebased_index"), "data_source")


def retail_index_rebased(stg_national: DataFrame, eurostat_retail: DataFrame, base_year: int = BASE_YEAR,
                         first_year: int = FIRST_YEAR) -> DataFrame:
    """Best available retail index with every series on one base year.

    Takes the raw Eurostat table, whose indicator column tells its series apart.
    """
    national = _rebased(stg_national, ["country_code", "data_source"], base_year)
    eurostat = _rebased(
        eurostat_retail.where(F.col("country_code").isin(*NORDIC) & F.col("index_value").isNotNull()).select(
            "country_code", "indic_bt", "nace_r2", "s_adj", "unit", "period", period_year("period").alias("year"),
            period_month("period").alias("month"), F.col("index_value").alias("retail_index"),
            F.lit("Eurostat").alias("data_source")),
        ["country_code", "indic_bt", "nace_r2", "s_adj", "unit"], base_year)
    recent = F.col("year") >= first_year
    return priority_union(national.where(recent), eurostat.where(recent), ["country_code", "period"])
