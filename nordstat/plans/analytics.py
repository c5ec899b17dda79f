"""Statistical summaries and models over the marts.

Every model here reduces rows with aggregates that combine map-side (sums of
cross-products, HyperLogLog++ sketches, quantile summaries), so the data a
task ships grows with the number of groups (countries, months, keywords),
not with the number of raw rows, and no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordstat.lookups import FIRST_YEAR
from nordstat.operators.joins import join_small


def approx_region_count(stg_search_regional: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct regions with positive interest per country and keyword (HLL++)."""
    return (stg_search_regional.groupBy("country_code", "keyword")
            .agg(F.approx_count_distinct("region", rsd).cast("double").alias("approx_regions")))


def approx_weather_quantiles(stg_weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily mean temperature per country and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` a the rank error is at most n / a.
    """
    rows = stg_weather.filter(F.col("temp_mean").isNotNull())
    q = F.percentile_approx("temp_mean", [0.5, 0.9], accuracy)
    return (rows.groupBy("country_code", "year", "month")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
            .select("country_code", "year", "month", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), "n"))


def top_terms(stg_top_terms: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent lower-cased top search terms per country (a top-``k`` report).

    Term counts are exact: a grouped count combines map-side, so even a term
    holding a third of all rows costs one partial row per task. Ranking then
    runs over one row per (country, term); the ``row_number() <= k`` filter
    lets Spark keep only the first ``k`` rows per country in each task before
    the shuffle by country (a partial window group limit), so no task ever
    ranks all terms of one country.
    """
    counts = stg_top_terms.groupBy("country_code", "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("score").alias("total_score"))
    ranked = counts.withColumn("term_rank", F.row_number().over(
        Window.partitionBy("country_code").orderBy(F.desc("occurrences"), F.desc("total_score"),
                                                   F.asc("term"))))
    return ranked.filter(F.col("term_rank") <= k).select(
        "country_code", "term_rank", "term", "occurrences", "total_score")


def _pearson_parts(x: str, y: str) -> list[Column]:
    """Mergeable aggregates behind a Pearson correlation of ``x`` and ``y``."""
    return [F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cxy"),
            F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy")]


def _pearson() -> Column:
    """Correlation from ``_pearson_parts``; NULL for fewer than two rows or a constant series.

    Spark's ``corr`` divides by zero on a constant series, which fails the
    query under ANSI mode, so the ratio is formed here behind the checks.
    """
    r = F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy")))
    usable = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan(r)
    return F.when(usable, r)


def temp_retail_correlation(weather_retail: DataFrame) -> DataFrame:
    """Pearson correlation of monthly mean temperature and retail index per country."""
    rows = weather_retail.filter(F.col("avg_temp_c").isNotNull() & F.col("retail_index").isNotNull())
    agg = rows.groupBy("country_code").agg(*_pearson_parts("avg_temp_c", "retail_index"))
    return agg.select("country_code", "n", _pearson().alias("pearson_r"))


def confidence_retail_lead(stg_confidence: DataFrame, retail_index: DataFrame,
                           max_lead: int = 6) -> DataFrame:
    """Pearson correlation of confidence in a month with retail ``lead_months`` later.

    Both series are first reduced to one monthly mean per country, so the
    work after that is bounded by the calendar. Each confidence month is
    paired with the retail months 0..``max_lead`` after it by exploding the
    lead (one row per month and lead), joined on (country, month number), and
    each (country, lead) gets mergeable covariance and variance aggregates.
    Fewer than two pairs or a constant series give NULL.
    """
    month_no = (F.col("year") * 12 + F.col("month") - 1).alias("_t")
    confidence = (stg_confidence.groupBy("country_code", month_no)
                  .agg(F.avg("confidence_value").alias("x")))
    retail = (retail_index.filter(F.col("retail_index").isNotNull())
              .groupBy("country_code", month_no).agg(F.avg("retail_index").alias("y")))
    shifted = confidence.select(
        "country_code", "x", F.explode(F.sequence(F.lit(0), F.lit(max_lead))).alias("lead_months"),
        F.col("_t").alias("_from"))
    pairs = shifted.withColumn("_t", F.col("_from") + F.col("lead_months")).join(
        retail, ["country_code", "_t"])
    agg = pairs.groupBy("country_code", "lead_months").agg(*_pearson_parts("x", "y"))
    return agg.select("country_code", F.col("lead_months").cast("bigint").alias("lead_months"), "n",
                      _pearson().alias("pearson_r"))


def retail_from_weather_model(weather_retail: DataFrame) -> DataFrame:
    """Per-country OLS of retail index on an intercept, temperature and precipitation.

    Two passes of aggregates: group means, then centred cross-products (more
    stable than raw sums). The 2x2 centred normal equations are solved in
    closed form; fewer than 3 rows or a (near-)singular design give NULLs.
    """
    rows = weather_retail.filter(F.col("retail_index").isNotNull() & F.col("avg_temp_c").isNotNull()
                                 & F.col("total_precipitation_mm").isNotNull()).select(
        "country_code", F.col("avg_temp_c").alias("x1"),
        F.col("total_precipitation_mm").alias("x2"), F.col("retail_index").alias("y"))
    means = rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.avg("y").alias("my"))
    centred = join_small(rows, means, "country_code").select(
        "country_code", "n", "m1", "m2", "my",
        (F.col("x1") - F.col("m1")).alias("d1"), (F.col("x2") - F.col("m2")).alias("d2"),
        (F.col("y") - F.col("my")).alias("dy"))
    sums = centred.groupBy("country_code", "n", "m1", "m2", "my").agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"), F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"), F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"), F.sum(F.col("dy") * F.col("dy")).alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    ok = (F.col("n") >= 3) & (scale > 0) & (det > F.lit(1e-10) * scale)
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    solved = sums.select("country_code", "n", "m1", "m2", "my", "syy", "s1y", "s2y",
                         F.when(ok, b1).alias("coef_temp"), F.when(ok, b2).alias("coef_precip"))
    sse = F.col("syy") - F.col("coef_temp") * F.col("s1y") - F.col("coef_precip") * F.col("s2y")
    r2 = F.when(F.col("syy") > 0, F.lit(1.0) - sse / F.col("syy"))
    return solved.select(
        "country_code", "n",
        (F.col("my") - F.col("coef_temp") * F.col("m1") - F.col("coef_precip") * F.col("m2")).alias("intercept"),
        "coef_temp", "coef_precip",
        F.when(F.col("coef_temp").isNotNull(), r2).alias("r2"))


def seasonal_adjust_retail(retail_index: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Ratio-to-moving-average seasonal adjustment of the monthly best-available index.

    1. Monthly mean index per country (duplicates averaged).
    2. Centred 2x12 moving average as the trend, where all 13 surrounding
       months exist (a range frame over a month counter, so gaps are honoured).
    3. Seasonal factor per calendar month: mean of value / trend, rescaled so
       the twelve factors average 1.
    4. Adjusted index = value / factor (NULL where a factor is 0, e.g. an
       index of 0 in every year for that calendar month).
    Windows partition by country over monthly rows only (at most 12 per year),
    so task size is bounded by the calendar, not by raw volume.
    """
    monthly = (retail_index.filter(F.col("year") >= first_year)
               .groupBy("country_code", "year", "month")
               .agg(F.avg("retail_index").alias("retail_index"))
               .withColumn("_t", F.col("year") * 12 + F.col("month") - 1))
    by_country = Window.partitionBy("country_code").orderBy("_t")
    full = by_country.rangeBetween(-6, 6)
    trend = F.when(
        F.count(F.lit(1)).over(full) == 13,
        (F.sum("retail_index").over(full)
         - F.lit(0.5) * (F.max("retail_index").over(by_country.rangeBetween(-6, -6))
                         + F.max("retail_index").over(by_country.rangeBetween(6, 6)))) / F.lit(12.0))
    with_trend = monthly.withColumn("trend", trend)
    ratios = (with_trend.filter(F.col("trend").isNotNull() & (F.col("trend") != 0))
              .groupBy("country_code", "month")
              .agg(F.avg(F.col("retail_index") / F.col("trend")).alias("_raw_factor")))
    norm = Window.partitionBy("country_code")
    factors = ratios.withColumn(
        "seasonal_factor",
        F.try_divide(F.col("_raw_factor"),
                     F.sum("_raw_factor").over(norm) / F.count(F.lit(1)).over(norm)))
    out = with_trend.join(factors.select("country_code", "month", "seasonal_factor"),
                          ["country_code", "month"], "left")
    return out.select(
        "country_code", "year", "month",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period"),
        "retail_index", "trend", "seasonal_factor",
        F.try_divide(F.col("retail_index"), F.col("seasonal_factor")).alias("adjusted_index"))


def search_interest_forecast(search_weekly_mart: DataFrame, horizon: int = 4) -> DataFrame:
    """Linear-trend forecast of weekly search interest per country and keyword.

    Per series: weekly mean interest, then a least-squares line over its
    whole history (``regr_slope``/``regr_intercept`` are
    mergeable aggregates), extended ``horizon`` weeks past the last week and
    clipped to the 0..100 scale of the index.
    """
    keys = ["country_code", "keyword"]
    weekly = search_weekly_mart.groupBy(*keys, "week_start").agg(
        F.avg("search_interest").alias("interest"))
    weekly = weekly.withColumn("_w", F.floor(F.datediff("week_start", F.lit("1970-01-04")) / 7))
    last = weekly.groupBy(*keys).agg(F.max("_w").alias("_last"), F.max("week_start").alias("_last_week"))
    fit = join_small(weekly, last, keys).groupBy(*keys, "_last", "_last_week").agg(
        F.regr_slope("interest", "_w").alias("slope"),
        F.regr_intercept("interest", "_w").alias("intercept"),
        F.avg("interest").alias("_mean"), F.count(F.lit(1)).alias("history_points"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    raw = F.when(F.col("slope").isNotNull(),
                 F.col("intercept") + F.col("slope") * (F.col("_last") + F.col("horizon"))) \
        .otherwise(F.col("_mean"))
    return ahead.select(
        *keys, F.date_add("_last_week", F.col("horizon") * 7).alias("week_start"), "horizon",
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw)).alias("forecast_interest"),
        "history_points")
