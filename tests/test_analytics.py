"""Approximate aggregates against exact answers, and models against NumPy fits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nordstat.plans import analytics, jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_region_count_within_five_percent(spark, folder):
    approx = {(r.country_code, r.keyword): r.approx_regions
              for r in jobs.approx_region_count(spark, folder).collect()}
    exact = {(r.country_code, r.keyword): r.n for r in jobs.stg_search_regional(spark, folder)
             .groupBy("country_code", "keyword").agg(F.countDistinct("region").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    rows = jobs.stg_weather(spark, folder).filter("temp_mean IS NOT NULL") \
        .select("country_code", "year", "month", "temp_mean").toPandas()
    result = {(r.country_code, r.year, r.month): r for r in jobs.approx_weather_quantiles(spark, folder).collect()}
    groups = rows.groupby(["country_code", "year", "month"])["temp_mean"]
    assert len(result) == groups.ngroups
    for key, values in groups:
        ordered = np.sort(values.to_numpy())
        n = len(ordered)
        got = result[key]
        assert got.n == n
        for q, value in ((0.5, got.p50), (0.9, got.p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(ordered == value)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n), (key, q)


def test_top_terms_counts_are_exact(spark, folder):
    staged = jobs.stg_top_terms(spark, folder).toPandas()
    result = jobs.approx_top_terms(spark, folder).toPandas()
    counts = staged.groupby(["country_code", "term"]).size()
    for _, r in result.iterrows():
        assert counts[(r.country_code, r.term)] == r.occurrences
    for country, part in result.groupby("country_code"):
        best = counts[country].max()
        assert part.sort_values("term_rank").iloc[0].occurrences == best


def test_linear_model_matches_numpy(spark, folder):
    mart = jobs._weather_retail(spark, folder).toPandas()
    mart = mart.dropna(subset=["retail_index", "avg_temp_c", "total_precipitation_mm"])
    got = {r.country_code: r for r in jobs.retail_from_weather_model(spark, folder).collect()}
    for cc, part in mart.groupby("country_code"):
        x = np.column_stack([np.ones(len(part)), part.avg_temp_c, part.total_precipitation_mm])
        y = part.retail_index.to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        row = got[cc]
        assert row.n == len(part)
        assert np.allclose([row.intercept, row.coef_temp, row.coef_precip, row.r2],
                           [beta[0], beta[1], beta[2], r2], rtol=1e-6, atol=1e-9)


def test_linear_model_degenerate_groups(spark):
    # Made-up monthly rows: AA has two rows, BB has constant temperature (singular design).
    rows = [("AA", 1.0, 2.0, 100.0), ("AA", 2.0, 3.0, 101.0),
            ("BB", 5.0, 1.0, 90.0), ("BB", 5.0, 2.0, 91.0), ("BB", 5.0, 4.0, 95.0)]
    df = spark.createDataFrame(rows, "country_code string, avg_temp_c double, "
                                     "total_precipitation_mm double, retail_index double")
    got = {r.country_code: r for r in analytics.retail_from_weather_model(df).collect()}
    assert got["AA"].n == 2 and got["AA"].coef_temp is None and got["AA"].r2 is None
    assert got["BB"].n == 3 and got["BB"].coef_temp is None and got["BB"].intercept is None


def test_seasonal_adjustment_recovers_factors(spark):
    # Made-up series: linear trend times a fixed monthly pattern averaging 1.
    pattern = [0.9, 0.95, 1.0, 1.05, 1.1, 1.0, 0.95, 0.9, 1.0, 1.05, 1.1, 1.0]
    mean = sum(pattern) / 12
    pattern = [p / mean for p in pattern]
    rows = []
    for i in range(72):
        year, month = 2014 + i // 12, i % 12 + 1
        rows.append(("SE", f"{year}-{month:02d}", year, month, (100 + 0.5 * i) * pattern[month - 1]))
    df = spark.createDataFrame(rows, "country_code string, period string, year bigint, month bigint, "
                                     "retail_index double")
    out = analytics.seasonal_adjust_retail(df).collect()
    factors = {r.month: r.seasonal_factor for r in out}
    for month, expected in enumerate(pattern, start=1):
        assert abs(factors[month] - expected) < 0.01
    assert sum(factors.values()) == pytest.approx(12.0)


def test_forecast_continues_a_linear_series(spark):
    # Made-up weekly series rising by one point per week.
    start = dt.date(2024, 1, 7)
    rows = [("SE", "snus", start + dt.timedelta(weeks=i), 10 + i) for i in range(60)]
    df = spark.createDataFrame(rows, "country_code string, keyword string, week_start date, "
                                     "search_interest bigint")
    out = sorted(analytics.search_interest_forecast(df, horizon=3).collect(), key=lambda r: r.horizon)
    assert [r.week_start for r in out] == [start + dt.timedelta(weeks=59 + h) for h in (1, 2, 3)]
    assert [round(r.forecast_interest, 6) for r in out] == [70.0, 71.0, 72.0]
