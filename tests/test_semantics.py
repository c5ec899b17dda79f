"""Edge cases of the models on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nordstat.functions import period_month, period_year, sunday_week_of_year
from nordstat.plans import marts, reports, staging

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _national(spark, rows):
    return spark.createDataFrame([(c, p, v, s, TS) for c, p, v, s in rows],
                                 "country_code string, period string, index_value double, "
                                 "source string, ingested_at timestamp")


def _eurostat(spark, rows):
    return spark.createDataFrame([("VOL_SLS", "G47", "NSA", "I15", c, p, v, TS) for c, p, v in rows],
                                 "indic_bt string, nace_r2 string, s_adj string, unit string, "
                                 "country_code string, period string, index_value double, ingested_at timestamp")


def test_sunday_week_numbers(spark):
    days = ["2020-01-01", "2020-01-05", "2021-01-03", "2023-12-31", "2024-01-06"]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    got = [r.w for r in df.select(sunday_week_of_year(F.col("d").cast("date")).alias("w")).collect()]
    assert got == [0, 1, 1, 53, 0]


def test_period_slicing(spark):
    df = spark.createDataFrame([("2020-03",), ("2020M11",)], "p string")
    got = df.select(period_year("p").alias("y"), period_month("p").alias("m")).collect()
    assert [(r.y, r.m) for r in got] == [(2020, 3), (2020, 11)]


def test_retail_index_priority_fallback_and_duplicates(spark):
    national = _national(spark, [("NO", "2020M01", 105.0, "SSB"), ("NO", "2020M02", None, "SSB"),
                                 ("SE", "2020-03", 1.0, "SCB"), ("SE", "2020-03", 2.0, "SCB"),
                                 ("NO", "2013M12", 9.0, "SSB"), ("DE", "2020M01", 9.0, "X")])
    eurostat = _eurostat(spark, [("NO", "2020-01", 100.0), ("NO", "2020-02", 101.0), ("SE", "2020-03", 3.0),
                                 ("NO", "2013-12", 8.0)])
    out = marts.mart_retail_index(staging.stg_national_retail(national), staging.stg_retail_trade(eurostat))
    rows = sorted((r.country_code, r.period, r.retail_index, r.data_source) for r in out.collect())
    assert rows == [("NO", "2020-01", 105.0, "SSB"), ("NO", "2020-02", 101.0, "Eurostat"),
                    ("SE", "2020-03", 1.0, "SCB"), ("SE", "2020-03", 2.0, "SCB")]


def test_weather_month_nulls_and_unknown_country(spark):
    rows = [("2020-01-01", "a", "SE", -2.0, 1.0, None), ("2020-01-02", "a", "SE", None, 2.0, None),
            ("2020-01-03", "b", "SE", 4.0, None, None), ("2020-05-01", "c", "DE", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(
        [(d, c, cc, t, None, None, p, s, 5.0, 1, TS) for d, c, cc, t, p, s in rows],
        "date string, city string, country_code string, temperature_2m_mean double, "
        "temperature_2m_max double, temperature_2m_min double, precipitation_sum double, "
        "snowfall_sum double, wind_speed_10m_max double, weathercode bigint, ingested_at timestamp")
    empty_index = spark.createDataFrame([], "country_code string, year bigint, month bigint, retail_index double")
    out = {(r.country_code, r.month): r for r in
           marts.mart_weather_retail(staging.stg_weather(df), empty_index).collect()}
    se = out[("SE", 1)]
    assert (se.avg_temp_c, se.total_precipitation_mm, se.total_snowfall_cm, se.retail_index) == (1.0, 3.0, None, None)
    assert out[("DE", 5)].country_name is None


def test_nan_measures_become_null(spark):
    df = spark.createDataFrame([("2020-01-01", float("nan"))], "date string, t double")
    raw = df.select("date", F.lit("x").alias("city"), F.lit("SE").alias("country_code"),
                    F.col("t").alias("temperature_2m_mean"), *[F.lit(None).cast("double").alias(c) for c in (
                        "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "snowfall_sum",
                        "wind_speed_10m_max")], F.lit(1).cast("bigint").alias("weathercode"),
                    F.lit(TS).alias("ingested_at"))
    assert staging.stg_weather(raw).first().temp_mean is None


def test_consumer_behavior_keeps_early_years_and_repeats(spark):
    buying = spark.createDataFrame([("SE", 2020, 80.0, TS), ("SE", 2020, 90.0, TS), ("SE", 2013, 70.0, TS)],
                                   "country_code string, year bigint, ecommerce_pct double, ingested_at timestamp")
    conf = spark.createDataFrame([("SE", "2020-01", -1.0, 2020, 1, TS), ("SE", "2020-02", -2.0, 2020, 2, TS),
                                  ("SE", "2013-01", 5.0, 2013, 1, TS)],
                                 "country_code string, period string, confidence_value double, year bigint, "
                                 "month bigint, ingested_at timestamp")
    rows = sorted((r.year, r.month, r.ecommerce_pct) for r in marts.mart_consumer_behavior(buying, conf).collect())
    assert rows == [(2013, None, 70.0), (2020, 1, 85.0), (2020, 2, 85.0)]


def test_survey_cut_and_latest_flag(spark):
    raw = spark.createDataFrame(
        [("SE", 2012, "a", "m", "snus", 1.0, "FHM", TS), ("NO", 2012, "a", "m", "snus", 1.0, "SSB", TS),
         ("SE", 2022, "a", "m", "snus", 1.0, "FHM", TS), ("SE", 2024, "a", "m", "snus", None, "FHM", TS),
         ("SE", 2022, "a", "m", "nicotine_pouch", 1.0, "FHM", TS)],
        "country_code string, year bigint, age_group string, gender string, product string, "
        "pct_users double, source string, ingested_at timestamp")
    out = marts.mart_nicotine_profiles(staging.stg_demographics_from_survey(raw))
    rows = sorted((r.country_code, r.year, r.product, r.is_latest_year) for r in out.collect())
    assert rows == [("SE", 2012, "snus", False), ("SE", 2022, "nicotine_pouch", True),
                    ("SE", 2022, "snus", False), ("SE", 2024, "snus", True)]


def test_keyword_labels_are_exact(spark):
    df = spark.createDataFrame([("ZYN",), ("zyn",), ("nuuska",), ("snus ",)], "keyword string")
    rows = df.select("keyword", marts.product_category().alias("c"), marts.search_type().alias("t")).collect()
    assert [(r.c, r.t) for r in rows] == [("Nicotine Pouches", "ZYN Brand"), (None, "Category Search"),
                                          ("Snus", "Category Search"), (None, "Category Search")]


def test_latest_version_prefers_newest_load(spark):
    later = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("a", "2020-01-01", 1.0, TS), ("a", "2020-01-01", 2.0, later),
                                ("a", "2020-01-01", 1.0, TS)],
                               "city string, date string, v double, ingested_at timestamp")
    out = reports.latest_versions(df, ["city", "date"]).collect()
    assert [(r.v, r.ingested_at.year, r.ingested_at.month) for r in out] == [(2.0, 2026, 2)]


def test_latest_version_tie_break_is_deterministic(spark):
    # Made-up rows: two versions of one day with the same load time.
    df = spark.createDataFrame([("a", "2020-01-01", 1.0, TS), ("a", "2020-01-01", 3.0, TS),
                                ("a", "2020-01-01", 2.0, TS)],
                               "city string, date string, v double, ingested_at timestamp")
    for parts in (1, 3):
        out = reports.latest_versions(df.repartition(parts), ["city", "date"]).collect()
        assert [r.v for r in out] == [3.0]


def test_latest_weather_matches_brute_force(spark):
    import pyarrow.parquet as pq
    from tests.conftest import data_dir
    folder = data_dir("odd")
    rows = pq.read_table(f"{folder}/weather_daily.parquet").to_pylist()
    newest = {}
    for r in rows:
        if r["date"] is None:
            continue
        key = (r["city"], r["date"])
        if key not in newest or r["ingested_at"] > newest[key]:
            newest[key] = r["ingested_at"]
    from nordstat.sources.tables import read_table
    got = reports.weather_latest(read_table(spark, folder, "weather_daily")).collect()
    assert len(got) == len(newest)
    assert all(r.ingested_at == newest[(r.city, r.date)].replace(tzinfo=None) or
               r.ingested_at.replace(tzinfo=None) == newest[(r.city, r.date)].astimezone(dt.timezone.utc).replace(tzinfo=None)
               for r in got)


def test_date_at_offset_and_range(spark):
    from nordstat.functions.periods import date_at_offset, in_date_range
    late = dt.datetime(2025, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(late, "2025-12-31"), (late, "2026-01-02")], "ts timestamp, d string")
    rows = df.select(date_at_offset(F.col("ts")).alias("end"),
                     in_date_range("d", "2014-01-01", date_at_offset(F.col("ts"))).alias("ok")).collect()
    assert [r.end for r in rows] == [dt.date(2026, 1, 1)] * 2
    assert [r.ok for r in rows] == [True, False]


def test_catalog_tags_requested_keywords(spark):
    from nordstat.operators.catalog import attach_catalog, search_catalog
    df = spark.createDataFrame([("SE", "snus"), ("SE", "nikotinposer"), ("FI", "ZYN")],
                               "country_code string, keyword string")
    out = {(r.country_code, r.keyword): r.in_catalog
           for r in attach_catalog(df, search_catalog(spark), ["country_code", "keyword"]).collect()}
    assert out == {("SE", "snus"): True, ("SE", "nikotinposer"): False, ("FI", "ZYN"): True}


def test_landed_files_decode_like_payload_rows(spark, tmp_path):
    from nordstat.plans import ingest
    from nordstat.sources.tables import read_landed_files
    body = '{"columns":["date","snus"],"data":[["2020-01-05",7]]}'
    (tmp_path / "se.json").write_text(body)
    files = read_landed_files(spark, str(tmp_path))
    payloads = files.select(F.lit(1).cast("bigint").alias("payload_id"), F.lit(1).cast("bigint").alias("batch_id"),
                            F.lit("trends").alias("provider"), F.lit("interest_over_time").alias("dataset"),
                            F.lit("geo=SE").alias("request"), F.lit(TS).alias("requested_at"),
                            F.lit(200).cast("bigint").alias("status"), "body")
    rows = ingest.ingest_search_weekly(payloads, TS).rows.collect()
    assert [(r.keyword, r.search_interest, r.country_code) for r in rows] == [("snus", 7, "SE")]


def test_retail_index_gaps_runs_nulls_and_repeats(spark):
    schema = "country_code string, year bigint, month bigint, retail_index double"
    rows = [
        # SE: Jan, then a 3-month hole (Feb-Apr), then May repeated, a NULL in Jun, Jul present.
        ("SE", 2020, 1, 100.0), ("SE", 2020, 5, 101.0), ("SE", 2020, 5, 102.0),
        ("SE", 2020, 6, None), ("SE", 2020, 7, 103.0),
        # NO: a hole across the year boundary (Dec 2020 - Jan 2021).
        ("NO", 2020, 11, 90.0), ("NO", 2021, 2, 91.0),
        # DK: one month only; FI: only NULL values -> no span, no rows.
        ("DK", 2021, 3, 80.0), ("FI", 2021, 3, None),
    ]
    got = sorted(tuple(r) for r in reports.retail_index_gaps(
        spark.createDataFrame(rows, schema)).collect())
    assert got == [
        ("NO", 2020, 12, "2020-12", 2), ("NO", 2021, 1, "2021-01", 2),
        ("SE", 2020, 2, "2020-02", 3), ("SE", 2020, 3, "2020-03", 3),
        ("SE", 2020, 4, "2020-04", 3), ("SE", 2020, 6, "2020-06", 1),
    ]


def test_confidence_retail_lead_pairs_and_degenerate_series(spark):
    from nordstat.plans import analytics
    conf = spark.createDataFrame(
        [("SE", 2020, m, float(m)) for m in range(1, 7)] + [("SE", 2020, 1, 3.0),   # repeat -> mean 2
         ("NO", 2020, 1, 5.0), ("NO", 2020, 2, 5.0), ("NO", 2020, 3, 5.0),           # constant
         ("DK", 2020, 1, 1.0)],                                                      # one pair only
        "country_code string, year bigint, month bigint, confidence_value double")
    retail = spark.createDataFrame(
        [("SE", 2020, m, 2.0 * m) for m in range(1, 9)] + [("SE", 2020, 9, None)]
        + [("NO", 2020, m, float(m)) for m in range(1, 4)] + [("DK", 2020, 1, 7.0)],
        "country_code string, year bigint, month bigint, retail_index double")
    got = {(r.country_code, r.lead_months): (r.n, r.pearson_r)
           for r in analytics.confidence_retail_lead(conf, retail, max_lead=2).collect()}
    # SE lead 0: x = (2, 2, 3, 4, 5, 6) against y = 2 * month; six pairs, positive.
    assert got[("SE", 0)][0] == 6 and got[("SE", 0)][1] > 0.9
    # SE lead 2: confidence in months 1..6 meets retail in months 3..8.
    assert got[("SE", 2)][0] == 6
    assert got[("NO", 0)] == (3, None) and got[("DK", 0)] == (1, None)
    assert ("DK", 1) not in got


def test_temperature_correlation_of_a_constant_series_is_null(spark):
    from nordstat.plans import analytics
    df = spark.createDataFrame(
        [("SE", 5.0, 100.0), ("SE", 5.0, 101.0), ("NO", 1.0, 90.0), ("NO", 2.0, 92.0), ("NO", 3.0, 91.0)],
        "country_code string, avg_temp_c double, retail_index double")
    got = {r.country_code: (r.n, r.pearson_r) for r in analytics.temp_retail_correlation(df).collect()}
    assert got["SE"] == (2, None)
    assert got["NO"][0] == 3 and abs(got["NO"][1] - 0.5) < 1e-12


def test_seasonal_adjustment_with_zero_factors_gives_null_not_an_error(spark):
    from nordstat.plans import analytics
    # January is 0 in every year, so its seasonal factor is 0 while the trend is not.
    rows = [("SE", y, m, 0.0 if m == 1 else 100.0) for y in (2020, 2021, 2022) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "country_code string, year bigint, month bigint, retail_index double")
    out = analytics.seasonal_adjust_retail(df).collect()
    assert len(out) == 36
    assert all(r.seasonal_factor == 0 and r.adjusted_index is None for r in out if r.month == 1)
    assert all(r.adjusted_index > 0 for r in out if r.month != 1)
