"""Updates that rewrite only what they touch, and summaries that spare old loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nordstat.operators import layout
from nordstat.plans import jobs, reports
from nordstat.sources.store import TableStore
from nordstat.sources.tables import read_table
from tests.conftest import data_dir, spark_rows


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_one_new_day_rewrites_one_month(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    rows = read_table(spark, data_dir("odd"), "weather_daily")
    day = rows.where("date = '2020-05-03'").limit(1).withColumns({"ingested_at": F.lit("2030-01-01").cast("timestamp"), "snowfall_sum": F.lit(123.0)})
    reports.merge_weather(store, rows)
    before = _files(store.root)
    for _ in range(2):
        # A batch that is repeated after a stop changes nothing more.
        assert reports.merge_weather(store, day) == [202005]
        changed = before ^ _files(store.root)
        assert changed and all("month=202005" in path for path in changed)
        got = reports.stored_weather(store, rows.schema)
        assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(reports.weather_latest(rows.unionByName(day))), key=repr)
    assert reports.merge_weather(store, day.limit(0)) == []


def test_more_rows_are_merged_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000)
    days = read_table(spark, data_dir("odd"), "weather_daily")
    latest = reports.weather_latest(days)
    sizes = [r["count"] for r in latest.groupBy(F.spark_partition_id()).count().collect()]
    assert days.count() > 5000 and max(sizes) < 1500


def test_weather_loads_are_merged_once(spark, fresh_store):
    folder = data_dir("odd")
    want = sorted(spark_rows(reports.weather_latest(read_table(spark, folder, "weather_daily"))), key=repr)
    assert sorted(spark_rows(jobs.weather_latest_load(spark, folder)), key=repr) == want
    before = _files(fresh_store)
    assert sorted(spark_rows(jobs.weather_latest_load(spark, folder)), key=repr) == want and _files(fresh_store) == before


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_regions_in_every_span(spark, fresh_store, scale):
    rows = jobs.stg_search_regional(spark, data_dir(scale)).withColumn("month", F.date_format("ingested_at", "yyyy-MM")).collect()
    seen = defaultdict(set)
    for r in rows:
        seen[r["country_code"], r["month"]].add(r["region"])
    months = sorted({r["month"] for r in rows})
    want = {}
    for country in {r["country_code"] for r in rows}:
        for i, first in enumerate(months):
            names = set()
            for last in months[i:]:
                names |= seen[country, last]
                if names:
                    want[country, first, last] = len(names - {None})
    for _ in range(2):
        # The second run adds the last load again.
        got = {tuple(r)[:3]: r["approx_regions"] for r in jobs.regions_seen_between(spark, data_dir(scale)).collect()}
        assert got.keys() == want.keys() and all(abs(got[key] - n) <= 0.05 * n for key, n in want.items())


def test_days_count_once_in_partial_months(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 7)
    days = [("SE", city, dt.date(2020, 2, day), 2020, 2) for city, last in (("a", 29), ("b", 28), ("c", 1)) for day in range(1, last + 1)]
    table = spark.createDataFrame(days + days[:40], "country_code string, city string, date date, year long, month long")
    assert [tuple(r)[3:] for r in reports.weather_partial_months(table).collect()] == [(29, 3, 1, 29, 2, True)]
    assert "Expand" not in (plan := table_plan(reports.weather_partial_months(table))) and "hashpartitioning(country_code" in plan


def test_duplicates_are_found_without_shuffling_whole_rows(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("ab", "c", 1.0), ("a", "bc", 1.0), ("a", "bc", float("nan")),
            ("a", "bc", float("nan")), (None, None, None), (None, None, None), ("", None, None)]
    found = reports.duplicate_rows("t", spark.createDataFrame(rows, "x string, y string, z double"))
    assert tuple(found.first()) == ("t", 10, 7, 3)
    assert "hashpartitioning(x" not in table_plan(found)
    assert tuple(reports.duplicate_rows("t", spark.createDataFrame([], "x string")).first()) == ("t", 0, 0, 0)


def table_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
