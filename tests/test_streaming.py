"""Streaming jobs fed in several deliveries must end equal to the batch jobs."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from nordstat.plans import jobs, reports
from nordstat.sources.store import TableStore
from nordstat.sources.tables import read_table
from nordstat.streaming import incremental, payloads, search, weather
from tests.conftest import data_dir, spark_rows

SOURCE = data_dir("sf0.01")


def _landing(tables=("national_retail", "eurostat_retail")):
    folder = tempfile.mkdtemp(prefix="nordstat-landing-")
    for name in tables:
        shutil.copyfile(os.path.join(SOURCE, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def _deliver(folder, name, table, part):
    pq.write_table(table, os.path.join(folder, f"{name}-{part:04d}.parquet"))


def _slices(table, n):
    size = math.ceil(table.num_rows / n)
    return [table.slice(i * size, size) for i in range(n)]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_monthly_stream_counts_every_row_once(spark):
    folder = _landing()
    store = TableStore.for_folder(spark, folder)
    daily = pq.read_table(os.path.join(SOURCE, "weather_daily.parquet"))
    # Deliver newest rows first so corrections and old days arrive late.
    parts = list(reversed(_slices(daily, 3)))
    for i, part in enumerate(parts):
        _deliver(folder, "weather_daily", part, i)
        weather.monthly_weather_stream(spark, folder, store)
    result = weather.monthly_weather_stream(spark, folder, store)

    from nordstat.plans import marts, staging
    batch = marts.monthly_weather(staging.stg_weather(read_table(spark, SOURCE, "weather_daily")))
    got = {r[:3]: r[3:] for r in result.collect()}
    want = {r[:3]: r[3:] for r in batch.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(_close(a, b) for a, b in zip(got[key], values)), key


def test_latest_stream_never_takes_an_older_version(spark):
    folder = _landing()
    store = TableStore.for_folder(spark, folder)
    daily = pq.read_table(os.path.join(SOURCE, "weather_daily.parquet"))
    order = pc.sort_indices(daily, sort_keys=[("ingested_at", "descending")])
    newest_first = daily.take(order)
    for i, part in enumerate(_slices(newest_first, 4)):
        _deliver(folder, "weather_daily", part, i)
        latest = weather.latest_weather_stream(spark, folder, store)
    got = {(r.city, r.date): r.ingested_at for r in latest.collect()}
    want = {(r.city, r.date): r.ingested_at
            for r in reports.weather_latest(read_table(spark, SOURCE, "weather_daily")).collect()}
    assert got == want


def test_label_stream_appends_each_row_once(spark):
    folder = _landing()
    store = TableStore.for_folder(spark, folder)
    rows = pq.read_table(os.path.join(SOURCE, "search_weekly.parquet"))
    for i, part in enumerate(_slices(rows, 3)):
        _deliver(folder, "search_weekly", part, i)
        search.labelled_search_stream(spark, folder, store)
    result = search.labelled_search_stream(spark, folder, store)
    assert Counter(spark_rows(result)) == Counter(spark_rows(jobs.build_search_weekly(spark, SOURCE)))


def test_payload_stream_waits_for_complete_finnish_runs(spark):
    folder = _landing()
    store = TableStore.for_folder(spark, folder)
    landed = pq.read_table(os.path.join(SOURCE, "stat_payloads.parquet"))
    requests = landed.column("request").to_pylist()
    kinds = [r.split(":")[0] if r else "" for r in requests]
    # First delivery: everything except Finnish data payloads; second: those.
    first = landed.filter(pc.invert(pc.equal(pa.array(kinds), "data")))
    second = landed.filter(pc.equal(pa.array(kinds), "data"))
    _deliver(folder, "stat_payloads", first, 0)
    partial = payloads.national_payload_stream(spark, folder, store)
    assert partial.filter("country_code = 'FI'").count() == 0
    _deliver(folder, "stat_payloads", second, 1)
    result = payloads.national_payload_stream(spark, folder, store)

    from nordstat.plans import ingest
    from pyspark.sql import functions as F
    stat = read_table(spark, SOURCE, "stat_payloads")
    batch = ingest.ingest_national_stats(stat).rows.drop("ingested_at").join(
        stat.select("payload_id", F.col("requested_at").alias("ingested_at")), "payload_id"
    ).select(*result.columns)
    assert Counter(spark_rows(result)) == Counter(spark_rows(batch))
    quarantine = {r.payload_id for r in store.read(payloads.QUARANTINE_TABLE).collect()}
    assert quarantine == {r.payload_id for r in ingest.ingest_national_stats(stat).rejects.collect()}


def test_incremental_mart_equals_full_rebuild(spark):
    folder = _landing()
    store = TableStore.for_folder(spark, folder)
    daily = pq.read_table(os.path.join(SOURCE, "weather_daily.parquet"))
    parts = _slices(daily, 3)
    _deliver(folder, "weather_daily", parts[0], 0)
    incremental.refresh_weather_retail(spark, folder, store)
    # The retail raw table is replaced between refreshes.
    national = pq.read_table(os.path.join(SOURCE, "national_retail.parquet"))
    pq.write_table(national.slice(0, national.num_rows // 2), os.path.join(folder, "national_retail.parquet"))
    for i, part in enumerate(parts[1:], start=1):
        _deliver(folder, "weather_daily", part, i)
        incremental.refresh_weather_retail(spark, folder, store)
    result = incremental.refresh_weather_retail(spark, folder, store)

    full_folder = _landing(("eurostat_retail",))
    pq.write_table(national.slice(0, national.num_rows // 2),
                   os.path.join(full_folder, "national_retail.parquet"))
    shutil.copy(os.path.join(SOURCE, "weather_daily.parquet"), full_folder)
    rebuilt = jobs.mart_weather_retail(spark, full_folder)
    got = sorted(spark_rows(result), key=repr)
    want = sorted(spark_rows(rebuilt), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:4] == b[:4]
        assert all(_close(x, y) for x, y in zip(a[4:], b[4:])), a


def test_replayed_epoch_is_not_counted_twice(spark):
    folder = _landing()
    store = TableStore.for_folder(spark, folder)
    daily = pq.read_table(os.path.join(SOURCE, "weather_daily.parquet"))
    _deliver(folder, "weather_daily", daily, 0)
    first = spark_rows(incremental.refresh_weather_retail(spark, folder, store))
    totals = store.read(incremental.TOTALS_TABLE)
    # Committing the same epoch again (as a replay after a crash would) must be skipped.
    epoch = totals.agg({"_epoch": "max"}).first()[0]
    from pyspark.sql import functions as F
    store.write(totals.withColumn("_epoch", F.lit(epoch)), incremental.TOTALS_TABLE)
    again = spark_rows(incremental.refresh_weather_retail(spark, folder, store))
    assert Counter(first) == Counter(again)
