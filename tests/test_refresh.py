"""The refresh from landed data, what it changed, and figures as they were known, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from nordstat.plans import build, history, ingest, jobs, refresh
from nordstat.sources.store import TableStore
from tests import brute_force
from tests.conftest import _norm, data_dir, spark_rows

NAMES = {"SE": "Sweden", "NO": "Norway", "DK": "Denmark", "FI": "Finland"}
UTC = dt.timezone.utc


def _utc(time):
    """Spark hands out local times without a zone."""
    return time.astimezone(UTC)


def _landed(spark, scale):
    landed = refresh.Landed.of(spark, data_dir(scale))
    stat = [r.asDict() | {"requested_at": _utc(r["requested_at"])} for r in landed.stat.collect()]
    weather = [r.asDict() | {"requested_at": _utc(r["requested_at"])} for r in landed.weather.collect()]
    extracts = [(r["country_code"], r["period"], r["index_value"], _utc(r["extracted_at"])) for r in ingest.ingest_retail_bulk(landed.wide).collect()]
    return landed, stat, weather, extracts


def _national(stat):
    """(batch, country, period, value, source) of all runs, and the time of each run."""
    rows = [r for job in (brute_force.retail_se, brute_force.retail_no, brute_force.retail_dk, brute_force.retail_fi) for r in job(stat, None)]
    times = {}
    for r in stat:
        times[r["batch_id"]] = min(times.get(r["batch_id"], r["requested_at"]), r["requested_at"])
    return [(batch, country, period.replace("M", "-"), value, source) for _, batch, country, period, value, source, _ in rows if value is not None], times


def _latest_days(weather):
    asked = {r["payload_id"]: r for r in weather}
    newest = {}
    for payload, day, *values, city, country, _ in brute_force.weather(weather, None):
        order = (asked[payload]["requested_at"], payload)
        if (city, country, day) not in newest or newest[city, country, day][0] < order:
            newest[city, country, day] = order, values, asked[payload]
    return newest


def _weather_mart(stat, weather, extracts):
    national, times = _national(stat)
    run = max({n[0] for n in national}, key=lambda batch: (times[batch], batch), default=None)
    index = [(c, p, v) for batch, c, p, v, _ in national if batch == run and p >= "2014"]
    named = {(c, p) for c, p, _ in index}
    last = max((e[3] for e in extracts), default=None)
    index += [(c, p, v) for c, p, v, time in extracts if time == last and p >= "2014" and (c, p) not in named]
    months = defaultdict(list)
    for (_, country, day), (_, values, _) in _latest_days(weather).items():
        if day >= "2014":
            months[country, day[:7]].append(values)
    rows = []
    for (country, period), days in months.items():
        mean, _, _, rain, snow, wind, _ = ([v for v in column if v is not None] for column in zip(*days))
        found = [v for c, p, v in index if (c, p) == (country, period)]
        rows += [(country, NAMES.get(country), int(period[:4]), int(period[5:]), fmean(mean) if mean else None, math.fsum(rain) if rain else None,
                  math.fsum(snow) if snow else None, fmean(wind) if wind else None, value) for value in found or [None]]
    return rows


def _rounded(rows):
    return Counter(tuple(float(f"{v:.7g}") if isinstance(v, float) else _norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("scale", ["odd"])
def test_refresh_takes_the_latest_good_load_of_each_source(spark, fresh_store, scale):
    _, *landed = _landed(spark, scale)
    assert _rounded(jobs.refresh_from_landed(spark, data_dir(scale)).collect()) == _rounded(_weather_mart(*landed))


def test_empty_and_failing_sources_leave_the_others_alone(spark, monkeypatch):
    landed, stat, weather, extracts = _landed(spark, "odd")
    later = max(r["requested_at"] for r in stat) + dt.timedelta(days=1)
    # Made up for the test: the newest run brings only error pages, and every weather response is fetched again.
    errors = [(10 ** 9 + i, 10 ** 9, r["provider"], r["dataset"], r["request"], later, 503, "<html>") for i, r in enumerate(stat[:40])]
    again = landed.weather.withColumn("payload_id", F.col("payload_id") + 10 ** 9).withColumn("requested_at", F.lit(later))
    newer = refresh.Landed(landed.stat.unionByName(spark.createDataFrame(errors, landed.stat.schema)), landed.weather.unionByName(again), landed.wide)

    def broken(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setitem(refresh.RUN_TABLES, "google_trends_nicotine_weekly", broken)
    monkeypatch.setattr(refresh, "FIRST_TRY", 1)
    store = TableStore(spark, tempfile.mkdtemp())
    refresh.refresh(spark, newer, store)
    got, want = (_rounded(r) for r in (store.read("mart_weather_retail").collect(), _weather_mart(stat, weather, extracts)))
    # Of two responses from one time and station the greater id counts, which fetching again keeps.
    assert {row[:4] + row[8:] for row in got} == {row[:4] + row[8:] for row in want}
    assert store.read("mart_search_weekly").count() == 0 and store.read("mart_search_regional").count() > 0


def test_changes_are_counted_as_multisets(spark):
    folder = data_dir("odd")
    landed = refresh.Landed.of(spark, folder)
    before, after = (TableStore(spark, tempfile.mkdtemp()) for _ in range(2))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in refresh.refresh_changes(spark, landed, after, lambda date: before).collect()}
    want = {}
    for name in build.MART_TABLES:
        old, new = (Counter(spark_rows(store.read(name))) for store in (before, after))
        code = after.read(name).columns.index("country_code")
        for country in {row[code] for row in old | new}:
            a, b = (Counter({row: n for row, n in rows.items() if row[code] == country}) for rows in (old, new))
            want[name, country] = (a.total(), b.total(), (a - b).total(), (b - a).total())
    assert got == want and any(row[2] or row[3] for row in want.values())


def test_nothing_landed_before_means_no_earlier_rows(spark):
    empty, full = (spark.createDataFrame(rows, "country_code string, value double") for rows in ([], [("SE", 0.1 + 0.2), ("SE", 0.3), ("NO", None)]))
    assert sorted(tuple(r)[1:] for r in refresh.changed_rows({"t": empty}, {"t": full}).collect()) == [("NO", 0, 1, 0, 1), ("SE", 0, 2, 0, 2)]
    same = full.withColumn("value", F.lit(0.3)).limit(1)
    assert refresh.changed_rows({"t": full.where("country_code = 'SE'")}, {"t": same}).collect()[0][1:] == ("SE", 2, 1, 1, 0)


def _first_of_month(time):
    start = time.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return start if start == time else (start + dt.timedelta(days=32)).replace(day=1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_index_as_of_equals_a_loop_over_dates(spark, fresh_store, scale):
    _, stat, _, extracts = _landed(spark, scale)
    national, times = _national(stat)
    known = [(times[batch], 1, c, p, v, source) for batch, c, p, v, source in national] + [(time, 0, c, p, v, "Eurostat") for c, p, v, time in extracts]
    date, last = (_first_of_month(pick(k[0] for k in known)) for pick in (min, max))
    want = []
    while date <= last:
        best = {}
        for time, rank, country, period, value, source in known:
            if time <= date and period >= "2014":
                held = best.setdefault((country, period), (rank, time, source, []))
                if (rank, time) > held[:2]:
                    best[country, period] = (rank, time, source, [value])
                elif (rank, time) == held[:2]:
                    held[3].append(value)
        want += [(date, c, p, fmean(values), source, time) for (c, p), (_, time, source, values) in best.items()]
        date = (date + dt.timedelta(days=32)).replace(day=1)
    got = [tuple(_utc(v) if isinstance(v, dt.datetime) else v for v in row) for row in jobs.retail_index_as_of(spark, data_dir(scale)).collect()]
    assert _rounded(got) == _rounded(want) and want


def test_a_value_replaced_within_a_month_never_shows(spark):
    rows = [("E", "SE", "2020-01", dt.datetime(2021, m, d, tzinfo=UTC), value, "x") for m, d, value in ((1, 1, 1.0), (1, 5, 2.0), (1, 9, 3.0), (4, 1, 4.0))]
    known = spark.createDataFrame(rows, "data_set string, country_code string, period string, known_since timestamp, retail_index double, data_source string")
    got = history.retail_index_as_of(known, "N").orderBy("as_of").collect()
    assert [(_utc(r["as_of"]).month, r["retail_index"]) for r in got] == [(1, 1.0), (2, 3.0), (3, 3.0), (4, 4.0)]
