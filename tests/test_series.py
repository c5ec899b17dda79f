"""Series joined from many requests, states of replaced tables and estimates of unpublished months, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nordstat.plans import jobs, nowcast, panels, scales, states
from nordstat.sources.store import TableStore
from tests import brute_force
from tests.conftest import data_dir
from tests.test_refresh import _landed


# -- one scale for all requests ----------------------------------------------------------
def _common_scale(rows):
    """The same fit with an unknown per request and per key, and groups found by walking the links."""
    rows = [(c, k, w, float(v), t) for c, k, w, v, t in rows]
    positive = [r for r in rows if r[3] > 0]
    names = sorted({(r[0], r[4]) for r in positive})
    keys = sorted({r[:3] for r in positive})
    request, key = ({name: i for i, name in enumerate(found)} for found in (names, keys))
    group = {name: name for name in names}
    at_key = defaultdict(set)
    for r in positive:
        at_key[r[:3]].add((r[0], r[4]))
    changed = True
    while changed:
        changed = False
        for linked in at_key.values():
            least = min(group[name] for name in linked)
            for name in linked:
                changed |= group[name] != least
                group[name] = least
    logs = np.zeros(len(names))
    for country in {name[0] for name in names}:
        own = [r for r in positive if r[0] == country]
        mine, its_keys = sorted({request[c, t] for c, _, _, _, t in own}), sorted({key[r[:3]] for r in own})
        table = np.zeros((len(own), len(mine) + len(its_keys)))
        for i, r in enumerate(own):
            table[i, mine.index(request[r[0], r[4]])] = table[i, len(mine) + its_keys.index(key[r[:3]])] = 1
        logs[mine] = np.linalg.lstsq(table, np.log([r[3] for r in own]), rcond=None)[0][:len(mine)]
    values, runs = defaultdict(list), defaultdict(set)
    for r in rows:
        if (r[0], r[4]) in request:
            values[r[:3]].append(r[3] / math.exp(logs[request[r[0], r[4]]]))
            runs[r[:3]].add(r[4])
    level = {k: fmean(v) for k, v in values.items()}
    of = {k: group[min(at_key[k])] for k in at_key}
    greatest = defaultdict(float)
    for k, name in of.items():
        greatest[name] = max(greatest[name], level[k])
    return {k: (100 * v / greatest[of[k]] if k in of else 0.0, len(runs[k])) for k, v in level.items()}


def _assert_common_scale(found, want):
    got = {(r["country_code"], r["keyword"], r["week_start"]): (r["interest"], r["runs"]) for r in found.collect()}
    assert got.keys() == want.keys()
    for key, (interest, runs) in want.items():
        assert got[key][1] == runs and got[key][0] == pytest.approx(interest, rel=1e-7, abs=1e-9), key


def _requests(spark):
    """Requests made up for the test: linked in a chain, apart, without a positive value, with repeated rows and zeros."""
    draw, rows = np.random.default_rng(5), []
    for country, number, weeks in [("SE", 1, range(0, 9)), ("SE", 2, range(7, 16)), ("SE", 3, range(15, 24)), ("SE", 4, range(30, 36)),
                                   ("SE", 5, range(0, 5)), ("FI", 1, range(0, 6)), ("FI", 2, range(3, 9))]:
        for keyword in ("snus", "Snus"):
            for week in weeks:
                value = 0 if number == 5 or week % 6 == 4 else int(draw.integers(1, 100))
                rows += [(country, keyword, dt.date(2024, 1, 7) + dt.timedelta(weeks=week), value, dt.datetime(2025, 1, number))] * int(draw.integers(1, 3))
    return spark.createDataFrame(rows, "country_code string, keyword string, week_start date, search_interest long, ingested_at timestamp")


def test_requests_are_joined_on_one_scale(spark):
    rows = _requests(spark)
    want = _common_scale([tuple(r) for r in rows.collect()])
    _assert_common_scale(scales.search_interest_common_scale(rows), want)
    tripled = rows.withColumn("search_interest", F.col("search_interest") * F.when(F.dayofmonth("ingested_at") == 2, 3).otherwise(1))
    _assert_common_scale(scales.search_interest_common_scale(tripled), want)
    assert scales.search_interest_common_scale(rows.where("false")).collect() == []


def test_landed_requests_are_joined_on_one_scale(spark):
    rows = jobs.stg_search_weekly(spark, data_dir("odd")).where("country_code IN ('SE', 'CH', 'AT')").select(
        "country_code", "keyword", "week_start", "search_interest", "ingested_at")
    want = _common_scale([tuple(r) for r in rows.collect()])
    _assert_common_scale(jobs.search_interest_common_scale(spark, data_dir("odd")).where("country_code IN ('SE', 'CH', 'AT')"), want)


# -- states of replaced tables -------------------------------------------------------------
def _history(stat):
    """Replace each table load by load and note when a figure changes."""
    times = {}
    for r in stat:
        times[r["batch_id"]] = min(times.get(r["batch_id"], r["requested_at"]), r["requested_at"])
    national = [r for job in (brute_force.retail_se, brute_force.retail_no, brute_force.retail_dk, brute_force.retail_fi) for r in job(stat, None)]
    tables = {"national_stats_retail_trade": [(r[1], r[2], r[3], r[4]) for r in national],
              "eurostat_consumer_confidence": [(r[1], r[2], r[3], r[-2]) for r in brute_force.confidence(stat, None)],
              "eurostat_individuals_buying_online": [(r[1], r[3], r[4], r[-2]) for r in brute_force.buying_online(stat, None)]}
    found = set()
    for name, rows in tables.items():
        loads = defaultdict(lambda: defaultdict(list))
        for batch, country, period, value in rows:
            loads[batch][country, str(period)].append(value)
        last = {}
        for batch in loads:
            last[times[batch]] = max(last.get(times[batch], batch), batch)
        state = {}
        for time, batch in sorted(last.items()):
            new = {figure: fmean(known) if (known := [v for v in values if v is not None]) else None for figure, values in loads[batch].items()}
            for figure in [f for f in state if f not in new or new[f] != state[f][0]]:
                value, since = state.pop(figure)
                found.add((name, *figure, value, since, time))
            for figure, value in new.items():
                state.setdefault(figure, (value, time))
        found |= {(name, *figure, value, since, None) for figure, (value, since) in state.items()}
    return found


def _utc(time):
    return time and time.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _stretches(rows):
    found = [(*r[:4], _utc(r[4]), _utc(r[5])) for r in rows.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_grows_by_load_and_equals_one_pass(spark, scale, tmp_path):
    landed, stat, _, _ = _landed(spark, scale)
    want = {(*r[:4], _utc(r[4]), _utc(r[5])) for r in _history(stat)}
    store = TableStore(spark, f"{tmp_path}/grown")
    times = sorted({r["requested_at"] for r in stat})
    middle = times[len(times) // 2]
    runs = defaultdict(list)
    for r in stat:
        runs[r["batch_id"]].append(r["requested_at"])
    early = [batch for batch, asked in runs.items() if min(asked) < middle]
    states.raw_table_history(spark, landed.stat.where(F.col("batch_id").isin(early)), store)
    assert _stretches(states.raw_table_history(spark, landed.stat, store)) == want
    assert store.read(states.RUNS).select("part").distinct().count() == 2
    # Without new runs nothing is written; a run that turns up late starts the history anew.
    assert _stretches(states.raw_table_history(spark, landed.stat, store)) == want
    assert store.read(states.RUNS).select("part").distinct().count() == 2
    late = TableStore(spark, f"{tmp_path}/late")
    states.raw_table_history(spark, landed.stat.where(~F.col("batch_id").isin(early)), late)
    assert _stretches(states.raw_table_history(spark, landed.stat, late)) == want


# -- unpublished months ----------------------------------------------------------------------
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimates_beat_last_year_and_use_the_past_only(spark, scale):
    rebased = spark.createDataFrame(jobs.retail_index_rebased(spark, data_dir(scale)).toPandas())
    panel = spark.createDataFrame(jobs.country_month_panel(spark, data_dir(scale)).toPandas())
    index = {tuple(r)[:3]: r[3] for r in rebased.groupBy(*panels.MONTH).agg(F.avg("rebased_index")).collect()}
    found = {tuple(r)[:3]: (r["rebased_index"], r["estimate"]) for r in nowcast.retail_nowcast(rebased, panel).collect()}
    last = max((r["year"], r["month"]) for r in panel.collect())
    want = set()
    for country in {key[0] for key in index}:
        known = sorted(key for key in index if key[0] == country)
        want |= set(known[-24:])
        year, month = known[-1][1:]
        while (year, month) < last:
            year, month = (year, month + 1) if month < 12 else (year + 1, 1)
            want.add((country, year, month))
    assert found.keys() == want
    off = [(abs(value - guess), abs(value - index[c, y - 1, m])) for (c, y, m), (value, guess) in found.items() if value is not None and (c, y - 1, m) in index]
    assert fmean(model for model, _ in off) <= fmean(repeated for _, repeated in off)
    changed = rebased.withColumn("rebased_index", F.when((F.col("country_code") == "SE") & (F.col("year") == last[0] - 1) & (F.col("month") == 6), 500.0)
                                 .otherwise(F.col("rebased_index")))
    again = {tuple(r)[:3]: r["estimate"] for r in nowcast.retail_nowcast(changed, panel).collect()}
    moved = {key for key, (_, guess) in found.items() if again[key] != guess}
    assert moved and all(key[0] == "SE" and key[1:] > (last[0] - 1, 6) for key in moved)


def test_estimates_of_short_series():
    nothing = np.full((4, 6), np.nan)
    assert np.isnan(nowcast.estimates(np.array([np.nan, 100.0]), nothing[:2])).all()
    found = nowcast.estimates(np.array([100.0, np.nan, 100.0, np.nan]), nothing)
    assert np.isnan(found[0]) and found[1:] == pytest.approx([100.0] * 3)


def test_many_requests_of_one_country_share_a_scale(spark):
    # A table with a cell per pair of these requests would take 13 GB.
    held = spark.range(200_000).selectExpr("id % 40000 AS request", "pmod(xxhash64(id), 25000) AS key").distinct()
    rows = held.selectExpr("'SE' AS country_code", "concat('term ', key % 100) AS keyword", "date_add(date'2015-01-04', int(key div 100) * 7) AS week_start",
                           "(1 + key % 50) * (1 + request % 7) / 10 AS search_interest", "timestamp_seconds(request) AS ingested_at")
    found = scales.search_interest_common_scale(rows).selectExpr("keyword", "week_start", "interest", "runs").toPandas()
    key = found["keyword"].str[5:].astype(int) + 100 * ((pd.to_datetime(found["week_start"]) - pd.Timestamp("2015-01-04")).dt.days // 7)
    assert len(found) > 24_000 and np.allclose(found["interest"], 2 * (1 + key % 50), rtol=1e-9) and found["runs"].sum() == held.count()
