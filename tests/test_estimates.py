"""Area weights, monthly paths, breaks of level and misspelt terms, against plain Python."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import defaultdict
from functools import cache
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from nordstat.plans import estimates, jobs, refresh
from tests.conftest import data_dir
from tests.test_refresh import _landed, _latest_days, _rounded


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_area_counts_once(spark, scale):
    landed, _, weather, _ = _landed(spark, scale)
    cells = defaultdict(list)
    for (_, country, day), (_, values, place) in _latest_days(weather).items():
        if day >= "2014":
            cells[country, day, math.floor(place["latitude"]), math.floor(place["longitude"])].append([values[i] for i in (0, 3, 4, 5)])
    days = defaultdict(list)
    for (country, day, south, _), stations in cells.items():
        means = [fmean(known) if (known := [v for v in column if v is not None]) else None for column in zip(*stations)]
        days[country, day].append((math.cos(math.radians(south + 0.5)), means))
    months = defaultdict(list)
    for (country, day), found in days.items():
        months[country, day[:7]].append([
            math.fsum(w * m[i] for w, m in found if m[i] is not None) / total if (total := sum(w for w, m in found if m[i] is not None)) else None
            for i in range(4)])
    want = []
    for (country, month), rows in months.items():
        temp, rain, snow, wind = ([v for v in column if v is not None] for column in zip(*rows))
        want.append((country, int(month[:4]), int(month[5:]), fmean(temp) if temp else None, math.fsum(rain) if rain else None,
                     math.fsum(snow) if snow else None, fmean(wind) if wind else None))
    assert _rounded(jobs.country_weather_weighted(spark, data_dir(scale)).collect()) == _rounded(want)
    twice = landed.weather.unionByName(landed.weather.withColumns({"city": F.concat("city", F.lit(" II")), "payload_id": F.col("payload_id") + 10 ** 9}))
    assert _rounded(estimates.country_weather_weighted(refresh.latest_days(twice)).collect()) == _rounded(want)


@pytest.mark.parametrize("years", [[2020], [2014, 2015, 2016, 2019], [2001, 2009]])
def test_monthly_path_is_the_smoothest_with_these_means(years):
    draw = np.random.default_rng(3)
    years, means = np.array(years), draw.uniform(10, 90, len(years))
    path = estimates.smooth_months(years, means)
    at = [slice(12 * (y - years[0]), 12 * (y - years[0]) + 12) for y in years]
    assert np.allclose([path[s].mean() for s in at], means, atol=1e-9)
    for _ in range(200):
        other = path + draw.normal(size=len(path)) * draw.choice([1e-3, 1])
        for s, mean in zip(at, means):
            other[s] += mean - other[s].mean()
        assert (np.diff(other) ** 2).sum() >= (np.diff(path) ** 2).sum() - 1e-9
    assert np.allclose(estimates.smooth_months(years, means + 5), path + 5)
    assert (estimates.smooth_months(years, np.full(len(years), 33.3)) == 33.3).all()


def test_online_buying_has_every_month(spark):
    rows = jobs.online_buying_monthly(spark, data_dir("odd")).collect()
    by_year = defaultdict(list)
    for r in rows:
        by_year[r["country_code"], r["year"], r["yearly_pct"]].append(r["online_buying_pct"])
    assert rows and all(len(months) == 12 and (year[2] is None or abs(fmean(months) - year[2]) < 1e-9) for year, months in by_year.items())
    assert {k[:2]: k[2] for k in by_year if k[2] is not None} == pytest.approx({(r[0], r[1]): r[2] for r in jobs.stg_buying_online(
        spark, data_dir("odd")).groupBy("country_code", "year").agg(F.avg("ecommerce_pct")).collect()})


def _naive_ends(values):
    splits = []
    for a in range(8, len(values) - 7):
        left, right = values[:a], values[a:]
        p, q = fmean(left), fmean(right)
        spread = sum((v - p) ** 2 for v in left) + sum((v - q) ** 2 for v in right)
        splits.append((a * len(right) / len(values) * (p - q) ** 2, -a, spread / (len(values) - 2)))
    if not splits or max(splits)[0] <= 25 * max(splits)[2]:
        return [len(values)]
    cut = -max(splits)[1]
    return _naive_ends(values[:cut]) + [cut + end for end in _naive_ends(values[cut:])]


def test_breaks_are_found_where_levels_move():
    draw = random.Random(11)
    for _ in range(40):
        values = [level + draw.randrange(8) for level in draw.choices([10, 20, 50], k=draw.randrange(1, 5)) for _ in range(draw.randrange(3, 60))]
        assert estimates.level_ends(np.array(values, dtype=float)) == _naive_ends(values)
    assert estimates.level_ends(np.array([10.0] * 30 + [40.0] * 20)) == [30, 50]
    assert estimates.level_ends(np.full(200, 100 / 3)) == [200]


def test_stretches_cover_the_latest_run(spark):
    weekly = jobs.stg_search_weekly(spark, data_dir("sf0.01")).toPandas()
    got = defaultdict(list)
    for r in jobs.search_interest_breaks(spark, data_dir("sf0.01")).orderBy("start_week").collect():
        got[r["country_code"], r["keyword"]].append(tuple(r[2:]))
    assert len(got) == weekly.groupby(["country_code", "keyword"]).ngroups
    for (country, keyword), rows in weekly.groupby(["country_code", "keyword"]):
        run = rows[rows["ingested_at"] == rows["ingested_at"].max()].groupby("week_start")["search_interest"].mean()
        values, start, before = run.tolist(), 0, None
        for (first, last, weeks, level, shift), end in zip(got[country, keyword], _naive_ends(values), strict=True):
            assert (first, last, weeks) == (run.index[start], run.index[end - 1], end - start) and level == pytest.approx(fmean(values[start:end]))
            assert shift is None if before is None else shift == pytest.approx(level - before)
            start, before = end, level


@cache
def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_terms_near_a_keyword_are_found(spark, scale):
    keywords = {"snus": "Snus", "nuuska": "Snus", "nikotinpåsar": "Nicotine Pouches", "nikotinposer": "Nicotine Pouches",
                "nikotiinipussit": "Nicotine Pouches", "zyn": "Nicotine Pouches"}
    found = defaultdict(lambda: (0, set(), []))
    for r in jobs.stg_top_terms(spark, data_dir(scale)).collect():
        term = " ".join(unicodedata.normalize("NFC", r["term"] or "").split())
        for category in {c for k, c in keywords.items() if any(_distance(w, k) <= len(k) // 5 for w in term.split(" "))}:
            n, weeks, ranks = found[r["country_code"], category, term]
            found[r["country_code"], category, term] = n + 1, weeks | {r["week"]}, ranks + [r["rank"]]
    want = {(*key, n, len(weeks), min(ranks, key=lambda x: (x is None, x))) for key, (n, weeks, ranks) in found.items()}
    assert set(map(tuple, jobs.top_terms_by_product(spark, data_dir(scale)).collect())) == want and want
