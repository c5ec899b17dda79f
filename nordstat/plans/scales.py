"""One scale for search interest that was fetched in many requests.

Each request puts its own peak at 100, so its figures can only be compared with
those of another request through weeks that both have.

The scales solve a system of linear equations with one unknown per request. Its
matrix has an entry per pair of linked requests, so it is never built: conjugate
gradients only need its product with a vector, and that is a sum over the values.
One number per request passes through the driver at each step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.operators.layout import deal_rows

KEY = ["country_code", "keyword", "week_start"]
# Steps go on until logarithms of scales move by less than this.
PRECISION = 1e-13


class Held(NamedTuple):
    """The positive values of some keys: number of the request, how many, mean logarithm, and place of the key."""

    request: np.ndarray
    times: np.ndarray
    log: np.ndarray
    key: np.ndarray

    def above_mean(self, value: np.ndarray) -> np.ndarray:
        """How far each value lies above the mean of its key, times its weight."""
        mean = np.bincount(self.key, self.times * value) / np.bincount(self.key, self.times)
        return self.times * (value - mean[self.key])


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[Held]:
    for batch in batches:
        if len(batch):
            yield Held(*(batch[name].flatten().to_numpy() for name in ("requests", "times", "logs")),
                       np.repeat(np.arange(len(batch)), batch["requests"].value_lengths().to_numpy()))


def _sum_per_request(shared: DataFrame, count: int, part: Callable[[Held], np.ndarray]) -> np.ndarray:
    """The sum of ``part``, which gives a number for every value, over the values of each request."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count)
        for held in _held(batches):
            total += np.bincount(held.request, part(held), count)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"request": found, "total": total[found]})

    sums = shared.mapInArrow(add_up, "request long, total double").groupBy("request").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(count)
    result[sums["request"].to_numpy()] = sums["total"].to_numpy()
    return result


def _linked_groups(shared: DataFrame, count: int) -> np.ndarray:
    """The first request that each request is linked to, directly or through others."""
    group = np.arange(count)
    while True:
        known = shared.sparkSession.sparkContext.broadcast(group)

        def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = known.value.copy()
            for held in _held(batches):
                least = np.full(held.key[-1] + 1, count)
                np.minimum.at(least, held.key, found[held.request])
                np.minimum.at(found, held.request, least[held.key])
            changed = np.flatnonzero(found < known.value)
            yield pa.RecordBatch.from_pydict({"request": changed, "first": found[changed]})

        moved = shared.mapInArrow(lower, "request long, first long").groupBy("request").agg(F.min("first").alias("first")).toArrow()
        known.destroy()
        if not len(moved):
            return group
        request, first = moved["request"].to_numpy(), moved["first"].to_numpy()
        # The whole group of a request moves with it.
        group = group.copy()
        np.minimum.at(group, group[request], first)
        np.minimum.at(group, request, first)
        while (group[group] != group).any():
            group = group[group]


def _log_scales(shared: DataFrame, group: np.ndarray) -> np.ndarray:
    """The logarithm of each request's scale, by conjugate gradients that run in all groups at once."""
    count = len(group)

    def per_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group, values, count)

    def centred(values: np.ndarray) -> np.ndarray:
        # Exact sums over a group are zero, as a factor common to all its scales changes nothing.
        return values - (per_group(values) / np.maximum(per_group(np.ones(count)), 1))[group]

    own = _sum_per_request(shared, count, lambda held: held.times * (1 - held.times / np.bincount(held.key, held.times)[held.key]))
    own[own <= 0] = 1
    rest = centred(_sum_per_request(shared, count, lambda held: held.above_mean(held.log)))
    scales, step = np.zeros(count), rest / own
    size = per_group(rest * step)
    while (active := size > PRECISION ** 2 * per_group(own)).any():
        step[~active[group]] = 0
        known = shared.sparkSession.sparkContext.broadcast(step)
        product = centred(_sum_per_request(shared, count, lambda held: held.above_mean(known.value[held.request])))
        known.destroy()
        length = np.divide(size, per_group(step * product), out=np.zeros(count), where=active)[group]
        scales += length * step
        rest = rest - length * product
        before, size = size, per_group(rest * rest / own)
        step = rest / own + np.divide(size, before, out=np.zeros(count), where=active)[group] * step
    return scales


def request_scales(rows: DataFrame) -> DataFrame:
    """``log_scale`` and ``group`` of each request with a positive value; ``request`` is its time in microseconds.

    The scales fit all positive values best, in least squares of their logarithms.
    """
    spark, positive = rows.sparkSession, rows.where("search_interest > 0")
    requests = positive.select("country_code", "request").distinct().dropna().orderBy("country_code", "request").toArrow()
    numbers = requests.append_column("number", pa.array(np.arange(len(requests))))
    # Both groupings contain the key, so the rows are shuffled once.
    shared = (deal_rows(positive, *KEY).join(F.broadcast(spark.createDataFrame(numbers)), ["country_code", "request"])
              .groupBy(*KEY, "number").agg(F.count("*").cast("double").alias("n"), F.avg(F.ln("search_interest")).alias("log"))
              .groupBy(*KEY).agg(F.collect_list(F.struct("number", "n", "log")).alias("held"))
              # Values that only one request has say nothing about its scale.
              .where(F.size("held") > 1)
              .select(F.col("held.number").alias("requests"), F.col("held.n").alias("times"), F.col("held.log").alias("logs"))).persist()
    group = _linked_groups(shared, len(requests))
    scales = _log_scales(shared, group)
    shared.unpersist()
    return spark.createDataFrame(requests.append_column("log_scale", pa.array(scales)).append_column("group", pa.array(group)))


def search_interest_common_scale(stg_search_weekly: DataFrame) -> DataFrame:
    """All requests of a country as one weekly series per keyword; the greatest value of each linked group is 100.

    Requests without a positive value are left out. A week with zeros only is 0.
    """
    rows = stg_search_weekly.select(*KEY, "search_interest", F.unix_micros("ingested_at").alias("request"))
    scaled = deal_rows(rows, *KEY).join(F.broadcast(request_scales(rows)), ["country_code", "request"])
    levels = scaled.groupBy(*KEY).agg(
        F.avg(F.col("search_interest") * F.exp(-F.col("log_scale"))).alias("level"), F.count_distinct("request").alias("runs"),
        F.min(F.when(F.col("search_interest") > 0, F.col("group"))).alias("group"))
    greatest = levels.where("group IS NOT NULL").groupBy("country_code", "group").agg(F.max("level").alias("greatest"))
    return levels.join(greatest, ["country_code", "group"], "left").select(
        *KEY, F.coalesce(100 * F.col("level") / F.col("greatest"), F.lit(0.0)).alias("interest"), "runs")
