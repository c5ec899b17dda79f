"""Monthly and area-weighted figures estimated from coarser or uneven ones, and lasting changes of level.

Series of one country or keyword are short (years, months or weeks), so a task
can hold a whole one; Spark deals the series out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.functions import nan_to_null
from nordstat.lookups import FIRST_YEAR


# -- weather by area -------------------------------------------------------------------
def country_weather_weighted(days: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Monthly weather per country in which every area counts once, however many stations it has.

    ``days`` has one row per station and day with the station's place. Stations
    are averaged in cells of one degree, then cells by the cosine of their middle
    latitude, as cells get narrower towards the pole. A month adds or averages
    these daily values; NULLs are skipped throughout.
    """
    measures = {"temp": "temperature_2m_mean", "rain": "precipitation_sum", "snow": "snowfall_sum", "wind": "wind_speed_10m_max"}
    recent = days.where(F.col("date") >= f"{first_year}-01-01")
    cells = recent.groupBy("country_code", "date", F.floor("latitude").alias("south"), F.floor("longitude").alias("west")).agg(
        *[F.avg(nan_to_null(column)).alias(name) for name, column in measures.items()])
    width = F.cos(F.radians(F.col("south") + 0.5))
    daily = cells.groupBy("country_code", F.col("date").cast("date").alias("day")).agg(
        *[(F.sum(F.col(m) * width) / F.sum(F.when(F.col(m).isNotNull(), width))).alias(m) for m in measures])
    return daily.groupBy("country_code", F.year("day").cast("bigint").alias("year"), F.month("day").cast("bigint").alias("month")).agg(
        F.avg("temp").alias("avg_temp_c"), F.sum("rain").alias("total_precipitation_mm"), F.sum("snow").alias("total_snowfall_cm"),
        F.avg("wind").alias("avg_wind_speed"))


# -- years to months ---------------------------------------------------------------------
def smooth_months(years: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The smoothest path over all months from the first to the last year that keeps the yearly means.

    It has the least sum of squared steps from month to month. ``years`` ascends
    without repeats; years in between may be missing and set no condition.
    """
    months = 12 * int(years[-1] - years[0] + 1)
    # Steps between months are added up, so the path solves one linear system with a condition per year.
    steps = np.diff(np.eye(months), axis=0)
    keep = np.zeros((len(years), months))
    for row, year in enumerate(years - years[0]):
        keep[row, 12 * year:12 * year + 12] = 1 / 12
    system = np.block([[steps.T @ steps, keep.T], [keep, np.zeros((len(years), len(years)))]])
    middle = means.mean()
    return middle + np.linalg.solve(system, np.concatenate([np.zeros(months), means - middle]))[:months]


def online_buying_monthly(stg_buying: DataFrame) -> DataFrame:
    """Yearly online-buying shares as a smooth monthly series per country."""
    yearly = stg_buying.groupBy("country_code", "year").agg(F.avg("ecommerce_pct").alias("yearly_pct"))

    def spread(known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("year")
        years = np.arange(known["year"].iloc[0], known["year"].iloc[-1] + 1)
        path = smooth_months(known["year"].to_numpy(), known["yearly_pct"].to_numpy())
        return pd.DataFrame({"country_code": known["country_code"].iloc[0], "year": np.repeat(years, 12), "month": np.tile(np.arange(1, 13), len(years)),
                             "online_buying_pct": path}).merge(known[["year", "yearly_pct"]], on="year", how="left")

    found = yearly.groupBy("country_code").applyInPandas(
        spread, "country_code string, year bigint, month bigint, online_buying_pct double, yearly_pct double")
    return found.withColumn("yearly_pct", nan_to_null("yearly_pct"))


# -- lasting changes of level --------------------------------------------------------------
def level_ends(values: np.ndarray, least: int = 8, strength: float = 25.0) -> list[int]:
    """Where each stretch of constant level ends, by splitting at the strongest change again and again.

    Splitting n values into a and b with means p and q has the strength
    a * b / n * (p - q) ** 2. It is a break if that exceeds ``strength`` times the
    variance left within both sides, each of at least ``least`` values.
    """
    n = len(values)
    cuts = np.arange(least, n - least + 1)
    if not len(cuts):
        return [n]
    centred = values - values.mean()
    sums = np.cumsum(centred)[cuts - 1]
    # With the mean at zero, both sides' sums are opposite, which leaves this form.
    gains = sums ** 2 * n / (cuts * (n - cuts))
    total = float(centred @ centred)
    rounding = 1e-12 * max(1.0, float(values @ values))
    # Of splits that are equal but for rounding, the earliest counts.
    at = int(np.argmax(gains >= gains.max() * (1 - 1e-12)))
    if gains[at] <= rounding or gains[at] <= strength * max(total - gains[at], 0.0) / (n - 2):
        return [n]
    cut = int(cuts[at])
    return level_ends(values[:cut], least, strength) + [cut + end for end in level_ends(values[cut:], least, strength)]


def search_interest_breaks(stg_search_weekly: DataFrame) -> DataFrame:
    """Stretches of constant search interest per country and keyword, over the latest run that has the keyword."""
    series = ["country_code", "keyword"]
    latest = stg_search_weekly.groupBy(*series).agg(F.max("ingested_at").alias("ingested_at"))
    weekly = stg_search_weekly.join(latest, [*series, "ingested_at"]).groupBy(*series, "week_start").agg(F.avg("search_interest").alias("interest"))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start")
        weeks, values = rows["week_start"].to_numpy(), rows["interest"].to_numpy()
        ends = np.array(level_ends(values))
        starts = np.concatenate([[0], ends[:-1]])
        levels = np.array([values[start:end].mean() for start, end in zip(starts, ends)])
        return pd.DataFrame({"country_code": rows["country_code"].iloc[0], "keyword": rows["keyword"].iloc[0], "start_week": weeks[starts],
                             "end_week": weeks[ends - 1], "weeks": ends - starts, "level": levels, "shift": np.diff(levels, prepend=np.nan)})

    found = weekly.groupBy(*series).applyInPandas(
        stretches, "country_code string, keyword string, start_week date, end_week date, weeks bigint, level double, shift double")
    return found.withColumn("shift", nan_to_null("shift"))
