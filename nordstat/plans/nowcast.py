"""Estimates of the retail index for months that are not yet published.

A country's figures are one row per month, so a task can hold all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.functions import nan_to_null
from nordstat.plans.panels import MONTH

SHOWN = 24
OTHERS = ["confidence_value", "avg_temp_c", "total_precipitation_mm", "snus_interest", "pouch_interest", "online_buying_pct"]


def recent_level(index: np.ndarray, over: int = 3) -> np.ndarray:
    """For each month, the median of the last ``over`` known values up to it; NaN before the first."""
    known = pd.Series(index).dropna()
    return known.rolling(over, min_periods=1).median().reindex(range(len(index))).ffill().to_numpy()


def _earlier(values: np.ndarray, months: int) -> np.ndarray:
    return np.concatenate([np.full(min(months, len(values)), np.nan), values[:max(len(values) - months, 0)]])


def guesses(index: np.ndarray, others: np.ndarray, at: int, ridge: float = 10.0) -> list[float]:
    """Three estimates of month ``at`` from the index before that month and the other figures up to it.

    These are the latest level, the value a year ago, and the latest level
    corrected by a ridge regression. That sees the value a year ago, the step
    that followed the same months a year ago, and how far each other figure lies
    from its mean over the year before. It learns from earlier months, taken as
    far ahead of their latest known value as ``at`` is. All are NaN if no earlier value is known.
    """
    known = np.flatnonzero(~np.isnan(index[:at]))
    if not len(known):
        return [np.nan] * 3
    ahead, index = at - int(known[-1]), np.append(index[:at], np.nan)
    start, year_ago = _earlier(recent_level(index), ahead), _earlier(index, 12)
    usual = pd.DataFrame(others[:at + 1]).rolling(12, min_periods=3).mean().shift(1).to_numpy()
    table = np.nan_to_num(np.column_stack([year_ago - start, year_ago - _earlier(start, 12), others[:at + 1] - usual]))
    level, corrected = float(start[at]), float(start[at])
    learned = np.flatnonzero(~np.isnan(index - start))
    if len(learned):
        spread = table[learned].std(axis=0)
        table = table[:, spread > 1e-9] / spread[spread > 1e-9]
        # Single wrong figures are common in first releases and must not steer the regression.
        step = index[learned] - start[learned]
        step = np.clip(step, *np.quantile(step, [0.05, 0.95]))
        used = table[learned]
        corrected += float(table[at] @ np.linalg.solve(used.T @ used + ridge * np.eye(used.shape[1]), used.T @ step))
    return [level, level if np.isnan(year_ago[at]) else float(year_ago[at]), corrected]


def estimates(index: np.ndarray, others: np.ndarray, judged: int = 36) -> np.ndarray:
    """One estimate per month: the guesses, weighted by how near each came in the last ``judged`` known months before."""
    made = np.array([guesses(index, others, at) for at in range(len(index))])
    errors = np.abs(made - index[:, None])
    found = np.full(len(index), np.nan)
    for at in range(len(index)):
        past = errors[:at][~np.isnan(errors[:at, 0])][-judged:]
        weights = 1 / (past.mean(axis=0) + 1e-6) ** 2 if len(past) else np.ones(3)
        found[at] = made[at] @ weights / weights.sum()
    return found


def retail_nowcast(rebased: DataFrame, panel: DataFrame, shown: int = SHOWN) -> DataFrame:
    """The retail index beside its estimate, for the last ``shown`` published months of a country and all later ones.

    ``rebased`` is the index on one base year and ``panel`` has the other
    monthly figures; rows without a month are left out. An estimate uses the index of
    earlier months only. Countries without any index have no rows.
    """
    monthly = rebased.where("month BETWEEN 1 AND 12").groupBy(*MONTH).agg(F.avg(nan_to_null("rebased_index")).alias("rebased_index"))
    known = panel.where("month BETWEEN 1 AND 12").select(*MONTH, *OTHERS)
    last = known.agg(F.max(F.col("year") * 12 + F.col("month") - 1)).first()[0]

    def estimated(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.set_index(rows["year"] * 12 + rows["month"] - 1).sort_index()
        published = rows.index[rows["rebased_index"].notna()]
        if not len(published):
            return pd.DataFrame({"country_code": [], "year": [], "month": [], "rebased_index": [], "estimate": []})
        months = np.arange(rows.index[0], max(published[-1], published[-1] if last is None else last) + 1)
        rows = rows.reindex(months)
        index = rows["rebased_index"].to_numpy(float)
        found = pd.DataFrame({"country_code": rows["country_code"].dropna().iloc[0], "year": months // 12, "month": months % 12 + 1,
                              "rebased_index": index, "estimate": estimates(index, rows[OTHERS].to_numpy(float))})
        return found[np.isin(months, published[-shown:]) | (months > published[-1])]

    found = monthly.join(known, MONTH, "full_outer").groupBy("country_code").applyInPandas(
        estimated, "country_code string, year bigint, month bigint, rebased_index double, estimate double")
    return found.withColumns({name: nan_to_null(name) for name in ("rebased_index", "estimate")})
