"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from nordstat.session import STORE_ROOT_CONF, ensure_checkpoint_dir, local_session

TABLES = ("weather_daily", "weather_payloads", "stat_payloads", "eurostat_wide", "search_weekly",
          "search_regional", "top_terms", "eurostat_retail", "national_retail",
          "consumer_confidence", "buying_online", "nicotine_survey", "eurostat_online_purchase_frequency")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nordstat-tests-")
    session = local_session("nordstat-tests", cores=4, shuffle_partitions=4, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        STORE_ROOT_CONF: os.path.join(scratch, "store"),
    })
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_store(spark):
    """Point the session's table store at a new empty folder for one test."""
    previous = spark.conf.get(STORE_ROOT_CONF)
    root = tempfile.mkdtemp(prefix="nordstat-store-")
    spark.conf.set(STORE_ROOT_CONF, root)
    yield root
    spark.conf.set(STORE_ROOT_CONF, previous)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False):
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = spark_rows(df)
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)} rows)"
