"""Atomic replacement: readers see old or new rows, failed and empty loads keep the old table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nordstat.sources.store import TableStore


@pytest.fixture()
def store(spark, fresh_store):
    return TableStore(spark, fresh_store)


def test_replace_rows_and_schema(spark, store):
    store.write(spark.range(3), "t")
    result = store.write(spark.range(5).withColumn("x", F.lit("a")), "t")
    assert result.written and result.rows == 5
    assert store.read("t").columns == ["id", "x"] and store.read("t").count() == 5


def test_failed_load_keeps_previous_rows(spark, store):
    store.write(spark.range(4), "t")
    failing = spark.range(10).withColumn("boom", F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3]
    leftovers = [d for d in os.listdir(os.path.join(store.root, "t")) if d.startswith("v")]
    assert len(leftovers) == 1


def test_empty_load_with_skip_keeps_previous_rows(spark, store):
    store.write(spark.range(2), "t")
    result = store.write(spark.range(0), "t", skip_empty=True)
    assert not result.written and result.rows == 0
    assert store.read("t").count() == 2
    assert store.write(spark.range(0), "t").written
    assert store.read("t").count() == 0


def test_uncommitted_version_is_invisible(spark, store):
    store.write(spark.range(3), "t")
    spark.range(100).write.parquet(os.path.join(store.root, "t", "v9999999999-deadbeef"))
    assert store.read("t").count() == 3
    store.write(spark.range(7), "t")
    assert store.read("t").count() == 7


def test_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
