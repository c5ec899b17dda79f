"""Landed input in odd but valid forms: JSON bodies, cubes, frames, tables of several files."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from nordstat.operators.payloads import body_is_json
from nordstat.plans import ingest, jobs, staging
from nordstat.sources.store import TableStore
from nordstat.sources.tables import read_table, read_wide
from nordstat.streaming import incremental
from tests.conftest import data_dir, spark_rows

# Bodies made up for the test, and whether each is one complete JSON value.
BODIES = [('{"a":1}\n', True), ('\t[1, 2]\r\n', True), ('{"a":1,"a":2}', True), ("1", True), ('{"a":"it\'s"}', True),
          ('{"a":"x \\" \' y"}', True), ('"text"', True), ('{"a":1}{"b":2}', False), ('{"a":1}}', False), ("1 x", False),
          ("{'a':1}", False), ('{"a":\'b\'}', False), ('{"a":', False), ("", False), ("<html>", False), ("[1],[2]", False),
          (None, False)]


def test_body_is_one_json_value(spark):
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(BODIES)], "i int, body string")
    got = {row[0]: row[1] for row in df.select("i", body_is_json("body")).collect()}
    assert got == {i: valid for i, (_, valid) in enumerate(BODIES)}


def test_long_body_is_valid(spark):
    df = spark.range(1).select(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 140 * 2 ** 20), F.lit('"}')).alias("body"))
    assert df.select(body_is_json("body")).first()[0]


def _payloads(spark, *rows):
    """Payloads made up for the test: (provider, dataset, request, body)."""
    return spark.createDataFrame([(i, 1, *row, 200) for i, row in enumerate(rows)],
                                 "payload_id long, batch_id long, provider string, dataset string, request string, "
                                 "body string, status long")


def _series(index: dict, values: list, size=None) -> str:
    return json.dumps({"id": ["Tid"], "size": [size or len(index)], "value": values,
                       "dimension": {"Tid": {"category": {"index": index}}}})


def test_series_index_may_have_gaps(spark):
    rows = ingest.ingest_retail_no(_payloads(spark, ("ssb", "07129", "", _series({"2020M02": 2, "2020M01": 0}, [1.5, 2.5])))).rows
    assert sorted(r[:2] for r in rows.select("period", "index_value").collect()) == [("2020M01", 1.5), ("2020M02", 2.5)]


def test_overflowing_cube_and_object_as_list_are_rejected_alone(spark):
    huge = json.dumps({"id": ["geo", "time"], "size": [2 ** 62, 2 ** 62], "value": {"0": 1.0}, "dimension": {
        "geo": {"category": {"index": {"SE": 0}}}, "time": {"category": {"index": {"2020": 0}}}}})
    payloads = _payloads(spark, ("eurostat", "ei_bsco_m", "", huge), ("statfin", "vkm", "list", '{"error":"x"}'))
    assert [r["reason"] for r in ingest.ingest_confidence(payloads).rejects.collect()] == ["bad_shape"]
    assert [r["reason"] for r in ingest.ingest_retail_fi(payloads).rejects.collect()] == ["bad_shape"]


def test_weekly_interest_written_as_decimal(spark):
    body = json.dumps({"columns": ["date", "snus", "isPartial"], "data": [["2020-01-05", "50.0", False]]})
    rows = ingest.ingest_search_weekly(_payloads(spark, ("trends", "interest_over_time", "geo=SE", body))).rows
    assert [r["search_interest"] for r in rows.collect()] == [50]


def test_terms_are_lower_cased_letter_by_letter(spark):
    raw = spark.createDataFrame([("2024-01-01", "SE", "İX ΟΣ", 1, 1)],
                                "week string, country_code string, term string, rank long, score long")
    assert staging.stg_top_terms(raw.withColumn("ingested_at", F.current_timestamp())).first()["term"] == "ix οσ"


def test_wide_extracts_keep_every_month(spark):
    folder = tempfile.mkdtemp(prefix="nordstat-wide-")
    for k, month in enumerate(("m2020_01", "m2020_02")):
        spark.createDataFrame([("d", 1.0)], f"dataset string, {month} double").write.parquet(f"{folder}/eurostat_wide-{k}.parquet")
    assert {"m2020_01", "m2020_02"} <= set(read_wide(spark, folder).columns)


def test_failed_load_returns_the_stored_table(spark, fresh_store):
    folder = tempfile.mkdtemp(prefix="nordstat-landing-")
    shutil.copyfile(os.path.join(data_dir(), "stat_payloads.parquet"), os.path.join(folder, "stat_payloads.parquet"))
    before = jobs.safe_overwrite_load(spark, folder).count()
    read_table(spark, data_dir(), "stat_payloads").limit(0).write.mode("overwrite").parquet(f"{folder}/stat_payloads.parquet")
    assert before > 0 and jobs.safe_overwrite_load(spark, folder).count() == before


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_and_batch_read_a_folder_and_its_deliveries(spark, fresh_store, parts):
    folder = tempfile.mkdtemp(prefix="nordstat-landing-")
    daily = read_table(spark, data_dir("sf0.001"), "weather_daily")
    daily.repartition(parts).write.parquet(f"{folder}/weather_daily.parquet")
    once = spark_rows(jobs.stream_weather_monthly(spark, folder))
    assert len(once) > 0
    daily.write.parquet(f"{folder}/weather_daily-0001.parquet")
    assert jobs.stg_weather(spark, folder).count() == 2 * daily.count()
    assert len(jobs.stream_weather_monthly(spark, folder).collect()) == len(once)


def test_new_checkpoint_rebuilds_the_totals(spark, fresh_store, monkeypatch):
    folder = tempfile.mkdtemp(prefix="nordstat-landing-")
    for name in ("national_retail", "eurostat_retail"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    store = TableStore.for_folder(spark, folder)
    daily = read_table(spark, data_dir("sf0.001"), "weather_daily")
    daily.write.parquet(f"{folder}/weather_daily-0.parquet")
    incremental.refresh_weather_retail(spark, folder, store)
    counted = store.read(incremental.TOTALS_TABLE).agg(F.sum("t_n")).first()[0]
    elsewhere = tempfile.mkdtemp(prefix="nordstat-other-")
    monkeypatch.setattr(incremental, "checkpoint_location", lambda *_: elsewhere)
    daily.write.parquet(f"{folder}/weather_daily-1.parquet")
    incremental.refresh_weather_retail(spark, folder, store)
    assert store.read(incremental.TOTALS_TABLE).agg(F.sum("t_n")).first()[0] == 2 * counted


def test_monthly_weather_by_city_and_latest_load(spark, fresh_store):
    folder = tempfile.mkdtemp(prefix="nordstat-landing-")
    # Two versions of one day, made up for the test; the later load counts.
    rows = [("2020-01-01", "Testby", "SE", 1.0, "2020-02-01"), ("2020-01-01", "Testby", "SE", 3.0, "2020-03-01"),
            ("2020-01-02", "Testby", "SE", 5.0, "2020-02-01")]
    schema = read_table(spark, data_dir("sf0.001"), "weather_daily").schema
    df = spark.createDataFrame(rows, "date string, city string, country_code string, temperature_2m_mean double, at string")
    df = df.withColumn("ingested_at", F.to_timestamp("at"))
    df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema]).write.parquet(f"{folder}/weather_daily.parquet")
    latest = jobs.weather_latest_load(spark, folder)
    assert latest.count() == 2
    monthly = jobs.weather_monthly_by_city(spark, folder).collect()
    assert len(monthly) == 1 and 4.0 in monthly[0].asDict().values()


def test_schema_check_reports_a_missing_and_an_extra_column(spark):
    folder = tempfile.mkdtemp(prefix="nordstat-landing-")
    for entry in os.scandir(data_dir("sf0.001")):
        if entry.name != "national_retail.parquet":
            os.symlink(entry.path, os.path.join(folder, entry.name))
    (spark.read.parquet(os.path.join(data_dir("sf0.001"), "national_retail.parquet"))
     .withColumnRenamed("source", "office").write.parquet(f"{folder}/national_retail.parquet"))
    found = {(r["column_name"], r["status"]) for r in jobs.raw_schema_check(spark, folder).collect()
             if r["table_name"] == "national_retail" and r["status"] != "ok"}
    assert found == {("source", "missing"), ("office", "extra")}
