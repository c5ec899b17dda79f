"""Physical-plan properties: JVM-only decoders, pushed filters, pruned scans."""

from __future__ import annotations

import re

import pytest

from nordstat.plans import ingest, jobs
from nordstat.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ingest_buying_online", "ingest_confidence", "ingest_national_stats",
                                  "ingest_oecd_confidence", "ingest_search_weekly",
                                  "ingest_search_regional", "ingest_demographics_se",
                                  "ingest_demographics_no"])
def test_decoders_run_without_python(spark, name):
    payloads = read_table(spark, data_dir(), "stat_payloads")
    plan = _plan(getattr(ingest, name)(payloads).rows)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_weather_decoder_without_python(spark):
    plan = _plan(ingest.ingest_weather(read_table(spark, data_dir(), "weather_payloads")).rows)
    assert not any(node in plan for node in PYTHON_NODES)


def test_payload_parse_is_not_duplicated(spark):
    payloads = read_table(spark, data_dir(), "stat_payloads")
    optimized = ingest.ingest_demographics_se(payloads).rows._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") < 20


def test_staging_filters_reach_the_scan(spark):
    plan = _plan(jobs.stg_retail_trade(spark, data_dir()))
    assert "In(country_code, [DK,FI,NO,SE])" in plan and "IsNotNull(index_value)" in plan, plan
    # indic_bt (the first stored column) is never read.
    assert "ReadSchema: struct<nace_r2:string" in plan


def test_weather_mart_prunes_by_date_at_the_scan(spark):
    df = jobs.build_weather_retail(spark, data_dir(), jobs.build_retail_index(spark, data_dir()))
    plan = _plan(df)
    assert "GreaterThanOrEqual(date,2014-01-01)" in plan


def test_payloads_partitioned_by_provider_and_dataset_are_pruned(spark, tmp_path):
    """Payloads landed in provider/dataset folders decode to the same rows, reading only their folders."""
    flat = read_table(spark, data_dir(), "stat_payloads")
    flat.write.partitionBy("provider", "dataset").parquet(str(tmp_path / "stat_payloads.parquet"))
    foldered = read_table(spark, str(tmp_path), "stat_payloads")
    for name in ("ingest_confidence", "ingest_national_stats", "ingest_oecd_confidence"):
        a = getattr(ingest, name)(foldered).rows
        b = getattr(ingest, name)(flat).rows
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    plan = _plan(ingest.ingest_confidence(foldered).rows)
    assert re.search(r"PartitionFilters: \[[^\]]*\(provider#\d+ = eurostat\)", plan), plan


def test_rejects_scan_each_payload_table_once_but_for_the_lists(spark):
    rejects = ingest.rejected_payloads(read_table(spark, data_dir(), "stat_payloads"),
                                       read_table(spark, data_dir(), "weather_payloads"))
    assert _plan(rejects).count("FileScan parquet") == 3


def test_survey_rows_are_not_shuffled(spark):
    plan = _plan(jobs.build_nicotine_profiles(spark, data_dir()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The one exchange by key belongs to the latest years, one row per group and task.
    assert plan.count("Exchange hashpartitioning") == 1
