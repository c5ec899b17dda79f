"""Payload decoders against brute-force Python decoders, and literal payload cases."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from nordstat.plans import ingest
from nordstat.sources.tables import read_table
from tests import brute_force
from tests.conftest import _norm, data_dir, spark_rows

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

CASES = {
    "ingest_buying_online": brute_force.buying_online,
    "ingest_confidence": brute_force.confidence,
    "ingest_retail_se": brute_force.retail_se,
    "ingest_retail_no": brute_force.retail_no,
    "ingest_retail_dk": brute_force.retail_dk,
    "ingest_retail_fi": brute_force.retail_fi,
    "ingest_demographics_se": brute_force.demographics_se,
    "ingest_demographics_no": brute_force.demographics_no,
    "ingest_oecd_confidence": brute_force.oecd,
    "ingest_search_weekly": brute_force.search_weekly,
    "ingest_search_regional": brute_force.search_regional,
    "ingest_weather": brute_force.weather,
}


def _landed(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_decoder_matches_brute_force(spark, name, scale):
    folder = data_dir(scale)
    table = "weather_payloads" if name == "ingest_weather" else "stat_payloads"
    result = getattr(ingest, name)(read_table(spark, folder, table), RUN_TS)
    expected = sorted((tuple(_norm(v) for v in row) for row in CASES[name](_landed(folder, table), RUN_TS)),
                      key=repr)
    actual = sorted(spark_rows(result.rows), key=repr)
    assert len(actual) == len(expected)
    assert actual == expected


def _payloads(spark, rows):
    schema = ("payload_id bigint, batch_id bigint, provider string, dataset string, request string, "
              "requested_at timestamp, status bigint, body string")
    full = [(i, 1, p, d, q, RUN_TS, s, b) for i, (p, d, q, s, b) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def test_sparse_panel_literal(spark):
    body = ('{"id":["freq","indic","s_adj","geo","time"],"size":[1,1,1,2,3],"dimension":{'
            '"freq":{"category":{"index":{"M":0}}},"indic":{"category":{"index":{"BS-CSMCI":0}}},'
            '"s_adj":{"category":{"index":{"SA":0}}},"geo":{"category":{"index":{"SE":1,"DK":0}}},'
            '"time":{"category":{"index":{"2019-01":0,"2019-02":1,"2019-03":2}}}},'
            '"value":{"0":80.0,"2":0.0,"4":85.5,"9":1.0}}')
    df = _payloads(spark, [("eurostat", "ei_bsco_m", "q", 200, body)])
    rows = {(r.country_code, r.period, r.pct_value) for r in ingest.ingest_confidence(df, RUN_TS).rows.collect()}
    assert rows == {("DK", "2019-01", 80.0), ("DK", "2019-03", 0.0), ("SE", "2019-02", 85.5)}


def test_wrapped_dense_series_literal(spark):
    body = ('{"dataset":{"dimension":{"id":["Tid"],"size":[3],"Tid":{"category":{"index":'
            '{"2020M01":0,"2020M02":1,"2020M03":2}}}},"value":[99.5,null,101.0,7.0]}}')
    df = _payloads(spark, [("dst", "DETA212A", "q", 200, body)])
    rows = sorted((r.period, r.index_value) for r in ingest.ingest_retail_dk(df, RUN_TS).rows.collect())
    assert rows == [("2020M01", 99.5), ("2020M03", 101.0)]


def test_dense_cube_literal(spark):
    body = ('{"id":["Kjonn","Alder","ContentsCode","Tid"],"size":[2,2,1,2],"dimension":{'
            '"Kjonn":{"category":{"index":{"1":0,"2":1}}},"Alder":{"category":{"index":{"16-24":0,"25-34":1}}},'
            '"ContentsCode":{"category":{"index":{"DagSnus":0}}},"Tid":{"category":{"index":{"2014":1,"2013":0}}}},'
            '"value":[20,null,22,23,null,11,null,13]}')
    df = _payloads(spark, [("ssb", "07692", "q", 200, body)])
    rows = sorted((r.gender, r.age_group, r.year, r.pct_users)
                  for r in ingest.ingest_demographics_no(df, RUN_TS).rows.collect())
    assert rows == [("female", "16-24", 2014, 11.0), ("female", "25-34", 2014, 13.0),
                    ("male", "16-24", 2013, 20.0), ("male", "25-34", 2013, 22.0),
                    ("male", "25-34", 2014, 23.0)]


def test_sdmx_literal(spark):
    body = ('{"data":{"structures":[{"dimensions":{"series":[{"values":[{"id":"SWE"},{"id":"NOR"}]},'
            '{"values":[{"id":"CSCICP03"}]}],"observation":[{"values":[{"id":"2014-01"},{"id":"2014-02"}]}]}}],'
            '"dataSets":[{"series":{"0:0":{"observations":{"0":[101.0]}},"1:0":{"observations":{"0":[null],"1":[99.5,0]}}}}]}}')
    df = _payloads(spark, [("oecd", "MEI", "q", 200, body)])
    rows = [(r.period, r.confidence_value) for r in ingest.ingest_oecd_confidence(df, RUN_TS).rows.collect()]
    assert rows == [("2014-02", 99.5)]


def test_bad_payloads_are_rejected_alone(spark):
    good = ('{"columns":["date","snus","ZYN","isPartial"],"data":[["2020-01-05",50,0,true]]}')
    df = _payloads(spark, [
        ("trends", "interest_over_time", "geo=SE&kw=snus,ZYN", 200, good),
        ("trends", "interest_over_time", "geo=NO&kw=snus", 429, '{"error":true}'),
        ("trends", "interest_over_time", "geo=DK&kw=snus", 200, good[:40]),
        ("trends", "interest_over_time", "geo=FI&kw=snus", 200, '{"columns":["week","snus"],"data":[]}'),
    ])
    result = ingest.ingest_search_weekly(df, RUN_TS)
    rows = sorted((r.country_code, r.keyword, r.search_interest) for r in result.rows.collect())
    assert rows == [("SE", "ZYN", 0), ("SE", "snus", 50)]
    reasons = sorted((r.payload_id, r.reason) for r in result.rejects.collect())
    assert reasons == [(1, "http_status"), (2, "malformed_json"), (3, "bad_shape")]


def test_unknown_survey_code_rejects_payload(spark):
    dims = {"Användning av tobaks- och nikotinprodukter": ["09"], "Andel och konfidensintervall": ["01"],
            "Ålder": ["31", "35"], "Kön": ["01"], "År": ["2020"]}
    import json
    body = json.dumps({"id": list(dims), "size": [len(v) for v in dims.values()],
                       "dimension": {d: {"category": {"index": {c: i for i, c in enumerate(v)}}} for d, v in dims.items()},
                       "value": [10.0, 12.0]}, ensure_ascii=False)
    nulled = body.replace("[10.0, 12.0]", "[10.0, null]")
    df = _payloads(spark, [("fhm", "tobak_levvanor", "q", 200, body), ("fhm", "tobak_levvanor", "q", 200, nulled)])
    result = ingest.ingest_demographics_se(df, RUN_TS)
    assert [(r.payload_id, r.reason) for r in result.rejects.collect()] == [(0, "unknown_code")]
    assert [(r.payload_id, r.age_group, r.pct_users) for r in result.rows.collect()] == [(1, "16-29", 10.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_quarantine_matches_brute_force(spark, scale):
    from nordstat.plans import reports
    folder = data_dir(scale)
    got = sorted(spark_rows(reports.payload_quarantine(read_table(spark, folder, "stat_payloads"),
                                                        read_table(spark, folder, "weather_payloads"))))
    want = sorted(brute_force.quarantine(_landed(folder, "stat_payloads"), _landed(folder, "weather_payloads")))
    assert got == want


def _series(spark, folder, table, value):
    """One row per country of ``table``: periods and values by period, duplicates folded by max."""
    from pyspark.sql import functions as F
    rows = (spark.read.parquet(f"{folder}/{table}.parquet")
            .filter(F.col("country_code").isNotNull() & F.col("period").isNotNull())
            .groupBy("country_code", "period").agg(F.max(value).alias("v")))
    return rows.groupBy("country_code").agg(F.array_sort(F.collect_list(F.struct("period", "v"))).alias("s"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sparse_cube_round_trip(spark, scale):
    """Confidence rows encoded as sparse cubes (index keys in reverse order) decode back unchanged."""
    from pyspark.sql import functions as F
    series = _series(spark, data_dir(scale), "consumer_confidence", "pct_value")
    dims = {"freq": "map('M', 0)", "indic": "map('BS-CSMCI', 0)", "s_adj": "map('SA', 0)",
            "geo": "map(country_code, 0)",
            "time": "map_from_arrays(reverse(s.period), reverse(sequence(0, size(s) - 1)))"}
    dimension = ", ".join(f"'{d}', named_struct('category', named_struct('index', {m}))"
                          for d, m in dims.items())
    body = F.expr(
        "to_json(named_struct("
        "'id', array('freq', 'indic', 's_adj', 'geo', 'time'),"
        "'size', array(1, 1, 1, 1, size(s)),"
        f"'dimension', named_struct({dimension}),"
        "'value', map_filter(map_from_arrays(transform(sequence(0, size(s) - 1), i -> CAST(i AS STRING)),"
        "                                     s.v), (k, v) -> v IS NOT NULL)))")
    payloads = series.select(
        F.xxhash64("country_code").alias("payload_id"), F.lit(1).cast("bigint").alias("batch_id"),
        F.lit("eurostat").alias("provider"), F.lit("ei_bsco_m").alias("dataset"), F.lit("q").alias("request"),
        F.lit(RUN_TS).alias("requested_at"), F.lit(200).cast("bigint").alias("status"), body.alias("body"))
    got = {(r.country_code, r.period, r.pct_value)
           for r in ingest.ingest_confidence(payloads, RUN_TS).rows.collect()}
    want = {(r.country_code, r.period, r.v) for r in series.select("country_code", F.inline("s")).collect()
            if r.v is not None and r.country_code in ("SE", "NO", "DK", "FI")}
    assert want and got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dense_series_round_trip(spark, scale):
    """National retail series encoded as dense wrapped series (NULL holes kept) decode back unchanged."""
    from pyspark.sql import functions as F
    series = _series(spark, data_dir(scale), "national_retail", "index_value")
    body = F.expr(
        "to_json(named_struct('dataset', named_struct("
        "'dimension', named_struct('id', array('Tid'), 'size', array(size(s)),"
        "  'Tid', named_struct('category', named_struct('index',"
        "    map_from_arrays(reverse(s.period), reverse(sequence(0, size(s) - 1)))))),"
        "'value', s.v)))")
    payloads = series.select(
        F.xxhash64("country_code").alias("payload_id"), F.lit(1).cast("bigint").alias("batch_id"),
        F.lit("dst").alias("provider"), F.lit("DETA212A").alias("dataset"), F.lit("q").alias("request"),
        F.lit(RUN_TS).alias("requested_at"), F.lit(200).cast("bigint").alias("status"), body.alias("body"),
        "country_code")
    decoded = ingest.ingest_retail_dk(payloads.drop("country_code"), RUN_TS).rows
    owner = payloads.select("payload_id", F.col("country_code").alias("_cc"))
    got = {(r._cc, r.period, r.index_value)
           for r in decoded.join(owner, "payload_id").collect()}
    want = {(r.country_code, r.period, r.v) for r in series.select("country_code", F.inline("s")).collect()
            if r.v is not None}
    assert want and got == want


def test_sliced_cells_equal_filtering_all_cells(spark):
    from pyspark.sql import functions as F
    from nordstat.operators import jsonstat
    # Made-up cubes: index keys out of order, a sparse value map, and a cube without "geo".
    two_dims = ('{"id":["geo","time"],"size":[3,2],"dimension":{'
                '"geo":{"category":{"index":{"SE":2,"DK":0,"IS":1}}},'
                '"time":{"category":{"index":{"2020-02":1,"2020-01":0}}}},'
                '"value":{"0":1.0,"1":2.0,"2":3.0,"3":null,"4":5.0,"5":6.0}}')
    no_geo = ('{"id":["time"],"size":[2],"dimension":{"time":{"category":{"index":["2020-01","2020-02"]}}},'
              '"value":[7.0,8.0]}')
    df = _payloads(spark, [("eurostat", "x", "q", 200, two_dims), ("eurostat", "x", "q", 200, two_dims),
                           ("eurostat", "x", "q", 200, no_geo)])
    # Per-row allowed codes: payload 0 wants SE, payload 1 wants a code the cube lacks, payload 2 has no geo.
    df = df.withColumn("_want", F.when(F.col("payload_id") == 1, F.lit("FI")).otherwise(F.lit("SE")))
    cubes = jsonstat.with_cube(df)
    only = {"geo": F.array(F.col("_want"))}
    sliced = {(r.payload_id, r.coords["geo"], r.coords["time"], r.value)
              for r in jsonstat.cube_cells(cubes, ["payload_id", "_want"], only=only).collect()}
    everything = jsonstat.cube_cells(cubes, ["payload_id", "_want"])
    filtered = {(r.payload_id, r.coords["geo"], r.coords["time"], r.value)
                for r in everything.filter(F.col("coords")["geo"] == F.col("_want")).collect()}
    assert sliced == filtered == {(0, "SE", "2020-01", 5.0), (0, "SE", "2020-02", 6.0)}
