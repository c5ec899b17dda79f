"""Ingest jobs: landed payloads and bulk extracts -> raw long tables.

Each payload job returns an ``Ingested`` pair: the decoded rows and the
rejected payloads with the first reason that applies (``http_status``,
``malformed_json``, ``bad_shape``, ``unknown_code``). A bad payload only
removes its own rows (or its batch's, where the rule is per batch); it never
fails the job. Decoding is per payload row on the executors; the only
shuffles are the small per-batch checks (one row per payload, bodies dropped).

``run_ts`` is the load time stamped as ``ingested_at`` on every row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.functions.labels import lookup
from nordstat.functions.periods import in_date_range, period_normalize
from nordstat.lookups import (BUYING_ONLINE_DATASETS, BUYING_ONLINE_SERIES, CONFIDENCE_ADJUSTMENT,
                              CONFIDENCE_INDICATOR, FHM_AGE_DIM, FHM_AGES, FHM_ESTIMATE_DIM,
                              FHM_ESTIMATE_SHARE, FHM_PRODUCT_DIM, FHM_PRODUCTS, FHM_SEX_DIM,
                              FHM_SEXES, FHM_YEAR_DIM, NORDIC, OECD_FIRST_PERIOD,
                              OECD_LAST_PERIOD, OECD_LOCATION, OECD_SUBJECT, RETAIL_SERIES,
                              SSB_MALE_CODE, STATFIN_PREFERRED_INDUSTRY)
from nordstat.operators import arrays, frames, jsonstat, metadata, sdmx, wide
from nordstat.operators.joins import join_small
from nordstat.operators.payloads import body_is_json, first_problem, pin, request_param

REJECT_COLUMNS = ("payload_id", "table_name", "provider", "dataset", "reason")


class Ingested:
    """Rows decoded by one job and the payloads it rejected.

    ``rows`` may be given as a function: its plan (which can run a size check
    for a join) is then only built when the rows are asked for, so callers
    that need just the rejects never pay for it.
    """

    def __init__(self, rows: DataFrame | Callable[[], DataFrame], rejects: DataFrame):
        self._rows = rows
        self.rejects = rejects

    @property
    def rows(self) -> DataFrame:
        if callable(self._rows):
            self._rows = self._rows()
        return self._rows


def stamp(run_ts: dt.datetime | Column | None) -> Column:
    """The run timestamp as a column (``current_timestamp()`` when not given)."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp")


def _select(payloads: DataFrame, provider: str, datasets: tuple[str, ...]) -> DataFrame:
    return payloads.filter((F.col("provider") == provider) & F.col("dataset").isin(*datasets))


def _rejects(df: DataFrame, problem: Column, table_name: str = "stat_payloads") -> DataFrame:
    provider = F.col("provider") if "provider" in df.columns else F.lit("weather")
    dataset = F.col("dataset") if "dataset" in df.columns else F.lit(None).cast("string")
    return (df.select("payload_id", F.lit(table_name).alias("table_name"), provider.alias("provider"),
                      dataset.alias("dataset"), problem.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _base_checks() -> list[tuple[str, Column]]:
    return [("http_status", F.col("status") != 200), ("malformed_json", ~body_is_json("body"))]


def _cube_problem(extra_shape: Column | None = None, more: list[tuple[str, Column]] | None = None) -> Column:
    shape = ~F.col("_cube.shape_ok")
    if extra_shape is not None:
        shape = shape | ~F.coalesce(extra_shape, F.lit(False))
    return first_problem(_base_checks() + [("bad_shape", shape)] + (more or []))


_PAYLOAD_KEYS = ["payload_id", "batch_id"]


def _codes_at(allowed: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """Literal allowed codes per dimension, as ``jsonstat.cube_cells`` slices take them."""
    return {dim: F.array(*[F.lit(code) for code in codes]) for dim, codes in allowed.items()}


# -- JSON-stat cubes -------------------------------------------------------------
def ingest_buying_online(payloads: DataFrame, run_ts=None) -> Ingested:
    """Yearly share of individuals buying online, both datasets appended per fetch run.

    A fetch run (``batch_id``) yields rows only if every one of its payloads
    for the two datasets is usable.
    """
    cubes = jsonstat.with_cube(_select(payloads, "eurostat", BUYING_ONLINE_DATASETS))
    checked = pin(cubes.withColumn("_problem", _cube_problem()), "_problem")
    batch_ok = (checked.groupBy("batch_id")
                .agg(F.bool_and(F.col("_problem").isNull()).alias("_ok"))
                .filter("_ok").select("batch_id"))
    cells = jsonstat.cube_cells(checked.filter(F.col("_problem").isNull()),
                                _PAYLOAD_KEYS + ["dataset"], only=_codes_at({
                                    "geo": NORDIC,
                                    "indic_is": (BUYING_ONLINE_SERIES["indic_is"],),
                                    "ind_type": (BUYING_ONLINE_SERIES["ind_type"],),
                                    "unit": (BUYING_ONLINE_SERIES["unit"],)}))
    c = F.col("coords")
    kept = cells.filter(c["geo"].isin(*NORDIC)
                        & (c["indic_is"] == BUYING_ONLINE_SERIES["indic_is"])
                        & (c["ind_type"] == BUYING_ONLINE_SERIES["ind_type"])
                        & (c["unit"] == BUYING_ONLINE_SERIES["unit"]))
    def rows() -> DataFrame:
        return (join_small(kept, batch_ok, "batch_id", "left_semi")
                .select("payload_id", "batch_id", "dataset", c["geo"].alias("country_code"),
                        F.expr("try_cast(coords['time'] AS BIGINT)").alias("period"),
                        c["indic_is"].alias("indic_is"), c["ind_type"].alias("ind_type"),
                        c["unit"].alias("unit"), F.col("value").alias("pct_value"),
                        stamp(run_ts).alias("ingested_at")))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


def ingest_confidence(payloads: DataFrame, run_ts=None) -> Ingested:
    """Monthly consumer confidence (seasonally adjusted) for the Nordic countries."""
    cubes = jsonstat.with_cube(_select(payloads, "eurostat", ("ei_bsco_m",)))
    checked = pin(cubes.withColumn("_problem", _cube_problem()), "_problem")
    cells = jsonstat.cube_cells(checked.filter(F.col("_problem").isNull()), _PAYLOAD_KEYS,
                                only=_codes_at({"geo": NORDIC, "indic": (CONFIDENCE_INDICATOR,),
                                                "s_adj": (CONFIDENCE_ADJUSTMENT,)}))
    c = F.col("coords")
    rows = (cells.filter(c["geo"].isin(*NORDIC) & (c["indic"] == CONFIDENCE_INDICATOR)
                         & (c["s_adj"] == CONFIDENCE_ADJUSTMENT))
            .select("payload_id", "batch_id", c["geo"].alias("country_code"),
                    c["time"].alias("period"), c["indic"].alias("indic"),
                    F.col("value").alias("pct_value"), stamp(run_ts).alias("ingested_at")))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


_NATIONAL = ("payload_id", "batch_id", "country_code", "period", "index_value", "source",
             "ingested_at")


def ingest_retail_se(payloads: DataFrame, run_ts=None, time_dimension: str = "time") -> Ingested:
    """Swedish retail volume (sparse cube): the first member of every non-time dimension."""
    cubes = jsonstat.with_cube(_select(payloads, "eurostat", ("sts_trtu_m",)))
    checked = pin(cubes.withColumn("_problem", _cube_problem()), "_problem")
    usable = checked.filter(F.col("_problem").isNull()).withColumn("_ids", F.col("_cube.id"))
    cells = jsonstat.cube_cells(usable, _PAYLOAD_KEYS + ["_ids"])
    first_members = F.expr(
        f"forall(zip_with(_ids, pos, (d, p) -> d = '{time_dimension}' OR p = 0), x -> x)")
    rows = (cells.filter(first_members)
            .select("payload_id", "batch_id", F.lit("SE").alias("country_code"),
                    period_normalize(F.col("coords")[time_dimension]).alias("period"),
                    F.col("value").alias("index_value"), F.lit("SCB").alias("source"),
                    stamp(run_ts).alias("ingested_at")))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


def _has_series(time_dimension: str = "Tid") -> Column:
    return F.col("_cube.dense").isNotNull() & jsonstat.dimension_codes(time_dimension).isNotNull()


def _series_problem(time_dimension: str) -> Column:
    return first_problem(_base_checks() + [("bad_shape", ~F.coalesce(_has_series(time_dimension), F.lit(False)))])


def _national_series(payloads: DataFrame, provider: str, dataset: str, country: str, source: str,
                     run_ts, time_dimension: str = "Tid") -> Ingested:
    cubes = jsonstat.with_cube(_select(payloads, provider, (dataset,)))
    checked = pin(cubes.withColumn("_problem", _series_problem(time_dimension)), "_problem")
    pairs = jsonstat.series_pairs(checked.filter(F.col("_problem").isNull()), _PAYLOAD_KEYS,
                                  time_dimension)
    rows = pairs.select("payload_id", "batch_id", F.lit(country).alias("country_code"),
                        F.col("code").alias("period"), F.col("value").alias("index_value"),
                        F.lit(source).alias("source"), stamp(run_ts).alias("ingested_at"))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


def ingest_retail_no(payloads: DataFrame, run_ts=None) -> Ingested:
    """Norwegian retail volume (dense series over ``Tid``)."""
    return _national_series(payloads, "ssb", "07129", "NO", "SSB", run_ts)


def ingest_retail_dk(payloads: DataFrame, run_ts=None) -> Ingested:
    """Danish retail volume (dense series over ``Tid``, wrapped in ``dataset`` or not)."""
    return _national_series(payloads, "dst", "DETA212A", "DK", "DST", run_ts)


_TABLE_LIST = "array<struct<id:string>>"


def _names_a_table() -> Column:
    return F.col("body").rlike(r"^\s*\[") & (F.size("_list") > 0)


def ingest_retail_fi(payloads: DataFrame, run_ts=None) -> Ingested:
    """Finnish retail volume: table from the list, codes from its metadata, cells from its data.

    Per fetch run the list names the table ``T``; ``meta:T`` picks the industry
    (``G47`` if offered, else the first), variable and information codes;
    every usable copy of ``data:T`` is decoded at those codes.
    """
    statfin = payloads.filter((F.col("provider") == "statfin") & (F.col("dataset") == "vkm"))
    kind = F.split(F.col("request"), ":", 2)
    typed = statfin.withColumn("_kind", F.get(kind, 0)).withColumn("_table", F.get(kind, 1))

    lists = pin(typed.filter(F.col("_kind") == "list").withColumn(
        "_list", F.from_json("body", _TABLE_LIST)), "_list")
    list_problem = first_problem(_base_checks() + [
        ("bad_shape", ~F.coalesce(_names_a_table(), F.lit(False)))])
    lists = pin(lists.withColumn("_problem", list_problem), "_problem")
    tables = (lists.filter(F.col("_problem").isNull())
              .groupBy("batch_id")
              .agg(F.min_by(F.get(F.col("_list"), 0).getField("id"), F.col("payload_id")).alias("_t")))

    metas = pin(typed.filter(F.col("_kind") == "meta").withColumn("_vars", metadata.parse_meta()),
                "_vars")
    meta_problem = first_problem(_base_checks() + [
        ("bad_shape", ~F.coalesce(F.col("_vars").isNotNull(), F.lit(False)))])
    metas = pin(metas.withColumn("_problem", meta_problem), "_problem")
    choices = (metas.filter(F.col("_problem").isNull())
               .select("batch_id", "payload_id", F.col("_table").alias("_t"),
                       F.struct(metadata.chosen_code(F.col("_vars"), "Toimiala",
                                                     STATFIN_PREFERRED_INDUSTRY).alias("industry"),
                                metadata.chosen_code(F.col("_vars"), "Muuttuja").alias("variable"),
                                metadata.chosen_code(F.col("_vars"), "Tiedot").alias("info"))
                       .alias("_codes"))
               .groupBy("batch_id", "_t")
               .agg(F.min_by("_codes", "payload_id").alias("_codes"))
               .join(tables, ["batch_id", "_t"], "inner"))

    datas = jsonstat.with_cube(typed.filter(F.col("_kind") == "data"))
    datas = pin(datas.withColumn("_problem", _cube_problem()), "_problem")
    usable = datas.filter(F.col("_problem").isNull()).withColumnRenamed("_table", "_t")

    def rows() -> DataFrame:
        picked = join_small(usable, choices, ["batch_id", "_t"], "inner")
        cells = jsonstat.cube_cells(picked, _PAYLOAD_KEYS + ["_codes"], only={
            "Toimiala": F.array(F.col("_codes.industry")),
            "Muuttuja": F.array(F.col("_codes.variable")),
            "Tiedot": F.array(F.col("_codes.info"))})
        c = F.col("coords")
        return (cells.filter((c["Toimiala"] == F.col("_codes.industry"))
                             & (c["Muuttuja"] == F.col("_codes.variable"))
                             & (c["Tiedot"] == F.col("_codes.info")))
                .select("payload_id", "batch_id", F.lit("FI").alias("country_code"),
                        c["Kuukausi"].alias("period"), F.col("value").alias("index_value"),
                        F.lit("StatFin").alias("source"), stamp(run_ts).alias("ingested_at")))

    # Meta and data payloads of a batch whose list is empty are not rejects of their own.
    empty_list_batches = lists.filter(F.coalesce(F.size("_list") == 0, F.lit(False))).select("batch_id")
    rejects = (_rejects(lists, F.col("_problem"))
               .unionByName(_rejects(metas.join(empty_list_batches, "batch_id", "left_anti"),
                                     F.col("_problem")))
               .unionByName(_rejects(datas.join(empty_list_batches, "batch_id", "left_anti"),
                                     F.col("_problem"))))
    return Ingested(rows, rejects)


def ingest_national_stats(payloads: DataFrame, run_ts=None) -> Ingested:
    """Union (by name) of the four national retail decoders with one shared stamp."""
    ts = stamp(run_ts)
    parts = [ingest_retail_se(payloads, ts), ingest_retail_no(payloads, ts),
             ingest_retail_dk(payloads, ts), ingest_retail_fi(payloads, ts)]
    rejects = parts[0].rejects
    for part in parts[1:]:
        rejects = rejects.unionByName(part.rejects)

    def rows() -> DataFrame:
        out = parts[0].rows.select(*_NATIONAL)
        for part in parts[1:]:
            out = out.unionByName(part.rows.select(*_NATIONAL))
        return out
    return Ingested(rows, rejects)


_SURVEY = ("payload_id", "batch_id", "country_code", "year", "age_group", "gender", "product",
           "pct_users", "source", "ingested_at")


def _dim_index(name: str) -> str:
    return f"(array_position(_cube.id, '{name}') - 1)"


def _unknown_code_expr(dims_and_codes: dict[str, list[str]]) -> Column:
    """True when a non-NULL dense cell sits at a code outside the allowed list of its dimension."""
    tests = []
    for dim, allowed in dims_and_codes.items():
        k = _dim_index(dim)
        allowed_sql = ", ".join(f"'{a}'" for a in allowed)
        tests.append(f"NOT array_contains(array({allowed_sql}), "
                     f"get(get(_cube.codes, {k}), CAST((i div get(_cube.strides, {k})) "
                     f"% get(_cube.size, {k}) AS INT)))")
    return F.expr(
        "exists(CASE WHEN size(_cube.dense) > 0 THEN sequence(0, size(_cube.dense) - 1) "
        "ELSE CAST(array() AS array<int>) END, "
        f"i -> _cube.dense[i] IS NOT NULL AND ({' OR '.join(tests)}))")


def _has_dimensions(*names: str) -> Column:
    return F.expr(" AND ".join(f"array_contains(_cube.id, '{d}')" for d in names))


def _is_swedish_survey() -> Column:
    dims = (FHM_PRODUCT_DIM, FHM_ESTIMATE_DIM, FHM_AGE_DIM, FHM_SEX_DIM, FHM_YEAR_DIM)
    return _has_dimensions(*dims) & (F.size(F.col("_cube.dense")) == F.col("_cube.total"))


def _unknown_survey_code() -> Column:
    return _unknown_code_expr({FHM_PRODUCT_DIM: list(FHM_PRODUCTS), FHM_AGE_DIM: list(FHM_AGES),
                               FHM_SEX_DIM: list(FHM_SEXES)})


def _is_norwegian_survey() -> Column:
    return (_has_dimensions("Kjonn", "Alder", "ContentsCode", "Tid")
            & (F.size(F.col("_cube.dense")) >= F.col("_cube.total")))


def ingest_demographics_se(payloads: DataFrame, run_ts=None) -> Ingested:
    """Swedish survey cube: daily snus and nicotine-pouch users by age, sex and year.

    A product, age or sex code outside the known lists on a non-NULL cell
    rejects the whole payload (``unknown_code``).
    """
    cubes = jsonstat.with_cube(payloads.filter(F.col("provider") == "fhm"))
    checked = pin(cubes.withColumn(
        "_problem", _cube_problem(_is_swedish_survey(), [("unknown_code", _unknown_survey_code())])), "_problem")
    cells = jsonstat.cube_cells(checked.filter(F.col("_problem").isNull()), _PAYLOAD_KEYS,
                                only=_codes_at({FHM_ESTIMATE_DIM: (FHM_ESTIMATE_SHARE,)}))
    c = F.col("coords")
    rows = (cells.filter(c[FHM_ESTIMATE_DIM] == FHM_ESTIMATE_SHARE)
            .select("payload_id", "batch_id", F.lit("SE").alias("country_code"),
                    F.expr(f"try_cast(coords['{FHM_YEAR_DIM}'] AS BIGINT)").alias("year"),
                    lookup(FHM_AGES, c[FHM_AGE_DIM]).alias("age_group"),
                    lookup(FHM_SEXES, c[FHM_SEX_DIM]).alias("gender"),
                    lookup(FHM_PRODUCTS, c[FHM_PRODUCT_DIM]).alias("product"),
                    F.col("value").alias("pct_users"), F.lit("FHM").alias("source"),
                    stamp(run_ts).alias("ingested_at")))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


def ingest_demographics_no(payloads: DataFrame, run_ts=None) -> Ingested:
    """Norwegian survey cube (table 07692): daily snus users by sex, age band and year."""
    cubes = jsonstat.with_cube(_select(payloads, "ssb", ("07692",)))
    checked = pin(cubes.withColumn("_problem", _cube_problem(_is_norwegian_survey())), "_problem")
    cells = jsonstat.cube_cells(checked.filter(F.col("_problem").isNull()), _PAYLOAD_KEYS)
    c = F.col("coords")
    rows = cells.select(
        "payload_id", "batch_id", F.lit("NO").alias("country_code"),
        F.expr("try_cast(coords['Tid'] AS BIGINT)").alias("year"),
        c["Alder"].alias("age_group"),
        F.when(c["Kjonn"] == SSB_MALE_CODE, F.lit("male")).otherwise(F.lit("female")).alias("gender"),
        F.lit("snus").alias("product"), F.col("value").alias("pct_users"),
        F.lit("SSB").alias("source"), stamp(run_ts).alias("ingested_at"))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


# -- SDMX ------------------------------------------------------------------------
def ingest_oecd_confidence(payloads: DataFrame, run_ts=None) -> Ingested:
    """Norwegian monthly consumer confidence from SDMX-JSON messages, 2014-01 to 2025-12."""
    parsed = sdmx.with_sdmx(_select(payloads, "oecd", ("MEI",)))
    checked = pin(parsed.withColumn("_problem", first_problem(
        _base_checks() + [("bad_shape", ~sdmx.sdmx_shape_ok())])), "_problem")
    obs = sdmx.sdmx_observations(checked.filter(F.col("_problem").isNull()), _PAYLOAD_KEYS,
                                 {0: OECD_LOCATION, 1: OECD_SUBJECT})
    rows = (obs.filter(F.col("period").between(OECD_FIRST_PERIOD, OECD_LAST_PERIOD))
            .select("payload_id", "batch_id", F.lit("NO").alias("country_code"), "period",
                    F.col("value").alias("confidence_value"), stamp(run_ts).alias("ingested_at")))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


# -- frames ----------------------------------------------------------------------
def _whole(cell: str) -> Column:
    """A cell as a whole number, also if written as ``50.0``; NULL if it is no number."""
    return F.expr(f"try_cast(try_cast({cell} AS DECIMAL(38, 10)) AS BIGINT)")


def ingest_search_weekly(payloads: DataFrame, run_ts=None) -> Ingested:
    """Weekly search interest frames melted to (week, keyword) rows; zeros and NULLs kept."""
    parsed = frames.with_frame(_select(payloads, "trends", ("interest_over_time",)))
    checked = pin(parsed.withColumn("_problem", first_problem(
        _base_checks() + [("bad_shape", ~frames.frame_ok(first_column="date"))])), "_problem")
    melted = frames.melt_frame(checked.filter(F.col("_problem").isNull()),
                               _PAYLOAD_KEYS + ["request"])
    rows = melted.select(
        "payload_id", "batch_id",
        F.expr("CAST(try_cast(key AS DATE) AS TIMESTAMP_NTZ)").alias("date"),
        F.col("name").alias("keyword"),
        _whole("cell").alias("search_interest"),
        request_param("geo").alias("country_code"), stamp(run_ts).alias("ingested_at"))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


def ingest_search_regional(payloads: DataFrame, run_ts=None) -> Ingested:
    """Regional search interest frames: (region, interest) rows, keyword from the column name."""
    parsed = frames.with_frame(_select(payloads, "trends", ("interest_by_region",)))
    checked = pin(parsed.withColumn("_problem", first_problem(
        _base_checks() + [("bad_shape", ~frames.frame_ok(width=2))])), "_problem")
    pairs = frames.frame_pairs(checked.filter(F.col("_problem").isNull()),
                               _PAYLOAD_KEYS + ["request"])
    rows = pairs.select(
        "payload_id", "batch_id", F.col("first").alias("region"),
        _whole("second").alias("search_interest"),
        request_param("geo").alias("country_code"), F.col("name").alias("keyword"),
        stamp(run_ts).alias("ingested_at"))
    return Ingested(rows, _rejects(checked, F.col("_problem")))


# -- parallel arrays -------------------------------------------------------------
def ingest_weather(weather_payloads: DataFrame, run_ts=None, start_date: str | None = None,
                   end_date=None, keep: tuple[str, ...] = ()) -> Ingested:
    """Daily weather responses (parallel arrays) -> one row per station and day.

    ``start_date``/``end_date`` (inclusive, ISO text or a date column such as
    ``date_at_offset()``) narrow the days kept, as a request window would.
    ``keep`` names columns of the payload to carry along.
    """
    parsed = arrays.with_daily(weather_payloads)
    checked = pin(parsed.withColumn("_problem", first_problem(
        _base_checks() + [("bad_shape", ~arrays.arrays_aligned())])), "_problem")
    days = arrays.array_rows(checked.filter(F.col("_problem").isNull()),
                             ["payload_id", "city", "country_code", *keep])
    if start_date is not None or end_date is not None:
        days = days.filter(in_date_range("date", start_date, end_date))
    rows = days.select("payload_id", "date", *arrays.WEATHER_MEASURES, "weathercode", "city",
                       "country_code", *keep, stamp(run_ts).alias("ingested_at"))
    return Ingested(rows, _rejects(checked, F.col("_problem"), "weather_payloads"))


# -- rejects of all jobs -----------------------------------------------------------
def rejected_payloads(payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """The payloads that any job rejects, with the reason that job gives.

    One pass over each payload table: every row is parsed only the way its
    provider and dataset call for. Metadata and data payloads of a Finnish fetch
    run whose table list is empty are no rejects of their own; the lists, a few
    short bodies, are read once more to find such runs.
    """
    provider, request = F.col("provider"), F.get(F.split("request", ":", 2), 0)

    def landed(name: str, *datasets: str) -> Column:
        return (provider == name) & F.col("dataset").isin(*datasets)

    finnish = landed("statfin", "vkm")
    form = (F.when(landed("eurostat", *BUYING_ONLINE_DATASETS, "ei_bsco_m", "sts_trtu_m")
                   | (finnish & (request == "data")), "cube")
            .when(landed("ssb", "07129") | landed("dst", "DETA212A"), "series")
            .when(provider == "fhm", "swedish survey").when(landed("ssb", "07692"), "norwegian survey")
            .when(landed("oecd", "MEI"), "sdmx").when(landed("trends", "interest_over_time"), "weekly frame")
            .when(landed("trends", "interest_by_region"), "regional frame")
            .when(finnish & (request == "list"), "list").when(finnish & (request == "meta"), "meta"))
    known = pin(payloads.withColumn("_form", form), "_form").where("_form IS NOT NULL")

    def with_body_of(df: DataFrame, *forms: str) -> DataFrame:
        return df.withColumn("_own", F.when(F.col("_form").isin(*forms), F.col("body")))

    parsed = jsonstat.with_cube(with_body_of(known, "cube", "series", "swedish survey", "norwegian survey"), "_own")
    parsed = sdmx.with_sdmx(with_body_of(parsed, "sdmx"), "_own")
    parsed = frames.with_frame(with_body_of(parsed, "weekly frame", "regional frame"), "_own")
    parsed = pin(with_body_of(parsed, "list", "meta").withColumn("_list", F.from_json("_own", _TABLE_LIST))
                 .withColumn("_vars", metadata.parse_meta("_own")), "_list", "_vars")
    shapes = {"cube": F.col("_cube.shape_ok"), "series": _has_series(),
              "swedish survey": F.col("_cube.shape_ok") & _is_swedish_survey(),
              "norwegian survey": F.col("_cube.shape_ok") & _is_norwegian_survey(),
              "sdmx": sdmx.sdmx_shape_ok(), "weekly frame": frames.frame_ok(first_column="date"),
              "regional frame": frames.frame_ok(width=2), "list": _names_a_table(), "meta": F.col("_vars").isNotNull()}
    shape_ok = F.lit(False)
    for name, ok in shapes.items():
        shape_ok = F.when(F.col("_form") == name, ok).otherwise(shape_ok)
    problem = first_problem(_base_checks() + [
        ("bad_shape", ~shape_ok),
        ("unknown_code", F.when(F.col("_form") == "swedish survey", _unknown_survey_code()).otherwise(False))])
    found = parsed.select("payload_id", "batch_id", "provider", "dataset", "_form", problem.alias("reason")).where("reason IS NOT NULL")
    listless = (payloads.where(finnish & (request == "list")).where(F.size(F.from_json("body", _TABLE_LIST)) == 0)
                .select(F.col("batch_id").alias("_listless")).distinct())
    own = found.join(listless, (F.col("batch_id") == F.col("_listless")) & (provider == "statfin")
                     & (F.col("_form") != "list"), "left_anti")
    return (own.select("payload_id", F.lit("stat_payloads").alias("table_name"), "provider", "dataset", "reason")
            .unionByName(ingest_weather(weather_payloads).rejects))


# -- bulk wide extracts ----------------------------------------------------------
def _wide_rows(wide_df: DataFrame, dataset: str, filters: dict[str, str], ids: list[str],
               value_name: str, run_ts) -> DataFrame:
    cond = (F.col("dataset") == dataset) & F.col("geo").isin(*NORDIC)
    for column, value in filters.items():
        cond = cond & (F.col(column) == value)
    periods = list(wide.period_columns(wide_df.columns))
    selected = wide_df.filter(cond).select(*ids, "geo", "extracted_at", *periods)
    long = wide.unpivot_periods(selected, value_name=value_name)
    return long.select(*ids, F.col("geo").alias("country_code"), "period", value_name,
                       "extracted_at", stamp(run_ts).alias("ingested_at"))


def ingest_retail_bulk(wide_df: DataFrame, run_ts=None) -> DataFrame:
    """Bulk retail extract -> Nordic volume-index series (G47, VOL_SLS, NSA, I15)."""
    return _wide_rows(wide_df, "sts_trtu_m", RETAIL_SERIES,
                      ["freq", "indic_bt", "nace_r2", "s_adj", "unit"], "index_value", run_ts)


def ingest_ecommerce_bulk(wide_df: DataFrame, run_ts=None) -> DataFrame:
    """Bulk enterprise e-commerce extract -> Nordic rows, all other dimensions kept."""
    return _wide_rows(wide_df, "isoc_ec_eseln2", {},
                      ["freq", "indic_is", "size_emp", "nace_r2", "unit"], "pct_value", run_ts)


def ingest_confidence_bulk(wide_df: DataFrame, run_ts=None) -> DataFrame:
    """Bulk business-and-consumer survey extract -> consumer confidence, every adjustment kept."""
    return _wide_rows(wide_df, "ei_bsco_m", {"indic": CONFIDENCE_INDICATOR},
                      ["freq", "indic", "s_adj", "unit"], "confidence_value", run_ts)


def eurostat_wide_long(wide_df: DataFrame) -> DataFrame:
    """Every bulk extract row melted to one row per non-missing period value."""
    ids = ["dataset", "freq", "indic_bt", "indic", "indic_is", "size_emp", "nace_r2", "s_adj",
           "unit"]
    long = wide.unpivot_periods(wide_df)
    return long.select(*ids, F.col("geo").alias("country_code"), "extracted_at", "period", "value")
