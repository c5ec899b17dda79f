"""Runnable jobs: each takes a session and the folder of landed/raw tables.

A job reads its inputs with declared schemas, runs the model functions of
``staging``/``marts``/``ingest``/``reports`` and, where the model is a stored
table, replaces that table atomically in the session's ``TableStore`` and
returns the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.lookups import FIRST_YEAR
from nordstat.plans import marts, staging
from nordstat.sources.store import TableStore
from nordstat.sources.tables import read_table, read_wide


# -- staging -------------------------------------------------------------------
def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def stg_retail_trade(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_retail_trade(_raw(spark, folder, "eurostat_retail"))


def stg_national_retail(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_national_retail(_raw(spark, folder, "national_retail"))


def stg_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_confidence(_raw(spark, folder, "consumer_confidence"))


def stg_buying_online(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_buying_online(_raw(spark, folder, "buying_online"))


def stg_weather(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_weather(_raw(spark, folder, "weather_daily"))


def stg_search_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_search_weekly(_raw(spark, folder, "search_weekly"))


def stg_search_regional(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_search_regional(_raw(spark, folder, "search_regional"))


def stg_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_top_terms(_raw(spark, folder, "top_terms"))


def stg_purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_purchase_frequency(_raw(spark, folder, "eurostat_online_purchase_frequency"))


def stg_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_demographics_from_survey(_raw(spark, folder, "nicotine_survey"))


def _weather_from(spark: SparkSession, folder: str, first_year: int | None) -> DataFrame:
    raw = _raw(spark, folder, "weather_daily")
    if first_year is not None:
        # ISO text dates order like dates: this prunes row groups at the scan,
        # which the derived ``year`` filter cannot.
        raw = raw.filter(F.col("date") >= F.lit(f"{first_year:04d}-01-01"))
    return staging.stg_weather(raw)


# -- marts ---------------------------------------------------------------------
def _store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore.for_folder(spark, folder)


def _stored(spark: SparkSession, folder: str, df: DataFrame, name: str) -> DataFrame:
    store = _store(spark, folder)
    store.write(df, name)
    result = store.read(name)
    order = marts.MART_ORDER.get(name)
    return result.orderBy(*order) if order else result


def build_retail_index(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_retail_index(
        staging.stg_national_retail(_raw(spark, folder, "national_retail")),
        staging.stg_retail_trade(_raw(spark, folder, "eurostat_retail")))


def build_consumer_trends(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_consumer_trends(
        staging.stg_retail_trade(_raw(spark, folder, "eurostat_retail")),
        staging.stg_confidence(_raw(spark, folder, "consumer_confidence")))


def build_consumer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_consumer_behavior(
        staging.stg_buying_online(_raw(spark, folder, "buying_online")),
        staging.stg_confidence(_raw(spark, folder, "consumer_confidence")))


def build_nicotine_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_nicotine_profiles(stg_demographics(spark, folder))


def build_search_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_search_weekly(stg_search_weekly(spark, folder))


def build_search_regional(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_search_regional(stg_search_regional(spark, folder))


def build_weather_retail(spark: SparkSession, folder: str, retail_index: DataFrame) -> DataFrame:
    return marts.mart_weather_retail(_weather_from(spark, folder, FIRST_YEAR), retail_index)


def mart_retail_index(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, build_retail_index(spark, folder), "mart_retail_index")


def mart_weather_retail(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    store.write(build_retail_index(spark, folder), "mart_retail_index")
    weather_retail = build_weather_retail(spark, folder, store.read("mart_retail_index"))
    return _stored(spark, folder, weather_retail, "mart_weather_retail")


def mart_consumer_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, build_consumer_trends(spark, folder), "mart_consumer_trends")


def mart_consumer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, build_consumer_behavior(spark, folder), "mart_consumer_behavior")


def mart_nicotine_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, build_nicotine_profiles(spark, folder), "mart_nicotine_profiles")


def mart_search_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, build_search_weekly(spark, folder), "mart_search_weekly")


def mart_search_regional(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, build_search_regional(spark, folder), "mart_search_regional")


# -- ingestion -------------------------------------------------------------------
# Raw table written by each ingest job.
RAW_TARGETS = {
    "ingest_retail_bulk": "eurostat_retail_trade",
    "ingest_ecommerce_bulk": "eurostat_ecommerce",
    "ingest_confidence_bulk": "eurostat_consumer_confidence_bulk",
    "ingest_buying_online": "eurostat_individuals_buying_online",
    "ingest_confidence": "eurostat_consumer_confidence",
    "ingest_national_stats": "national_stats_retail_trade",
    "ingest_oecd_confidence": "oecd_consumer_confidence_no",
    "ingest_weather": "weather_daily",
    "ingest_search_weekly": "google_trends_nicotine_weekly",
    "ingest_search_regional": "google_trends_nicotine_by_region",
    "ingest_demographics_se": "folkhalsomyndigheten_nicotine",
    "ingest_demographics_no": "ssb_nicotine_demographics_no",
}

# Landing-time column of each landed table.
_LANDED_AT = {"stat_payloads": "requested_at", "weather_payloads": "requested_at",
              "eurostat_wide": "extracted_at"}


def landing_time(spark: SparkSession, folder: str, tables: tuple[str, ...]):
    """Newest landing time over the given landed tables (one scalar to the driver).

    Used as the default run timestamp: a rerun over the same landed files
    stamps the same ``ingested_at``, so reloads are idempotent.
    """
    latest = None
    for name in tables:
        df = (_raw(spark, folder, name) if name != "eurostat_wide"
              else read_wide(spark, folder))
        value = df.agg(F.max(_LANDED_AT[name])).first()[0]
        if value is not None and (latest is None or value > latest):
            latest = value
    return latest


def _load(spark: SparkSession, folder: str, rows: DataFrame, table: str,
          skip_empty: bool = True) -> DataFrame:
    store = _store(spark, folder)
    result = store.write(rows, table, skip_empty=skip_empty)
    return store.read(table) if result.written else rows


def _ingest_payloads(spark: SparkSession, folder: str, decoder, source: str = "stat_payloads",
                     table: str | None = None) -> DataFrame:
    """Decode one payload table with ``decoder``; load the rows into ``table`` if any."""
    ts = landing_time(spark, folder, (source,))
    rows = decoder(_raw(spark, folder, source), ts).rows
    return _load(spark, folder, rows, table) if table else rows


def _ingest_wide(spark: SparkSession, folder: str, melt, table: str) -> DataFrame:
    """Melt the bulk wide extract with ``melt`` and replace ``table`` with the result."""
    ts = landing_time(spark, folder, ("eurostat_wide",))
    wide_df = read_wide(spark, folder)
    return _load(spark, folder, melt(wide_df, ts), table, skip_empty=False)


def ingest_retail_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk retail extract -> ``eurostat_retail_trade`` (rows and schema replaced)."""
    from nordstat.plans import ingest
    return _ingest_wide(spark, folder, ingest.ingest_retail_bulk, RAW_TARGETS["ingest_retail_bulk"])


def ingest_ecommerce_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk e-commerce extract -> ``eurostat_ecommerce`` (rows and schema replaced)."""
    from nordstat.plans import ingest
    return _ingest_wide(spark, folder, ingest.ingest_ecommerce_bulk, RAW_TARGETS["ingest_ecommerce_bulk"])


def ingest_confidence_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk survey extract -> ``eurostat_consumer_confidence_bulk``."""
    from nordstat.plans import ingest
    return _ingest_wide(spark, folder, ingest.ingest_confidence_bulk, RAW_TARGETS["ingest_confidence_bulk"])


def ingest_buying_online(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly online-buying shares from JSON-stat payloads -> ``eurostat_individuals_buying_online``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_buying_online, table=RAW_TARGETS["ingest_buying_online"])


def ingest_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumer confidence from JSON-stat payloads -> ``eurostat_consumer_confidence``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_confidence, table=RAW_TARGETS["ingest_confidence"])


def ingest_retail_se(spark: SparkSession, folder: str) -> DataFrame:
    """Swedish retail volume rows decoded from the landed payloads."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_retail_se, table=None)


def ingest_retail_no(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian retail volume rows decoded from the landed payloads."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_retail_no, table=None)


def ingest_retail_dk(spark: SparkSession, folder: str) -> DataFrame:
    """Danish retail volume rows decoded from the landed payloads."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_retail_dk, table=None)


def ingest_retail_fi(spark: SparkSession, folder: str) -> DataFrame:
    """Finnish retail volume rows decoded from the landed payloads."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_retail_fi, table=None)


def ingest_national_stats(spark: SparkSession, folder: str) -> DataFrame:
    """All four national retail sources -> ``national_stats_retail_trade``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_national_stats, table=RAW_TARGETS["ingest_national_stats"])


def ingest_oecd_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian OECD confidence from SDMX-JSON -> ``oecd_consumer_confidence_no``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_oecd_confidence, table=RAW_TARGETS["ingest_oecd_confidence"])


def ingest_search_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly search interest frames -> ``google_trends_nicotine_weekly``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_search_weekly, table=RAW_TARGETS["ingest_search_weekly"])


def ingest_search_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Regional search interest frames -> ``google_trends_nicotine_by_region``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_search_regional, table=RAW_TARGETS["ingest_search_regional"])


def ingest_demographics_se(spark: SparkSession, folder: str) -> DataFrame:
    """Swedish survey cubes -> ``folkhalsomyndigheten_nicotine``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_demographics_se, table=RAW_TARGETS["ingest_demographics_se"])


def ingest_demographics_no(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian survey cubes -> ``ssb_nicotine_demographics_no``."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_demographics_no, table=RAW_TARGETS["ingest_demographics_no"])


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather responses -> ``weather_daily`` (written when any station loaded)."""
    from nordstat.plans import ingest
    return _ingest_payloads(spark, folder, ingest.ingest_weather, "weather_payloads",
                            RAW_TARGETS["ingest_weather"])


def eurostat_wide_long(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import ingest
    return ingest.eurostat_wide_long(read_wide(spark, folder))


def stg_ecommerce(spark: SparkSession, folder: str) -> DataFrame:
    """E-commerce staging over the bulk extract melted by ``ingest_ecommerce_bulk``."""
    from nordstat.plans import ingest
    ts = landing_time(spark, folder, ("eurostat_wide",))
    wide_df = read_wide(spark, folder)
    return staging.stg_ecommerce(ingest.ingest_ecommerce_bulk(wide_df, ts))


# -- builds and reports ----------------------------------------------------------
def build_all_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging views and build the seven marts; one row per mart with its rows."""
    from nordstat.plans import build
    return build.report(spark, build.build_all_marts(spark, _store(spark, folder), build.raw_tables(spark, folder)))


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingest job with one shared stamp; one row per raw table with rows and ``written``."""
    from nordstat.plans import build
    ts = landing_time(spark, folder, ("stat_payloads", "weather_payloads", "eurostat_wide"))
    results, _ = build.ingest_all_sources(spark, folder, ts)
    return build.report(spark, results, with_written=True)


def safe_overwrite_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the national statistics into their raw table atomically and read it back."""
    from nordstat.plans import ingest
    ts = landing_time(spark, folder, ("stat_payloads",))
    rows = ingest.ingest_national_stats(_raw(spark, folder, "stat_payloads"), ts).rows
    store, name = _store(spark, folder), "national_stats_retail_trade"
    store.write(rows, name, skip_empty=True)
    # An empty load leaves the table as it was, and that is what readers see.
    return store.read(name) if store.exists(name) else rows


def payload_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.payload_inventory(_raw(spark, folder, "stat_payloads"),
                                     _raw(spark, folder, "weather_payloads"))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected payloads with their first reason, stored as the quarantine table."""
    from nordstat.plans import reports
    rejects = reports.payload_quarantine(_raw(spark, folder, "stat_payloads"),
                                         _raw(spark, folder, "weather_payloads"))
    return _load(spark, folder, rejects, "payload_quarantine", skip_empty=False)


def load_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import ingest, reports
    rows = ingest.ingest_national_stats(_raw(spark, folder, "stat_payloads")).rows
    return reports.load_row_audit(rows)


def dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.dimension_profile(read_wide(spark, folder))


def _raw_long_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from nordstat.schemas import RAW_LONG_TABLES
    return {name: _raw(spark, folder, name) for name in RAW_LONG_TABLES}


def raw_freshness(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.raw_freshness(_raw_long_tables(spark, folder))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.duplicate_row_report(_raw_long_tables(spark, folder))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each raw table's stored schema (file footers only) with its declared schema."""
    from nordstat.plans import reports
    from nordstat.schemas import RAW_LONG_TABLES, raw_schema
    from nordstat.sources.tables import table_path
    actual = {name: spark.read.parquet(table_path(folder, name)).schema for name in RAW_LONG_TABLES}
    declared = {name: raw_schema(name) for name in RAW_LONG_TABLES}
    return reports.schema_report(spark, actual, declared)


def weather_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the weather loads into the stored ``weather_daily_latest`` keyed by (city, date).

    Only months whose landed rows have changed since the last run are merged and rewritten.
    """
    from nordstat.plans import reports
    store, state = _store(spark, folder), "weather_months_loaded"
    rows = _raw(spark, folder, "weather_daily")
    landed = reports.month_marks(rows)
    if store.exists(state):
        landed = landed.exceptAll(store.read(state))
    changed = [row["month"] for row in landed.select("month").collect()]
    if changed:
        # The text dates let the scan skip the row groups of other months.
        first, last = (f"{month // 100:04d}-{month % 100:02d}" for month in (min(changed), max(changed)))
        reports.merge_weather(store, rows.where((F.col("date") >= first) & (F.col("date") <= f"{last}-31")
                                                & reports.month_number("date").isin(changed)))
        store.write(reports.month_marks(rows), state)
    return reports.stored_weather(store, rows.schema)


def weather_monthly_by_city(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.weather_monthly_by_city(reports.weather_latest(_raw(spark, folder, "weather_daily")))


def retail_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.retail_source_coverage(stg_national_retail(spark, folder),
                                          stg_retail_trade(spark, folder))


def retail_index_yoy(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.retail_index_yoy(build_retail_index(spark, folder))


def retail_index_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months missing from each country's best-available retail index."""
    from nordstat.plans import reports
    return reports.retail_index_gaps(build_retail_index(spark, folder))


def search_monthly_interest(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.search_monthly_interest(build_search_weekly(spark, folder))


def search_vs_survey(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.search_vs_survey(build_search_weekly(spark, folder),
                                    build_nicotine_profiles(spark, folder))


def confidence_oecd_vs_eurostat(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import ingest, reports
    oecd = ingest.ingest_oecd_confidence(_raw(spark, folder, "stat_payloads")).rows
    return reports.confidence_oecd_vs_eurostat(oecd, stg_confidence(spark, folder))


def replay_national_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The national raw table after loading every fetch batch in time order."""
    from nordstat.plans import ingest, reports
    payloads, store = _raw(spark, folder, "stat_payloads"), _store(spark, folder)
    # Stored once, so that finding the last load does not decode every payload again.
    store.write(ingest.ingest_national_stats(payloads, F.lit(None).cast("timestamp")).rows, "national_loads")
    return reports.replay_national_loads(payloads, store.read("national_loads"))


# -- analytics -------------------------------------------------------------------
def approx_region_count(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.approx_region_count(stg_search_regional(spark, folder))


def approx_weather_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.approx_weather_quantiles(stg_weather(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.top_terms(stg_top_terms(spark, folder))


def _weather_retail(spark: SparkSession, folder: str) -> DataFrame:
    return build_weather_retail(spark, folder, build_retail_index(spark, folder))


def confidence_retail_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Does consumer confidence lead the retail index? Correlation per country and lead."""
    from nordstat.plans import analytics
    return analytics.confidence_retail_lead(
        staging.stg_confidence(_raw(spark, folder, "consumer_confidence")),
        build_retail_index(spark, folder))


def temp_retail_correlation(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.temp_retail_correlation(_weather_retail(spark, folder))


def retail_from_weather_model(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.retail_from_weather_model(_weather_retail(spark, folder))


def seasonal_adjust_retail(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.seasonal_adjust_retail(build_retail_index(spark, folder))


def search_interest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import analytics
    return analytics.search_interest_forecast(build_search_weekly(spark, folder))


# -- streaming -------------------------------------------------------------------
def stream_weather_monthly(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.streaming import weather
    return weather.monthly_weather_stream(spark, folder, _store(spark, folder))


def stream_weather_latest(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.streaming import weather
    return weather.latest_weather_stream(spark, folder, _store(spark, folder))


def stream_search_weekly_labels(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.streaming import search
    return search.labelled_search_stream(spark, folder, _store(spark, folder))


def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.streaming import payloads
    return payloads.national_payload_stream(spark, folder, _store(spark, folder))


def weather_retail_incremental(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.streaming import incremental
    return incremental.refresh_weather_retail(spark, folder, _store(spark, folder))


def weather_partial_months(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.weather_partial_months(_weather_from(spark, folder, FIRST_YEAR))


def search_keyword_variants(spark: SparkSession, folder: str) -> DataFrame:
    from nordstat.plans import reports
    return reports.search_keyword_variants(_raw(spark, folder, "search_weekly"))


# -- checks and panels -------------------------------------------------------------
def mart_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test the seven marts: repeated keys, missing measures, unnamed countries."""
    from nordstat.plans import checks
    return checks.mart_tests({
        "mart_retail_index": build_retail_index(spark, folder),
        "mart_weather_retail": _weather_retail(spark, folder),
        "mart_consumer_trends": build_consumer_trends(spark, folder),
        "mart_consumer_behavior": build_consumer_behavior(spark, folder),
        "mart_nicotine_profiles": build_nicotine_profiles(spark, folder),
        "mart_search_weekly": build_search_weekly(spark, folder),
        "mart_search_regional": build_search_regional(spark, folder),
    })


def eurostat_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each published figure changed between the bulk extracts."""
    from nordstat.plans import checks
    return checks.eurostat_revisions(eurostat_wide_long(spark, folder))


def search_series_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Requested search series that a fetch run landed no rows for."""
    from nordstat.plans import checks, ingest
    payloads = _raw(spark, folder, "stat_payloads")
    return checks.search_series_missing(payloads, {
        "interest_over_time": ingest.ingest_search_weekly(payloads).rows,
        "interest_by_region": ingest.ingest_search_regional(payloads).rows,
    })


def weather_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges still to fetch per weather station."""
    from nordstat.plans import checks
    return checks.weather_fetch_plan(_raw(spark, folder, "weather_daily"))


def country_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly sources side by side per Nordic country."""
    from nordstat.plans import panels
    return panels.country_month_panel(
        build_retail_index(spark, folder), stg_confidence(spark, folder), _weather_from(spark, folder, FIRST_YEAR),
        build_search_weekly(spark, folder), stg_buying_online(spark, folder))


def retail_index_rebased(spark: SparkSession, folder: str) -> DataFrame:
    """Best available retail index with every series on the base 2021 = 100."""
    from nordstat.plans import panels
    return panels.retail_index_rebased(stg_national_retail(spark, folder), _raw(spark, folder, "eurostat_retail"))


# -- from landed data to marts -------------------------------------------------------
def refresh_from_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw table from its latest good load, build the seven marts on them and return the weather mart."""
    from nordstat.plans import refresh
    store = TableStore(spark, f"{_store(spark, folder).root}/refreshed")
    refresh.refresh(spark, refresh.Landed.of(spark, folder), store)
    return store.read("mart_weather_retail").orderBy(*marts.MART_ORDER["mart_weather_retail"])


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the marts gained and lost since the start of the latest month."""
    from nordstat.plans import refresh
    root = _store(spark, folder).root
    return refresh.refresh_changes(spark, refresh.Landed.of(spark, folder), TableStore(spark, f"{root}/refreshed"),
                                   lambda date: TableStore(spark, f"{root}/refreshed-before-{date}"))


def retail_index_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The best available retail index as known at the start of each month."""
    from nordstat.plans import history, ingest, refresh
    payloads, store = _raw(spark, folder, "stat_payloads"), _store(spark, folder)
    national = ingest.ingest_national_stats(payloads, F.lit(None).cast("timestamp")).rows
    timed = (staging.stg_national_retail(national.drop("ingested_at").join(refresh.run_times(payloads), "batch_id")
                                         .withColumnRenamed("loaded_at", "ingested_at")))
    extracts = ingest.ingest_retail_bulk(read_wide(spark, folder)).withColumnRenamed("index_value", "retail_index")
    store.write(history.known_values(timed, "national", F.col("ingested_at"), F.col("data_source")).unionByName(
        history.known_values(extracts, "extract", F.col("extracted_at"), F.lit("Eurostat"))), "retail_values_known")
    return history.retail_index_as_of(store.read("retail_values_known"), "national")


def country_weather_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly weather per country, every area counted once."""
    from nordstat.plans import estimates, refresh
    return estimates.country_weather_weighted(refresh.latest_days(_raw(spark, folder, "weather_payloads")))


def online_buying_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Online-buying shares as a smooth monthly series."""
    from nordstat.plans import estimates
    return estimates.online_buying_monthly(stg_buying_online(spark, folder))


def search_interest_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which search interest moved to a lasting new level."""
    from nordstat.plans import estimates
    return estimates.search_interest_breaks(stg_search_weekly(spark, folder))


def top_terms_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Top search terms that concern each product."""
    from nordstat.plans import terms
    return terms.top_terms_by_product(stg_top_terms(spark, folder))


def regions_seen_between(spark: SparkSession, folder: str) -> DataFrame:
    """Regions with search interest in any span of load months, from a stored summary per load.

    Loads newer than the last one summarized are added; the last one is read again, as it may have been cut short.
    """
    from nordstat.plans import regions
    from nordstat.sources.partitions import path_exists
    rows, path = _raw(spark, folder, "search_regional"), f"{_store(spark, folder).root}/region_summaries"
    if path_exists(spark, f"{path}/_SUCCESS"):
        last = spark.read.parquet(path).agg(F.max("ingested_at")).first()[0]
        rows = rows.where(F.col("ingested_at") >= last) if last else rows
    # A load summarized twice counts once, as summaries merge like sets.
    regions.summarize_loads(staging.stg_search_regional(rows)).write.mode("append").parquet(path)
    return regions.regions_seen_between(spark.read.parquet(path))


def search_interest_common_scale(spark: SparkSession, folder: str) -> DataFrame:
    """All search requests joined into one weekly series per country and keyword."""
    from nordstat.plans import scales
    return scales.search_interest_common_scale(stg_search_weekly(spark, folder))


def retail_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """The retail index beside its estimate, also for months not yet published."""
    from nordstat.plans import nowcast
    return nowcast.retail_nowcast(retail_index_rebased(spark, folder), country_month_panel(spark, folder))


def raw_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that the raw tables have had, from a stored history that new fetch runs extend."""
    from nordstat.plans import states
    return states.raw_table_history(spark, _raw(spark, folder, "stat_payloads"), _store(spark, folder))
