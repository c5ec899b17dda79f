"""Whole-run builds: every ingest job, and every staging view and mart in order.

Each table is replaced atomically through ``TableStore``; a build stopped at
any point leaves every table either at its previous or at its new version,
and rerunning the build replaces every table again, so a rerun after a stop
gives exactly the tables of one clean run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from nordstat.lookups import FIRST_YEAR
from nordstat.plans import ingest, marts, staging
from nordstat.schemas import RAW_LONG_TABLES
from nordstat.sources.store import LoadResult, TableStore, publish_view
from nordstat.sources.tables import read_table, read_wide

log = logging.getLogger(__name__)

# Independent Spark jobs submitted at once: small jobs (a few input splits
# each) then share the executors instead of running one after another.
CONCURRENT_JOBS = 8

WIDE_JOBS = ("ingest_retail_bulk", "ingest_ecommerce_bulk", "ingest_confidence_bulk")


def run_concurrently(tasks: list[Callable[[], LoadResult]],
                     workers: int = CONCURRENT_JOBS) -> list[LoadResult]:
    """Run independent load steps from a thread pool; results keep the task order."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]

STAGING_VIEWS = ("stg_retail_trade", "stg_national_retail", "stg_confidence", "stg_buying_online",
                 "stg_weather", "stg_search_weekly", "stg_search_regional", "stg_top_terms",
                 "stg_demographics")
MART_TABLES = ("mart_retail_index", "mart_weather_retail", "mart_consumer_trends",
               "mart_consumer_behavior", "mart_nicotine_profiles", "mart_search_weekly",
               "mart_search_regional")


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw tables in ``folder`` that staging reads."""
    return {name: read_table(spark, folder, name) for name in RAW_LONG_TABLES}


def publish_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish every staging model whose raw table is given as a session view."""
    models = {
        "stg_retail_trade": ("eurostat_retail", staging.stg_retail_trade),
        "stg_national_retail": ("national_retail", staging.stg_national_retail),
        "stg_confidence": ("consumer_confidence", staging.stg_confidence),
        "stg_buying_online": ("buying_online", staging.stg_buying_online),
        "stg_weather": ("weather_daily", staging.stg_weather),
        "stg_search_weekly": ("search_weekly", staging.stg_search_weekly),
        "stg_search_regional": ("search_regional", staging.stg_search_regional),
        "stg_top_terms": ("top_terms", staging.stg_top_terms),
        "stg_demographics": ("nicotine_survey", staging.stg_demographics_from_survey),
    }
    return {name: publish_view(model(raw[table]), name) for name, (table, model) in models.items() if table in raw}


def build_all_marts(spark: SparkSession, store: TableStore, raw: dict[str, DataFrame],
                    on_written: Callable[[str], None] | None = None,
                    workers: int = CONCURRENT_JOBS) -> list[LoadResult]:
    """Publish the staging views over the ``raw`` tables, then build the seven marts in dependency order.

    ``mart_weather_retail`` reads the stored ``mart_retail_index``, so the
    index is written (and committed) first. ``on_written`` is called after
    each mart is committed.
    """
    publish_staging(raw)
    view = spark.table
    # The text date prunes row groups at the scan, which the view's derived year cannot.
    weather_from_2014 = staging.stg_weather(raw["weather_daily"].where(f"date >= '{FIRST_YEAR}-01-01'"))
    plans: list[tuple[str, Callable[[], DataFrame]]] = [
        ("mart_retail_index", lambda: marts.mart_retail_index(view("stg_national_retail"),
                                                              view("stg_retail_trade"))),
        ("mart_weather_retail", lambda: marts.mart_weather_retail(
            weather_from_2014, store.read("mart_retail_index"))),
        ("mart_consumer_trends", lambda: marts.mart_consumer_trends(view("stg_retail_trade"),
                                                                    view("stg_confidence"))),
        ("mart_consumer_behavior", lambda: marts.mart_consumer_behavior(view("stg_buying_online"),
                                                                        view("stg_confidence"))),
        ("mart_nicotine_profiles", lambda: marts.mart_nicotine_profiles(view("stg_demographics"))),
        ("mart_search_weekly", lambda: marts.mart_search_weekly(view("stg_search_weekly"))),
        ("mart_search_regional", lambda: marts.mart_search_regional(view("stg_search_regional"))),
    ]
    def load(name: str, plan: Callable[[], DataFrame]) -> LoadResult:
        order = marts.MART_ORDER.get(name)
        df = plan()
        result = store.write(df.orderBy(*order) if order else df, name)
        if on_written is not None:
            on_written(name)
        return result

    # The retail index is committed before the weather mart reads it; the
    # other marts are independent of each other.
    first = [load(*plans[0])]
    if len(plans) > 2:
        rest = run_concurrently([lambda p=p: load(*p) for p in plans[1:]], workers)
    else:
        rest = [load(*p) for p in plans[1:]]
    return first + rest


def report(spark: SparkSession, results: list[LoadResult], with_written: bool = False) -> DataFrame:
    if with_written:
        return spark.createDataFrame([(r.table_name, r.rows, r.written) for r in results],
                                     "table_name string, rows bigint, written boolean")
    return spark.createDataFrame([(r.table_name, r.rows) for r in results],
                                 "table_name string, rows bigint")


def ingest_all_sources(spark: SparkSession, folder: str, run_ts: dt.datetime | None,
                       store: TableStore | None = None,
                       workers: int = CONCURRENT_JOBS) -> tuple[list[LoadResult], DataFrame | None]:
    """Run every ingest job once with one shared run timestamp.

    Each raw table is replaced atomically; an empty result leaves the table
    as it was (``written`` false); a failing job is logged and reported with
    no rows while the others carry on. The rejected payloads of all jobs are
    found in one pass beside them and stored as ``payload_quarantine``. Returns
    the load results and that table, or None if it was never written.
    """
    from nordstat.plans.jobs import RAW_TARGETS
    store = store or TableStore.for_folder(spark, folder)
    stat = read_table(spark, folder, "stat_payloads")
    weather = read_table(spark, folder, "weather_payloads")
    wide_df = read_wide(spark, folder)

    def rows_of(name: str) -> DataFrame:
        job = getattr(ingest, name)
        if name in WIDE_JOBS:
            return job(wide_df, run_ts)
        return job(weather if name == "ingest_weather" else stat, run_ts).rows

    def load(name: str, table: str, rows: Callable[[], DataFrame], skip_empty: bool = True) -> LoadResult:
        try:
            return store.write(rows(), table, skip_empty=skip_empty)
        except Exception:
            log.exception("%s failed; %s keeps its previous version", name, table)
            return LoadResult(table, 0, False, store.latest_path(table))

    tasks = [lambda n=n, t=t: load(n, t, lambda: rows_of(n)) for n, t in RAW_TARGETS.items()]
    tasks.append(lambda: load("quarantine", "payload_quarantine", lambda: ingest.rejected_payloads(stat, weather), False))
    results = run_concurrently(tasks, workers)[:-1]
    return results, store.read("payload_quarantine") if store.exists("payload_quarantine") else None
