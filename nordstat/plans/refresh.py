"""The whole refresh: landed responses and extracts to raw tables, staging views and the seven marts.

Every raw table takes the rows of one load, the latest that yields any. A load is
a fetch run of the payload table or one delivery of the bulk extract. Newer loads
are decoded first, so old ones cost nothing as long as the newest are good.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.plans import build, ingest
from nordstat.schemas import raw_schema
from nordstat.sources.store import TableStore
from nordstat.sources.tables import read_table, read_wide

log = logging.getLogger(__name__)

FIRST_TRY = 4

# Raw tables of the fetch runs and of the bulk extract, and the job that fills each.
RUN_TABLES: dict[str, Callable[..., ingest.Ingested]] = {
    "eurostat_individuals_buying_online": ingest.ingest_buying_online,
    "eurostat_consumer_confidence": ingest.ingest_confidence,
    "national_stats_retail_trade": ingest.ingest_national_stats,
    "oecd_consumer_confidence_no": ingest.ingest_oecd_confidence,
    "google_trends_nicotine_weekly": ingest.ingest_search_weekly,
    "google_trends_nicotine_by_region": ingest.ingest_search_regional,
    "folkhalsomyndigheten_nicotine": ingest.ingest_demographics_se,
    "ssb_nicotine_demographics_no": ingest.ingest_demographics_no,
}
EXTRACT_TABLES: dict[str, Callable[..., DataFrame]] = {
    "eurostat_retail_trade": ingest.ingest_retail_bulk,
    "eurostat_ecommerce": ingest.ingest_ecommerce_bulk,
    "eurostat_consumer_confidence_bulk": ingest.ingest_confidence_bulk,
}
# Raw tables behind each table that staging reads.
STAGING_INPUTS = {
    "eurostat_retail": ("eurostat_retail_trade",),
    "national_retail": ("national_stats_retail_trade",),
    "consumer_confidence": ("eurostat_consumer_confidence",),
    "buying_online": ("eurostat_individuals_buying_online",),
    "weather_daily": ("weather_daily",),
    "search_weekly": ("google_trends_nicotine_weekly",),
    "search_regional": ("google_trends_nicotine_by_region",),
    "nicotine_survey": ("folkhalsomyndigheten_nicotine", "ssb_nicotine_demographics_no"),
}


@dataclass(frozen=True)
class Landed:
    """What has landed so far: API responses of both kinds and the bulk extract."""

    stat: DataFrame
    weather: DataFrame
    wide: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Landed:
        return cls(read_table(spark, folder, "stat_payloads"), read_table(spark, folder, "weather_payloads"), read_wide(spark, folder))

    def latest(self) -> dt.datetime | None:
        """When the newest of it landed."""
        times = [df.agg(F.max(column)).first()[0] for df, column in (
            (self.stat, "requested_at"), (self.weather, "requested_at"), (self.wide, "extracted_at"))]
        return max((time for time in times if time is not None), default=None)

    def before(self, time: dt.datetime) -> Landed:
        return replace(self, stat=self.stat.where(F.col("requested_at") < time), weather=self.weather.where(F.col("requested_at") < time),
                       wide=self.wide.where(F.col("extracted_at") < time))


def run_times(payloads: DataFrame) -> DataFrame:
    """``batch_id`` and ``loaded_at``, the earliest request of the fetch run."""
    return payloads.groupBy("batch_id").agg(F.min("requested_at").alias("loaded_at"))


def latest_run(payloads: DataFrame, runs: DataFrame, job: Callable[..., ingest.Ingested], run_ts: dt.datetime | None,
               load: Callable[[DataFrame], object]) -> None:
    """Pass the rows of the latest fetch run that yields any to ``load``; nothing if none does.

    ``runs`` has the times of all runs. The newest few are decoded first, and
    eight times as many whenever those are empty.
    """
    tried, total = FIRST_TRY, None
    while True:
        newest = runs.orderBy(F.desc("loaded_at"), F.desc("batch_id")).limit(tried)
        rows = job(payloads.join(newest.select("batch_id"), "batch_id", "left_semi"), run_ts).rows.persist()
        try:
            last = rows.select("batch_id").distinct().join(newest, "batch_id").agg(F.max(F.struct("loaded_at", "batch_id"))).first()[0]
            if last is not None:
                load(rows.where(F.col("batch_id") == last["batch_id"]))
                return
        finally:
            rows.unpersist()
        total = runs.count() if total is None else total
        if tried >= total:
            return
        tried *= 8


def latest_extract(wide: DataFrame, job: Callable[..., DataFrame], run_ts: dt.datetime | None) -> DataFrame:
    """The rows of the latest extract that yields any."""
    last = job(wide, run_ts).agg(F.max("extracted_at")).first()[0]
    return job(wide.where(F.col("extracted_at") == last), run_ts)


def latest_days(weather_payloads: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per station and day: from the response requested last, NULLs included, with the station's place.

    Of responses requested at the same time the one with the greatest id counts.
    """
    days = ingest.ingest_weather(weather_payloads, run_ts, keep=("requested_at", "latitude", "longitude")).rows
    keys = ["city", "country_code", "date"]
    others = [c for c in days.columns if c not in keys]
    newest = days.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct("requested_at", "payload_id")).alias("day"))
    return newest.select(*[c if c in keys else F.col("day").getField(c).alias(c) for c in days.columns])


def load_raw_tables(landed: Landed, store: TableStore, run_ts: dt.datetime | None) -> None:
    """Fill every raw table from its latest good load.

    A table whose source fails, or has nothing new to offer, keeps its previous rows.
    """
    runs = run_times(landed.stat).persist()

    def guarded(name: str, fill: Callable[[], object]) -> None:
        try:
            fill()
        except Exception:
            log.exception("loading %s failed; it keeps its previous version", name)

    def write(name: str) -> Callable[[DataFrame], object]:
        return lambda rows: store.write(rows, name, skip_empty=True)

    fills: dict[str, Callable[[], object]] = {
        name: lambda name=name, job=job: latest_run(landed.stat, runs, job, run_ts, write(name)) for name, job in RUN_TABLES.items()}
    fills |= {name: lambda name=name, job=job: write(name)(latest_extract(landed.wide, job, run_ts))
              for name, job in EXTRACT_TABLES.items()}
    fills["weather_daily"] = lambda: write("weather_daily")(latest_days(landed.weather, run_ts))
    try:
        build.run_concurrently([lambda name=name, fill=fill: guarded(name, fill) for name, fill in fills.items()])
    finally:
        runs.unpersist()


def staging_inputs(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """The tables that staging reads, from the stored raw ones; empty where none was ever loaded."""
    found = {}
    for name, sources in STAGING_INPUTS.items():
        rows = spark.createDataFrame([], raw_schema(name))
        for source in filter(store.exists, sources):
            rows = rows.unionByName(store.read(source).select(*rows.columns))
        found[name] = rows
    return found


def refresh(spark: SparkSession, landed: Landed, store: TableStore) -> None:
    """Load the raw tables, then build the seven marts on them, all in ``store``."""
    load_raw_tables(landed, store, landed.latest())
    build.build_all_marts(spark, store, staging_inputs(spark, store))


# -- what a refresh changed ----------------------------------------------------------
def _comparable(rows: DataFrame, sign: int) -> DataFrame:
    """All columns as text, numbers to ten significant digits, under one key per distinct row."""
    def text(name: str, kind: str):
        return F.format_string("%.9e", F.col(name) + F.lit(0.0)) if kind == "double" else F.col(name).cast("string")

    values = F.array(*[F.when(F.col(name).isNotNull(), text(name, kind)) for name, kind in rows.dtypes])
    return rows.select("country_code", values.alias("row"), F.lit(sign).alias("sign"))


def changed_rows(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table and country before and after, and how many were removed and added.

    Rows are equal if all columns are, doubles to about nine digits. A repeated
    row needs as many partners, so a changed value counts once as removed and once as added.
    """
    found = None
    for name in after:
        both = _comparable(before[name], -1).unionByName(_comparable(after[name], 1))
        counts = both.groupBy("country_code", "row").agg(
            F.count_if(F.col("sign") < 0).alias("old"), F.count_if(F.col("sign") > 0).alias("new"))
        table = counts.groupBy("country_code").agg(
            F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
            F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
            F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added")).select(F.lit(name).alias("table_name"), "*")
        found = table if found is None else found.unionByName(table)
    return found


def refresh_changes(spark: SparkSession, landed: Landed, store: TableStore, earlier: Callable[[str], TableStore]) -> DataFrame:
    """Build the marts from what landed before the latest month and from everything, and compare them.

    ``earlier`` gives the store for the state at a date, so that states of different months never mix.
    """
    latest = landed.latest()
    month = spark.range(1).select(F.date_trunc("month", F.lit(latest or dt.datetime(1970, 1, 2)))).first()[0]
    old = earlier(f"{month:%Y-%m-%d}")
    refresh(spark, landed.before(month), old)
    refresh(spark, landed, store)
    return changed_rows(*[{name: tables.read(name) for name in build.MART_TABLES} for tables in (old, store)])
