"""Incremental refresh of the weather-retail mart.

The mart's weather side is an average and two sums per (country, year,
month); it is kept as mergeable running totals (sum and count of non-NULL
values per measure). New daily rows only add to the months they touch, so
untouched months keep their values, and the result equals a full rebuild.
The retail side is re-derived from the current raw retail tables on every
refresh (it is one row per country and month).

The totals table records the stream it was built by and the last epoch it
includes, all committed in one atomic version: a refresh interrupted before the
commit is rerun from the checkpoint, and a replayed epoch that was already
committed is skipped, so totals are never double counted. A stream with a new
checkpoint reads every landed row again, so its first epoch starts new totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.functions import country_name
from nordstat.lookups import FIRST_YEAR
from nordstat.plans import marts, staging
from nordstat.sources.store import TableStore
from nordstat.sources.tables import read_table
from nordstat.streaming.common import checkpoint_location, run_until_idle, stream_table

TOTALS_TABLE = "weather_month_totals"
MART_TABLE = "mart_weather_retail"
KEYS = ["country_code", "year", "month"]
MEASURES = {"t": "temp_mean", "p": "precipitation_mm", "s": "snowfall_cm", "w": "wind_speed_max"}


def month_totals(stg_weather: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Sum and non-NULL count of each measure per country and month."""
    aggs = []
    for short, column in MEASURES.items():
        aggs += [F.sum(column).alias(f"{short}_sum"), F.count(column).alias(f"{short}_n")]
    return stg_weather.filter(F.col("year") >= first_year).groupBy(*KEYS).agg(*aggs)


def add_totals(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add two totals tables month by month (union, then one grouped sum)."""
    cols = [c for c in delta.columns if c not in KEYS]
    combined = delta if current is None else current.select(*KEYS, *cols).unionByName(delta)
    return combined.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in cols])


def mart_from_totals(totals: DataFrame, retail_index: DataFrame) -> DataFrame:
    def mean(short):
        return F.when(F.col(f"{short}_n") > 0, F.col(f"{short}_sum") / F.col(f"{short}_n"))

    def total(short):
        return F.when(F.col(f"{short}_n") > 0, F.col(f"{short}_sum"))

    weather = totals.select(*KEYS, mean("t").alias("avg_temp_c"),
                            total("p").alias("total_precipitation_mm"),
                            total("s").alias("total_snowfall_cm"), mean("w").alias("avg_wind_speed"))
    retail = retail_index.select(*KEYS, "retail_index")
    return weather.join(retail, KEYS, "left").select(
        "country_code", country_name().alias("country_name"), "year", "month", "avg_temp_c",
        "total_precipitation_mm", "total_snowfall_cm", "avg_wind_speed", "retail_index")


def refresh_weather_retail(spark: SparkSession, folder: str, store: TableStore,
                           max_files_per_trigger: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Fold newly landed weather rows into the totals and republish the mart."""
    daily = staging.stg_weather(stream_table(spark, folder, "weather_daily", max_files_per_trigger))

    checkpoint = checkpoint_location(spark, store, TOTALS_TABLE)

    def fold(batch: DataFrame, epoch: int) -> None:
        # Spark writes the identity of a stream into its checkpoint when it first starts.
        stream = spark.read.text(f"{checkpoint}/metadata").first()[0]
        current = store.read(TOTALS_TABLE) if store.exists(TOTALS_TABLE) else None
        done = current.where(F.col("_stream") == stream).agg(F.max("_epoch")).first()[0] if current is not None else None
        if done is None:
            current = None
        elif done >= epoch:
            return
        totals = add_totals(current.drop("_stream", "_epoch") if current is not None else None, month_totals(batch))
        store.write(totals.withColumns({"_stream": F.lit(stream), "_epoch": F.lit(epoch).cast("bigint")}), TOTALS_TABLE)

    run_until_idle(daily.writeStream.foreachBatch(fold)
                   .option("checkpointLocation", checkpoint),
                   timeout_s)
    return publish_weather_retail(spark, folder, store)


def publish_weather_retail(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Rebuild the retail index from the current raw tables and republish the mart."""
    retail = marts.mart_retail_index(
        staging.stg_national_retail(read_table(spark, folder, "national_retail")),
        staging.stg_retail_trade(read_table(spark, folder, "eurostat_retail")))
    store.write(retail, "mart_retail_index")
    totals = store.read(TOTALS_TABLE)
    mart = mart_from_totals(totals, store.read("mart_retail_index"))
    store.write(mart.orderBy(*KEYS), MART_TABLE)
    return store.read(MART_TABLE).orderBy(*KEYS)
