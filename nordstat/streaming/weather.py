"""Streaming weather jobs: monthly aggregates and the latest version of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.lookups import FIRST_YEAR
from nordstat.plans import marts, reports, staging
from nordstat.sources.store import TableStore
from nordstat.streaming.common import checkpoint_location, run_until_idle, stream_table

MONTHLY_TABLE = "weather_monthly_stream"


def monthly_weather_stream(spark: SparkSession, folder: str, store: TableStore,
                           first_year: int = FIRST_YEAR, max_files_per_trigger: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Keep monthly weather per country up to date as daily rows arrive.

    A streaming aggregate without a watermark: no row is ever dropped as
    late, and a correction simply adds to its month (as in the batch mart).
    The state holds one aggregation buffer per (country, year, month), which
    grows with the calendar, not with the rows. Each micro-batch rewrites the
    stored table from the complete aggregate, so replaying a batch after a
    restart writes the same table again.
    """
    daily = staging.stg_weather(stream_table(spark, folder, "weather_daily", max_files_per_trigger))
    monthly = marts.monthly_weather(daily, first_year=first_year)

    def publish(batch: DataFrame, _epoch: int) -> None:
        store.write(batch, MONTHLY_TABLE)

    run_until_idle(monthly.writeStream.outputMode("complete").foreachBatch(publish)
                   .option("checkpointLocation", checkpoint_location(spark, store, MONTHLY_TABLE)),
                   timeout_s)
    return store.read(MONTHLY_TABLE)


def latest_weather_stream(spark: SparkSession, folder: str, store: TableStore,
                          max_files_per_trigger: int | None = None,
                          timeout_s: float | None = None) -> DataFrame:
    """Merge streamed daily weather into a table keyed by (city, date), newest load wins.

    Each micro-batch is merged with the stored months it touches, and no others
    are rewritten. The greatest ``ingested_at`` wins, so a row arriving late with an
    older load time never replaces a newer one, and replaying a batch changes nothing.
    """
    rows = stream_table(spark, folder, "weather_daily", max_files_per_trigger).filter(
        F.col("date").isNotNull())

    def merge(batch: DataFrame, _epoch: int) -> None:
        reports.merge_weather(store, batch)

    run_until_idle(rows.writeStream.foreachBatch(merge)
                   .option("checkpointLocation", checkpoint_location(spark, store, f"{reports.LATEST_WEATHER}_by_month")),
                   timeout_s)
    return reports.stored_weather(store, rows.schema)
