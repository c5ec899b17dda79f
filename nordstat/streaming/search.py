"""Streaming labels for weekly search interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nordstat.plans import marts, staging
from nordstat.sources.store import TableStore
from nordstat.streaming.common import checkpoint_location, run_until_idle, stream_table

LABELLED_TABLE = "mart_search_weekly_stream"


def labelled_search_stream(spark: SparkSession, folder: str, store: TableStore,
                           max_files_per_trigger: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Clean and label weekly search rows as runs land, appending to a stored table.

    The step is stateless (one output row per kept input row). The Parquet
    file sink records committed files in its own log, so a restarted query
    neither loses nor repeats a micro-batch, and readers see committed files only.
    """
    labelled = marts.mart_search_weekly(
        staging.stg_search_weekly(stream_table(spark, folder, "search_weekly", max_files_per_trigger)))
    path = f"{store.root}/{LABELLED_TABLE}"
    run_until_idle(labelled.writeStream.format("parquet").outputMode("append")
                   .option("path", path)
                   .option("checkpointLocation", checkpoint_location(spark, store, LABELLED_TABLE)),
                   timeout_s)
    return spark.read.parquet(path)
