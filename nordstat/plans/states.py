"""Every earlier state of raw tables that each load replaces, as stretches of time in which a figure held.

The history is stored in parts that are never changed. Each extension writes one
part: the stretches that its loads ended, and all that are still open after
them. The list of fetch runs seen so far names the parts and is replaced last,
so a part that was cut short is never read, and the extension can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordstat.plans import ingest
from nordstat.plans.refresh import run_times
from nordstat.sources.store import TableStore

FIGURE = ["table_name", "country_code", "period"]
STRETCH = f"{', '.join(f'{name} string' for name in FIGURE)}, value double, valid_from timestamp, valid_to timestamp"
RUNS = "raw_history_runs"


def loaded_figures(payloads: DataFrame) -> DataFrame:
    """The figures that each fetch run of ``payloads`` puts into the raw tables, with ``batch_id``."""
    def figures(name: str, job: Callable[..., ingest.Ingested], value: str) -> DataFrame:
        rows = job(payloads, F.lit(None).cast("timestamp")).rows
        return (rows.groupBy("batch_id", F.lit(name).alias("table_name"), "country_code", F.col("period").cast("string").alias("period"))
                .agg(F.avg(value).alias("value")))

    return (figures("national_stats_retail_trade", ingest.ingest_national_stats, "index_value")
            .unionByName(figures("eurostat_consumer_confidence", ingest.ingest_confidence, "pct_value"))
            .unionByName(figures("eurostat_individuals_buying_online", ingest.ingest_buying_online, "pct_value")))


def extend(still_open: DataFrame, figures: DataFrame, runs: DataFrame) -> DataFrame:
    """The open stretches of a history carried on through newer loads: those that ended and those still open.

    ``figures`` has the rows of ``loaded_figures`` and ``runs`` the time of each
    fetch run. Of loads of a table at the same time, the greatest ``batch_id`` counts.
    """
    loads = (figures.select("table_name", "batch_id").distinct().join(runs, "batch_id")
             .groupBy("table_name", "loaded_at").agg(F.max("batch_id").alias("batch_id")))
    # One row per load: the open stretches are the state after load 0.
    by_time = Window.partitionBy("table_name").orderBy("loaded_at")
    loads = loads.select("*", F.row_number().over(by_time).alias("load"), F.lead("loaded_at").over(by_time).alias("next_load"))
    first = loads.where("load = 1").select("table_name", F.col("loaded_at").alias("next_load"))
    held = (still_open.join(first, "table_name", "left").select(*FIGURE, "value", "valid_from", F.lit(0).alias("load"), "next_load")
            .unionByName(figures.join(loads, ["table_name", "batch_id"]).select(
                *FIGURE, "value", F.col("loaded_at").alias("valid_from"), "load", "next_load")))
    by_load = Window.partitionBy(*FIGURE).orderBy("load")

    def before(name: str) -> Column:
        return F.lag(name).over(by_load)

    goes_on = F.coalesce(before("load") == F.col("load") - 1, F.lit(False)) & before("value").eqNullSafe(F.col("value"))
    stretches = held.withColumn("starts", (~goes_on).cast("int")).withColumn("stretch", F.sum("starts").over(by_load))
    return stretches.groupBy(*FIGURE, "stretch").agg(
        F.first("value").alias("value"), F.min("valid_from").alias("valid_from"),
        F.max_by("next_load", "load").alias("valid_to")).drop("stretch")


def raw_table_history(spark: SparkSession, payloads: DataFrame, store: TableStore) -> DataFrame:
    """Add the fetch runs that the stored history lacks and return all of it.

    Only their payloads are decoded, and only the open stretches are read. A run that
    is not newer than all stored ones, or has changed since, starts the history anew.
    """
    found = payloads.groupBy("batch_id").agg(F.count("*").alias("payloads")).join(run_times(payloads), "batch_id")
    parts, new = [], found
    if store.exists(RUNS):
        seen = store.read(RUNS)
        added = found.join(seen, found.columns, "left_anti")
        newest = seen.agg(F.max("loaded_at")).first()[0]
        kept = seen.join(found, found.columns, "left_anti").isEmpty() and added.where(F.col("loaded_at") <= F.lit(newest)).isEmpty()
        if kept:
            new = added
            parts = [row["part"] for row in seen.groupBy("part").agg(F.min("loaded_at").alias("since")).orderBy("since").collect()]
    path = f"{store.root}/raw_history"

    def read(names: list[str], still_open: bool) -> DataFrame:
        if not names:
            return spark.createDataFrame([], STRETCH)
        rows = spark.read.schema(f"{STRETCH}, part string, open boolean").parquet(path)
        return rows.where(F.col("part").isin(names) & (F.col("open") == still_open)).drop("part", "open")

    if not new.isEmpty():
        part = uuid.uuid4().hex
        fresh = payloads.join(new.select("batch_id"), "batch_id", "left_semi")
        # Stored once, as finding the loads would otherwise decode every payload again.
        store.write(loaded_figures(fresh), "raw_history_figures")
        carried = extend(read(parts[-1:], True), store.read("raw_history_figures"), new)
        carried.withColumn("open", F.col("valid_to").isNull()).write.partitionBy("open").parquet(f"{path}/part={part}")
        runs = new.withColumn("part", F.lit(part))
        store.write(store.read(RUNS).unionByName(runs) if parts else runs, RUNS)
        parts.append(part)
    return read(parts, False).unionByName(read(parts[-1:], True))
