"""Streaming decode of national retail payloads with the batch job's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.plans import ingest
from nordstat.sources.store import TableStore
from nordstat.streaming.common import checkpoint_location, run_until_idle, stream_table

OUTPUT_TABLE = "national_stats_stream"
PENDING_TABLE = "statfin_payloads_seen"
QUARANTINE_TABLE = "national_quarantine_stream"

_NATIONAL = ("payload_id", "batch_id", "country_code", "period", "index_value", "source",
             "ingested_at")


def _stamp_requested(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    times = payloads.select("payload_id", F.col("requested_at").alias("_requested_at"))
    return (rows.drop("ingested_at").join(times, "payload_id")
            .withColumnRenamed("_requested_at", "ingested_at").select(*_NATIONAL))


def _replace_rows(store: TableStore, table: str, new_rows: DataFrame, drop_ids: DataFrame,
                  key: str = "payload_id") -> None:
    if store.exists(table):
        kept = store.read(table).join(drop_ids, key, "left_anti")
        new_rows = kept.unionByName(new_rows)
    store.write(new_rows, table)


def national_payload_stream(spark: SparkSession, folder: str, store: TableStore,
                            max_files_per_trigger: int | None = None,
                            timeout_s: float | None = None) -> DataFrame:
    """Decode Swedish, Norwegian, Danish and Finnish retail payloads as they land.

    Swedish, Norwegian and Danish payloads decode on their own. A Finnish
    fetch run needs its list, metadata and data payloads together, so every
    Finnish payload seen is kept, and each micro-batch re-decodes only the
    fetch runs it touched; rows appear once all three have arrived. Rows are
    stamped with the payload's ``requested_at``. Every step replaces by
    ``payload_id``/``batch_id``, so a replayed micro-batch changes nothing.
    """
    payloads = stream_table(spark, folder, "stat_payloads", max_files_per_trigger)

    def process(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        try:
            parts = [ingest.ingest_retail_se(batch), ingest.ingest_retail_no(batch),
                     ingest.ingest_retail_dk(batch)]
            finnish = batch.filter((F.col("provider") == "statfin") & (F.col("dataset") == "vkm"))
            _replace_rows(store, PENDING_TABLE, finnish, finnish.select("payload_id"))
            seen = store.read(PENDING_TABLE)
            touched = finnish.select("batch_id").distinct()
            in_touched = seen.join(touched, "batch_id", "left_semi")
            fi = ingest.ingest_retail_fi(in_touched)

            rows = fi.rows.select(*_NATIONAL)
            rejects = fi.rejects
            for part in parts:
                rows = rows.unionByName(part.rows.select(*_NATIONAL))
                rejects = rejects.unionByName(part.rejects)
            others = batch.filter(~((F.col("provider") == "statfin") & (F.col("dataset") == "vkm")))
            decoded = others.select("payload_id", "requested_at").unionByName(
                in_touched.select("payload_id", "requested_at"))
            stamped = _stamp_requested(rows, decoded)
            replaced = decoded.select("payload_id")
            if store.exists(OUTPUT_TABLE):
                # Fetch runs are shared by all providers: only the Finnish rows
                # of a touched run are re-derived.
                previous = store.read(OUTPUT_TABLE)
                finnish_rows = F.col("source") == F.lit("StatFin")
                kept = (previous.filter(~finnish_rows).join(replaced, "payload_id", "left_anti")
                        .unionByName(previous.filter(finnish_rows).join(touched, "batch_id", "left_anti")))
                stamped = kept.unionByName(stamped.select(*_NATIONAL))
            store.write(stamped, OUTPUT_TABLE)
            _replace_rows(store, QUARANTINE_TABLE, rejects.select(*ingest.REJECT_COLUMNS), replaced)
        finally:
            batch.unpersist()

    run_until_idle(payloads.writeStream.foreachBatch(process)
                   .option("checkpointLocation", checkpoint_location(spark, store, OUTPUT_TABLE)),
                   timeout_s)
    return store.read(OUTPUT_TABLE)
