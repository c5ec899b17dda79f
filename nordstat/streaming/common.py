"""Stream sources and checkpoint locations shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from nordstat.schemas import raw_schema
from nordstat.session import checkpoint_dir
from nordstat.sources.store import TableStore


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    ``<name>.parquet`` and ``<name>-*.parquet`` (appended deliveries), each a
    file or a folder of part files, are picked up as they arrive, as batch reads
    take them; the declared schema is used.
    """
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def checkpoint_location(spark: SparkSession, store: TableStore, query: str) -> str:
    """Checkpoint folder of one streaming query writing into ``store``.

    Under ``spark.checkpoint.dir`` when the session names it, else under the
    store's own shared root. The folder is keyed by the store's location, so
    progress recorded for one store is never resumed against another (which
    would skip the rows that store has not seen).
    """
    base = checkpoint_dir(spark)
    if base:
        namespace = store.root.rstrip("/").rsplit("/", 1)[-1]
        digest = hashlib.sha1(store.root.encode("utf-8")).hexdigest()[:12]
        return f"{base.rstrip('/')}/nordstat/{namespace}-{digest}/{query}"
    return f"{store.root}/_checkpoints/{query}"


def run_until_idle(query_builder, timeout_s: float | None = None) -> None:
    """Start a stream with an ``availableNow`` trigger and wait until it has drained."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
