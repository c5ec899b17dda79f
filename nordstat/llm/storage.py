"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nordstat.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; in a local session without one, a folder inside the SQL warehouse.

    On a cluster the warehouse may lie on each machine's own disk by default, so
    there the setting is required.
    """
    root = checkpoint_dir(spark)
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so an executor lost later costs no recomputation of what
    came before, and a table used twice is computed once. The tables stay until the
    owner of that folder removes them.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
