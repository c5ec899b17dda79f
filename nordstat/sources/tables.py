"""Readers for the landed and raw tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads use the
declared schema when one exists so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.schemas import RAW_DDL, raw_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Where table ``name`` lies: its base file or folder and any deliveries ``<name>-*.parquet``."""
    base = table_path(folder, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}-*.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(status.getPath().toString() for status in files.globStatus(path) or [])
    exists = files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base))
    return [base, *found] if exists or not found else found


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Full scan of a table in ``folder``, deliveries included; the declared schema is applied if known."""
    reader = spark.read
    if declared and name in RAW_DDL:
        reader = reader.schema(raw_schema(name))
    return reader.parquet(*table_paths(spark, folder, name))


def read_payloads(spark: SparkSession, folder: str, name: str = "stat_payloads") -> DataFrame:
    """One row per landed API response (``stat_payloads`` or ``weather_payloads``)."""
    return read_table(spark, folder, name)


def read_wide(spark: SparkSession, folder: str, name: str = "eurostat_wide") -> DataFrame:
    """The bulk wide extract with the period columns of all its files, as later extracts add months."""
    return spark.read.option("mergeSchema", True).parquet(*table_paths(spark, folder, name))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed response file: ``(file_path, body)``.

    For responses saved one JSON document per file (``path`` may be a folder
    or a glob). Each file is read whole into one row, so one response must
    fit in one task; decoding then runs per row like the Parquet payload tables.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body")))


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """A bulk wide extract saved as CSV with a header; period columns are cast to double."""
    from nordstat.operators.wide import period_columns
    df = spark.read.option("header", True).csv(path)
    periods = period_columns(df.columns)
    return df.select(*[F.col(f"`{c}`").cast("double").alias(c) if c in periods else F.col(f"`{c}`")
                       for c in df.columns])
