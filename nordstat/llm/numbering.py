"""Gapless row numbers without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, groups: list[str], keys: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, NULL being a group of its own.

    Rows are dealt into ``buckets`` by a hash of ``keys``; each bucket numbers
    its own rows and adds the row count of the buckets before it. The counts
    are one row per group and bucket, however hot a group is. ``rows`` is read
    twice, so it should be a stored table. Rows equal in all ``keys`` are
    numbered in any order.
    """
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    places = [*groups, "__bucket"]
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*places).agg(F.count("*").alias("__rows"))
              .select(*[F.col(c).alias(f"__of_{c}") for c in places],
                      F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in places]
    within = Window.partitionBy(*places).orderBy(*keys)
    return (dealt.join(starts, same)
            .withColumn(name, F.col("__start") + F.row_number().over(within) - 1)
            .drop("__bucket", "__start", *[f"__of_{c}" for c in places]))
