"""Joins against small per-key tables, broadcast only behind a runtime size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a table expected to be small (one row per fetch run, per country...).

    No broadcast hint is given. Adaptive execution measures the small side
    once its shuffle stage has run and switches to a broadcast hash join only
    when that measured size is at most
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` (set by the session
    settings). Beyond it the join stays a sort-merge join whose skewed
    partitions (a hot country or product) are split across tasks.

    The check costs no extra job: counting the small side up front would
    re-run its whole lineage (decoding every payload body) a second time.
    """
    return big.join(small, on, how)


def join_counted(big: DataFrame, small: DataFrame, on, how: str = "inner", most_rows: int = 100_000) -> DataFrame:
    """Join ``big`` to a table of short rows that is cheap to compute, counting it first.

    With at most ``most_rows`` rows it is broadcast, so ``big`` is not shuffled
    at all; with more the join is left to adaptive execution.
    """
    few = small.limit(most_rows + 1).count() <= most_rows
    return big.join(F.broadcast(small) if few else small, on, how)
