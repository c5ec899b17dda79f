"""What was known when: past states of figures that later loads revise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nordstat.lookups import FIRST_YEAR

FIGURE = ["data_set", "country_code", "period"]


def _month_start(time: Column) -> Column:
    """The first start of a month at or after ``time``."""
    start = F.date_trunc("month", time)
    return F.when(start == time, start).otherwise(F.date_trunc("month", F.add_months(start.cast("date"), 1)))


def known_values(rows: DataFrame, data_set: str, time: Column, source: Column) -> DataFrame:
    """One row per figure and time it was published: the mean of its rows in that load."""
    return (rows.select(F.lit(data_set).alias("data_set"), "country_code", "period", "retail_index", time.alias("known_since"), source.alias("data_source"))
            .groupBy(*FIGURE, "known_since").agg(F.avg("retail_index").alias("retail_index"), F.max("data_source").alias("data_source")))


def retail_index_as_of(known: DataFrame, first_choice: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """The best available retail index as it was known at the start of every month.

    ``known`` has the values of ``known_values`` and should be a stored table.
    A value holds from the first start of a month after it was published until
    the next one of the same figure takes over, so each is spread over the
    cut-offs it was good for; no cut-off is joined with older loads. The data set
    ``first_choice`` wins wherever it has a value.
    """
    recent = known.where(F.substring("period", 1, 4).cast("int") >= first_year)
    last = _month_start(F.lit(known.agg(F.max("known_since")).first()[0]).cast("timestamp"))
    following = F.lead("known_since").over(Window.partitionBy(*FIGURE).orderBy("known_since"))
    start = _month_start(F.col("known_since"))
    # A month that starts just when the next value is published belongs to that one.
    spread = recent.withColumn("next", _month_start(following)).withColumn("start", start).withColumn(
        "end", F.coalesce(F.col("next") - F.expr("INTERVAL 1 MONTH"), last)).where("start <= end")
    held = spread.select("*", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    value = F.struct("retail_index", "data_source", "known_since")
    best = held.groupBy("as_of", "country_code", "period").agg(F.max_by(value, F.col("data_set") == first_choice).alias("best"))
    return best.select("as_of", "country_code", "period", "best.*")
