"""Tagging series with a small, fixed catalog (stations, keywords per country)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Search keywords requested per country.
SEARCH_KEYWORDS = {
    "SE": ("snus", "nikotinpåsar", "ZYN"),
    "NO": ("snus", "nikotinposer", "ZYN"),
    "DK": ("snus", "nikotinposer", "ZYN"),
    "FI": ("nuuska", "nikotiinipussit", "ZYN"),
}


def search_catalog(spark: SparkSession) -> DataFrame:
    """The requested (country_code, keyword) pairs as a literal table."""
    rows = [(cc, kw) for cc, kws in SEARCH_KEYWORDS.items() for kw in kws]
    return spark.createDataFrame(rows, "country_code string, keyword string")


def attach_catalog(df: DataFrame, catalog: DataFrame, keys: list[str], flag: str = "in_catalog") -> DataFrame:
    """Add ``flag``: whether the row's key is in the catalog (other catalog columns are joined too).

    The catalog is a literal list of a few dozen rows, so it is broadcast.
    """
    tagged = catalog.withColumn(flag, F.lit(True))
    out = df.join(F.broadcast(tagged), keys, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
