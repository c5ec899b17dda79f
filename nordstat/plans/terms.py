"""Top search terms that concern a product, misspelt ones included."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.lookups import PRODUCT_CATEGORY

# Characters of a keyword per tolerated typing error.
LETTERS_PER_ERROR = 5


def _holds_word_like(words: Column, keyword: str) -> Column:
    errors = len(keyword) // LETTERS_PER_ERROR
    return F.exists(words, lambda word: F.levenshtein(word, F.lit(keyword.lower())) <= errors)


@F.pandas_udf("string")
def plain_term(terms: pd.Series) -> pd.Series:
    """Composed letters and single spaces only."""
    return terms.map(lambda term: term and " ".join(unicodedata.normalize("NFC", term).split()))


def top_terms_by_product(stg_top_terms: DataFrame, keywords: dict[str, str] = PRODUCT_CATEGORY) -> DataFrame:
    """How often, in how many weeks and how high each term that concerns a product ranked.

    A term concerns the category of a keyword if one of its words is the keyword
    but for one inserted, deleted or replaced character per five of the keyword.
    Every distinct term is compared once, with each of the few keywords.
    """
    # Terms repeat over weeks and loads; only distinct ones reach Python.
    counted = stg_top_terms.where(F.col("term").isNotNull()).groupBy("country_code", "term", "week").agg(
        F.count("*").alias("rows"), F.min("rank").alias("best"))
    cleaned = counted.withColumn("term", plain_term("term"))
    words = F.split("term", " ")
    close = [F.when(_holds_word_like(words, keyword), category) for keyword, category in keywords.items()]
    return (cleaned.select("*", F.explode(F.array_distinct(F.array_compact(F.array(*close)))).alias("product_category"))
            .groupBy("country_code", "product_category", "term")
            .agg(F.sum("rows").alias("appearances"), F.count_distinct("week").alias("weeks"), F.min("best").alias("best_rank")))
