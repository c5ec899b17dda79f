"""Label lookups for countries and search keywords.

Lookups are literal maps evaluated per row (``try_element_at`` on a
``create_map``), so an unknown code yields NULL and no join is needed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from nordstat.lookups import (BRAND_KEYWORD, BRAND_SEARCH, CATEGORY_SEARCH, COUNTRY_NAMES,
                              PRODUCT_CATEGORY, SURVEY_COUNTRY_NAMES)


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: str | Column) -> Column:
    """``mapping[key]``, NULL when the key is NULL or unmapped."""
    k = F.col(key) if isinstance(key, str) else key
    return F.try_element_at(literal_map(mapping), k)


def country_name(code: str | Column = "country_code") -> Column:
    return lookup(COUNTRY_NAMES, code)


def survey_country_name(code: str | Column = "country_code") -> Column:
    return lookup(SURVEY_COUNTRY_NAMES, code)


def product_category(keyword: str | Column = "keyword") -> Column:
    """Exact, case-sensitive keyword match; anything else is NULL."""
    return lookup(PRODUCT_CATEGORY, keyword)


def search_type(keyword: str | Column = "keyword") -> Column:
    """``ZYN Brand`` for exactly ``ZYN``; every other keyword (NULL included) is a category search."""
    k = F.col(keyword) if isinstance(keyword, str) else keyword
    return F.when(k == F.lit(BRAND_KEYWORD), F.lit(BRAND_SEARCH)).otherwise(F.lit(CATEGORY_SEARCH))
