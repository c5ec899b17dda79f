"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from nordstat.functions.labels import (country_name, product_category, search_type,
                                       survey_country_name)
from nordstat.functions.periods import (nan_to_null, period_month, period_normalize,
                                        period_year, sunday_week_of_year)

__all__ = [
    "country_name", "product_category", "search_type", "survey_country_name",
    "nan_to_null", "period_month", "period_normalize", "period_year", "sunday_week_of_year",
]
