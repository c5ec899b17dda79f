"""Declared schemas of the landed and raw tables.

Reading with a declared schema keeps every run on the same types (no
inference) and lets ``raw_schema_check`` report drift before staging runs.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_MEASURES = ("temperature_2m_mean double, temperature_2m_max double, temperature_2m_min double, "
             "precipitation_sum double, snowfall_sum double, wind_speed_10m_max double")

RAW_DDL: dict[str, str] = {
    "weather_daily": (f"date string, city string, country_code string, {_MEASURES}, "
                      "weathercode bigint, ingested_at timestamp"),
    "weather_payloads": ("payload_id bigint, city string, country_code string, latitude double, "
                         "longitude double, requested_at timestamp, status bigint, body string"),
    "stat_payloads": ("payload_id bigint, batch_id bigint, provider string, dataset string, "
                      "request string, requested_at timestamp, status bigint, body string"),
    "search_weekly": ("date timestamp_ntz, keyword string, search_interest bigint, "
                      "country_code string, ingested_at timestamp"),
    "search_regional": ("region string, search_interest bigint, country_code string, "
                        "keyword string, ingested_at timestamp"),
    "top_terms": ("week string, country_code string, term string, rank bigint, score bigint, "
                  "ingested_at timestamp"),
    "eurostat_retail": ("indic_bt string, nace_r2 string, s_adj string, unit string, "
                        "country_code string, period string, index_value double, "
                        "ingested_at timestamp"),
    "national_retail": ("country_code string, period string, index_value double, source string, "
                        "ingested_at timestamp"),
    "consumer_confidence": ("country_code string, period string, indic string, pct_value double, "
                            "ingested_at timestamp"),
    "buying_online": ("country_code string, period bigint, indic_is string, ind_type string, "
                      "unit string, pct_value double, ingested_at timestamp"),
    "nicotine_survey": ("country_code string, year bigint, age_group string, gender string, "
                        "product string, pct_users double, source string, ingested_at timestamp"),
    "eurostat_online_purchase_frequency": ("country_code string, period string, pct_value double, "
                                           "ingested_at timestamp"),
}

# Identifier columns of the bulk wide extract; every other column is a period.
WIDE_ID_COLUMNS = ("dataset", "freq", "indic_bt", "indic", "indic_is", "size_emp", "nace_r2",
                   "s_adj", "unit", "geo", "extracted_at")

# The raw long tables that staging reads.
RAW_LONG_TABLES = ("eurostat_retail", "national_retail", "consumer_confidence", "buying_online",
                   "weather_daily", "search_weekly", "search_regional", "top_terms",
                   "nicotine_survey")


def raw_schema(name: str) -> StructType:
    """The declared ``StructType`` of a landed or raw table."""
    return StructType.fromDDL(RAW_DDL[name])
