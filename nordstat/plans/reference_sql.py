"""Independent DuckDB SQL statements of what several jobs compute.

Each ``sql/<name>.sql`` file states a job's result over the raw tables
(registered as views under their table names). Tests run the statement in
DuckDB and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources

MART_NAMES = ("mart_retail_index", "mart_weather_retail", "mart_consumer_trends",
              "mart_consumer_behavior", "mart_nicotine_profiles", "mart_search_weekly",
              "mart_search_regional")


def reference_sql() -> dict[str, str]:
    """Map of job name -> SQL text: one entry per ``.sql`` file, plus statements composed from them."""
    folder = resources.files("nordstat.plans").joinpath("sql")
    found = {entry.name[:-4]: entry.read_text(encoding="utf-8")
             for entry in folder.iterdir() if entry.name.endswith(".sql")}
    found["build_all_marts"] = mart_counts_sql(found)
    found["rebuild_after_stop"] = found["build_all_marts"]
    found["temp_retail_correlation"] = correlation_sql(found["mart_weather_retail"])
    # Streaming and incremental jobs end with the same rows as their batch models.
    found["stream_search_weekly_labels"] = found["mart_search_weekly"]
    found["weather_retail_incremental"] = found["mart_weather_retail"]
    found["confidence_oecd_vs_eurostat"] = oecd_vs_eurostat_sql(found["ingest_oecd_confidence"])
    national = national_sql(found)
    found["ingest_national_stats"] = national
    found["safe_overwrite_load"] = national
    found["load_row_audit"] = (f"SELECT batch_id, source, count(*) AS rows FROM ({national}) AS n "
                               "GROUP BY batch_id, source")
    found["stream_payload_ingest"] = (
        "SELECT n.payload_id, n.batch_id, n.country_code, n.period, n.index_value, n.source, "
        f"s.requested_at AS ingested_at FROM ({national}) AS n "
        "JOIN stat_payloads s ON s.payload_id = n.payload_id")
    found["replay_national_loads"] = replay_sql(national)
    found["ingest_all_sources"] = ingest_counts_sql(found)
    found["mart_tests"] = mart_tests_sql(found)
    found["eurostat_revisions"] = revisions_sql(found["eurostat_wide_long"])
    found["search_series_missing"] = missing_series_sql(found)
    found["country_month_panel"] = panel_sql(found)
    return found


NATIONAL_PARTS = ("ingest_retail_se", "ingest_retail_no", "ingest_retail_dk", "ingest_retail_fi")


def national_sql(statements: dict[str, str]) -> str:
    """Union of the four national retail decoders."""
    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({_strip_comments(statements[name])}) AS {name.rsplit('_', 1)[-1]}"
        for name in NATIONAL_PARTS)


def replay_sql(national: str) -> str:
    """Rows of the last fetch run (by earliest national request time) that has national rows."""
    return f"""
WITH n AS ({national}),
t AS (SELECT batch_id, min(requested_at) AS run_ts FROM stat_payloads
      WHERE (provider = 'eurostat' AND dataset = 'sts_trtu_m') OR (provider = 'ssb' AND dataset = '07129')
         OR (provider = 'dst' AND dataset = 'DETA212A') OR (provider = 'statfin' AND dataset = 'vkm')
      GROUP BY batch_id),
last AS (SELECT t.batch_id, t.run_ts FROM t WHERE t.batch_id IN (SELECT batch_id FROM n)
         ORDER BY t.run_ts DESC, t.batch_id DESC LIMIT 1)
SELECT n.payload_id, n.batch_id, n.country_code, n.period, n.index_value, n.source,
       last.run_ts AS ingested_at
FROM n JOIN last ON last.batch_id = n.batch_id"""


def ingest_counts_sql(statements: dict[str, str]) -> str:
    """Rows each ingest job writes to its raw table, and whether it writes at all."""
    from nordstat.plans.jobs import RAW_TARGETS
    parts = []
    for job, table in RAW_TARGETS.items():
        parts.append(f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
                     f"count(*) > 0 AS written FROM ({_strip_comments(statements[job])}) AS q")
    return "\nUNION ALL\n".join(parts)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def correlation_sql(weather_retail_sql: str) -> str:
    """Pearson correlation of temperature and retail index per country over the weather mart."""
    return f"""
WITH mw AS ({_strip_comments(weather_retail_sql)})
SELECT country_code, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(avg_temp_c) = 0 OR var_pop(retail_index) = 0 THEN NULL
            ELSE corr(avg_temp_c, retail_index) END AS pearson_r
FROM mw
WHERE avg_temp_c IS NOT NULL AND retail_index IS NOT NULL
GROUP BY country_code"""


def mart_counts_sql(statements: dict[str, str]) -> str:
    """One row per mart with the row count of that mart's statement."""
    parts = []
    for name in MART_NAMES:
        body = _strip_comments(statements[name])
        parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({body}) AS m")
    return "\nUNION ALL\n".join(parts)


def oecd_vs_eurostat_sql(oecd_sql: str) -> str:
    """Norway's monthly confidence from the OECD decoder and the Eurostat raw table, full outer."""
    return f"""
WITH oecd AS ({_strip_comments(oecd_sql)}),
o AS (SELECT period, avg(confidence_value) AS oecd_value FROM oecd GROUP BY period),
e AS (SELECT period, avg(pct_value) AS eurostat_value FROM consumer_confidence
      WHERE country_code = 'NO' AND pct_value IS NOT NULL GROUP BY period)
SELECT coalesce(o.period, e.period) AS period, o.oecd_value, e.eurostat_value
FROM o FULL OUTER JOIN e ON o.period = e.period"""


def mart_tests_sql(statements: dict[str, str]) -> str:
    """Rows of each mart that repeat a key, lack the measure or lack a country name."""
    keys = {"mart_retail_index": ("period", "retail_index"), "mart_weather_retail": ("year, month", "retail_index"),
            "mart_consumer_trends": ("period", "confidence_value"),
            "mart_consumer_behavior": ("year, month", "confidence_value"),
            "mart_nicotine_profiles": ("year, age_group, gender, product", "pct_users"),
            "mart_search_weekly": ("week_start, keyword", "search_interest"),
            "mart_search_regional": ("region, keyword", "search_interest")}
    parts = []
    for name, (key, measure) in keys.items():
        mart = f"({_strip_comments(statements[name])}) AS m"
        for test, failing in (
                ("unique_key", f"(SELECT count(*) FROM {mart}) - (SELECT count(*) FROM (SELECT DISTINCT country_code, {key} FROM {mart}))"),
                ("measure_not_null", f"(SELECT count(*) FROM {mart} WHERE {measure} IS NULL)"),
                ("country_named", f"(SELECT count(*) FROM {mart} WHERE country_name IS NULL)")):
            parts.append(f"SELECT '{name}' AS table_name, '{test}' AS test, {failing} AS failing_rows")
    return f"SELECT *, failing_rows = 0 AS passed FROM ({' UNION ALL '.join(parts)})"


def revisions_sql(wide_long: str) -> str:
    """First and latest value of every figure, by the time of the extracts that hold it."""
    figure = "dataset, freq, indic_bt, indic, indic_is, size_emp, nace_r2, s_adj, unit, country_code, period"
    return f"""
WITH v AS (SELECT {figure}, extracted_at, avg(value) AS value FROM ({_strip_comments(wide_long)}) GROUP BY ALL)
SELECT {figure}, count(*) AS versions, arg_min(value, extracted_at) AS first_value,
       arg_max(value, extracted_at) AS latest_value,
       arg_max(value, extracted_at) - arg_min(value, extracted_at) AS revision
FROM v GROUP BY {figure}"""


def missing_series_sql(statements: dict[str, str]) -> str:
    """Requested search series without a decoded row in a fetch run."""
    return f"""
WITH requested(country_code, keyword) AS (VALUES
  ('SE', 'snus'), ('SE', 'nikotinpåsar'), ('SE', 'ZYN'), ('NO', 'snus'), ('NO', 'nikotinposer'), ('NO', 'ZYN'),
  ('DK', 'snus'), ('DK', 'nikotinposer'), ('DK', 'ZYN'), ('FI', 'nuuska'), ('FI', 'nikotiinipussit'), ('FI', 'ZYN')),
landed AS (
  SELECT batch_id, 'interest_over_time' AS dataset, country_code, keyword FROM ({_strip_comments(statements["ingest_search_weekly"])})
  UNION SELECT batch_id, 'interest_by_region', country_code, keyword FROM ({_strip_comments(statements["ingest_search_regional"])})),
runs AS (SELECT batch_id, dataset, min(requested_at) AS requested_at FROM stat_payloads
         WHERE provider = 'trends' AND dataset IN ('interest_over_time', 'interest_by_region') GROUP BY ALL)
SELECT batch_id, dataset, country_code, keyword, requested_at FROM runs, requested
WHERE (batch_id, dataset, country_code, keyword) NOT IN (
  SELECT (batch_id, dataset, country_code, keyword) FROM landed WHERE country_code IS NOT NULL AND keyword IS NOT NULL)"""


def panel_sql(statements: dict[str, str]) -> str:
    """Means of every source for each Nordic country and month that any monthly source holds."""
    retail, confidence, weather, search, buying = (f"({_strip_comments(statements[name])})" for name in (
        "mart_retail_index", "stg_confidence", "mart_weather_retail", "mart_search_weekly", "stg_buying_online"))
    at = "x.country_code = k.country_code AND x.year = k.year AND x.month = k.month"
    return f"""
WITH r AS {retail}, c AS {confidence}, w AS {weather}, b AS {buying},
s AS (SELECT * FROM {search} WHERE product_category IS NOT NULL),
k AS (SELECT country_code, year, month FROM r UNION SELECT country_code, year, month FROM c
      UNION SELECT country_code, year, month FROM w UNION SELECT country_code, year, month FROM s)
SELECT country_code, year, month,
  (SELECT avg(retail_index) FROM r x WHERE {at}) AS retail_index,
  (SELECT avg(confidence_value) FROM c x WHERE {at}) AS confidence_value,
  (SELECT max(avg_temp_c) FROM w x WHERE {at}) AS avg_temp_c,
  (SELECT max(total_precipitation_mm) FROM w x WHERE {at}) AS total_precipitation_mm,
  (SELECT avg(search_interest) FROM s x WHERE {at} AND product_category = 'Snus') AS snus_interest,
  (SELECT avg(search_interest) FROM s x WHERE {at} AND product_category = 'Nicotine Pouches') AS pouch_interest,
  (SELECT avg(ecommerce_pct) FROM b x WHERE x.country_code = k.country_code AND x.year = k.year) AS online_buying_pct
FROM k WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND year >= 2014"""
