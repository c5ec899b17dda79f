"""Operational reports over landed and raw tables.

All reports aggregate with ``groupBy`` (partial aggregation runs map-side,
so a hot key costs one combined row per task, not its raw rows) and return
small tables; nothing is collected to the driver except schema metadata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nordstat.functions import nan_to_null
from nordstat.lookups import FIRST_YEAR
from nordstat.operators.layout import deal_rows
from nordstat.operators.payloads import body_is_json
from nordstat.sources.partitions import path_exists, upsert_partitions
from nordstat.sources.store import TableStore


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def payload_inventory(stat_payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Every landed payload with its source, HTTP status, size in characters and JSON validity."""
    stat = stat_payloads.select("payload_id", F.lit("stat_payloads").alias("table_name"),
                                "provider", "dataset", "status",
                                F.char_length("body").cast("bigint").alias("body_chars"),
                                body_is_json("body").alias("parses"))
    weather = weather_payloads.select("payload_id", F.lit("weather_payloads").alias("table_name"),
                                      F.lit("weather").alias("provider"),
                                      F.lit(None).cast("string").alias("dataset"), "status",
                                      F.char_length("body").cast("bigint").alias("body_chars"),
                                      body_is_json("body").alias("parses"))
    return stat.unionByName(weather)


def payload_quarantine(stat_payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Payloads the ingest jobs reject, each with the first reason that applies."""
    from nordstat.plans import ingest
    return ingest.rejected_payloads(stat_payloads, weather_payloads).select(*ingest.REJECT_COLUMNS)


def load_row_audit(national_rows: DataFrame) -> DataFrame:
    """Rows each national source contributes per fetch batch."""
    return national_rows.groupBy("batch_id", "source").agg(F.count(F.lit(1)).alias("rows"))


DIMENSIONS = ("dataset", "freq", "indic_bt", "indic", "indic_is", "size_emp", "nace_r2", "s_adj",
              "unit", "geo")


def dimension_profile(wide_df: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Each dimension's distinct values (NULL included) and how many extract rows carry them."""
    present = [d for d in dimensions if d in wide_df.columns]
    long = wide_df.select(*[F.col(d).cast("string").alias(d) for d in present]).unpivot(
        [], present, "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))


def raw_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and latest load time per raw table and country code."""
    parts = [df.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"),
                                            F.max("ingested_at").alias("latest_ingested_at"))
             .select(F.lit(name).alias("table_name"), "country_code", "rows", "latest_ingested_at")
             for name, df in tables.items()]
    return union_all(parts)


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Row count, distinct-row count (NULL = NULL, NaN = NaN) and their difference for one table.

    One grouping gives each distinct row's multiplicity; a second (global)
    aggregate sums them, so both counts come from one shuffle. Rows are told apart by
    96 bits of two hashes instead of all their columns: among a billion different
    rows, the chance that any two share them is below 1 in 10 ** 11.
    """
    # Hashing skips NULLs, so their places are hashed too.
    content = [*map(F.col, df.columns), *[F.col(c).isNull() for c in df.columns]]
    per_row = (df.select(F.xxhash64(*content).alias("_one"), F.hash(*content).alias("_other"))
               .groupBy("_one", "_other").agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.agg(F.sum("_n").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "distinct_rows",
                    (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows")))


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_rows(name, df) for name, df in tables.items()])


def schema_report(spark: SparkSession, actual: dict[str, StructType],
                  declared: dict[str, StructType]) -> DataFrame:
    """One row per table and column: ``ok``, ``missing``, ``extra`` or ``retyped``."""
    rows = []
    for table, want in declared.items():
        have = actual.get(table)
        if have is None:
            rows.append((table, None, "missing_table", None, None))
            continue
        have_types = {f.name: f.dataType.simpleString() for f in have.fields}
        want_types = {f.name: f.dataType.simpleString() for f in want.fields}
        for column, dtype in want_types.items():
            if column not in have_types:
                rows.append((table, column, "missing", dtype, None))
            elif have_types[column] != dtype:
                rows.append((table, column, "retyped", dtype, have_types[column]))
            else:
                rows.append((table, column, "ok", dtype, dtype))
        for column, dtype in have_types.items():
            if column not in want_types:
                rows.append((table, column, "extra", None, dtype))
    schema = ("table_name string, column_name string, status string, declared_type string, "
              "actual_type string")
    return spark.createDataFrame(rows, schema)


def latest_versions(rows: DataFrame, keys: list[str], order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Ties on ``order`` are broken by the remaining columns (the greatest row
    wins), so the pick is the same on every run and every merge.
    """
    return _newest(deal_rows(rows, *keys), keys, order)


def _newest(rows: DataFrame, keys: list[str], order: str = "ingested_at") -> DataFrame:
    columns = rows.columns
    others = [c for c in columns if c not in keys and c != order]
    merged = rows.groupBy(*keys).agg(
        F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_row"))
    return merged.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c)
                           for c in columns])


WEATHER_KEYS = ["city", "date"]


LATEST_WEATHER = "weather_daily_latest"


def month_number(day: str) -> Column:
    """``202401`` for a date in January 2024; dates are ISO text."""
    return (F.substring(day, 1, 4).cast("int") * 100 + F.substring(day, 6, 2).cast("int")).alias("month")


def month_marks(weather_daily: DataFrame) -> DataFrame:
    """Rows of each month and the sum of their hashes, to tell whether any have come or changed."""
    content = F.xxhash64(*weather_daily.columns).cast("decimal(20,0)")
    return weather_daily.where(F.col("date").isNotNull()).groupBy(month_number("date")).agg(
        F.count("*").alias("rows"), F.sum(content).cast("string").alias("content"))


def merge_weather(store: TableStore, updates: DataFrame) -> list[int]:
    """Upsert daily rows by (city, date) into the stored latest versions; returns the months rewritten."""
    dated = updates.where(F.col("date").isNotNull()).withColumn("month", month_number("date"))
    return upsert_partitions(f"{store.root}/{LATEST_WEATHER}_by_month", dated, "month", WEATHER_KEYS, _newest)


def stored_weather(store: TableStore, schema: StructType) -> DataFrame:
    """The latest versions stored so far, with the columns of ``schema``."""
    path = f"{store.root}/{LATEST_WEATHER}_by_month"
    if not path_exists(store.spark, path):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.parquet(path).select(*schema.names)


def weather_latest(weather_daily: DataFrame) -> DataFrame:
    return latest_versions(weather_daily.filter(F.col("date").isNotNull()), WEATHER_KEYS)


def weather_monthly_by_city(latest: DataFrame) -> DataFrame:
    """Monthly weather per station over the latest version of each day (NaN as NULL)."""
    day = F.col("date").cast("date")
    return (latest.select("city", "country_code",
                          F.year(day).cast("bigint").alias("year"),
                          F.month(day).cast("bigint").alias("month"),
                          nan_to_null("temperature_2m_mean").alias("t"),
                          nan_to_null("precipitation_sum").alias("p"),
                          nan_to_null("snowfall_sum").alias("s"),
                          nan_to_null("wind_speed_10m_max").alias("w"))
            .groupBy("city", "country_code", "year", "month")
            .agg(F.avg("t").alias("avg_temp_c"), F.sum("p").alias("total_precipitation_mm"),
                 F.sum("s").alias("total_snowfall_cm"), F.avg("w").alias("avg_wind_speed"),
                 F.count(F.lit(1)).alias("days")))


def retail_source_coverage(stg_national: DataFrame, stg_retail: DataFrame,
                           first_year: int = FIRST_YEAR) -> DataFrame:
    """National and Eurostat row counts per country and month, and the source the index uses.

    One union and one aggregate (a single shuffle) instead of a full outer
    join of two aggregates.
    """
    keys = ["country_code", "period"]
    tagged = (stg_national.filter(F.col("year") >= first_year)
              .select(*keys, F.lit(1).alias("n"), F.lit(0).alias("e"))
              .unionByName(stg_retail.filter(F.col("year") >= first_year)
                           .select(*keys, F.lit(0).alias("n"), F.lit(1).alias("e"))))
    counts = tagged.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("national_rows"),
                                       F.sum("e").cast("bigint").alias("eurostat_rows"))
    return counts.withColumn("chosen", F.when(F.col("national_rows") > 0, F.lit("national"))
                             .otherwise(F.lit("eurostat")))


def retail_index_yoy(retail_index: DataFrame) -> DataFrame:
    """Year-over-year change of the monthly mean best-available retail index."""
    monthly = retail_index.groupBy("country_code", "year", "month").agg(
        F.avg("retail_index").alias("retail_index"))
    previous = monthly.select("country_code", "month", (F.col("year") + 1).alias("year"),
                              F.col("retail_index").alias("prev_index"))
    joined = monthly.join(previous, ["country_code", "year", "month"], "left")
    yoy = F.when(F.col("prev_index").isNull() | (F.col("prev_index") == 0), F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * (F.col("retail_index") / F.col("prev_index") - F.lit(1.0)))
    return joined.select("country_code", "year", "month", "retail_index", "prev_index",
                         yoy.alias("yoy_pct"))


def retail_index_gaps(retail_index: DataFrame) -> DataFrame:
    """Calendar months inside a country's retail-index span that carry no value from any source.

    The weather/retail mart left-joins the index, so such months appear there
    only as NULL ``retail_index``. Each country's calendar runs from its first
    to its last month with a value; the months present are removed with an
    anti-join. Both sides hold one row per country and month, so their size is
    bounded by the calendar, not by the volume of source rows. ``gap_months``
    is the length of the run of consecutive missing months the month belongs to.
    """
    month_no = F.col("year") * 12 + F.col("month") - 1
    present = (retail_index.filter(F.col("retail_index").isNotNull())
               .select("country_code", month_no.alias("_t")).distinct())
    span = present.groupBy("country_code").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    calendar = span.select("country_code", F.explode(F.sequence("_lo", "_hi")).alias("_t"))
    missing = calendar.join(present, ["country_code", "_t"], "left_anti")
    # Consecutive missing months share (month number - position in the country's list).
    runs = missing.withColumn(
        "_run", F.col("_t") - F.row_number().over(Window.partitionBy("country_code").orderBy("_t")))
    run_len = F.count(F.lit(1)).over(Window.partitionBy("country_code", "_run"))
    year = F.floor(F.col("_t") / 12).cast("bigint")
    month = (F.col("_t") % 12 + 1).cast("bigint")
    return runs.select("country_code", year.alias("year"), month.alias("month"),
                       F.format_string("%04d-%02d", year, month).alias("period"),
                       run_len.cast("bigint").alias("gap_months"))


def search_monthly_interest(search_weekly_mart: DataFrame) -> DataFrame:
    """Monthly mean search interest per country and exact keyword, with its category."""
    return (search_weekly_mart.groupBy("country_code", "keyword", "product_category", "year", "month")
            .agg(F.avg("search_interest").alias("avg_interest"), F.count(F.lit(1)).alias("rows"))
            .select("country_code", "keyword", "product_category", "year", "month",
                    "avg_interest", "rows"))


def search_vs_survey(search_weekly_mart: DataFrame, nicotine_profiles: DataFrame) -> DataFrame:
    """Yearly search interest per product beside the survey share of daily users."""
    from nordstat.functions.labels import lookup
    from nordstat.lookups import CATEGORY_PRODUCT
    keys = ["country_code", "year", "product"]
    search = (search_weekly_mart.filter(F.col("product_category").isNotNull())
              .withColumn("product", lookup(CATEGORY_PRODUCT, "product_category"))
              .groupBy(*keys).agg(F.avg("search_interest").alias("avg_search_interest")))
    survey = nicotine_profiles.groupBy(*keys).agg(F.avg("pct_users").alias("avg_pct_users"))
    return search.join(survey, keys, "inner").select(*keys, "avg_search_interest", "avg_pct_users")


def confidence_oecd_vs_eurostat(oecd_rows: DataFrame, stg_confidence: DataFrame) -> DataFrame:
    """Norway's monthly confidence from both sources side by side (full outer on period)."""
    oecd = oecd_rows.groupBy("period").agg(F.avg("confidence_value").alias("oecd_value"))
    eurostat = (stg_confidence.filter(F.col("country_code") == "NO")
                .groupBy("period").agg(F.avg("confidence_value").alias("eurostat_value")))
    return oecd.join(eurostat, "period", "full_outer").select("period", "oecd_value", "eurostat_value")


def replay_national_loads(payloads: DataFrame, rows: DataFrame) -> DataFrame:
    """The national raw table after loading each fetch batch in time order.

    Loading batch after batch with overwrite and skip-empty leaves exactly the
    rows of the last batch (by earliest ``requested_at``) that has any rows,
    stamped with that batch's time. That closed form is computed directly:
    find the last non-empty batch with one small aggregate and keep its rows.
    ``rows`` are the decoded rows of all batches; they are read twice, so they
    should be a stored table.
    """
    national_sources = ((F.col("provider") == "eurostat") & (F.col("dataset") == "sts_trtu_m")) | \
        ((F.col("provider") == "ssb") & (F.col("dataset") == "07129")) | \
        ((F.col("provider") == "dst") & (F.col("dataset") == "DETA212A")) | \
        ((F.col("provider") == "statfin") & (F.col("dataset") == "vkm"))
    batch_time = (payloads.filter(national_sources).groupBy("batch_id")
                  .agg(F.min("requested_at").alias("_batch_ts")))
    nonempty = rows.select("batch_id").distinct().join(batch_time, "batch_id")
    last = nonempty.agg(F.max_by(F.struct("batch_id", "_batch_ts"),
                                 F.struct("_batch_ts", "batch_id")).alias("_last")) \
        .select(F.col("_last.batch_id").alias("batch_id"), F.col("_last._batch_ts").alias("_batch_ts"))
    kept = rows.drop("ingested_at").join(F.broadcast(last), "batch_id", "inner")
    return kept.select("payload_id", "batch_id", "country_code", "period", "index_value", "source",
                       F.col("_batch_ts").alias("ingested_at"))


def weather_partial_months(stg_weather: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Months where a country's stations report fewer days than the calendar has.

    The monthly weather mart sums all stations of a country and does not flag
    incomplete months; this report shows, per country and month, how many
    stations reported, how many of them missed days, and the fewest days seen.
    The days of a station's month are bits of one number, so repeated ones count once.
    """
    station_month = ["country_code", "city", "year", "month"]
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    per_station = (deal_rows(stg_weather.filter(F.col("year") >= first_year).select(*station_month, day.alias("_day")), *station_month)
                   .groupBy(*station_month).agg(F.bit_count(F.bit_or("_day")).cast("bigint").alias("_days")))
    calendar_days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))).cast("bigint")
    return (per_station.groupBy("country_code", "year", "month")
            .agg(F.count(F.lit(1)).alias("stations"), F.min("_days").alias("min_station_days"),
                 F.max("_days").alias("max_station_days"),
                 F.sum(F.when(F.col("_days") < calendar_days, 1).otherwise(0)).cast("bigint")
                 .alias("partial_stations"))
            .select("country_code", "year", "month", calendar_days.alias("calendar_days"),
                    "stations", "min_station_days", "max_station_days", "partial_stations",
                    (F.col("partial_stations") > 0).alias("is_partial")))


def search_keyword_variants(search_weekly: DataFrame) -> DataFrame:
    """Raw search keywords that miss the exact labels only by case or surrounding spaces.

    Labels match keywords exactly, so ``zyn`` or ``snus `` get no product
    category. Each such keyword is listed per country with the known keyword
    it folds to and the rows (and non-NULL interest rows) it carries.
    """
    from nordstat.functions.labels import literal_map
    from nordstat.lookups import PRODUCT_CATEGORY
    folded = {k.lower(): k for k in PRODUCT_CATEGORY}
    known = F.try_element_at(literal_map(folded), F.lower(F.trim("keyword")))
    return (search_weekly.withColumn("matches_keyword", known)
            .filter(F.col("matches_keyword").isNotNull()
                    & ~F.col("keyword").isin(*PRODUCT_CATEGORY))
            .groupBy("country_code", "keyword", "matches_keyword")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("search_interest").alias("rows_with_interest")))
