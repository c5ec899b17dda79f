"""Archiving web pages so that a payload fetched many times is stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.llm.storage import stored
from nordstat.llm.warc import read_warc, write_warc

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 100) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to the archives in ``path``.

    Of pages with equal HTML of at least ``min_bytes`` bytes, the one with the
    least ``page_id`` is a ``response`` with the HTML, the others are ``revisit``
    records that refer to it. A NULL ``html`` is empty. Rows that share the least
    id are all responses; a row without an id refers to one with an id, if any.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", html.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "length": F.octet_length("payload")})
    # A stored table has a known size, so that Spark broadcasts it only if it is small.
    copies = stored(sized.where(F.col("length") >= min_bytes).groupBy(F.col("digest").alias("of"))
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "copies")
    again = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    write_warc(sized.join(copies, F.col("digest") == F.col("of"), "left").select(
        F.concat(F.lit(PAGE_ID), F.col("page_id").cast("string")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.when(again, F.concat(F.lit(PAGE_ID), F.col("first").cast("string"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.col("length").cast("string").alias("payload_length"),
        F.when(again, SAME_PAYLOAD).alias("profile"),
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8").alias("http_headers"),
        F.when(~again, F.col("payload")).alias("payload")), path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: size and digest of its full payload, and the response that a revisit refers to.

    The payloads of responses are read and measured; of revisits only headers are.
    """
    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(PAGE_ID) + 1}) AS BIGINT)")

    fetched = read_warc(spark, path, ["record_id", "record_type", "payload"]).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = read_warc(spark, path, ["record_id", "record_type", "refers_to", "payload_digest", "payload_length"]).where(
        "record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.col("payload_length").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
    return fetched.unionByName(again)
