"""Web archives: round trips, and conditions that are tested before a payload is read."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from nordstat.llm import page_archive, warc

# Records made up for the test.
RECORDS = [{"record_id": f"urn:test:{i}", "record_type": kind, "target_uri": f"https://example.org/{i}", "payload": body}
           for i, (kind, body) in enumerate([("response", b"<p>\r\n\r\nWARC/1.1 \xff</p>"), ("metadata", b""), ("response", random.Random(1).randbytes(300_000))])]


def _plain(records):
    return b"".join(gzip.decompress(warc.write_record(r)) for r in records)


@pytest.mark.parametrize("raw", [b"".join(map(warc.write_record, RECORDS)), _plain(RECORDS),
                                 b"".join(gzip.compress(_plain([r])) for r in RECORDS)], ids=["sized", "plain", "unsized"])
def test_every_form_of_archive_is_read_alike(raw):
    def read(*wanted):
        return list(warc.read_records(io.BufferedReader(io.BytesIO(raw)), *wanted))

    assert [(r["record_id"], r["block"]) for r in read()] == [(r["record_id"], r["payload"]) for r in RECORDS]
    assert [r["record_id"] for r in read(lambda r: r["record_type"] == "response")] == ["urn:test:0", "urn:test:2"]
    assert all("block" not in r for r in read(lambda r: True, False)) and len(read(lambda r: True, False)) == 3


class _LastByte(io.BufferedReader):
    """A reader whose buffer never holds more than the first byte of what comes next."""

    def peek(self, size=0):
        return super().peek(size)[:1]


@pytest.mark.parametrize("raw", [b"".join(map(warc.write_record, RECORDS)), _plain(RECORDS)], ids=["sized", "plain"])
def test_a_record_may_start_at_the_end_of_the_buffer(raw):
    assert [r["block"] for r in warc.read_records(_LastByte(io.BytesIO(raw)))] == [r["payload"] for r in RECORDS]


def test_damaged_archives_are_reported():
    raw = warc.write_record(RECORDS[2])
    for damaged in (raw[:-200], raw[:-8] + b"\0" * 8, b"no archive at all\r\n\r\n"):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BufferedReader(io.BytesIO(damaged))))


def test_skipped_payloads_are_not_inflated():
    raw = bytearray(b"".join(map(warc.write_record, RECORDS)))
    start = len(warc.write_record(RECORDS[0])) + len(warc.write_record(RECORDS[1]))
    raw[start + 9000:] = bytes(len(raw) - start - 9000)
    found = warc.read_records(io.BufferedReader(io.BytesIO(bytes(raw))), lambda r: r["record_id"] != "urn:test:2")
    assert [r["record_id"] for r in found] == ["urn:test:0", "urn:test:1"]


def test_conditions_reach_the_archive(spark, tmp_path):
    path = f"{tmp_path}/records"
    rows = spark.createDataFrame([(r["record_id"], r["record_type"], r["payload"]) for r in RECORDS],
                                 "record_id string, record_type string, payload binary")
    warc.write_warc(rows.repartition(2), path)
    found = warc.read_warc(spark, path, ["record_id", "record_type"]).where("record_type IN ('response', 'x') AND record_id >= 'urn:test:1'")
    assert " Filter " not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["record_id"] for r in found.collect()] == ["urn:test:2"]
    assert warc.read_warc(spark, path).where("record_id LIKE '%:1' OR payload = X'00'").count() == 1
    assert not list(tmp_path.glob("records/_*"))


def test_equal_pages_are_stored_once(spark, tmp_path):
    long, short = "ä" * 50, "b" * 99
    pages = [(5, long), (3, long), (None, long), (3, long), (8, short), (9, short), (10, None), (11, ""), (12, long[1:])]
    table = spark.createDataFrame([(i, f"https://example.org/\r\n{i}", html, "kept out") for i, html in pages],
                                  "page_id long, url string, html string, digest string")
    page_archive.archive_pages(table, f"{tmp_path}/pages")
    got = sorted(map(tuple, page_archive.read_pages(spark, f"{tmp_path}/pages").collect()), key=str)
    expected = []
    for page, html in pages:
        raw = (html or "").encode()
        again = html == long and page != 3
        expected.append((page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert got == sorted(expected, key=str)
    page_archive.archive_pages(table.limit(0), f"{tmp_path}/none")
    assert page_archive.read_pages(spark, f"{tmp_path}/none").count() == 0
