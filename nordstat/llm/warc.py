"""Web archives (WARC 1.1) as a Spark data source.

``read_warc`` lists the archives on the driver and deals whole files into partitions
of similar size. A task parses a record's header first. Conditions on header columns
are tested there, so the payload of a record that fails them, or of any record if no
payload column is asked for, is never inflated: archives written here note each
record's compressed size in its gzip header, and others are inflated only to be skipped.

``write_warc`` writes one gzip member per record. Files appear under their final name
only once all tasks are done, so a lost executor leaves no half or double archive.

Paths go through Arrow's file systems, which know local and mounted folders, ``hdfs``,
``s3`` and ``gs``; executors need whatever access those call for.
"""

from __future__ import annotations

import datetime as dt
import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, IsNotNull, LessThan, LessThanOrEqual,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

# Columns and the header field behind each.
FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
    "payload_length": "Payload-Length", "profile": "WARC-Profile",
}
BLOCK_COLUMNS = ("http_headers", "payload")
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", http_headers string, payload binary"
BRACKETED = ("record_id", "refers_to")
HEAD_END = b"\r\n\r\n"
PARTITION_BYTES, FILE_BYTES, BATCH_BYTES = 128 << 20, 1 << 30, 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).rstrip("/"))


# -- records -----------------------------------------------------------------------
class _Member:
    """One gzip member of an archive, inflated as far as it is asked for."""

    def __init__(self, stream: io.BufferedReader):
        self.stream, self.end, self.checksum = stream, None, 0
        start = stream.tell()
        flags = stream.read(10)[3]
        if flags & 4:
            extra = stream.read(int.from_bytes(stream.read(2), "little"))
            while len(extra) >= 4:
                name, size = extra[:2], int.from_bytes(extra[2:4], "little")
                if name == b"sl" and size == 8:
                    self.end = start + int.from_bytes(extra[4:8], "little")
                extra = extra[4 + size:]
        for flag in (8, 16):
            while flags & flag and stream.read(1) not in (b"\0", b""):
                pass
        stream.read(2 if flags & 2 else 0)
        self.engine = zlib.decompressobj(-zlib.MAX_WBITS)

    def read(self, size: int) -> bytes:
        """Up to ``size`` more bytes; none at the end of the member."""
        while not self.engine.eof:
            raw = self.engine.unconsumed_tail or self.stream.read(max(4096, min(size, 1 << 20)))
            found = self.engine.decompress(raw, size)
            self.checksum = zlib.crc32(found, self.checksum)
            if found:
                return found
            if not raw and not self.engine.eof:
                raise ValueError("the archive ends within a record")
        return b""

    def close(self, whole: bool) -> None:
        """Move on to the next member; ``whole`` if all of this one was read."""
        if not whole and self.end is not None:
            self.stream.seek(self.end)
            return
        while self.read(1 << 20):
            pass
        self.stream.seek(self.stream.tell() - len(self.engine.unused_data))
        if int.from_bytes(self.stream.read(8)[:4], "little") != self.checksum:
            raise ValueError("a record's checksum is wrong")


def _parse_head(head: bytes) -> dict[str, str]:
    version, _, lines = head.partition(b"\r\n")
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {version[:40]!r}")
    fields: dict[str, str] = {}
    for line in lines.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), value.strip())
    return fields


def _columns(fields: dict[str, str]) -> dict[str, str | None]:
    found = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
    return found | {c: found[c].removeprefix("<").removesuffix(">") for c in BRACKETED if found[c]}


def read_records(stream: io.BufferedReader, wanted=lambda columns: True, blocks: bool = True) -> Iterator[dict]:
    """The header columns of every record that is ``wanted``, with its block of bytes under ``block``."""
    # One byte tells a gzip member from a plain record; the buffer may hold no more of it.
    while start := stream.peek(1)[:1]:
        member = _Member(stream) if start == b"\x1f" else None
        head = b""
        while HEAD_END not in head:
            part = member.read(4096) if member else stream.readline()
            if not part:
                if not head.strip():
                    return
                raise ValueError("the archive ends within a header")
            # Blank lines may stand before a record.
            head = (head + part).lstrip(b"\r\n")
        head, _, rest = head.partition(HEAD_END)
        fields = _parse_head(head)
        length, columns = int(fields.get("content-length", 0)), _columns(fields)
        take = wanted(columns)
        if take and blocks:
            parts = [rest]
            missing = length - len(rest)
            while missing > 0:
                part = member.read(missing) if member else stream.read(missing)
                if not part:
                    raise ValueError("the archive ends within a record")
                parts.append(part)
                missing -= len(part)
            columns["block"] = b"".join(parts)[:length]
        elif not member:
            stream.seek(length, io.SEEK_CUR)
        if member:
            member.close(take and blocks)
        if take:
            yield columns


def write_record(record: dict, level: int = 6) -> bytes:
    """One gzip member for a record with the columns of the data source; missing ones are left out.

    A record with ``http_headers`` holds them and the payload as one HTTP message.
    """
    payload, http = record.get("payload") or b"", record.get("http_headers")
    block = payload if http is None else http.encode() + HEAD_END + payload
    record = {"record_id": f"urn:uuid:{uuid.uuid4()}", "record_type": "resource", "date": dt.datetime.now(dt.UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ")} | {name: value for name, value in record.items() if value is not None}
    lines = ["WARC/1.1"]
    for column, name in FIELDS.items():
        if column in record:
            # A line break within a value would start a new field.
            value = " ".join(str(record[column]).splitlines())
            lines.append(f"{name}: <{value}>" if column in BRACKETED else f"{name}: {value}")
    raw = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + HEAD_END + block + HEAD_END
    engine = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = engine.compress(raw) + engine.flush()
    size = 10 + 2 + 12 + len(body) + 8
    sized = max(size, len(raw)) < 1 << 32
    extra = struct.pack("<H2sHII", 12, b"sl", 8, size, len(raw)) if sized else b""
    start = struct.pack("<4BI2B", 0x1F, 0x8B, 8, 4 if sized else 0, 0, 0, 255)
    return start + extra + body + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)


# -- reading -----------------------------------------------------------------------
_TESTS = {
    EqualTo: lambda value, other: value == other, In: lambda value, others: value in others,
    StringStartsWith: lambda value, start: value.startswith(start), IsNotNull: lambda value, _: True,
    GreaterThan: lambda value, other: value > other, GreaterThanOrEqual: lambda value, other: value >= other,
    LessThan: lambda value, other: value < other, LessThanOrEqual: lambda value, other: value <= other,
}


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            if type(one) in _TESTS and len(one.attribute) == 1 and one.attribute[0] in FIELDS:
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> list[_Files]:
        files, path = _open(self.path)
        info = files.get_file_info(path)
        found = [info] if info.is_file else files.get_file_info(fs.FileSelector(path, recursive=True))
        parts, room = [], 0
        for file in sorted(found, key=lambda file: file.path):
            inner = file.path.removeprefix(path).split("/")
            if file.is_file and file.path.endswith((".warc", ".warc.gz")) and not any(x.startswith(("_", ".")) for x in inner):
                if not parts or file.size > room:
                    parts.append(_Files([]))
                    room = PARTITION_BYTES
                parts[-1].paths.append(file.path)
                room -= file.size
        return parts or [_Files([])]

    def _wanted(self, columns: dict) -> bool:
        return all(columns[one.attribute[0]] is not None and _TESTS[type(one)](columns[one.attribute[0]], getattr(one, "value", None))
                   for one in self.filters)

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        blocks = any(name in BLOCK_COLUMNS for name in self.columns)
        schema = pa.schema([(name, pa.binary() if name == "payload" else pa.string()) for name in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(files.open_input_file(path), 1 << 18) as stream:
                for record in read_records(stream, self._wanted, blocks):
                    block = record.pop("block", b"")
                    http = blocks and (record["content_type"] or "").startswith("application/http") and HEAD_END in block
                    headers, _, payload = block.partition(HEAD_END) if http else (None, None, block)
                    rows.append(record | {"http_headers": headers and headers.decode("utf-8", "replace"), "payload": payload})
                    size += 500 + len(block)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


# -- writing -----------------------------------------------------------------------
@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, level: int):
        # Files of this run only: they leave this folder when all tasks are done.
        self.path, self.level, self.run = path, level, f"_run-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        files, folder = _open(self.path)
        files.create_dir(f"{folder}/{self.run}", recursive=True)
        names, stream, left = [], None, 0
        try:
            for batch in batches:
                for record in batch.to_pylist():
                    if left <= 0:
                        if stream:
                            stream.close()
                        names.append(f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz")
                        stream, left = files.open_output_stream(f"{folder}/{self.run}/{names[-1]}", compression=None), FILE_BYTES
                        stream.write(write_record({"record_type": "warcinfo", "content_type": "application/warc-fields",
                                                   "payload": b"format: WARC File Format 1.1\r\n"}))
                    raw = write_record(record, self.level)
                    stream.write(raw)
                    left -= len(raw)
        finally:
            if stream:
                stream.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = _open(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.move(f"{folder}/{self.run}/{name}", f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        files, folder = _open(self.path)
        if files.get_file_info(f"{folder}/{self.run}").type != fs.FileType.NotFound:
            files.delete_dir(f"{folder}/{self.run}")


class WarcDataSource(DataSource):
    """``format("warc")``: option ``path``, and ``level`` of compression when writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only added to a folder; choose a new one instead of overwriting")
        return _Writer(self.options["path"], int(self.options.get("level", 6)))


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of an archive or of all archives in a folder.

    ``columns`` names those to read, all by default. Without ``payload`` and
    ``http_headers`` no record's block is inflated. Switches on filter pushdown
    for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    types = {name: "binary" if name == "payload" else "string" for name in [*FIELDS, *BLOCK_COLUMNS]}
    return spark.read.format("warc").schema(", ".join(f"{c} {types[c]}" for c in columns or types)).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add the rows of ``records``, which has any of the data source's columns, to the archives in ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)
