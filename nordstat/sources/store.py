"""Stored tables with all-or-nothing replacement.

A plain ``mode("overwrite")`` on a path deletes the old files before the new
ones exist, so a failed job leaves no table at all. Here every load writes a
new version folder ``<root>/<table>/v<seq>-<id>`` and commits it by writing a
``_COMMITTED`` marker last; readers always take the newest committed version.
A reader therefore sees either the old rows or the new rows, never a mix, and
a failed or empty load leaves the previous version in place.

All file operations go through the Hadoop ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nordstat.session import store_root

_MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v(\d+)-[0-9a-f]{8}$")


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one load: the table name, rows written and whether it replaced the table."""

    table_name: str
    rows: int
    written: bool
    path: str | None


class TableStore:
    """Versioned, atomically replaced Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str) -> "TableStore":
        """The store of one landing folder: ``<root>/<folder name>-<hash of its path>``.

        Tables derived from different landing zones never share a namespace,
        so a merge or rebuild over one zone cannot pick up another zone's rows.
        """
        name = folder.rstrip("/").rsplit("/", 1)[-1] or "root"
        digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:8]
        return cls(spark, f"{store_root(spark)}/{name}-{digest}")

    # -- paths -----------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _list_versions(self, name: str) -> list[tuple[int, str, bool]]:
        table_dir = self._Path(self._table_dir(name))
        if not self._fs.exists(table_dir):
            return []
        found = []
        for status in self._fs.listStatus(table_dir):
            if not status.isDirectory():
                continue
            base = status.getPath().getName()
            match = _VERSION.match(base)
            if match:
                committed = self._fs.exists(self._Path(status.getPath(), _MARKER))
                found.append((int(match.group(1)), status.getPath().toString(), committed))
        return sorted(found)

    def latest_path(self, name: str) -> str | None:
        committed = [path for _, path, ok in self._list_versions(name) if ok]
        return committed[-1] if committed else None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    # -- read ------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    # -- write -----------------------------------------------------------------
    def write(self, df: DataFrame, name: str, skip_empty: bool = False,
              partition_by: list[str] | None = None) -> LoadResult:
        """Replace table ``name`` with the rows of ``df`` (rows and schema).

        With ``skip_empty`` an empty result is discarded and the previous
        version stays current. Any failure discards the partial version.
        """
        versions = self._list_versions(name)
        seq = (versions[-1][0] + 1) if versions else 1
        path = f"{self._table_dir(name)}/v{seq:010d}-{uuid.uuid4().hex[:8]}"
        hpath = self._Path(path)
        try:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            rows = self.spark.read.parquet(path).count()
            if skip_empty and rows == 0:
                self._fs.delete(hpath, True)
                return LoadResult(name, 0, False, self.latest_path(name))
            self._fs.create(self._Path(hpath, _MARKER), False).close()
        except BaseException:
            if self._fs.exists(hpath):
                self._fs.delete(hpath, True)
            raise
        return LoadResult(name, rows, True, path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a (session) view, as the staging layer is."""
    df.createOrReplaceTempView(name)
    return df
