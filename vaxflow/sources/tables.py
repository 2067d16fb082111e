"""Saved tables as plain Parquet folders.

Every write goes to a folder of its own, ``<root>/<table>/<version>``, and
versions sort by the time of the write.  Spark puts a ``_SUCCESS`` file into a
folder when all of its rows are there, so a write that stopped part way is never
read.  A table is either its newest version, or, where jobs add to it, all of
its versions together.  Nothing is deleted: remove old versions with the
storage's own tools once no reader needs them.
"""

from __future__ import annotations

import time
import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SavedTables:
    """The saved tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _found(self, pattern: str) -> list[str]:
        """Paths matching a pattern below the root, in order."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().toString() for status in found or [])

    def versions(self, table: str, since: str = "", label: str | None = None) -> list[str]:
        """Folders of the table's complete versions, oldest first.

        ``since`` keeps versions written after that one, ``label`` those
        written under that label.
        """
        ending = None if label is None else urllib.parse.quote(label, safe="")
        folders = [path.rsplit("/", 1)[0] for path in self._found(f"{table}/*/_SUCCESS")]
        names = [folder.rsplit("/", 1)[1] for folder in folders]
        return [f for f, n in zip(folders, names) if n > since and ending in (None, n.partition("-")[2])]

    def new_version(self, table: str, label: str | None = None) -> str:
        """A folder for the table's next version."""
        name = uuid.uuid4().hex if label is None else urllib.parse.quote(label, safe="")
        return f"{self.root}/{table}/{time.time_ns():020d}-{name}"

    def write(self, table: str, df: DataFrame, label: str | None = None) -> int:
        """Save ``df`` as a new version of the table; returns its rows."""
        path = self.new_version(table, label)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).count()

    def has(self, table: str) -> bool:
        return bool(self.versions(table))

    def read(self, table: str) -> DataFrame:
        """The newest version of the table."""
        folders = self.versions(table)
        if not folders:
            raise KeyError(f"no complete table {table!r} under {self.root}")
        return self.spark.read.parquet(folders[-1])

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """All versions of the table together; empty if there are none."""
        folders = self.versions(table)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    # -- loads of several tables ---------------------------------------------
    def start_load(self) -> str:
        """Note that a load starts; tables written from now on belong to it."""
        load = f"{time.time_ns():020d}"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_loads/{load}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(path)
        return load

    def last_load(self) -> str:
        """The load that started last, or an empty string."""
        return (self._found("_loads/*") or [""])[-1].rsplit("/", 1)[-1]

    def rows(self, tables: list[str], since: str = "") -> DataFrame:
        """Rows in the newest version of each table: table, rows.

        Tables without a version after ``since`` are left out.  Counting reads
        only the files' footers.
        """
        newest = {table: folders[-1] for table in tables if (folders := self.versions(table, since))}
        counts = [(table, self.spark.read.parquet(folder).count()) for table, folder in newest.items()]
        return self.spark.createDataFrame(counts, "table string, rows bigint")
