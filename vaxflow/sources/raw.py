"""Reading the raw campaign tables.

Each raw table lives at ``<base>/<name>.parquet``: one Parquet file or a
folder of part files, read as their union; upper and lower case in the name
make no difference.  Tables are read with their declared schema, after the
schema of the stored files has been checked against it, so a renamed or
retyped column stops the job instead of silently turning into NULLs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaxflow.schema import RAW_SCHEMAS, RAW_TABLES


class RawSchemaError(ValueError):
    """A raw table is missing or does not have its declared columns and types."""


def raw_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def any_case(base: str, name: str) -> str:
    """A path pattern for the table's name in upper, lower or mixed case."""
    return raw_path(base, "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name))


def check_raw_schema(spark: SparkSession, base: str, name: str) -> None:
    """Compare the schema of a raw table's files with the declared one.

    Column names compare in lower case.  Only file footers are read: Spark
    merges the types of all files, and of several files each must have every
    column, since Spark would read a missing one as NULLs.
    """
    try:
        table = spark.read.option("mergeSchema", "true").parquet(any_case(base, name))
        _compare(name, table.schema)
        files = table.inputFiles()
        if len(files) > 1:
            listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(min(len(files), 1000))
            for row in listed.mapInArrow(_missing_columns(set(RAW_SCHEMAS[name].names)), "path string, missing string").toLocalIterator():
                # Without a name, only Spark can open the file.
                _compare(name, spark.read.parquet(row.path).schema)
    except RawSchemaError:
        raise
    except Exception as exc:
        raise RawSchemaError(f"raw table {name!r} cannot be read at {raw_path(base, name)}: {exc}") from exc


def _missing_columns(declared: set[str]):
    """Lists the files that lack a declared column, or that can't be opened here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                try:
                    system, inside = fs.FileSystem.from_uri(path)
                    with system.open_input_file(inside) as file:
                        missing = declared - {c.lower() for c in pq.read_schema(file).names}
                except (pa.ArrowException, OSError):
                    missing = {None}
                found += [(path, column) for column in sorted(missing, key=str)[:1]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["path", "missing"])
    return run


def _compare(name: str, stored: StructType) -> None:
    declared = RAW_SCHEMAS[name]
    found = {f.name.lower(): f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in found:
            raise RawSchemaError(f"raw table {name!r} has no column {field.name!r}")
        if found[field.name] != field.dataType:
            raise RawSchemaError(
                f"raw table {name!r} column {field.name!r} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_raw(spark: SparkSession, base: str, name: str, *, check: bool = False,
             with_position: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    ``with_position`` adds ``_file`` and ``_row``, the file path and the row's
    position in that file, for jobs whose result depends on file order.
    """
    if name not in RAW_SCHEMAS:
        raise RawSchemaError(f"unknown raw table {name!r}")
    if check:
        check_raw_schema(spark, base, name)
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(any_case(base, name))
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


class Campaign:
    """The raw tables of one campaign data set, read lazily and once."""

    def __init__(self, spark: SparkSession, base: str, *, check: bool = False):
        self.spark = spark
        self.base = base
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.base, name, check=self.check)
        return self._frames[name]

    def roster_in_file_order(self) -> DataFrame:
        """The duty roster with its file path and row position."""
        return read_raw(self.spark, self.base, "shifts", check=self.check, with_position=True)


def workbook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Read every raw table with its declared schema and report what was read.

    Fails, naming the table, when a table is missing or a column is missing
    or of another type.  One row per table: table, rows (repeats included),
    columns.  The row counts come from one aggregation per table, unioned
    into a single job.
    """
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, base, name, check=True)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), F.col("rows"),
                             F.lit(len(df.columns)).cast("int").alias("columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
