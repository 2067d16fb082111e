"""Tables kept up to date by merging new slices of data.

Each merge reduces its slice to one row per key and adds it to the saved table.
Reading the table combines all slices in the same way: it takes the earliest
entry, or the latest arrivals, of each key.  Merging a slice twice, in any
order, therefore changes nothing, and a merge costs work in proportion to the
slice, not to the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.dates import calendar_date
from vaxflow.operators.windows import latest_per_key
from vaxflow.session import new_run_folder
from vaxflow.sources.raw import read_raw
from vaxflow.sources.tables import SavedTables

BATCH_LOCATION_SCHEMA = T.StructType([
    T.StructField("batchid", T.StringType()), T.StructField("arrival", T.StringType()),
    T.StructField("datearr", T.TimestampNTZType()),
])

DOSE_RECORD_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("location", T.StringType()),
    T.StructField("patientssno", T.StringType()), T.StructField("first_entered", T.TimestampNTZType()),
])


def latest_arrivals(legs: DataFrame) -> DataFrame:
    """Distinct (batchid, arrival, datearr) at each batch's latest datearr."""
    return latest_per_key(legs.select("batchid", "arrival", "datearr"), "batchid", "datearr").distinct()


def batch_location_merge(spark: SparkSession, base: str, slices: Iterable[DataFrame] | None = None,
                         out: str | None = None) -> DataFrame:
    """Keep a saved table of each batch's last arrival up to date by merging
    slices of shipment legs one after another (the whole log when no slices
    are given); returns the table after the last merge.  Pass ``out`` to keep
    merging into the same table across runs."""
    saved = SavedTables(spark, out or new_run_folder(spark, "batch-location"))
    for legs in (slices if slices is not None else [read_raw(spark, base, "transportation_log")]):
        saved.write("batch_location", latest_arrivals(legs))
    return latest_arrivals(saved.read_all("batch_location", BATCH_LOCATION_SCHEMA))


def first_entries(rows: DataFrame) -> DataFrame:
    """One row per (date, location, patient) with its earliest ``first_entered``."""
    return rows.groupBy("date", "location", "patientssno").agg(F.min("first_entered").alias("first_entered"))


def dose_records_upsert(spark: SparkSession, base: str, slices: Iterable[DataFrame] | None = None,
                        out: str | None = None) -> DataFrame:
    """Merge arriving dose rows into a saved dose table keyed by calendar date,
    location and patient, keeping each key's earliest entry time; returns the
    table after the last merge.  Pass ``out`` to keep merging into the same
    table across runs."""
    saved = SavedTables(spark, out or new_run_folder(spark, "dose-records"))
    for rows in (slices if slices is not None else [read_raw(spark, base, "vaccinepatients")]):
        saved.write("dose_records", first_entries(rows.select(calendar_date("date").alias("date"), "location", "patientssno",
                                                              F.col("entered").alias("first_entered"))))
    return first_entries(saved.read_all("dose_records", DOSE_RECORD_SCHEMA))
