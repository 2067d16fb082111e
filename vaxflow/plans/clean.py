"""Cleaning and normalisation: from raw sheets to the clean tables.

* Diagnosis dates are repaired from the mixed raw cells.
* The duty roster (one row per station, weekday and worker) is split into a
  shift dimension with zero-based ids and a ``workon`` bridge.
* Vaccination events get the shift id of their station and weekday.
* Columns are renamed to the clean schema and date-carrying timestamps
  become calendar dates.  No row is dropped or merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.dates import calendar_date, repair_date_text, weekday_name
from vaxflow.operators.joins import small_side
from vaxflow.operators.windows import sequence_id
from vaxflow.schema import (
    CLEAN_TABLES, RAW_SCHEMAS, RAW_TABLES, clean_column_name, clean_table_name, clean_type,
)
from vaxflow.sources.raw import Campaign, read_raw


# -- diagnosis dates ---------------------------------------------------------

def repair_diagnosis(diagnosis: DataFrame) -> DataFrame:
    """Diagnosis rows with ``raw_date`` (the cell) and the repaired ``date``."""
    return diagnosis.select("patient", "symptom", F.col("date").alias("raw_date"),
                            repair_date_text("date").alias("date"))


def diagnosis_date_repair(spark: SparkSession, base: str) -> DataFrame:
    """Every diagnosis row with its raw date cell repaired into a date.

    Impossible days move to the month's last day, spreadsheet day numbers
    count from 1900-01-01, date-time text keeps its date part, and anything
    else becomes NULL.  Patient and symptom are unchanged.
    """
    return repair_diagnosis(read_raw(spark, base, "diagnosis"))


# -- shifts ------------------------------------------------------------------

def build_shift_dimension(roster_in_file_order: DataFrame) -> DataFrame:
    """Distinct (station, weekday) pairs numbered 0, 1, ... by first appearance.

    The roster must carry ``_file`` and ``_row``.  The first appearance of each
    pair is found with a partial aggregation; only the distinct pairs reach the
    single-task numbering window.
    """
    firsts = (roster_in_file_order.groupBy("station", "weekday")
              .agg(F.min(F.struct("_file", "_row")).alias("_first")))
    return sequence_id(firsts, F.col("_first"), name="shiftid").select("station", "weekday", "shiftid")


def checked_shifts(shifts: DataFrame) -> DataFrame:
    """The shift dimension, marked for broadcast when its size allows.

    The dimension holds one row per station and weekday spelling, so it is
    small; the check keeps that promise honest on unexpected data."""
    return small_side(shifts)


def _match_shift(df: DataFrame, shifts: DataFrame, station: str, weekday) -> DataFrame:
    dim = shifts.select(F.col("station").alias("_s_station"), F.col("weekday").alias("_s_weekday"), "shiftid")
    cond = F.col(station).eqNullSafe(F.col("_s_station")) & weekday.eqNullSafe(F.col("_s_weekday"))
    return df.join(dim, cond, "left").drop("_s_station", "_s_weekday")


def build_workon(roster: DataFrame, shifts: DataFrame) -> DataFrame:
    """One (staff, shiftid) row per roster row, repeats kept.  ``shifts``
    should come from ``checked_shifts``."""
    return (_match_shift(roster, shifts, "station", F.col("weekday"))
            .select(F.col("worker").alias("staff"), F.col("shiftid").cast("int")))


def build_events(vaccinations: DataFrame, shifts: DataFrame) -> DataFrame:
    """Vaccination events with the shift id of their station and weekday, or
    NULL.  ``shifts`` should come from ``checked_shifts``."""
    return match_events(vaccinations.select(calendar_date("date").alias("date"), F.col("location").alias("station"), "batchid"), shifts)


def match_events(events: DataFrame, shifts: DataFrame) -> DataFrame:
    """Clean events (date, station, batchid) with their shift ids."""
    return (_match_shift(events, shifts, "station", weekday_name("date"))
            .select("date", "station", "batchid", F.col("shiftid").cast("int")))


def shift_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The shift table: each distinct (station, weekday) of the duty roster with
    a zero-based id in order of first appearance (files by path, then row)."""
    return build_shift_dimension(Campaign(spark, base).roster_in_file_order())


def shift_bridge(spark: SparkSession, base: str) -> DataFrame:
    """The workon table: each roster row's worker with its shift id."""
    c = Campaign(spark, base)
    return build_workon(c["shifts"], checked_shifts(build_shift_dimension(c.roster_in_file_order())))


def event_shift_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each vaccination event with the shift id of its station on its weekday."""
    c = Campaign(spark, base)
    return build_events(c["vaccinations"], checked_shifts(build_shift_dimension(c.roster_in_file_order())))


# -- clean schema --------------------------------------------------------------

def _clean_select(table: str, df: DataFrame) -> DataFrame:
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        target = clean_type(table, field.name, field.dataType)
        col = F.col(field.name)
        if isinstance(target, T.DateType) and not isinstance(field.dataType, T.DateType):
            col = F.to_date(col)
        cols.append(col.alias(clean_column_name(table, field.name)))
    return df.select(*cols)


def clean_tables(c: Campaign, shifts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The thirteen clean tables as lazy plans over the raw ones.

    ``shifts`` gives shift ids that are already fixed; by default they are
    numbered from the roster."""
    shifts = checked_shifts(build_shift_dimension(c.roster_in_file_order()) if shifts is None else shifts)
    out: dict[str, DataFrame] = {}
    for name in RAW_TABLES:
        if name in ("shifts", "vaccinations", "diagnosis"):
            continue
        out[clean_table_name(name)] = _clean_select(name, c[name])
    repaired = repair_diagnosis(c["diagnosis"])
    out["diagnosis"] = repaired.select("patient", "symptom", "date")
    out["shifts"] = shifts
    out["vaccinations"] = build_events(c["vaccinations"], shifts)
    out["workon"] = build_workon(c["shifts"], shifts)
    return {name: out[name] for name in CLEAN_TABLES}


def clean_schema_rows(raw_schemas: dict[str, T.StructType]) -> list[tuple]:
    """(table, position, column, source_column, type) for every clean column,
    derived from the raw tables' schemas."""
    rows: list[tuple] = []
    for raw, schema in raw_schemas.items():
        table = clean_table_name(raw)
        if raw == "shifts":
            keep = [f for f in schema.fields if f.name in ("station", "weekday")]
            rows += [(table, i + 1, f.name, f.name, f.dataType.simpleString()) for i, f in enumerate(keep)]
            rows.append((table, len(keep) + 1, "shiftid", None, "int"))
            worker = next(f for f in schema.fields if f.name == "worker")
            rows.append(("workon", 1, "staff", worker.name, worker.dataType.simpleString()))
            rows.append(("workon", 2, "shiftid", None, "int"))
            continue
        for i, f in enumerate(schema.fields):
            rows.append((table, i + 1, clean_column_name(raw, f.name), f.name,
                         clean_type(raw, f.name, f.dataType).simpleString()))
        if raw == "vaccinations":
            rows.append((table, len(schema.fields) + 1, "shiftid", None, "int"))
    return rows


CLEAN_SCHEMA_OUTPUT = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("column", T.StringType()), T.StructField("source_column", T.StringType()),
    T.StructField("type", T.StringType()),
])


def rename_to_clean_schema(spark: SparkSession, base: str) -> DataFrame:
    """Map raw sheet and column names to the clean schema, with clean types.

    The raw schemas are read from the tables' own files (and checked), so the
    mapping describes the data actually present.
    """
    schemas = {name: read_raw(spark, base, name, check=True).schema for name in RAW_TABLES}
    return spark.createDataFrame(clean_schema_rows(schemas), CLEAN_SCHEMA_OUTPUT)


# -- DuckDB statements of the cleaning steps --------------------------------------

# Diagnosis rows with the raw date cell repaired (same rules as repair_date_text).
DIAGNOSIS_DATE_REPAIR_SQL = r"""
SELECT patient, symptom, date AS raw_date,
  CASE
    WHEN regexp_matches(date, '^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
         AND TRY_CAST(substr(date, 1, 4) AS INTEGER) >= 1
         AND TRY_CAST(substr(date, 6, 2) AS INTEGER) BETWEEN 1 AND 12
         AND TRY_CAST(substr(date, 9, 2) AS INTEGER) >= 1
    THEN make_date(TRY_CAST(substr(date, 1, 4) AS INTEGER), TRY_CAST(substr(date, 6, 2) AS INTEGER),
                   least(TRY_CAST(substr(date, 9, 2) AS INTEGER),
                         day(last_day(make_date(TRY_CAST(substr(date, 1, 4) AS INTEGER),
                                                TRY_CAST(substr(date, 6, 2) AS INTEGER), 1)))))
    WHEN regexp_matches(date, '^\d{1,7}$') AND TRY_CAST(date AS INTEGER) <= 2958463
    THEN CAST(DATE '1900-01-01' + TRY_CAST(date AS INTEGER) AS DATE)
  END AS date
FROM diagnosis
"""

# Shift ids by first appearance of (station, weekday) in the roster's row order.
SHIFT_DIMENSION_SQL = """
WITH r AS (SELECT station, weekday, row_number() OVER () AS pos FROM shifts),
     f AS (SELECT station, weekday, min(pos) AS first_pos FROM r GROUP BY station, weekday)
SELECT station, weekday, CAST(row_number() OVER (ORDER BY first_pos) - 1 AS INTEGER) AS shiftid FROM f
"""

SHIFT_BRIDGE_SQL = f"""
WITH d AS ({SHIFT_DIMENSION_SQL})
SELECT r.worker AS staff, d.shiftid
FROM shifts r LEFT JOIN d ON r.station IS NOT DISTINCT FROM d.station AND r.weekday = d.weekday
"""

EVENT_SHIFT_LOOKUP_SQL = f"""
WITH d AS ({SHIFT_DIMENSION_SQL})
SELECT CAST(v.date AS DATE) AS date, v.location AS station, v.batchid, d.shiftid
FROM vaccinations v LEFT JOIN d
  ON v.location IS NOT DISTINCT FROM d.station AND dayname(v.date) = d.weekday
"""
