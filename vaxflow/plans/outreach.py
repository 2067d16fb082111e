"""Reaching patients: unfinished courses, recalled batches, exported records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.functions.dates import calendar_date
from vaxflow.operators.joins import small_side
from vaxflow.plans import frames
from vaxflow.plans.clean import DIAGNOSIS_DATE_REPAIR_SQL
from vaxflow.plans.logistics import batch_last_location_frame
from vaxflow.session import results_root
from vaxflow.sources.raw import Campaign
from vaxflow.sources.tables import SavedTables


def event_types(c: Campaign) -> DataFrame:
    """The vaccine type given per date and location; the smallest if several were."""
    types = c["vaccinebatch"].select("batchid", "type")
    return frames.plain_events(c).join(types, "batchid").groupBy("date", "location").agg(F.min("type").alias("type"))


# -- unfinished courses -----------------------------------------------------------------------

def unfinished_courses(spark: SparkSession, base: str) -> DataFrame:
    """Patients with fewer doses than their vaccine's full course needs.

    Doses are counted by distinct dates, so double entries don't matter.  The
    last dose tells station and vaccine; of several on that date, the smallest
    station with a known type does.  Patients whose last dose has no known type
    are left out.
    """
    c = Campaign(spark, base)
    typed = frames.doses(c).select("patientssno", "date", "location").join(event_types(c), ["date", "location"], "left")
    # All of a patient's rows meet in one task, which then sums up dates and patients.
    per_date = (typed.repartition("patientssno").groupBy("patientssno", "date")
                .agg(F.min(F.when(F.col("type").isNotNull(), F.struct("location", "type"))).alias("_given")))
    patients = per_date.groupBy("patientssno").agg(F.count(F.lit(1)).alias("doses"), F.max(F.struct("date", "_given")).alias("_last"))
    course = small_side(c["vaccinetype"].select(F.col("id").alias("vaccine_type"), F.col("doses").alias("_course")))
    return (patients.select("patientssno", "doses", F.col("_last.date").alias("last_date"), F.col("_last._given.location").alias("station"),
                            F.col("_last._given.type").alias("vaccine_type"))
            .join(course, "vaccine_type").withColumn("missing", F.col("_course") - F.col("doses")).filter("missing > 0")
            .select("patientssno", "doses", "last_date", "station", "vaccine_type", "missing"))


UNFINISHED_COURSES_SQL = """
WITH t AS (SELECT CAST(v.date AS DATE) AS date, v.location, b.type FROM vaccinations v JOIN vaccinebatch b USING (batchid)),
p AS (SELECT patientssno, count(DISTINCT CAST(date AS DATE)) AS doses, max(CAST(date AS DATE)) AS last_date
      FROM vaccinepatients GROUP BY 1),
f AS (SELECT p.*, t.location AS station, t.type AS vaccine_type,
             row_number() OVER (PARTITION BY p.patientssno ORDER BY t.location, t.type) AS n
      FROM p JOIN vaccinepatients d ON d.patientssno = p.patientssno AND CAST(d.date AS DATE) = p.last_date
      JOIN t ON t.date = p.last_date AND t.location = d.location)
SELECT f.patientssno, f.doses, f.last_date, f.station, f.vaccine_type, v.doses - f.doses AS missing
FROM f JOIN vaccinetype v ON v.id = f.vaccine_type WHERE n = 1 AND v.doses > f.doses
"""


# -- batch recall -------------------------------------------------------------------------------

def batch_recall(spark: SparkSession, base: str, manufacturer: str = "M2", made_from: str = "2021-03-01",
                 made_to: str = "2021-03-31", out: str | None = None) -> DataFrame:
    """Everyone dosed from batches that a manufacturer made in a period, with
    the symptoms diagnosed on or after the dose.

    Where all recalled batches lie now, used or not, is saved in the table
    ``recalled_batches`` under ``out``.  Double entries of a dose count once.
    """
    c = Campaign(spark, base)
    recalled = small_side(c["vaccinebatch"].filter((F.col("manufacturer") == manufacturer)
                                                   & calendar_date("manufdate").between(F.lit(made_from).cast("date"), F.lit(made_to).cast("date")))
                          .select("batchid"))
    SavedTables(spark, out or os.path.join(results_root(spark), "recall")).write(
        "recalled_batches", batch_last_location_frame(c).join(recalled, "batchid", "left_semi"))
    events = frames.plain_events(c).join(recalled, "batchid").distinct()
    # The first and last event bound what the scan of all doses has to read.
    first, last = events.agg(F.min("date"), F.max("date")).first()
    start, end = (F.lit(day).cast("date") for day in (first, last))
    raw = c["vaccinepatients"].filter((F.col("date") >= start.cast("timestamp_ntz")) & (F.col("date") < F.date_add(end, 1).cast("timestamp_ntz")))
    doses = (raw.select("patientssno", calendar_date("date").alias("date"), "location").join(small_side(events), ["date", "location"])
             .select("patientssno", "batchid", "date", "location").distinct())
    found = frames.diagnoses(c).groupBy(F.col("patient").alias("patientssno"), "symptom").agg(F.max("date").alias("_latest"))
    since = F.when(F.col("_latest") >= F.col("date"), F.col("symptom"))
    return (doses.join(found, "patientssno", "left").groupBy("patientssno", "batchid", "date", "location")
            .agg(F.array_sort(F.collect_set(since)).alias("symptoms")))


BATCH_RECALL_SQL = f"""
WITH e AS (SELECT DISTINCT CAST(v.date AS DATE) AS date, v.location, b.batchid FROM vaccinations v JOIN vaccinebatch b USING (batchid)
           WHERE b.manufacturer = 'M2' AND CAST(b.manufdate AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'),
d AS (SELECT DISTINCT p.patientssno, e.batchid, e.date, e.location FROM vaccinepatients p
      JOIN e ON CAST(p.date AS DATE) = e.date AND p.location = e.location)
SELECT d.*, coalesce(list_sort(list(DISTINCT g.symptom) FILTER (WHERE g.symptom IS NOT NULL)), []) AS symptoms
FROM d LEFT JOIN ({DIAGNOSIS_DATE_REPAIR_SQL}) g ON g.patient = d.patientssno AND g.date >= d.date
GROUP BY ALL
"""


# -- record export ------------------------------------------------------------------------------

def _iso(date: str) -> F.Column:
    return F.date_format(date, "yyyy-MM-dd")


def _sorted_records(order: list, *fields) -> F.Column:
    """A group's distinct records, sorted by the ``order`` columns, NULL last."""
    keys = [k for i, c in enumerate(order) for k in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"k{i}"))]
    return F.transform(F.sort_array(F.collect_set(F.struct(*keys, F.struct(*fields).alias("record")))), lambda r: r.record)


def patient_record_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One vaccination record per patient, with doses and diagnoses nested and
    all dates as ISO text.

    The records are written as JSON, one document a line, under ``out``; the
    result is read back from there.  Doses are sorted by date and station,
    diagnoses by date and symptom, NULL last; repeated rows count once.  People
    missing from the patients table are left out.
    """
    c = Campaign(spark, base)
    people = c["patients"].groupBy("ssno").agg(F.min(calendar_date("date_of_birth")).alias("_birthday"))
    doses = (frames.doses(c).select(F.col("patientssno").alias("ssno"), "date", "location").distinct()
             .join(event_types(c), ["date", "location"], "left")
             .groupBy("ssno").agg(_sorted_records(["date", "location"], _iso("date").alias("date"), F.col("location").alias("station"),
                                                  F.col("type").alias("vaccine")).alias("doses")))
    diagnoses = frames.diagnoses(c).groupBy(F.col("patient").alias("ssno")).agg(
        _sorted_records(["date", "symptom"], _iso("date").alias("date"), "symptom").alias("diagnoses"))
    records = people.join(doses, "ssno", "left").join(diagnoses, "ssno", "left").select(
        "ssno", _iso("_birthday").alias("birthday"), *[F.coalesce(n, F.array()).alias(n) for n in ("doses", "diagnoses")])
    folder = SavedTables(spark, out or results_root(spark)).new_version("patient_records")
    records.write.option("ignoreNullFields", "false").json(folder)
    return spark.read.schema(records.schema).json(folder)
