"""Structured Streaming jobs over the campaign's feeds: dose records,
shipment legs and diagnoses.

Every job reads its feed with ``readStream`` (the raw table's files, many per
micro-batch).  Counts live in Spark's streaming state, which the checkpoint
keeps across restarts.  Each micro-batch adds the counts that it changed to a
saved table.  Counts and latest times only grow, so the greatest value of a key
is its current one, and a micro-batch that is replayed after a failure writes
the same values again without harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.dates import calendar_date, repair_date_text
from vaxflow.operators.joins import small_side
from vaxflow.plans.merges import BATCH_LOCATION_SCHEMA, latest_arrivals
from vaxflow.schema import HUB_STATION, RAW_SCHEMAS
from vaxflow.session import new_run_folder
from vaxflow.sources.raw import any_case, read_raw
from vaxflow.sources.tables import SavedTables

FILES_PER_BATCH = 1000


def read_feed(spark: SparkSession, base: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """A raw table's files as a stream; upper and lower case in its name make no difference."""
    return (spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(any_case(base, name)))


class StreamRun:
    """Where one streaming job keeps its checkpoint and saved tables."""

    def __init__(self, spark: SparkSession, job: str, out: str | None):
        self.root = out or new_run_folder(spark, job)
        self.saved = SavedTables(spark, self.root)

    def process(self, changes: DataFrame, save: Callable[[DataFrame, int], None]) -> None:
        """Stream everything available now; ``save`` gets each micro-batch's changes."""
        (changes.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def keep_counts(self, table: str, feed: DataFrame, keys: list, figures: list) -> DataFrame:
        """Keep ``figures``, which only grow, per key in ``table``; returns their current values."""
        counts = feed.groupBy(*keys).agg(*figures)
        self.process(counts, lambda changed, _: self.saved.write(table, changed))
        return self.counts(table, counts.schema, len(keys))

    def counts(self, table: str, schema: T.StructType, keys: int) -> DataFrame:
        return (self.saved.read_all(table, schema).groupBy(*schema.names[:keys])
                .agg(*[F.max(c).alias(c) for c in schema.names[keys:]]))


# -- dose feed ------------------------------------------------------------------------------

def stream_event_attendance(spark: SparkSession, base: str, out: str | None = None,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-event dose counts kept current as dose records stream in: one row
    per (calendar date, location) with the records so far and the latest
    entry time.  Late records are still counted; restarting with the same
    ``out`` resumes without loss or double counting."""
    return StreamRun(spark, "stream-event-attendance", out).keep_counts(
        "event_counts", read_feed(spark, base, "vaccinepatients", files_per_batch),
        [calendar_date("date").alias("date"), "location"],
        [F.count(F.lit(1)).alias("doses"), F.max("entered").alias("last_entered")])


LATENESS_COUNTS = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("date", T.DateType()), T.StructField("doses", T.LongType()),
    T.StructField("dropped", T.LongType()), T.StructField("last_entered", T.TimestampNTZType())])
CLOSED_DAYS = T.StructType(LATENESS_COUNTS[:3])


def _lateness_run(spark: SparkSession, base: str, allowed_lateness_days: int, out: str | None, files_per_batch: int) -> StreamRun:
    """Count doses in time and too late, and save each day's final counts in
    ``closed_days`` with the micro-batch that closes it."""
    bound = F.col("date").cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(allowed_lateness_days + 1))
    in_time = F.col("entered") < bound
    counts = (read_feed(spark, base, "vaccinepatients", files_per_batch)
              .groupBy("location", calendar_date("date").alias("date"))
              .agg(F.count_if(in_time).alias("doses"), F.count_if(~in_time).alias("dropped"), F.max("entered").alias("last_entered")))
    run = StreamRun(spark, "stream-dose-lateness", out)

    def save(changed: DataFrame, _: int) -> None:
        run.saved.write("lateness_counts", changed)
        current = run.counts("lateness_counts", LATENESS_COUNTS, 2)
        latest = current.agg(F.max("last_entered")).first()[0]
        closed = current.filter(bound <= F.lit(latest).cast("timestamp_ntz")).select(*CLOSED_DAYS.names)
        known = run.saved.read_all("closed_days", CLOSED_DAYS)
        run.saved.write("closed_days", closed.exceptAll(known.distinct()))

    run.process(counts, save)
    return run


def stream_dose_counts_with_lateness(spark: SparkSession, base: str, allowed_lateness_days: int = 7,
                                     out: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily dose counts per station from the dose feed.  A record counts
    when it was entered before the start of its dose date plus
    ``allowed_lateness_days + 1`` days; later records are counted as
    dropped.  Each record is judged by its own times, so the result does not
    depend on arrival order.  The same run closes days, as
    ``stream_dose_counts_with_lateness_closed_days`` describes."""
    run = _lateness_run(spark, base, allowed_lateness_days, out, files_per_batch)
    return run.counts("lateness_counts", LATENESS_COUNTS, 2).drop("last_entered")


def stream_dose_counts_with_lateness_closed_days(spark: SparkSession, base: str, allowed_lateness_days: int = 7,
                                                 out: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Days that no further record can change, with their dose counts per station.

    A day closes once some record, at whatever station, was entered
    ``allowed_lateness_days + 1`` days or more after the day began.  The
    micro-batch that brings this record also saves the day's counts in
    ``closed_days``, so a dashboard sees them while the stream runs.  Should
    files arrive out of order and hold records that were in time after all, the
    day's count is saved again; the greater one is right.
    """
    run = _lateness_run(spark, base, allowed_lateness_days, out, files_per_batch)
    return run.counts("closed_days", CLOSED_DAYS, 2)


def stream_entry_rate(spark: SparkSession, base: str, out: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Dose records entered per hour (tumbling windows aligned to whole
    hours), with the stations entering them and the hub's share.

    The stream keeps one counter per (hour, station); the hourly report
    folds those counters."""
    hourly = StreamRun(spark, "stream-entry-rate", out).keep_counts(
        "hourly_counts", read_feed(spark, base, "vaccinepatients", files_per_batch),
        [F.window("entered", "1 hour").start.alias("window_start"), "location"], [F.count(F.lit(1)).alias("rows")])
    return (hourly.groupBy("window_start")
            .agg(F.sum("rows").alias("rows"), F.count("location").alias("stations"),
                 F.coalesce(F.sum(F.when(F.col("location") == HUB_STATION, F.col("rows"))), F.lit(0))
                 .alias("hub_rows"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    F.col("rows").cast("bigint"), F.col("stations").cast("bigint"),
                    F.col("hub_rows").cast("bigint")))


def stream_patient_status(spark: SparkSession, base: str, out: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Every patient's dose records and 0/1/2 status kept current as dose
    records stream in."""
    counts = StreamRun(spark, "stream-patient-status", out).keep_counts(
        "patient_counts", read_feed(spark, base, "vaccinepatients", files_per_batch), ["patientssno"], [F.count(F.lit(1)).alias("doses")])
    return counts.select("patientssno", "doses", F.least("doses", F.lit(2)).cast("int").alias("vaccine_status"))


# -- shipment feed ---------------------------------------------------------------------------

def stream_batch_location(spark: SparkSession, base: str, out: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each batch's current location tracked from the stream of shipment
    legs: the arrivals at its latest arrival time.  An out-of-order leg
    changes it only when it is at least as late.  Only the latest legs of each
    micro-batch are saved; no streaming state is needed."""
    run = StreamRun(spark, "stream-batch-location", out)
    run.process(read_feed(spark, base, "transportation_log", files_per_batch),
                lambda legs, _: run.saved.write("batch_location", latest_arrivals(legs)))
    return latest_arrivals(run.saved.read_all("batch_location", BATCH_LOCATION_SCHEMA))


# -- diagnosis feed ---------------------------------------------------------------------------

ALERT = ["patient", "symptom", "date"]


def stream_critical_alerts(spark: SparkSession, base: str, out: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """An alert for each critical diagnosis as it arrives, naming the
    stations where the patient was dosed.  Each patient's doses are summed up
    once per run.  Streaming state remembers raised alerts, so a repeated
    diagnosis raises one alert, also across restarts."""
    run = StreamRun(spark, "stream-critical-alerts", out)
    critical = small_side(read_raw(spark, base, "symptoms").filter(F.col("criticality") == 1)
                          .select(F.col("name").alias("symptom")))
    run.saved.write("dose_summary", read_raw(spark, base, "vaccinepatients")
                    .groupBy(F.col("patientssno").alias("patient"))
                    .agg(F.array_sort(F.collect_set("location")).alias("stations"), F.count(F.lit(1)).alias("doses")))
    history = run.saved.read("dose_summary")
    alerts = (read_feed(spark, base, "diagnosis", files_per_batch).join(critical, "symptom", "left_semi")
              .select("patient", "symptom", repair_date_text("date").alias("date"))
              .join(history.select("patient"), "patient", "left_semi").dropDuplicates(ALERT))
    run.process(alerts, lambda new, _: run.saved.write("alerts", new.join(history, "patient").select(*ALERT, "stations", "doses")))
    schema = T.StructType([T.StructField("patient", T.StringType()), T.StructField("symptom", T.StringType()),
                           T.StructField("date", T.DateType()), *history.schema[1:]])
    return run.saved.read_all("alerts", schema).dropDuplicates(ALERT)
