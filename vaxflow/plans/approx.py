"""Approximate and sampled reports: sketches that stay cheap over all the
data at once, and a reproducible stratified sample for record audits."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.functions.dates import age_years
from vaxflow.plans import frames
from vaxflow.plans.logistics import event_attendance_frame
from vaxflow.sources.raw import Campaign

ATTENDANCE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
AGE_QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_station(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients dosed at each station.

    HyperLogLog++ sketches are built per task and merged, so the cost is one
    pass with a fixed-size sketch per station whatever the data volume.
    """
    d = frames.doses(Campaign(spark, base)).filter(F.col("location").isNotNull())
    return d.groupBy("location").agg(F.approx_count_distinct("patientssno", rsd).cast("bigint").alias("patients"))


def _quantile_rows(df: DataFrame, value: str, qs: tuple[float, ...], group: list[str]) -> DataFrame:
    est = df.groupBy(*group).agg(F.percentile_approx(value, list(qs), QUANTILE_ACCURACY).alias("_v"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    return (est.select(*group, F.posexplode("_v").alias("_i", "value"))
            .select(*group, q_array[F.col("_i")].alias("q"), "value"))


def approx_attendance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the event attendance percentage, to size
    reserves by risk level."""
    att = event_attendance_frame(Campaign(spark, base)).filter(F.col("attendpercent").isNotNull())
    return _quantile_rows(att, "attendpercent", ATTENDANCE_QUANTILES, []).select("q", "value")


def approx_age_quantiles_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Approximate age quartiles of vaccinated people per vaccine type, at the
    time of the dose (earliest recorded birthday of each person)."""
    c = Campaign(spark, base)
    born = (c["patients"].filter(F.col("date_of_birth").isNotNull())
            .groupBy(F.col("ssno").alias("patientssno")).agg(F.min(F.to_date("date_of_birth")).alias("_dob")))
    typed = frames.typed_doses(c).join(born, "patientssno").filter(F.col("_dob") <= F.col("date"))
    ages = typed.select("type", age_years("_dob", F.col("date")).alias("age"))
    return (_quantile_rows(ages, "age", AGE_QUARTILES, ["type"])
            .select("type", "q", F.col("value").cast("int").alias("age")))


def approx_busiest_stations(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Stations that each record at least ``share`` of all dose records, with
    their counts.

    Counting is a partial aggregation: each task keeps one counter per
    station it sees and only those counters are shuffled, so memory is
    bounded by the number of stations, not by the records.  The total comes
    from the same counters.  Counts are exact, well inside any error bound.
    """
    counts = (frames.doses(Campaign(spark, base)).groupBy("location")
              .agg(F.count(F.lit(1)).alias("doses")))
    total = F.sum("doses").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .filter(F.col("location").isNotNull() & (F.col("doses") >= F.lit(share) * F.col("_total")))
            .select("location", "doses"))


def sampled_event_audit(spark: SparkSession, base: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """A stratified random sample of vaccination events for manual audit:
    exactly ``ceil(fraction * m)`` of each station's ``m`` events, each
    equally likely, reproducible for a given ``seed``.

    Events are ranked within their station by a seeded hash of the event,
    which orders them uniformly at random without a driver-side draw.
    """
    events = (frames.plain_events(Campaign(spark, base)).groupBy("date", "location")
              .agg(F.min("batchid").alias("batchid")))
    by_station = Window.partitionBy("location")
    ranked = events.select(
        "*",
        F.row_number().over(by_station.orderBy(F.xxhash64(F.lit(seed), "date", "location"), "date")).alias("_rn"),
        F.count(F.lit(1)).over(by_station).alias("_m"))
    return (ranked.filter(F.col("_rn") <= F.ceil(F.col("_m") * F.lit(fraction)))
            .select("date", "location", "batchid"))
