"""Side effects for research: signals of new ones, and records without names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import age_band
from vaxflow.functions.dates import age_years, calendar_date
from vaxflow.operators.joins import small_side
from vaxflow.operators.lineage import cut
from vaxflow.plans import frames
from vaxflow.plans.clean import DIAGNOSIS_DATE_REPAIR_SQL
from vaxflow.plans.coverage import DEFAULT_AS_OF, PATIENT_DOSE_SEQUENCE_SQL, age_sql, band_sql, patient_dose_sequence
from vaxflow.sources.raw import Campaign

FIRST_DAY, LAST_DAY = "2021-01-04", "2021-12-31"


def people(c: Campaign) -> DataFrame:
    """Each person's age band at the end of the campaign, and gender."""
    return (c["patients"].select(F.col("ssno").alias("patient"), "date_of_birth", "gender").repartition("patient").groupBy("patient")
            .agg(F.min(calendar_date("date_of_birth")).alias("_born"), F.min("gender").alias("gender"))
            .select("patient", age_band(age_years("_born", DEFAULT_AS_OF)).alias("age_group"), "gender"))


def symptom_signals(spark: SparkSession, base: str, risk_days: int = 28) -> DataFrame:
    """Diagnoses in the ``risk_days`` from a dose against the number expected.

    A person's day belongs to the latest dose given in the days before it, if
    any; all other days are free.  Diagnoses on free days give each age band's
    background rate of a symptom.  Over the days that belong to a vaccine type,
    this rate gives the ``expected`` diagnoses, and ``ratio`` compares the
    ``observed`` ones with them; it is NULL if none are expected.
    """
    c = Campaign(spark, base)
    first, last = (F.lit(d).cast("date") for d in (FIRST_DAY, LAST_DAY))
    bands = people(c).select("patient", F.coalesce("age_group", F.lit("")).alias("band"))
    following = F.lead("date").over(Window.partitionBy("patientssno").orderBy("dose_number"))
    spans = (patient_dose_sequence(spark, base)
             .select(F.col("patientssno").alias("patient"), "vaccine_type", F.greatest("date", first).alias("_from"),
                     F.least(F.date_add("date", risk_days - 1), F.date_sub(following, 1), last).alias("_to")).filter("_from <= _to"))
    taken = (bands.join(spans, "patient").groupBy("band", F.col("vaccine_type").alias("type"))
             .agg(F.sum(F.datediff("_to", "_from") + 1).alias("n")))
    all_days = bands.groupBy("band").agg((F.count(F.lit(1)) * (F.datediff(last, first) + 1)).alias("n"))
    cases = (frames.diagnoses(c).filter(F.col("date").between(first, last)).select("patient", "symptom", "date")
             .repartition("patient").distinct().join(bands, "patient"))
    counted = (cases.alias("c").join(spans.alias("s"), (F.col("c.patient") == F.col("s.patient")) & F.col("c.date").between(F.col("_from"), F.col("_to")), "left")
               .groupBy("symptom", "band", F.col("vaccine_type").alias("type"), F.col("_from").isNull().alias("free")).agg(F.count(F.lit(1)).alias("n")))
    # One job counts all three, so people and doses are read and sorted by patient once.
    counts = cut(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.withColumn("of", F.lit(name)) for name, df in (("taken", taken), ("all_days", all_days), ("cases", counted))]))
    taken, all_days, counted = (counts.filter(F.col("of") == name) for name in ("taken", "all_days", "cases"))
    taken, all_days = taken.select("band", "type", F.col("n").alias("days")), all_days.select("band", F.col("n").alias("_all"))
    free = (all_days.join(taken.groupBy("band").agg(F.sum("days").alias("_taken")), "band", "left")
            .select("band", (F.col("_all") - F.coalesce("_taken", F.lit(0))).alias("free_days")))
    rates = (counted.filter("free").join(free, "band").select("symptom", "band", F.try_divide("n", "free_days").alias("rate")))
    expected = (taken.filter("type IS NOT NULL").join(rates, "band").groupBy("type", "symptom").agg(F.sum(F.col("days") * F.col("rate")).alias("expected")))
    observed = counted.filter("type IS NOT NULL").groupBy("type", "symptom").agg(F.sum("n").alias("observed"))
    return (observed.join(expected, ["type", "symptom"], "left").withColumn("expected", F.coalesce("expected", F.lit(0.0)))
            .select("type", "symptom", "observed", "expected", F.when(F.col("expected") > 0, F.col("observed") / F.col("expected")).alias("ratio")))


_BANDS_SQL = f"""SELECT ssno AS patient, {band_sql(age_sql('born', f"DATE '{DEFAULT_AS_OF}'"))} AS age_group, gender
      FROM (SELECT ssno, min(CAST(date_of_birth AS DATE)) AS born, min(gender) AS gender FROM patients GROUP BY 1)"""

# Lists every day of every person, which only suits small tables.
SYMPTOM_SIGNALS_SQL = f"""
WITH p AS ({_BANDS_SQL}),
d AS (SELECT p.patient, coalesce(age_group, '') AS band, CAST(day AS DATE) AS date
      FROM p, generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) t(day)),
s AS ({PATIENT_DOSE_SEQUENCE_SQL}),
o AS (SELECT d.*, s.dose_number IS NULL AS free, s.vaccine_type AS type FROM d LEFT JOIN s
      ON s.patientssno = d.patient AND d.date BETWEEN s.date AND s.date + 27
      QUALIFY row_number() OVER (PARTITION BY d.patient, d.date ORDER BY s.dose_number DESC) = 1),
g AS (SELECT DISTINCT patient, symptom, date FROM ({DIAGNOSIS_DATE_REPAIR_SQL})),
k AS (SELECT o.*, g.symptom FROM o JOIN g USING (patient, date)),
r AS (SELECT k.band, k.symptom, count(*) / (SELECT count(*) FROM o WHERE free AND o.band = k.band) AS rate FROM k WHERE free GROUP BY 1, 2),
e AS (SELECT t.type, r.symptom, sum(t.days * r.rate) AS expected
      FROM (SELECT type, band, count(*) AS days FROM o WHERE type IS NOT NULL GROUP BY 1, 2) t JOIN r USING (band) GROUP BY 1, 2)
SELECT k.type, k.symptom, count(*) AS observed, coalesce(any_value(e.expected), 0) AS expected, count(*) / nullif(any_value(e.expected), 0) AS ratio
FROM k LEFT JOIN e ON e.type = k.type AND e.symptom = k.symptom WHERE k.type IS NOT NULL GROUP BY 1, 2
"""


def released_stations(people_at: DataFrame, k: int) -> DataFrame:
    """The station that is released for each ``age_group``, ``gender`` and ``station``.

    It is ``*`` for groups of fewer than ``k`` people.  Groups are left out if
    all such groups of their age band and gender have fewer than ``k`` together.
    """
    sizes = people_at.groupBy("age_group", "gender", "station").agg(F.count(F.lit(1)).alias("_alike"))
    hidden = F.sum(F.when(F.col("_alike") < k, F.col("_alike"))).over(Window.partitionBy("age_group", "gender"))
    return (sizes.withColumn("_hidden", hidden).filter((F.col("_alike") >= k) | (F.col("_hidden") >= k))
            .select("age_group", "gender", "station", F.when(F.col("_alike") >= k, F.col("station")).otherwise("*").alias("_released")))


def research_extract(spark: SparkSession, base: str, secret: str = "test-only", k: int = 10) -> DataFrame:
    """Doses and side effects per person, without names and rare combinations.

    ``person`` is a keyed digest of the identity code: choose a long random
    ``secret`` and keep it, or codes can be found by trying them all.  People
    who share age band, gender and station with fewer than ``k`` people in all
    get the station ``*``.  Those whose age band and gender are still rare among
    these are left out.
    """
    c = Campaign(spark, base)
    first = (frames.doses(c).filter("location IS NOT NULL").groupBy(F.col("patientssno").alias("patient"))
             .agg(F.min(F.struct("date", "location"))["location"].alias("station")))
    # Few groups of people, so their stations are looked up in every task.
    stations = small_side(cut(released_stations(people(c).join(first, "patient", "left"), k)), max_rows=1_000_000).toDF("_age_group", "_gender", "_station", "_released")
    # A person's rows lie together, sorted, and the first one takes the list of all.  Grouping would sort them again.
    everything = Window.unboundedPreceding, Window.unboundedFollowing
    course = Window.partitionBy("patientssno").orderBy("date", "location").rowsBetween(*everything)
    doses = (patient_dose_sequence(spark, base, by_patient=True)
             .withColumn("_doses", F.collect_list(F.struct("vaccine_type")).over(course)).filter("dose_number = 1")
             .select(F.col("patientssno").alias("patient"), F.col("location").alias("station"), F.col("_doses.vaccine_type").alias("vaccines")))
    in_order = Window.partitionBy("patient").orderBy("symptom")
    found = (c["diagnosis"].select("patient", F.collect_set("symptom").over(in_order.rowsBetween(*everything)).alias("_found"), F.row_number().over(in_order).alias("_n"))
             .filter("_n = 1").select("patient", F.array_sort("_found").alias("symptoms")))
    empty = F.array().cast("array<string>")
    everyone = people(c).join(doses, "patient", "left").join(found, "patient", "left").select(
        F.sha2(F.concat(F.lit(secret), "patient"), 256).alias("person"), "age_group", "gender", "station",
        F.coalesce("vaccines", empty).alias("vaccines"), F.coalesce("symptoms", empty).alias("symptoms"))
    alike = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in ("age_group", "gender", "station")])
    return everyone.join(stations, alike).withColumn("station", F.col("_released")).select(*everyone.columns)


RESEARCH_EXTRACT_SQL = f"""
WITH s AS ({PATIENT_DOSE_SEQUENCE_SQL}),
v AS (SELECT patientssno AS patient, list(vaccine_type ORDER BY dose_number) AS vaccines, min(location) FILTER (WHERE dose_number = 1) AS station FROM s GROUP BY 1),
g AS (SELECT patient, list_sort(list(DISTINCT symptom)) AS symptoms FROM diagnosis WHERE symptom IS NOT NULL GROUP BY 1),
e AS (SELECT sha256('test-only' || p.patient) AS person, age_group, gender, station, coalesce(vaccines, []) AS vaccines, coalesce(symptoms, []) AS symptoms
      FROM ({_BANDS_SQL}) p LEFT JOIN v USING (patient) LEFT JOIN g USING (patient)),
n AS (SELECT *, count(*) OVER (PARTITION BY age_group, gender, station) AS alike FROM e)
SELECT * EXCLUDE alike FROM n WHERE alike >= 10
UNION ALL
SELECT * EXCLUDE alike FROM (SELECT * REPLACE ('*' AS station) FROM n WHERE alike < 10)
QUALIFY count(*) OVER (PARTITION BY age_group, gender) >= 10
"""
