"""Preparing planned vaccination events: batches, staff and invitations.

Both assignments serve events in date order, and each event takes the best of
what earlier ones left.  Written as a loop that would be slow; here the place an
event starts from follows from a running maximum or minimum over the events
before it, so all stations are assigned at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.functions.dates import calendar_date, weekday_name
from vaxflow.operators.lineage import cut
from vaxflow.operators.windows import place_in_group
from vaxflow.plans import frames
from vaxflow.plans.outreach import unfinished_courses
from vaxflow.sources.raw import Campaign

GROUP = ["station", "type"]


def free_batches(c: Campaign) -> DataFrame:
    """Batches with doses that no event has used, at the one station where their
    latest shipment arrived: station, type, batchid, amount, expires."""
    lies = (frames.latest_legs(c).groupBy("batchid").agg(F.min("arrival").alias("station"), F.max("arrival").alias("_last"))
            .filter("station = _last").drop("_last"))
    used = c["vaccinations"].select("batchid").distinct()
    return (c["vaccinebatch"].filter("amount > 0").join(used, "batchid", "left_anti").join(lies, "batchid")
            .select(*GROUP, "batchid", "amount", calendar_date("expiration").alias("expires")))


def _counts_before(events: DataFrame, counted: DataFrame, strictly: bool, name: str) -> DataFrame:
    """Add to each event (station, type, date) the rows of ``counted`` (station,
    type, date) of earlier dates, and of its own date unless ``strictly``."""
    sizes = counted.groupBy(*GROUP, "date").agg(F.count(F.lit(1)).alias("_n"))
    both = (events.withColumn("_event", F.lit(1)).unionByName(sizes.withColumn("_event", F.lit(0)), allowMissingColumns=True))
    order = Window.partitionBy(*GROUP).orderBy("date", F.col("_event").desc() if strictly else F.col("_event"))
    so_far = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    return both.withColumn(name, so_far).filter("_event = 1").drop("_n", "_event")


def assign_batches(events: DataFrame, batches: DataFrame) -> DataFrame:
    """Give each event (station, type, date) of a station and type one batch
    (station, type, batchid, amount, expires) that has not expired by then.

    Events choose in date order: the earliest expiration first, then the
    smallest batchid.  With batches and events numbered from 0 in these orders,
    and ``f(j)`` batches expired before event j, event i gets batch
    ``i + max(f(j) - j for j <= i)``.  Returns events that got one.
    """
    order = Window.partitionBy(*GROUP).orderBy("date")
    expired = (_counts_before(events, batches.withColumnRenamed("expires", "date"), True, "_expired")
               .withColumn("_event", F.row_number().over(order) - 1))
    chosen = expired.select(*GROUP, "date", (F.col("_event") + F.max(F.col("_expired") - F.col("_event")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_place"))
    return (chosen.join(place_in_group(batches, GROUP, "expires", "batchid", "_place"), [*GROUP, "_place"])
            .select("date", *GROUP, "batchid", "amount"))


def planned_event_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every planned event with a batch from its station's free stock and the
    number of staff rostered there on its weekday.

    A batch whose latest legs arrived at different stations lies nowhere, and no
    batch is given twice.  Events for which none is left, or without a vaccine
    type, have NULL for batchid and amount.
    """
    c = Campaign(spark, base)
    events = c["planned_vaccinations"].select(calendar_date("date").alias("date"), F.col("location").alias("station"), "type").distinct()
    given = assign_batches(events.filter("type IS NOT NULL"), cut(free_batches(c)))
    staff = (c["shifts"].groupBy("station", F.col("weekday").alias("_weekday")).agg(F.count_distinct("worker").alias("staff")))
    return (events.join(given, ["date", *GROUP], "left").withColumn("_weekday", weekday_name("date")).join(staff, ["station", "_weekday"], "left")
            .select("date", *GROUP, "batchid", "amount", F.coalesce("staff", F.lit(0)).cast("bigint").alias("staff")))


def invite(events: DataFrame, waiting: DataFrame, min_days: int) -> DataFrame:
    """Fill events (date, station, type, batchid, amount) with waiting patients
    (patientssno, last_date, station, type) of the same station and type.

    Events choose in date order among patients dosed ``min_days`` before or
    earlier: the longest waiting first, then the smallest patientssno.  Of
    patients numbered in this order, events up to i take the first
    ``A(i) + min(0, min(s(j) - A(j) for j <= i))``, where ``s(j)`` patients suit
    event j and events up to j have ``A(j)`` places.
    """
    order = Window.partitionBy(*GROUP).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = waiting.withColumn("date", F.date_add("last_date", min_days))
    suits = _counts_before(events, due, False, "_suit").withColumn("_places", F.sum("amount").over(order))
    upto = suits.withColumn("_upto", F.col("_places") + F.least(F.lit(0), F.min(F.col("_suit") - F.col("_places")).over(order)))
    earlier = F.coalesce(F.lag("_upto").over(Window.partitionBy(*GROUP).orderBy("date")), F.lit(0))
    taken = (upto.withColumn("_from", earlier).filter("_upto > _from")
             .select("date", *GROUP, "batchid", F.explode(F.sequence(F.col("_from"), F.col("_upto") - 1)).alias("_place")))
    return (place_in_group(waiting, GROUP, "last_date", "patientssno", "_place").join(taken, [*GROUP, "_place"])
            .select("patientssno", "last_date", "date", *GROUP, "batchid"))


def vaccination_invitations(spark: SparkSession, base: str, min_days: int = 21) -> DataFrame:
    """Invite patients with an unfinished course to the planned events at their
    station, as far as the doses of each event's batch reach.

    An event suits patients whose last dose, of the same vaccine type, lies
    ``min_days`` or more before it.  Each patient is invited once at most.
    """
    events = cut(planned_event_assignment(spark, base).filter("batchid IS NOT NULL").drop("staff"))
    waiting = cut(unfinished_courses(spark, base).select("patientssno", "last_date", "station", F.col("vaccine_type").alias("type")))
    return invite(events, waiting, min_days)
