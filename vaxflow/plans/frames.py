"""Frames shared by several reports, as lazy plans over the raw tables.

* ``doses``: one row per dose record, with its calendar date.
* ``events``: vaccination events with calendar date (and shift id).
* ``typed_doses``: doses matched to the event held at their date and station
  and to that event's batch, which gives the vaccine type.
* ``duty``: which staff member worked which event, through the roster.
* ``latest_legs``: each batch's shipment legs at its latest arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.dates import calendar_date
from vaxflow.operators.windows import latest_per_key
from vaxflow.plans.clean import (
    build_events, build_shift_dimension, build_workon, checked_shifts, repair_diagnosis,
)
from vaxflow.sources.raw import Campaign


def doses(c: Campaign) -> DataFrame:
    """date (calendar), location, patientssno, entered."""
    vp = c["vaccinepatients"]
    return vp.select(calendar_date("date").alias("date"), "location", "patientssno", "entered")


def plain_events(c: Campaign) -> DataFrame:
    """Vaccination events without shift ids: date (calendar), location, batchid."""
    return c["vaccinations"].select(calendar_date("date").alias("date"), "location", "batchid")


def shift_frames(c: Campaign) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shifts, workon, events with shiftid)."""
    shifts = checked_shifts(build_shift_dimension(c.roster_in_file_order()))
    return shifts, build_workon(c["shifts"], shifts), build_events(c["vaccinations"], shifts)


def batches(c: Campaign) -> DataFrame:
    return c["vaccinebatch"]


def typed_doses(c: Campaign) -> DataFrame:
    """Each dose row joined to every event with its date and location and to that
    event's batch: patientssno, date, location, batchid, type, amount.

    Repeated events repeat the dose, as an inner join does.
    """
    d = doses(c)
    ev = plain_events(c).withColumnRenamed("location", "_ev_location").withColumnRenamed("date", "_ev_date")
    b = batches(c).select(F.col("batchid").alias("_b_batchid"), "type", "amount")
    return (d.join(ev, (d.date == ev._ev_date) & (d.location == ev._ev_location))
            .join(b, F.col("batchid") == F.col("_b_batchid"))
            .select("patientssno", "date", "location", "batchid", "type", "amount"))


def diagnoses(c: Campaign) -> DataFrame:
    """patient, symptom, raw_date, date (repaired)."""
    return repair_diagnosis(c["diagnosis"])


def dose_diagnosis_pairs(c: Campaign) -> DataFrame:
    """Every (diagnosis, typed dose) of the same patient: patient, symptom,
    diag_date, dose_date, location, type."""
    dg = diagnoses(c).select("patient", "symptom", F.col("date").alias("diag_date"))
    td = typed_doses(c).select(F.col("patientssno").alias("patient"), F.col("date").alias("dose_date"),
                               "location", "type")
    return dg.join(td, "patient")


def duty(c: Campaign) -> DataFrame:
    """Staff at events: date, station, staff, name (one row per event, roster
    and staff row combination)."""
    _, workon, events = shift_frames(c)
    staff = c["staffmembers"].select(F.col("social_security_number").alias("staff"), "name")
    return (events.filter(F.col("shiftid").isNotNull()).select("date", "station", "shiftid")
            .join(workon, "shiftid")
            .join(staff, "staff")
            .select("date", "station", "staff", "name"))


def latest_legs(c: Campaign) -> DataFrame:
    """Shipment legs at the latest non-NULL arrival time of their batch (ties kept)."""
    legs = c["transportation_log"].select("batchid", "arrival", "datearr")
    return latest_per_key(legs, "batchid", "datearr")
