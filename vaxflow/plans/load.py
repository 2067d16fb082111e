"""Loading the campaign and running the report and analysis suites.

The load reads the twelve raw tables (failing before any write if one is
missing or has the wrong schema), cleans them, audits their keys, and
writes the thirteen clean tables parents first.  Every table is a Parquet
folder of its own, and readers take only complete ones, so a load that stops
part way can be finished by ``load_resume_after_stop`` without duplicating or
half-writing any table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaxflow.operators.lineage import cut
from vaxflow.plans import coverage, logistics, quality, safety, staffing
from vaxflow.plans.clean import clean_tables
from vaxflow.schema import CLEAN_TABLES, LOAD_TIERS, RAW_TABLES
from vaxflow.session import checkpoint_root, results_root
from vaxflow.sources.raw import Campaign, check_raw_schema
from vaxflow.sources.tables import SavedTables

def default_load_root(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "vaxflow", "campaign")


def campaign_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the campaign: read, check, clean, audit and write the thirteen
    clean tables in parent-first tiers under ``out``.

    No row is dropped or merged: repeated rows and dangling references are
    written, and the key audits that find them are stored beside the tables
    (``primary_key_audit`` and ``foreign_key_audit``) before the first table
    is written.  A rerun replaces the earlier tables.  Returns one row per
    clean table with the rows written.
    """
    for name in RAW_TABLES:
        check_raw_schema(spark, base, name)
    store = SavedTables(spark, out or default_load_root(spark))
    started = store.start_load()
    store.write("primary_key_audit", quality.primary_key_audit(spark, base))
    store.write("foreign_key_audit", quality.foreign_key_audit(spark, base))
    tables = clean_tables(Campaign(spark, base))
    for tier in LOAD_TIERS:
        for name in tier:
            store.write(name, tables[name])
    return store.rows(CLEAN_TABLES, started)


def load_resume_after_stop(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Finish a load that stopped part way under ``out``.

    Tables that the load which started last has completed are kept; those of
    earlier loads are out of date and written anew, like a table whose write
    stopped part way.  Remaining tables are written in tier order, after the key audits if those had not
    been stored.  Running it on a finished load writes nothing.
    """
    for name in RAW_TABLES:
        check_raw_schema(spark, base, name)
    store = SavedTables(spark, out or default_load_root(spark))
    started = store.last_load()
    done = {name for name in ("primary_key_audit", "foreign_key_audit", *CLEAN_TABLES) if store.versions(name, started)}
    if "primary_key_audit" not in done:
        store.write("primary_key_audit", quality.primary_key_audit(spark, base))
    if "foreign_key_audit" not in done:
        store.write("foreign_key_audit", quality.foreign_key_audit(spark, base))
    tables = clean_tables(Campaign(spark, base))
    for tier in LOAD_TIERS:
        for name in tier:
            if name not in done:
                store.write(name, tables[name])
    return store.rows(CLEAN_TABLES, started)


# -- saved results -------------------------------------------------------------------------

def saved_results_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store the three result tables the analyses save (patient_symptoms,
    patientvaccineinfo, relafrequency), replacing earlier copies."""
    c = Campaign(spark, base)
    store = SavedTables(spark, out or results_root(spark))
    saved = {
        "patient_symptoms": safety.patient_symptoms_frame(c),
        "patientvaccineinfo": coverage.dose_history_frame(c),
        "relafrequency": safety.symptom_frequency_matrix_frame(c),
    }
    for name, df in saved.items():
        store.write(name, df)
    return store.rows(saved)


# -- suites -------------------------------------------------------------------------------------

REPORTS = (
    ("staff_on_date", staffing.staff_on_date),
    ("available_staff", staffing.available_staff),
    ("batch_last_location", logistics.batch_last_location),
    ("misplaced_batches", logistics.misplaced_batches),
    ("critical_symptom_events", safety.critical_symptom_events),
    ("patient_status", coverage.patient_status),
    ("stock_by_station", logistics.stock_by_station),
    ("stock_by_station_type", logistics.stock_by_station_type),
    ("symptom_share_by_type", safety.symptom_share_by_type),
)


def report_suite(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the nine operational reports in order with their default
    parameters, storing each result in its own table under ``out``.  A
    report that fails gets NULL rows and does not stop the others; the table
    ``report_outcomes`` holds its error, which tells that the report's stored
    result is from an earlier run."""
    store = SavedTables(spark, out or os.path.join(results_root(spark), "reports"))
    rows = []
    for name, report in REPORTS:
        try:
            rows.append((name, store.write(name, report(spark, base)), None))
        except Exception as error:
            rows.append((name, None, str(error)))
    outcomes = spark.createDataFrame(rows, "report string, rows bigint, error string")
    store.write("report_outcomes", outcomes)
    return outcomes.drop("error")


def analysis_suite(spark: SparkSession, base: str, cases, out: str | None = None,
                   as_of: str = coverage.DEFAULT_AS_OF) -> DataFrame:
    """Run the analyses in order, sharing results, and save the three result
    tables.  Later analyses read what earlier ones saved (top symptoms from
    the saved patient_symptoms, the dose curves from the saved
    patientvaccineinfo), and small results that others build on are computed
    once.  Returns one row per analysis with its row count."""
    c = Campaign(spark, base)
    store = SavedTables(spark, out or results_root(spark))
    store.write("patient_symptoms", safety.patient_symptoms_frame(c))
    store.write("patientvaccineinfo", coverage.dose_history_frame(c))
    rates = cut(safety.symptom_rate_frame(c))
    store.write("relafrequency", safety.symptom_frequency_from(rates, c["symptoms"]))
    coverage_counts = cut(coverage.coverage_counts_frame(c, as_of))
    attendance = cut(logistics.event_attendance_frame(c))
    cases = cut(staffing.as_cases(spark, cases))
    outputs = (
        ("patient_symptoms", lambda: store.read("patient_symptoms")),
        ("dose_history", lambda: store.read("patientvaccineinfo")),
        ("top_symptoms_by_gender", lambda: safety.top_symptoms_from(store.read("patient_symptoms"))),
        ("age_groups", lambda: coverage.age_groups_frame(c, as_of)),
        ("dose_status", lambda: coverage.dose_status_frame(c, as_of)),
        ("coverage_counts", lambda: coverage_counts),
        ("coverage_by_age", lambda: coverage.coverage_by_age_from(coverage_counts)),
        ("symptom_rate_by_type", lambda: rates),
        ("symptom_frequency_matrix", lambda: store.read("relafrequency")),
        ("event_attendance", lambda: attendance),
        ("reserve_percentage", lambda: logistics.reserve_from(attendance)),
        ("cumulative_doses", lambda: coverage.cumulative_from(store.read("patientvaccineinfo"))),
        ("patient_contacts", lambda: staffing.patient_contacts(spark, base, cases)),
        ("staff_contacts", lambda: staffing.staff_contacts(spark, base, cases)),
    )
    rows = [(name, make().count()) for name, make in outputs]
    return spark.createDataFrame(rows, "output string, rows bigint")
