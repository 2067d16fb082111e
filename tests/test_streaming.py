import os
import tempfile

import pytest

from tests.conftest import assert_matches_sql, canonical
from vaxflow.plans.clean import DIAGNOSIS_DATE_REPAIR_SQL
from vaxflow.sources.raw import read_raw
from vaxflow.sources.tables import SavedTables
from vaxflow.streaming import feeds as S


def test_event_attendance(spark, small):
    sql = ("SELECT CAST(date AS DATE) AS date, location, count(*) AS doses, max(entered) AS last_entered "
           "FROM vaccinepatients GROUP BY 1, 2")
    assert_matches_sql(S.stream_event_attendance(spark, small), small, sql)


def test_lateness(spark, small):
    sql = """SELECT location, CAST(date AS DATE) AS date,
        count(*) FILTER (WHERE entered < CAST(CAST(date AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY) AS doses,
        count(*) FILTER (WHERE NOT (entered < CAST(CAST(date AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY)) AS dropped
        FROM vaccinepatients GROUP BY 1, 2"""
    assert_matches_sql(S.stream_dose_counts_with_lateness(spark, small), small, sql)


def test_entry_rate(spark, small):
    sql = """SELECT date_trunc('hour', entered) AS window_start, date_trunc('hour', entered) + INTERVAL 1 HOUR AS window_end,
        count(*) AS rows, count(DISTINCT location) AS stations,
        count(*) FILTER (WHERE location = 'Harbour Arena Vaccination Hub') AS hub_rows
        FROM vaccinepatients GROUP BY 1"""
    assert_matches_sql(S.stream_entry_rate(spark, small), small, sql)


def test_patient_status(spark, small):
    sql = ("SELECT patientssno, count(*) AS doses, CAST(least(count(*), 2) AS INTEGER) AS vaccine_status "
           "FROM vaccinepatients GROUP BY 1")
    assert_matches_sql(S.stream_patient_status(spark, small), small, sql)


def test_critical_alerts(spark, small):
    sql = f"""WITH d AS ({DIAGNOSIS_DATE_REPAIR_SQL}),
        h AS (SELECT patientssno, list_sort(list_distinct(list(location))) AS stations, count(*) AS doses
              FROM vaccinepatients GROUP BY 1)
        SELECT DISTINCT d.patient, d.symptom, d.date, h.stations, h.doses
        FROM d JOIN symptoms s ON s.name = d.symptom AND s.criticality = 1 JOIN h ON h.patientssno = d.patient"""
    assert_matches_sql(S.stream_critical_alerts(spark, small), small, sql)


CLOSED_SQL = """WITH arrived AS (SELECT *, CAST(CAST(date AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY AS bound
            FROM vaccinepatients WHERE entered < '{until}')
        SELECT location, CAST(date AS DATE) AS date, count(*) FILTER (WHERE entered < bound) AS doses
        FROM arrived WHERE bound <= (SELECT max(entered) FROM arrived) GROUP BY 1, 2"""


def test_closed_days(spark, small):
    assert_matches_sql(S.stream_dose_counts_with_lateness_closed_days(spark, small), small, CLOSED_SQL.format(until="9999-01-01"))


def test_days_close_while_the_feed_comes_in(spark, small):
    # Three files, each with what was entered in some months.
    base, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="lateness-")
    months = ["2021-01-01", "2021-04-01", "2021-06-01", "2021-09-01"]
    for start, end in zip(months, months[1:]):
        part = read_raw(spark, small, "vaccinepatients").filter(f"entered >= '{start}' AND entered < '{end}'")
        part.coalesce(1).write.mode("append").parquet(os.path.join(base, "vaccinepatients.parquet"))
        closed = S.stream_dose_counts_with_lateness_closed_days(spark, base, out=out, files_per_batch=1)
        assert_matches_sql(closed, small, CLOSED_SQL.format(until=end))
    assert len(SavedTables(spark, out).versions("closed_days")) >= 3


JOBS = [(S.stream_event_attendance, "vaccinepatients"), (S.stream_dose_counts_with_lateness, "vaccinepatients"),
        (S.stream_dose_counts_with_lateness_closed_days, "vaccinepatients"), (S.stream_entry_rate, "vaccinepatients"), (S.stream_patient_status, "vaccinepatients"),
        (S.stream_batch_location, "transportation_log"), (S.stream_critical_alerts, "diagnosis")]


@pytest.mark.parametrize("job,feed", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_restart_neither_loses_nor_repeats_rows(spark, small, job, feed):
    # The feed arrives as three files: two before the job stops, one after.
    base = tempfile.mkdtemp(prefix="feed-")
    for name in {"symptoms", "vaccinepatients"} - {feed}:
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    first, second, third = read_raw(spark, small, feed).randomSplit([1.0, 1.0, 1.0], seed=11)
    table, out = os.path.join(base, f"{feed}.parquet"), tempfile.mkdtemp(prefix="feed-out-")
    first.coalesce(1).write.parquet(table)
    second.coalesce(1).write.mode("append").parquet(table)
    job(spark, base, out=out, files_per_batch=1)
    third.coalesce(1).write.mode("append").parquet(table)
    assert canonical(job(spark, base, out=out, files_per_batch=1).collect()) == canonical(job(spark, small).collect())
