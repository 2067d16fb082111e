import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, canonical
from vaxflow.functions.dates import age_years, repair_date_text, weekday_name
from vaxflow.plans import clean as C
from vaxflow.sources.raw import Campaign

CASES = [
    (C.diagnosis_date_repair, C.DIAGNOSIS_DATE_REPAIR_SQL),
    (C.shift_dimension, C.SHIFT_DIMENSION_SQL),
    (C.shift_bridge, C.SHIFT_BRIDGE_SQL),
    (C.event_shift_lookup, C.EVENT_SHIFT_LOOKUP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql):
    base = request.getfixturevalue(scale)
    assert_matches_sql(fn(spark, base), base, sql)


def test_repair_date_text(spark):
    # Made-up raw cells: impossible days, a day number, date-time text, junk.
    cells = ["2021-02-29", "2020-02-29", "44237", "2021-04-31", "2021-05-03 00:00:00", "",
             "n/a", None, "2021-13-01", "2021-00-10", "99999999", " 2021-05-03"]
    df = spark.createDataFrame([(c,) for c in cells], "d string")
    got = [r[0] for r in df.select(repair_date_text("d")).collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2020, 2, 29), dt.date(2021, 2, 12), dt.date(2021, 4, 30),
                   dt.date(2021, 5, 3), None, None, None, None, None, None, None]


def test_age_years_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    got = df.select(age_years("b", "2021-02-28"), age_years("b", "2021-03-01"),
                    age_years("b", "2000-02-28")).first()
    assert tuple(got) == (20, 21, -1)


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.date(2021, 5, 10),)], "d date")
    assert df.select(weekday_name("d")).first()[0] == "Monday"


def test_shift_ids_follow_first_appearance(spark):
    # A made-up roster in file order, with a repeat, a NULL station and a
    # lower-case weekday in a second file.
    roster = spark.createDataFrame(
        [("Y", "Monday", "a", "f1", 0), ("X", "Monday", "b", "f1", 1), ("Y", "Monday", "c", "f1", 2),
         (None, "Monday", "d", "f1", 3), ("X", "monday", "e", "f2", 0)],
        "station string, weekday string, worker string, _file string, _row long")
    shifts = C.build_shift_dimension(roster)
    assert canonical(shifts.collect()) == canonical(
        [("Y", "Monday", 0), ("X", "Monday", 1), (None, "Monday", 2), ("X", "monday", 3)])
    workon = C.build_workon(roster.drop("_file", "_row"), shifts)
    assert canonical(workon.collect()) == canonical(
        [("a", 0), ("b", 1), ("c", 0), ("d", 2), ("e", 3)])


def test_clean_schema_report_describes_the_cleaned_tables(spark, small):
    report = {}
    for r in sorted(C.rename_to_clean_schema(spark, small).collect(), key=lambda r: r.position):
        report.setdefault(r.table, []).append((r.column, r.type))
    assert report == {name: df.dtypes for name, df in C.clean_tables(Campaign(spark, small)).items()}
    assert ("birthday", "date") in report["patients"] and ("manuid", "string") in report["manufacturer"]
