import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duckdb_rows
from vaxflow.plans import models as Mo
from vaxflow.sources.raw import Campaign


def test_trend_fit_matches_sql(spark, small):
    assert_matches_sql(Mo.daily_dose_trend_fit(spark, small), small, Mo.DAILY_DOSE_TREND_FIT_SQL)


def test_attendance_forecast_beats_station_mean(spark, medium):
    events = Mo.past_events(Campaign(spark, medium)).cache()
    past, later = events.filter("date < '2021-12-01'"), events.filter("date >= '2021-12-01'")
    predicted = Mo.forecast_attendance(past, later.drop("patients"))
    means = past.groupBy("location").agg(F.avg("patients").alias("mean"))
    model, mean = (later.join(predicted.drop("type"), ["date", "location"]).join(means, "location")
                   .agg(F.avg(F.abs(F.col("patients") - F.col("predicted"))), F.avg(F.abs(F.col("patients") - F.col("mean")))).first())
    assert model < mean


def test_attendance_of_many_stations(spark):
    rows = [(dt.date(2021, 3, 1 + i % 28), f"station {i % 600}", "V01" if i % 2 else None, float(i % 600 % 50)) for i in range(1800)]
    past = spark.createDataFrame(rows, "date date, location string, type string, patients double")
    planned = spark.createDataFrame([(dt.date(2021, 4, 5), f"station {i}", None) for i in range(0, 610, 10)], "date date, location string, type string")
    got = Mo.forecast_attendance(past, planned).collect()
    assert len(got) == 61 and all(r.predicted >= 0 for r in got)


def test_planned_events_all_get_a_forecast(spark, small):
    got = Mo.attendance_forecast(spark, small)
    assert got.columns == ["date", "location", "type", "predicted"]
    assert got.count() == spark.read.parquet(f"{small}/planned_vaccinations.parquet").distinct().count()
    assert got.filter("predicted IS NULL OR predicted < 0").isEmpty()


def test_risk_model_scores_every_dose(spark, small):
    rows = Mo.critical_symptom_risk_model(spark, small).collect()
    _, n = duckdb_rows(small, "SELECT count(*) FROM (SELECT DISTINCT patientssno, CAST(date AS DATE), location "
                              "FROM vaccinepatients)")
    assert len(rows) == n[0][0]
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    train = [r for r in rows if r.split == "train"]
    base_rate = sum(r.label for r in train) / len(train)
    mean_risk = sum(r.risk for r in train) / len(train)
    assert abs(mean_risk - base_rate) < 0.05


def test_risk_model_trains_on_saved_rows(spark, small):
    files = Mo.critical_symptom_risk_model(spark, small).inputFiles()
    assert files and all("dose-risks" in file for file in files)


def test_station_clusters(spark, medium):
    rows = Mo.station_profile_clusters(spark, medium, k=3).collect()
    _, n = duckdb_rows(medium, "SELECT count(DISTINCT location) FROM vaccinepatients")
    assert len(rows) == n[0][0]
    assert {r.cluster for r in rows} <= {0, 1, 2}


def test_demand_forecast(spark, medium):
    rows = Mo.dose_demand_forecast(spark, medium).collect()
    assert rows
    assert all(r.forecast >= 0 and r.shortfall >= 0 for r in rows)
    assert len({r.week for r in rows}) == 1
    _, n = duckdb_rows(medium, "SELECT count(DISTINCT location) FROM vaccinepatients")
    assert len(rows) == n[0][0]
