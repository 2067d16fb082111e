"""Trends, forecasts, risk scores and station profiles.

Features are built with DataFrame aggregations and the models are Spark ML
estimators, so training and scoring run on the executors.  Every model is
trained on earlier data and judged on later, held-out data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import age_band
from vaxflow.functions.dates import age_years
from vaxflow.operators.joins import small_side
from vaxflow.operators.lineage import cut
from vaxflow.plans import frames
from vaxflow.plans.coverage import DEFAULT_AS_OF
from vaxflow.plans.logistics import stock_by_station_frame
from vaxflow.schema import VACCINE_TYPES
from vaxflow.session import new_run_folder
from vaxflow.sources.raw import Campaign
from vaxflow.sources.tables import SavedTables

CAMPAIGN_START = "2021-01-04"


def _split_date(dates: DataFrame, column: str, share: float = 0.8):
    """The date below which ``share`` of the rows fall: earlier rows train."""
    return dates.agg(F.percentile_approx(column, share, 10_000)).first()[0]


# -- dose trend -----------------------------------------------------------------------------

def daily_dose_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of daily dose records per station (x = days since
    the campaign start), with its fit; stations with fewer than two dose days
    are left out."""
    daily = (frames.doses(Campaign(spark, base)).filter(F.col("location").isNotNull())
             .groupBy("location", "date").agg(F.count(F.lit(1)).alias("y"))
             .withColumn("x", F.datediff("date", F.lit(CAMPAIGN_START).cast("date")).cast("double"))
             .withColumn("y", F.col("y").cast("double")))
    fit = daily.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    return (fit.filter(F.col("days") >= 2)
            .select("location", "days", "slope", "intercept",
                    F.when(F.col("_vy") > 0, F.try_divide(F.col("_cxy") * F.col("_cxy"),
                                                          F.col("_vx") * F.col("_vy"))).alias("r2")))


DAILY_DOSE_TREND_FIT_SQL = f"""
WITH d AS (SELECT location, CAST(date AS DATE) AS date, count(*) AS y FROM vaccinepatients
           WHERE location IS NOT NULL GROUP BY 1, 2),
p AS (SELECT location, CAST(date - DATE '{CAMPAIGN_START}' AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM d)
SELECT location, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM p GROUP BY location HAVING count(*) >= 2
"""


# -- attendance forecast ---------------------------------------------------------------------

def past_events(c: Campaign) -> DataFrame:
    """One row per past event: date, location, its batch's type and the dose
    records it got (0 when nobody came)."""
    counts = frames.doses(c).groupBy("date", "location").agg(F.count(F.lit(1)).alias("patients"))
    b = c["vaccinebatch"].select(F.col("batchid").alias("_b"), "type")
    ev = (frames.plain_events(c).join(b, F.col("batchid") == F.col("_b"), "left")
          .groupBy("date", "location").agg(F.min("type").alias("type")))
    return (ev.join(counts, ["date", "location"], "left")
            .withColumn("patients", F.coalesce("patients", F.lit(0)).cast("double")))


def forecast_attendance(past: DataFrame, planned: DataFrame) -> DataFrame:
    """Predict ``patients`` of each ``planned`` event (date, location, type).

    Stations enter as numbers, not as categories: how many patients their
    other events drew, in all and on that weekday.  So there may be any number
    of stations, and one without past events gets the overall level.  Absolute
    error keeps a few days of piled-up records from pulling the forecast.
    """
    def known(df: DataFrame) -> DataFrame:
        return df.withColumns({"weekday": F.dayofweek("date"), "week": F.weekofyear("date").cast("double"),
                               "type_known": F.coalesce("type", F.lit("none"))})

    past = cut(known(past))
    by_station = past.groupBy("location").agg(F.sum("patients").alias("sum_s"), F.count(F.lit(1)).alias("n_s"))
    by_weekday = past.groupBy("location", "weekday").agg(F.sum("patients").alias("sum_w"), F.count(F.lit(1)).alias("n_w"))
    overall = past.agg(F.avg("patients")).first()[0] or 0.0

    def features(df: DataFrame, own: Column, one: int) -> DataFrame:
        """Station levels without the event itself; small samples lean on the wider one."""
        level = (F.coalesce("sum_s", F.lit(0.0)) - own + overall) / (F.coalesce("n_s", F.lit(one)) - one + 1)
        return (df.join(by_station, "location", "left").join(by_weekday, ["location", "weekday"], "left")
                .withColumn("station_level", level)
                .withColumn("weekday_level", (F.coalesce("sum_w", F.lit(0.0)) - own + 2 * F.col("station_level"))
                            / (F.coalesce("n_w", F.lit(one)) - one + 2)))

    if past.isEmpty():
        return planned.select("date", "location", "type", F.lit(0.0).alias("predicted"))
    stages = [StringIndexer(inputCol="type_known", outputCol="type_idx", handleInvalid="keep"),
              VectorAssembler(inputCols=["station_level", "weekday_level", "weekday", "week", "type_idx"], outputCol="features"),
              GBTRegressor(featuresCol="features", labelCol="patients", lossType="absolute", maxIter=30, maxDepth=4, stepSize=0.2, seed=17)]
    # Trees learn the ratio to the station's own level, which spans orders of magnitude.
    train = features(past, F.col("patients"), 1).withColumn("actual", F.col("patients")) \
        .withColumn("patients", F.col("actual") / F.greatest("station_level", F.lit(1.0)))
    fitted = Pipeline(stages=stages).fit(train)
    return (fitted.transform(features(known(planned), F.lit(0.0), 0))
            .select("date", "location", "type",
                    F.greatest(F.lit(0.0), F.col("prediction") * F.greatest("station_level", F.lit(1.0))).alias("predicted")))


def attendance_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected attendance of every planned vaccination event, from its
    station, weekday, week and vaccine type: date, location, type, predicted."""
    planned = (spark.read.parquet(f"{base}/planned_vaccinations.parquet")
               .select(F.to_date("date").alias("date"), "location", "type").distinct())
    return forecast_attendance(past_events(Campaign(spark, base)), planned)


# -- critical symptom risk ---------------------------------------------------------------------

def _dose_risk_rows(c: Campaign, window_days: int, as_of: str) -> DataFrame:
    """One row per distinct dose with its features and whether a critical
    diagnosis followed within ``window_days`` days."""
    d = frames.doses(c).select("patientssno", "date", "location").distinct()
    w = Window.partitionBy("patientssno").orderBy("date", "location")
    d = d.withColumn("dose_number", F.row_number().over(w).cast("double"))
    b = c["vaccinebatch"].select(F.col("batchid").alias("_b"), "type")
    types = (frames.plain_events(c).join(b, F.col("batchid") == F.col("_b"))
             .groupBy("date", "location").agg(F.min("type").alias("vaccine_type")))
    people = (c["patients"].groupBy(F.col("ssno").alias("patientssno"))
              .agg(F.min(F.to_date("date_of_birth")).alias("_dob"), F.min("gender").alias("gender")))
    crit_names = small_side(c["symptoms"].filter(F.col("criticality") == 1).select(F.col("name").alias("_crit")))
    crit = (frames.diagnoses(c).join(crit_names, F.col("symptom") == F.col("_crit"))
            .select(F.col("patient").alias("patientssno"), F.col("date").alias("_diag")).distinct())
    followed = (d.select("patientssno", "date").join(crit, "patientssno")
                .filter(F.datediff("_diag", "date").between(0, window_days))
                .select("patientssno", "date").distinct().withColumn("label", F.lit(1.0)))
    return (d.join(types, ["date", "location"], "left")
            .join(people, "patientssno", "left")
            .join(followed, ["patientssno", "date"], "left")
            .select("patientssno", "date", "location", "dose_number",
                    F.coalesce(age_band(age_years("_dob", as_of)), F.lit("unknown")).alias("age_group"),
                    F.coalesce("gender", F.lit("unknown")).alias("gender"),
                    F.coalesce("vaccine_type", F.lit("unknown")).alias("vaccine_type"),
                    F.coalesce("label", F.lit(0.0)).alias("label")))


def critical_symptom_risk_model(spark: SparkSession, base: str, window_days: int = 28,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Score each dose for the risk of a critical diagnosis within
    ``window_days`` days, from age band, gender, vaccine type and dose number.

    A logistic regression is trained on doses whose window ended before the
    80% date cutoff and scores every dose.  Columns: patientssno, date, location, age_group,
    gender, vaccine_type, dose_number, label (1 when a critical diagnosis
    followed), risk (predicted probability), split.
    """
    # Training reads the rows many times, so they are joined once and saved.
    saved = SavedTables(spark, new_run_folder(spark, "dose-risks"))
    saved.write("rows", _dose_risk_rows(Campaign(spark, base), window_days, as_of))
    rows = saved.read("rows")
    cutoff = _split_date(rows, "date")
    in_training = F.date_add("date", window_days) < F.lit(cutoff)
    cats = ("age_group", "gender", "vaccine_type")
    stages = [StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep") for col in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["dose_number"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    fitted = Pipeline(stages=stages).fit(rows.filter(in_training))
    return (fitted.transform(rows)
            .select("patientssno", "date", "location", "age_group", "gender", "vaccine_type",
                    F.col("dose_number").cast("int").alias("dose_number"), F.col("label").cast("int").alias("label"),
                    vector_to_array("probability")[1].alias("risk"),
                    F.when(in_training, "train").otherwise("test").alias("split")))


# -- station profiles ------------------------------------------------------------------------------

def station_profile_clusters(spark: SparkSession, base: str, k: int = 4, seed: int = 23) -> DataFrame:
    """Group stations into ``k`` clusters by weekly dose pattern (share of
    doses per weekday), vaccine mix (share of typed doses per type) and mean
    attendance per event, to plan staffing.  Features are standardised
    before k-means."""
    c = Campaign(spark, base)
    d = frames.doses(c).filter(F.col("location").isNotNull())
    weekdays = [F.avg((F.dayofweek("date") == i).cast("double")).alias(f"dow{i}") for i in range(1, 8)]
    pattern = d.groupBy("location").agg(F.count(F.lit(1)).alias("doses"), *weekdays)
    typed = frames.typed_doses(c)
    mix = typed.groupBy("location").agg(*[F.avg((F.col("type") == t).cast("double")).alias(f"mix_{t}")
                                          for t in VACCINE_TYPES])
    per_event = (d.groupBy("location", "date").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("location").agg(F.avg("n").alias("mean_attendance")))
    feats = (pattern.join(mix, "location", "left").join(per_event, "location", "left").na.fill(0.0))
    cols = [f"dow{i}" for i in range(1, 8)] + [f"mix_{t}" for t in VACCINE_TYPES] + ["mean_attendance"]
    n_stations = feats.count()
    assembler = VectorAssembler(inputCols=cols, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=max(1, min(k, n_stations)), seed=seed, featuresCol="features", predictionCol="cluster")
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return (fitted.transform(feats)
            .select(F.col("location").alias("station"), F.col("cluster").cast("int"), "doses",
                    "mean_attendance", *[f"mix_{t}" for t in VACCINE_TYPES]))


# -- weekly demand ------------------------------------------------------------------------------------

def dose_demand_forecast(spark: SparkSession, base: str, half_life_weeks: float = 4.0) -> DataFrame:
    """Forecast next week's dose records per station from a straight-line
    trend over all its weeks, against the doses the station holds by its
    latest shipments.  A week counts half as much as one ``half_life_weeks``
    later; weeks without doses since the station's first one count as zero.

    Columns: station, week (the Monday of the forecast week), forecast,
    last_week_doses, stock (NULL when no shipment arrives there), shortfall
    (forecast minus stock when positive).
    """
    c = Campaign(spark, base)
    weekly = (frames.doses(c).filter(F.col("location").isNotNull())
              .groupBy(F.col("location").alias("station"), F.to_date(F.date_trunc("week", "date")).alias("week"))
              .agg(F.count(F.lit(1)).cast("double").alias("doses")))
    last = weekly.agg(F.max("week")).first()[0]
    if last is None:
        return spark.createDataFrame([], "station string, week date, forecast double, last_week_doses double, "
                                         "stock bigint, shortfall double")
    weeks = weekly.groupBy("station").agg(F.min("week").alias("_first")) \
        .select("station", F.explode(F.sequence("_first", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    x, y = F.datediff("week", F.lit(last)) / 7, F.coalesce("doses", F.lit(0.0))
    w = F.pow(F.lit(2.0), x / half_life_weeks)
    fit = (weeks.join(weekly, ["station", "week"], "left").groupBy("station").agg(
        F.sum(w).alias("_w"), F.sum(w * x).alias("_x"), F.sum(w * y).alias("_y"), F.sum(w * x * x).alias("_xx"),
        F.sum(w * x * y).alias("_xy"), F.max(F.when(x == 0, y)).alias("last_week_doses")))
    slope = F.coalesce(F.try_divide(F.col("_w") * F.col("_xy") - F.col("_x") * F.col("_y"),
                                    F.col("_w") * F.col("_xx") - F.col("_x") * F.col("_x")), F.lit(0.0))
    forecast = F.greatest(F.lit(0.0), (F.col("_y") - slope * F.col("_x")) / F.col("_w") + slope)
    stock = stock_by_station_frame(c).select(F.col("arrival").alias("station"), F.col("total").alias("stock"))
    return (fit.join(stock, "station", "left")
            .select("station", F.date_add(F.lit(last), 7).alias("week"), forecast.alias("forecast"),
                    F.coalesce("last_week_doses", F.lit(0.0)).alias("last_week_doses"), "stock",
                    F.greatest(F.lit(0.0), forecast - F.coalesce("stock", F.lit(0))).alias("shortfall")))
