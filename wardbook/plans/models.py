"""Predictive jobs over the admission fact: readmission risk, length of stay, volume forecast.

Features use only what is known when a patient is admitted: the row's
patient, doctor, department, treatment and admission date, and the
patient's earlier admissions (days since the previous one, admissions on
earlier days, whether this admission is itself a readmission). Training and
scoring are Spark jobs: ``pyspark.ml`` for the logistic model, grouped
medians and weekday profiles as partial aggregates for the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.entities import PLACEHOLDER_PATIENT_IDS
from wardbook.operators.readmission import PART, READMISSION_DAYS
from wardbook.operators.skew import join_spread
from wardbook.plans import marts
from wardbook.session import checkpoint_root

DEFAULT_CUTOFF = "2024-07-01"


def admission_features(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with sequence facts and dimension attributes, one row per fact row."""
    heavy = marts.heavy_patients(spark, root)
    seq = marts.sequenced_admissions(spark, root, heavy)
    patients = marts.dim_patients(spark, root).select("patient_id", "age", "gender")
    treatments = marts.dim_treatments(spark, root).select("treatment_id", "treatment_cost")
    return (
        join_spread(seq, patients, "patient_id", heavy, PART)
        .join(treatments, "treatment_id", "left")
        .withColumns({
            "f_gap": F.coalesce(F.col("gap_days").cast("double"), F.lit(3650.0)),
            "f_first": F.col("gap_days").isNull().cast("double"),
            "f_readmit": F.col("readmission_flag").cast("double"),
            "f_earlier": F.log1p(F.col("earlier_rows").cast("double")),
            "f_placeholder": F.col("patient_id").isin(*PLACEHOLDER_PATIENT_IDS).cast("double"),
            "f_age": F.coalesce(F.col("age").cast("double"), F.lit(-1.0)),
            "f_cost": F.log1p(F.greatest(F.coalesce("treatment_cost", F.lit(0.0)), F.lit(0.0))),
            "f_month": F.month("admission_date").cast("double"),
            # Categories for indexing; ML attribute names may not be empty.
            "gender_s": F.when(F.coalesce("gender", F.lit("")) == "", F.lit("(blank)")).otherwise(F.col("gender")),
            "department_s": F.when(F.col("department_id") == "", F.lit("(blank)"))
            .otherwise(F.col("department_id")),
        })
    )


def readmission_risk(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Risk that an admission is followed by a readmission within 30 days.

    Label: the patient's next fact row is a readmission. Rows before the
    cut-off train a logistic regression; rows on or after it whose label is
    known (a next row exists, or 30 days have passed before the last
    admission date) are scored.
    """
    feats = admission_features(spark, root)
    last_day = marts.fact_without_flags(spark, root).agg(F.max("admission_date")).first()[0]
    known = F.col("next_gap_days").isNotNull() | (
        F.datediff(F.lit(last_day), F.col("admission_date")) >= READMISSION_DAYS
    )
    label = F.coalesce(F.col("next_gap_days") <= READMISSION_DAYS, F.lit(False)).cast("double")
    # Several estimator passes read the features; materialise them once.
    checkpoint_root(spark)
    used = [c for c in feats.columns if c.startswith("f_") or c.endswith("_s")]
    data = feats.where(known).select("admission_id", "admission_date", *used, label.alias("label")).checkpoint()
    cut = F.lit(cutoff).cast("date")
    stages = [
        StringIndexer(inputCols=["department_s", "gender_s"], outputCols=["dept_i", "gender_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["dept_i", "gender_i"], outputCols=["dept_v", "gender_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["f_gap", "f_first", "f_readmit", "f_earlier", "f_placeholder", "f_age",
                                   "f_cost", "f_month", "dept_v", "gender_v"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001, featuresCol="features", labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("admission_date") < cut))
    scored = model.transform(data.where(F.col("admission_date") >= cut))
    return scored.select(
        "admission_id", "admission_date", vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _median_predictor(train: DataFrame, keys: list[str]) -> DataFrame:
    """Training median stay ``m`` and rows ``n`` per group of ``keys``."""
    med = F.percentile_approx("length_of_stay", 0.5, 10_000).cast("double")
    return train.groupBy(*keys).agg(med.alias("m"), F.count(F.lit(1)).alias("n"))


def _predict(rows: DataFrame, train: DataFrame, name: str, shrink: float) -> DataFrame:
    """Predictions of one candidate model (fitted on ``train``) for ``rows``."""
    med = F.percentile_approx("length_of_stay", 0.5, 10_000).cast("double")
    overall = train.agg(med).scalar()
    rows = rows.withColumn("_moy", F.month("admission_date"))
    if name == "overall":
        return rows.withColumn("predicted_stay", overall)
    if name == "recent":
        last = train.agg(F.max("admission_date")).scalar()
        recent = train.where(F.col("admission_date") > F.date_sub(last, 90)).agg(med).scalar()
        return rows.withColumn("predicted_stay", F.coalesce(recent, overall))
    keys = {"month_of_year": ["_moy"], "department": ["department_id"],
            "department_treatment": ["department_id", "treatment_id"]}[name]
    table = _median_predictor(train.withColumn("_moy", F.month("admission_date")), keys)
    # A group's median counts by its rows, against `shrink` rows of the overall median.
    n = F.coalesce("n", F.lit(0))
    shrunk = (F.coalesce("m", F.lit(0.0)) * n + overall * shrink) / (n + shrink)
    return rows.join(table, keys, "left").withColumn("predicted_stay", shrunk).drop("m", "n")


STAY_CANDIDATES = ("overall", "recent", "month_of_year", "department", "department_treatment")


def length_of_stay_prediction(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                              validation_days: int = 180, shrink: float = 50.0) -> DataFrame:
    """Predicted stay from the candidate median model that validates best before the cut-off.

    Candidates: the overall training median, the median of the last 90
    training days, and medians per month of year, per department and per
    (department, treatment), drawn towards the overall median if they have few rows. Each is
    fitted on the training rows before the last ``validation_days`` and
    scored on those days by mean absolute error; the best one (the overall
    median wins ties) is refitted on all training rows. Only scalars (one
    error per candidate) reach the driver.
    """
    # Every candidate reads the admissions several times, so they are cleaned once and stored.
    checkpoint_root(spark)
    fact = marts.fact_without_flags(spark, root).select(
        "admission_id", "admission_date", "department_id", "treatment_id", "length_of_stay").checkpoint()
    cut = F.lit(cutoff).cast("date")
    train = fact.where(F.col("admission_date") < cut)
    valid_from = F.date_sub(cut, validation_days)
    fit = train.where(F.col("admission_date") < valid_from)
    held = train.where(F.col("admission_date") >= valid_from)
    errors = {
        name: _predict(held, fit, name, shrink)
        .agg(F.avg(F.abs(F.col("predicted_stay") - F.col("length_of_stay")))).first()[0]
        for name in STAY_CANDIDATES
    }
    best = min(STAY_CANDIDATES, key=lambda n: (errors[n] if errors[n] is not None else float("inf"),
                                               STAY_CANDIDATES.index(n)))
    test = fact.where(F.col("admission_date") >= cut)
    return _predict(test, train, best, shrink).select(
        "admission_id", "admission_date", F.greatest("predicted_stay", F.lit(0.0)).alias("predicted_stay")
    )


def admission_volume_forecast(spark: SparkSession, root: str, horizon: int = 28, shrink: float = 8.0) -> DataFrame:
    """Daily admissions per department for the last ``horizon`` days, learned from the days before.

    The forecast is the department's mean count per weekday over the
    training days, shrunk toward its overall daily mean (missing days count
    0). Each department's actual counts come alongside for evaluation.
    """
    fact = marts.fact_without_flags(spark, root)
    daily = fact.groupBy("department_id", "admission_date").agg(F.count(F.lit(1)).alias("n"))
    span = daily.agg(F.min("admission_date").alias("lo"), F.max("admission_date").alias("hi")).first()
    lo, hi = span["lo"], span["hi"]
    start = hi - dt.timedelta(days=horizon - 1)
    train_days = (start - lo).days
    train = daily.where(F.col("admission_date") < F.lit(start))
    # Calendar days per weekday in the training range, computed on the driver from two dates.
    per_weekday = {w: 0 for w in range(7)}
    for i in range(max(train_days, 0)):
        per_weekday[(lo + dt.timedelta(days=i)).weekday()] += 1
    weekday = (F.dayofweek("admission_date") + 5) % 7
    days_of = F.create_map(*[x for w, c in per_weekday.items() for x in (F.lit(w), F.lit(c))])
    profile = train.groupBy("department_id", weekday.alias("wd")).agg(F.sum("n").alias("s"))
    # A department first seen in the forecast window has a mean of 0.
    before = F.when(F.col("admission_date") < F.lit(start), F.col("n")).otherwise(0)
    totals = daily.groupBy("department_id").agg((F.sum(before) / F.lit(max(train_days, 1))).alias("mean"))
    days = totals.select("department_id", "mean", F.explode(
        F.sequence(F.lit(start), F.lit(hi))).alias("forecast_date"))
    days = days.withColumn("wd", (F.dayofweek("forecast_date") + 5) % 7)
    cnt = days_of[F.col("wd")]
    forecast = (
        days.join(profile, ["department_id", "wd"], "left")
        .withColumn("forecast", (F.coalesce("s", F.lit(0)) + F.lit(shrink) * F.col("mean")) / (cnt + F.lit(shrink)))
    )
    actual = daily.where(F.col("admission_date") >= F.lit(start)).select(
        "department_id", F.col("admission_date").alias("forecast_date"), F.col("n").alias("actual")
    )
    return forecast.join(actual, ["department_id", "forecast_date"], "left").select(
        "department_id", "forecast_date", F.greatest("forecast", F.lit(0.0)).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    )
