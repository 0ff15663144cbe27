"""Reports over the star schema.

Each report is a ``(spark, root, ...) -> DataFrame`` job built from the fact
and dimensions of ``wardbook.plans.marts``, plus a frame-level function that
takes already built DataFrames (``*_from``), so a nightly job can run many
reports over one persisted fact.

Plans favour partial aggregation before any shuffle; dimensions are joined
after the fact is aggregated whenever the report allows, so the join sees
one row per group rather than one per admission. Rankings use ``rank()``
with a limit filter, which Spark runs as a per-partition top-k before the
shuffle (``WindowGroupLimit``), or rank over small histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.operators.occupancy import department_occupancy as occupancy_from_fact
from wardbook.plans import marts
from wardbook.session import checkpoint_root

MONEY = "decimal(18,2)"


def _month(c: str = "admission_date") -> Column:
    return F.trunc(F.col(c), "month")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _charge(c: str = "treatment_cost") -> Column:
    """One admission's charge: its treatment cost rounded to cents, half away from zero."""
    return F.round(F.col(c), 2).cast(MONEY)


def _sum_money(c: Column) -> Column:
    return F.sum(c).cast(MONEY)


# ---------------------------------------------------------------- department reports

def avg_stay_by_department_from(fact: DataFrame, departments: DataFrame) -> DataFrame:
    agg = fact.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("length_of_stay").cast("bigint").alias("total_days"),
    )
    return agg.join(departments, "department_id", "left").select(
        "department_id", "department_name", "admissions", "total_days",
        _ratio(F.col("total_days"), F.col("admissions")).alias("avg_length_of_stay"),
    )


def avg_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Average length of stay per department, zero-day stays included."""
    return avg_stay_by_department_from(marts.fact_without_flags(spark, root), marts.dim_departments(spark, root))


def readmission_rate_by_department_from(fact: DataFrame, departments: DataFrame) -> DataFrame:
    agg = fact.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if("readmission_flag").alias("readmissions"),
    )
    return agg.join(departments, "department_id", "left").select(
        "department_id", "department_name", "admissions", "readmissions",
        _ratio(F.col("readmissions"), F.col("admissions")).alias("readmission_rate"),
    )


def readmission_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate per department of the later admission."""
    return readmission_rate_by_department_from(
        marts.fact_admissions(spark, root), marts.dim_departments(spark, root)
    )


def readmission_rate_by_month_from(fact: DataFrame) -> DataFrame:
    return fact.groupBy(_month().alias("admission_month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if("readmission_flag").alias("readmissions"),
    ).withColumn("readmission_rate", _ratio(F.col("readmissions"), F.col("admissions")))


def readmission_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate per admission month."""
    return readmission_rate_by_month_from(marts.fact_admissions(spark, root))


def readmission_rate_by_age_band_from(fact: DataFrame, patients: DataFrame) -> DataFrame:
    per_patient = fact.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("readmission_flag").alias("r")
    )
    return (
        per_patient.join(patients.select("patient_id", "age_band"), "patient_id", "left")
        .groupBy("age_band")
        .agg(F.sum("n").cast("bigint").alias("admissions"), F.sum("r").cast("bigint").alias("readmissions"))
        .withColumn("readmission_rate", _ratio(F.col("readmissions"), F.col("admissions")))
    )


def readmission_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate per patient age band; unknown patients form a NULL band."""
    return readmission_rate_by_age_band_from(marts.fact_admissions(spark, root), marts.dim_patients(spark, root))


def doctor_patient_load_from(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    agg = fact.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.sum("length_of_stay").cast("bigint").alias("bed_days"),
    )
    return agg.join(doctors, "doctor_id", "left").select(
        "doctor_id", "name", "specialization", "admissions", "distinct_patients", "bed_days"
    )


def doctor_patient_load(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, distinct patients and bed days per doctor."""
    return doctor_patient_load_from(marts.fact_without_flags(spark, root), marts.dim_doctors(spark, root))


def doctor_monthly_load_from(fact: DataFrame) -> DataFrame:
    return fact.groupBy("doctor_id", _month().alias("admission_month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.sum("length_of_stay").cast("bigint").alias("bed_days"),
    )


def doctor_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Each doctor's monthly admissions, distinct patients and bed days."""
    return doctor_monthly_load_from(marts.fact_without_flags(spark, root))


def specialization_load_from(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    per_doctor = fact.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length_of_stay").alias("days")
    )
    return (
        per_doctor.join(doctors.select("doctor_id", "specialization"), "doctor_id", "left")
        .groupBy("specialization")
        .agg(
            F.count(F.lit(1)).alias("doctors"),
            F.sum("n").cast("bigint").alias("admissions"),
            F.sum("days").cast("bigint").alias("bed_days"),
        )
        .withColumn("admissions_per_doctor", _ratio(F.col("admissions"), F.col("doctors")))
    )


def specialization_load(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and bed days per specialization, and per doctor within it."""
    return specialization_load_from(marts.fact_without_flags(spark, root), marts.dim_doctors(spark, root))


def top_doctors_by_bed_days_from(fact: DataFrame, doctors: DataFrame, k: int = 5) -> DataFrame:
    per_doctor = fact.groupBy("doctor_id").agg(
        F.sum("length_of_stay").cast("bigint").alias("bed_days"),
        F.count(F.lit(1)).alias("admissions"),
    ).join(doctors, "doctor_id", "left")
    w = Window.partitionBy("specialization").orderBy(F.desc("bed_days"))
    return (
        per_doctor.withColumn("bed_days_rank", F.rank().over(w))
        .where(F.col("bed_days_rank") <= k)
        .select("specialization", "doctor_id", "name", "bed_days", "admissions", "bed_days_rank")
    )


def top_doctors_by_bed_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-k doctors by bed days within each specialization, ties sharing a rank."""
    return top_doctors_by_bed_days_from(marts.fact_without_flags(spark, root), marts.dim_doctors(spark, root), k)


def doctor_department_crosswalk_from(fact: DataFrame) -> DataFrame:
    pairs = fact.groupBy("doctor_id", "department_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("admission_date").alias("first_admission_date"),
        F.max("admission_date").alias("last_admission_date"),
    )
    per_doctor = pairs.groupBy("doctor_id").agg(F.sum("admissions").alias("_doctor_rows"))
    return pairs.join(per_doctor, "doctor_id").select(
        "doctor_id", "department_id", "admissions", "first_admission_date", "last_admission_date",
        _ratio(F.col("admissions"), F.col("_doctor_rows")).alias("share_of_doctor"),
    )


def doctor_department_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Which departments each doctor admits into, how often and over what period."""
    return doctor_department_crosswalk_from(marts.fact_without_flags(spark, root))


def treatment_mix_by_department_from(fact: DataFrame) -> DataFrame:
    pairs = fact.groupBy("department_id", "treatment_id").agg(F.count(F.lit(1)).alias("admissions"))
    per_dept = pairs.groupBy("department_id").agg(F.sum("admissions").alias("_dept_rows"))
    return pairs.join(per_dept, "department_id").select(
        "department_id", "treatment_id", "admissions",
        _ratio(F.col("admissions"), F.col("_dept_rows")).alias("share_in_department"),
    )


def treatment_mix_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Treatments given by each department and their share of its admissions."""
    return treatment_mix_by_department_from(marts.fact_without_flags(spark, root))


def age_gender_mix_by_department_from(fact: DataFrame, patients: DataFrame) -> DataFrame:
    per_patient = fact.groupBy("department_id", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_patient.join(patients.select("patient_id", "age_band", "gender"), "patient_id", "left")
        .groupBy("department_id", "age_band", "gender")
        .agg(F.sum("n").cast("bigint").alias("admissions"), F.count(F.lit(1)).alias("distinct_patients"))
    )


def age_gender_mix_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Age band and gender mix of each department's admissions."""
    return age_gender_mix_by_department_from(marts.fact_without_flags(spark, root), marts.dim_patients(spark, root))


def city_catchment_by_department_from(fact: DataFrame, patients: DataFrame) -> DataFrame:
    per_patient = fact.groupBy("department_id", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    cities = (
        per_patient.join(patients.select("patient_id", "city"), "patient_id", "left")
        .groupBy("department_id", "city")
        .agg(F.sum("n").cast("bigint").alias("admissions"), F.count(F.lit(1)).alias("distinct_patients"))
    )
    per_dept = cities.groupBy("department_id").agg(F.sum("admissions").alias("_dept_rows"))
    return cities.join(per_dept, "department_id").select(
        "department_id", "city", "admissions", "distinct_patients",
        _ratio(F.col("admissions"), F.col("_dept_rows")).alias("share_in_department"),
    )


def city_catchment_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Where each department's patients come from, by city."""
    return city_catchment_by_department_from(marts.fact_without_flags(spark, root), marts.dim_patients(spark, root))


# ---------------------------------------------------------------- time reports

def _ranked_periods(counts: DataFrame, group: str, total: Column) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc("admissions"))
    return counts.withColumn("share", _ratio(F.col("admissions"), total)).withColumn(
        "peak_rank", F.rank().over(w)
    )


def peak_admission_periods_from(fact: DataFrame) -> DataFrame:
    days = fact.groupBy("admission_date").agg(F.count(F.lit(1)).alias("admissions"))
    by_day = days.select(F.lit("day").alias("grain"), F.col("admission_date").alias("period_start"), "admissions")
    by_month = days.groupBy(_month().alias("period_start")).agg(
        F.sum("admissions").cast("bigint").alias("admissions")
    ).select(F.lit("month").alias("grain"), "period_start", "admissions")
    periods = by_day.unionByName(by_month)
    total = F.sum("admissions").over(Window.partitionBy("grain"))
    return _ranked_periods(periods, "grain", total).select(
        "grain", "period_start", "admissions", "share", "peak_rank"
    )


def peak_admission_periods(spark: SparkSession, root: str) -> DataFrame:
    """Days and months ranked by admissions."""
    return peak_admission_periods_from(marts.fact_without_flags(spark, root))


def seasonal_admission_trends_from(fact: DataFrame) -> DataFrame:
    days = fact.groupBy("admission_date").agg(F.count(F.lit(1)).alias("n"))
    seasons = days.select(
        F.explode(F.array(
            F.struct(F.lit("month_of_year").alias("season_type"), F.month("admission_date").alias("season")),
            F.struct(F.lit("quarter").alias("season_type"), F.quarter("admission_date").alias("season")),
        )).alias("s"),
        F.year("admission_date").alias("y"),
        "n",
    ).select("s.season_type", "s.season", "y", "n")
    agg = seasons.groupBy("season_type", "season").agg(
        F.sum("n").cast("bigint").alias("admissions"), F.count_distinct("y").alias("years")
    )
    total = F.sum("admissions").over(Window.partitionBy("season_type"))
    return _ranked_periods(agg, "season_type", total).select(
        "season_type", F.col("season").cast("int").alias("season"), "admissions", "share", "years", "peak_rank"
    )


def seasonal_admission_trends(spark: SparkSession, root: str) -> DataFrame:
    """Admissions by month of year and by quarter, pooled over years."""
    return seasonal_admission_trends_from(marts.fact_without_flags(spark, root))


def weekday_admission_pattern_from(fact: DataFrame) -> DataFrame:
    days = fact.groupBy("admission_date").agg(F.count(F.lit(1)).alias("n"))
    # dayofweek is 1 = Sunday .. 7 = Saturday; shift to 1 = Monday .. 7 = Sunday.
    weekday = ((F.dayofweek("admission_date") + 5) % 7 + 1).alias("weekday")
    agg = days.groupBy(weekday).agg(
        F.sum("n").cast("bigint").alias("admissions"), F.count(F.lit(1)).alias("dates")
    )
    total = F.sum("admissions").over(Window.partitionBy())
    return agg.select(
        F.col("weekday").cast("int").alias("weekday"), "admissions", "dates",
        _ratio(F.col("admissions"), F.col("dates")).alias("avg_per_date"),
        _ratio(F.col("admissions"), total).alias("share"),
    )


def weekday_admission_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Admissions by day of the week, 1 Monday to 7 Sunday."""
    return weekday_admission_pattern_from(marts.fact_without_flags(spark, root))


def length_of_stay_histogram_from(fact: DataFrame) -> DataFrame:
    hist = fact.groupBy("length_of_stay").agg(F.count(F.lit(1)).alias("admissions"))
    w = Window.orderBy("length_of_stay")
    running = F.sum("admissions").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("admissions").over(Window.partitionBy())
    return hist.select("length_of_stay", "admissions", _ratio(running, total).alias("cumulative_share"))


def length_of_stay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of lengths of stay with the cumulative share."""
    return length_of_stay_histogram_from(marts.fact_without_flags(spark, root))


def new_vs_returning_patients_from(fact: DataFrame) -> DataFrame:
    months = fact.groupBy("patient_id", _month().alias("admission_month")).agg(F.count(F.lit(1)).alias("n"))
    first = months.groupBy("patient_id").agg(F.min("admission_month").alias("first_month"))
    return (
        months.join(first, "patient_id")
        .groupBy("admission_month")
        .agg(
            F.sum("n").cast("bigint").alias("admissions"),
            F.count(F.lit(1)).alias("patients"),
            F.count_if(F.col("admission_month") == F.col("first_month")).alias("new_patients"),
        )
        .withColumn("returning_patients", F.col("patients") - F.col("new_patients"))
    )


def new_vs_returning_patients(spark: SparkSession, root: str) -> DataFrame:
    """Each month's patients split into first-time and returning."""
    return new_vs_returning_patients_from(marts.fact_without_flags(spark, root))


# ---------------------------------------------------------------- cost reports

def treatment_cost_by_band_from(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    per_treatment = fact.groupBy("treatment_id").agg(F.count(F.lit(1)).alias("n"))
    priced = per_treatment.join(treatments, "treatment_id", "left")
    return priced.groupBy("cost_band").agg(
        F.sum("n").cast("bigint").alias("admissions"),
        _sum_money(_charge() * F.col("n")).alias("total_cost"),
        _ratio(F.sum(F.col("treatment_cost") * F.col("n")), F.sum(F.when(F.col("treatment_cost").isNotNull(), F.col("n"))))
        .alias("avg_cost"),
    )


def treatment_cost_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, total and average charge per cost band."""
    return treatment_cost_by_band_from(marts.fact_without_flags(spark, root), marts.dim_treatments(spark, root))


def treatment_cost_by_treatment_from(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    per_treatment = fact.groupBy("treatment_id").agg(F.count(F.lit(1)).alias("admissions"))
    return per_treatment.join(treatments, "treatment_id", "left").select(
        "treatment_id", "treatment_name", "cost_band", "admissions",
        (_charge() * F.col("admissions")).cast(MONEY).alias("total_cost"),
        F.col("treatment_cost").alias("avg_cost"),
    )


def treatment_cost_by_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, total and average charge per treatment."""
    return treatment_cost_by_treatment_from(marts.fact_without_flags(spark, root), marts.dim_treatments(spark, root))


def cost_by_department_month_from(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    per_group = fact.groupBy("department_id", _month().alias("admission_month"), "treatment_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    priced = per_group.join(treatments.select("treatment_id", "treatment_cost"), "treatment_id", "left")
    return priced.groupBy("department_id", "admission_month").agg(
        F.sum("n").cast("bigint").alias("admissions"),
        F.sum(F.when(F.col("treatment_cost").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("priced_admissions"),
        F.sum(F.when(F.col("treatment_cost").isNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("unpriced_admissions"),
        F.coalesce(_sum_money(_charge() * F.col("n")), F.lit(0).cast(MONEY)).alias("total_cost"),
    )


def cost_by_department_month(spark: SparkSession, root: str) -> DataFrame:
    """Treatment charges per department and month, with unpriced admissions counted."""
    return cost_by_department_month_from(marts.fact_without_flags(spark, root), marts.dim_treatments(spark, root))


def admissions_rollup_from(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    dims = ("department_id", "admission_year", "cost_band")
    base = (
        fact.groupBy("department_id", F.year("admission_date").alias("admission_year"), "treatment_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("length_of_stay").alias("days"))
        .join(treatments.select("treatment_id", "cost_band"), "treatment_id", "left")
    )
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    return base.cube(*dims).agg(
        level.alias("level"),
        F.sum("n").cast("bigint").alias("admissions"),
        F.sum("days").cast("bigint").alias("bed_days"),
    ).select("level", "department_id", F.col("admission_year").cast("int").alias("admission_year"),
             "cost_band", "admissions", "bed_days")


def admissions_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and bed days for every combination of department, year and cost band, with subtotals."""
    return admissions_rollup_from(marts.fact_without_flags(spark, root), marts.dim_treatments(spark, root))


# ---------------------------------------------------------------- occupancy

def department_occupancy_from(fact: DataFrame, departments: DataFrame) -> DataFrame:
    occ = occupancy_from_fact(fact)
    return occ.join(departments, "department_id", "left").select(
        "department_id", "department_name", "census_date", "occupied_beds"
    )


def department_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Occupied beds per department and day; a bed is taken from admission up to the day before discharge."""
    return department_occupancy_from(marts.fact_without_flags(spark, root), marts.dim_departments(spark, root))


def average_daily_census_from(occupancy: DataFrame) -> DataFrame:
    return (
        occupancy.groupBy("department_id", F.trunc("census_date", "month").alias("census_month"))
        .agg(F.sum("occupied_beds").cast("bigint").alias("bed_days"))
        .withColumn("days_in_month", F.dayofmonth(F.last_day("census_month")).cast("int"))
        .withColumn("avg_daily_census", _ratio(F.col("bed_days"), F.col("days_in_month")))
    )


def average_daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Average daily occupied beds per department and calendar month."""
    return average_daily_census_from(occupancy_from_fact(marts.fact_without_flags(spark, root)))


def peak_census_by_department_from(occupancy: DataFrame) -> DataFrame:
    agg = occupancy.groupBy("department_id").agg(
        F.max("occupied_beds").alias("peak_beds"),
        F.count(F.lit(1)).alias("occupied_days"),
        F.sum("occupied_beds").alias("_beds"),
        F.first("department_name", ignorenulls=True).alias("department_name"),
    )
    at_peak = (
        occupancy.join(agg.select("department_id", "peak_beds"), "department_id")
        .where(F.col("occupied_beds") == F.col("peak_beds"))
        .groupBy("department_id")
        .agg(F.min("census_date").alias("first_peak_date"), F.count(F.lit(1)).alias("days_at_peak"))
    )
    return agg.join(at_peak, "department_id").select(
        "department_id", "department_name", F.col("peak_beds").cast("bigint").alias("peak_beds"),
        "first_peak_date", "days_at_peak", "occupied_days",
        _ratio(F.col("_beds"), F.col("occupied_days")).alias("avg_occupied_beds"),
    )


def peak_census_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Peak and average bed occupancy per department."""
    return peak_census_by_department_from(department_occupancy(spark, root))


def department_monthly_scorecard_from(fact: DataFrame, departments: DataFrame, treatments: DataFrame,
                                      occupancy: DataFrame) -> DataFrame:
    month = _month().alias("admission_month")
    volume = fact.groupBy("department_id", month).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("length_of_stay").cast("bigint").alias("bed_days"),
        F.count_if("readmission_flag").alias("readmissions"),
        F.count_distinct("patient_id").alias("distinct_patients"),
        F.count_distinct("doctor_id").alias("distinct_doctors"),
    )
    cost = (
        fact.groupBy("department_id", month, "treatment_id").agg(F.count(F.lit(1)).alias("n"))
        .join(treatments.select("treatment_id", "treatment_cost"), "treatment_id")
        .groupBy("department_id", "admission_month")
        .agg(_sum_money(_charge() * F.col("n")).alias("total_cost"))
    )
    peak = occupancy.groupBy("department_id", F.trunc("census_date", "month").alias("admission_month")).agg(
        F.max("occupied_beds").alias("peak_occupied_beds")
    )
    keys = ["department_id", "admission_month"]
    return (
        volume.join(cost, keys, "left")
        .join(peak, keys, "left")
        .join(departments, "department_id", "left")
        .select(
            "department_id", "department_name", "admission_month", "admissions", "bed_days", "readmissions",
            _ratio(F.col("readmissions"), F.col("admissions")).alias("readmission_rate"),
            "distinct_patients", "distinct_doctors",
            F.coalesce("total_cost", F.lit(0).cast(MONEY)).alias("total_cost"),
            F.coalesce("peak_occupied_beds", F.lit(0)).cast("bigint").alias("peak_occupied_beds"),
        )
    )


def department_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly department scorecard: volume, stay, readmissions, patients, doctors, charges, peak beds."""
    # Three branches read the fact; materialise it once in the checkpoint folder.
    checkpoint_root(spark)
    fact = marts.fact_admissions(spark, root).checkpoint()
    return department_monthly_scorecard_from(
        fact, marts.dim_departments(spark, root), marts.dim_treatments(spark, root), occupancy_from_fact(fact)
    )


# ---------------------------------------------------------------- patient reports

def frequent_readmitters_from(fact: DataFrame, k: int = 100) -> DataFrame:
    per_patient = fact.groupBy("patient_id").agg(
        F.count_if("readmission_flag").alias("readmissions"), F.count(F.lit(1)).alias("admissions")
    ).where(F.col("readmissions") > 0)
    # Rank = 1 + patients with strictly more readmissions. It is computed over
    # the histogram of readmission counts, which has one row per distinct
    # count, so no window ever holds all patients.
    hist = per_patient.groupBy("readmissions").agg(F.count(F.lit(1)).alias("_patients"))
    above = F.sum("_patients").over(
        Window.orderBy(F.desc("readmissions")).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.select("readmissions", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("readmission_rank"))
    return per_patient.join(ranks.where(F.col("readmission_rank") <= k), "readmissions").select(
        "patient_id", "readmissions", "admissions", "readmission_rank"
    )


def frequent_readmitters(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Patients with the most 30-day readmissions, top k with ties."""
    return frequent_readmitters_from(marts.fact_admissions(spark, root), k)


def patient_admission_history_from(fact: DataFrame) -> DataFrame:
    return fact.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("admission_date").alias("first_admission_date"),
        F.max("admission_date").alias("last_admission_date"),
        F.sum("length_of_stay").cast("bigint").alias("bed_days"),
        F.count_if("readmission_flag").alias("readmissions"),
        F.count_distinct("department_id").alias("departments"),
        F.count_distinct("doctor_id").alias("doctors"),
    )


def patient_admission_history(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's admissions, stays and readmissions."""
    return patient_admission_history_from(marts.fact_admissions(spark, root))


def readmission_gap_distribution_from(sequenced: DataFrame, window_days: int = 30) -> DataFrame:
    return (
        sequenced.where(F.col("gap_days").isNotNull())
        .groupBy("gap_days")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("within_30", F.col("gap_days") <= F.lit(window_days))
    )


def readmission_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Days between a patient's consecutive admissions, as a distribution."""
    return readmission_gap_distribution_from(marts.sequenced_admissions(spark, root))


def care_episodes_from(sequenced: DataFrame) -> DataFrame:
    return sequenced.groupBy("patient_id", "episode_no").agg(
        F.min("admission_date").alias("episode_start"),
        F.max("discharge_date").alias("episode_end"),
        F.count(F.lit(1)).alias("admissions"),
        F.sum("length_of_stay").cast("bigint").alias("bed_days"),
    ).select("patient_id", F.col("episode_no").cast("int").alias("episode_no"), "episode_start",
             "episode_end", "admissions", "bed_days")


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's admissions grouped into episodes chained by 30-day readmissions."""
    return care_episodes_from(marts.sequenced_admissions(spark, root))
