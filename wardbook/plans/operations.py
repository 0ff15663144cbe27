"""Reports for running the wards: moves, rosters, long stays, capacity, prices, missing deliveries, exports.

Jobs that judge single admissions take the latest version of each
(``merging.latest_admissions``), so a re-sent admission counts once. Hours
are counted from the epoch, so they are UTC in every session time zone.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook import sinks
from wardbook.entities import PLACEHOLDER_PATIENT_IDS
from wardbook.functions import strip_text
from wardbook.operators.history import previous_in_order
from wardbook.operators.occupancy import department_occupancy
from wardbook.operators.readmission import flag_readmissions
from wardbook.plans import marts
from wardbook.plans.merging import admission_versions, latest_admissions
from wardbook.session import checkpoint_root, work_dir
from wardbook.sources.tables import read_table

READMISSION_DAYS = 30
HOUR = 3_600_000_000  # microseconds


def _known_patients(rows: DataFrame, excluded) -> DataFrame:
    return rows.where(~F.col("patient_id").isin(*excluded)) if excluded else rows


def _with_previous(admissions: DataFrame) -> DataFrame:
    """Each admission with the doctor, department and date of the patient's admission before it."""
    rows = admissions.select("patient_id", "admission_date", "admission_id", "doctor_id", "department_id",
                             F.col("admission_date").alias("day"))
    return previous_in_order(rows, "patient_id", "admission_date", ["admission_id"],
                             ["doctor_id", "department_id", "day"])


def _soon_after_previous() -> Column:
    return F.datediff("day", "prev_day") <= READMISSION_DAYS


def department_transfer_flows(spark: SparkSession, root: str, excluded=PLACEHOLDER_PATIENT_IDS) -> DataFrame:
    """Moves between departments from one admission of a patient to the next, and the readmissions among them."""
    pairs = _with_previous(_known_patients(latest_admissions(spark, root), excluded)).where("_has_prev")
    flows = pairs.groupBy(F.col("prev_department_id").alias("from_department_id"),
                          F.col("department_id").alias("to_department_id")).agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(_soon_after_previous()).alias("readmissions"))
    leaving = F.sum("readmissions").over(Window.partitionBy("from_department_id"))
    return flows.withColumn("readmission_share", F.try_divide(F.col("readmissions").cast("double"), leaving))


def doctor_weekday_roster(spark: SparkSession, root: str) -> DataFrame:
    """Admissions per doctor and weekday, and the days on which a department had that doctor alone."""
    days = marts.fact_without_flags(spark, root).groupBy("department_id", "admission_date", "doctor_id").agg(
        F.count(F.lit(1)).alias("n"))
    doctors = F.count(F.lit(1)).over(Window.partitionBy("department_id", "admission_date"))
    return days.withColumn("doctors", doctors).groupBy(
        "doctor_id", (F.weekday("admission_date") + 1).alias("weekday")
    ).agg(F.sum("n").alias("admissions"), F.count_if(F.col("doctors") == 1).alias("single_doctor_days"))


def stay_outliers_by_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Admissions that stayed longer than the exact 99th percentile of their treatment.

    The percentile comes from each treatment's histogram of stays, which has one row per length of stay.
    """
    checkpoint_root(spark)
    rows = latest_admissions(spark, root).select(
        "admission_id", "treatment_id", "department_id", "doctor_id", "admission_date", "discharge_date",
        "length_of_stay").checkpoint()
    stays = rows.groupBy("treatment_id", "length_of_stay").agg(F.count(F.lit(1)).alias("n"))
    treatment = Window.partitionBy("treatment_id")
    up_to = F.sum("n").over(treatment.orderBy("length_of_stay"))
    limits = stays.select("treatment_id", "length_of_stay", up_to.alias("up_to"),
                          F.sum("n").over(treatment).alias("total")).where("100 * up_to >= 99 * total")
    limits = limits.groupBy("treatment_id").agg(F.min("length_of_stay").alias("p99_stay"))
    return rows.join(limits, "treatment_id").where("length_of_stay > p99_stay").select(*rows.columns, "p99_stay")


def risk_adjusted_readmissions_by_doctor(spark: SparkSession, root: str) -> DataFrame:
    """Each doctor's readmissions against those expected from the departments and age bands of their patients.

    An admission is followed when the patient's next one starts within 30 days. The later admission of such
    a pair gives the follow-up to the doctor and department of the earlier one.
    """
    checkpoint_root(spark)
    pairs = _with_previous(_known_patients(latest_admissions(spark, root), PLACEHOLDER_PATIENT_IDS))
    followed = F.coalesce(F.col("_has_prev") & _soon_after_previous(), F.lit(False))
    events = pairs.select("patient_id", F.inline(F.array(
        F.struct("doctor_id", "department_id", F.lit(1).alias("n"), F.lit(0).alias("r")),
        F.struct(F.col("prev_doctor_id").alias("doctor_id"), F.col("prev_department_id").alias("department_id"),
                 F.lit(0).alias("n"), F.when(followed, 1).otherwise(0).alias("r")),
    ))).where("n + r > 0")
    bands = marts.dim_patients(spark, root).select("patient_id", "age_band")
    cells = events.join(bands, "patient_id", "left").groupBy(
        "doctor_id", "department_id", F.coalesce("age_band", F.lit("")).alias("band")
    ).agg(F.sum("n").alias("n"), F.sum("r").alias("r")).checkpoint()
    risks = cells.groupBy("department_id", "band").agg((F.sum("r") / F.sum("n")).alias("risk"))
    return cells.join(risks, ["department_id", "band"]).groupBy("doctor_id").agg(
        F.sum("n").alias("admissions"), F.sum("r").alias("readmissions"),
        F.sum(F.col("n") * F.col("risk")).alias("expected_readmissions"),
    ).withColumn("readmission_ratio", F.try_divide(F.col("readmissions").cast("double"), "expected_readmissions"))


def admission_charges_at_price_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Every admission with the treatment price known on its admission date, and the current one.

    A treatment's prices travel as one array, a price per run date at most, so the join keeps one row per
    admission.
    """
    prices = marts.clean_treatments(spark, root).groupBy("treatment_id", "run_date").agg(
        F.max(F.struct("source_file", "line_no", "treatment_cost"))["treatment_cost"].alias("cost"))
    history = prices.groupBy("treatment_id").agg(
        F.array_sort(F.collect_list(F.struct("run_date", "cost"))).alias("prices"))
    known = F.filter("prices", lambda p: p["run_date"] <= F.col("admission_date"))
    return latest_admissions(spark, root).join(history, "treatment_id", "left").select(
        "admission_id", "treatment_id", "admission_date",
        F.try_element_at(known, F.lit(-1)).alias("price"),
        F.try_element_at("prices", F.lit(-1))["cost"].alias("current_cost"),
    ).select("admission_id", "treatment_id", "admission_date", F.col("price.cost").alias("charged_cost"),
             F.col("price.run_date").alias("priced_on"), "current_cost")


def deidentified_admissions(admissions: DataFrame, patients: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Admissions without identities, where every age band, gender and city belongs to at least ``k`` patients.

    Cities of smaller groups become NULL; patients who still stand out are left out. The patient key is a
    hash with ``secret``. The secret is part of the query plan, so keep plans and event logs private too.
    """
    rows = _known_patients(admissions, PLACEHOLDER_PATIENT_IDS).join(
        patients.select("patient_id", "age_band", "gender", "city"), "patient_id")
    groups = rows.select("patient_id", "age_band", "gender", "city").distinct().groupBy(
        "age_band", "gender", "city").agg(F.count(F.lit(1)).alias("n"))
    hidden = F.sum(F.when(F.col("n") < k, F.col("n"))).over(Window.partitionBy("age_band", "gender"))
    groups = groups.withColumn("hidden", hidden).where((F.col("n") >= k) | (F.col("hidden") >= k)).select(
        F.col("age_band").alias("_band"), F.col("gender").alias("_gender"), F.col("city").alias("_city"), "n")
    same = (F.col("age_band").eqNullSafe(F.col("_band")) & F.col("gender").eqNullSafe(F.col("_gender"))
            & F.col("city").eqNullSafe(F.col("_city")))
    inner = F.sha2(F.concat(F.lit(secret), "patient_id"), 256)
    return rows.join(groups, same).select(
        F.sha2(F.concat(F.lit(secret), inner), 256).alias("patient_key"), "age_band", "gender",
        F.when(F.col("n") >= k, F.col("city")).alias("city"), "department_id",
        F.trunc("admission_date", "month").alias("admission_month"), "length_of_stay")


def deidentified_admissions_export(spark: SparkSession, root: str, secret: str | None = None, k: int = 5) -> DataFrame:
    """Write the admissions without identities as a table and return it; without a secret, a random one is used."""
    checkpoint_root(spark)
    out = work_dir(spark, "deidentified_admissions_export")
    rows = deidentified_admissions(latest_admissions(spark, root).checkpoint(), marts.dim_patients(spark, root),
                                   secret or secrets.token_hex(32), k)
    sinks.write_table(rows, out, "admissions")
    return sinks.read_table(spark, out, "admissions")


def available_beds(notices: DataFrame, last_day) -> DataFrame:
    """Beds per department and day up to ``last_day``, summed over the sites' notices in force."""
    latest = notices.where(F.col("beds").isNotNull()).groupBy("site", "department_id", "valid_from").agg(
        F.max(F.struct("notice_no", "beds"))["beds"].alias("beds"))
    before = F.lag("beds", 1, 0).over(Window.partitionBy("site", "department_id").orderBy("valid_from"))
    changes = latest.withColumn("change", F.col("beds") - before).groupBy("department_id", "valid_from").agg(
        F.sum("change").alias("change"))
    department = Window.partitionBy("department_id").orderBy("valid_from")
    until = F.coalesce(F.date_sub(F.lead("valid_from").over(department), 1), F.lit(last_day))
    return changes.select(
        "department_id", "valid_from", F.sum("change").over(department).alias("available"),
        F.least(until, F.lit(last_day)).alias("until"),
    ).where("valid_from <= until").select(
        "department_id", F.explode(F.sequence("valid_from", "until")).alias("census_date"), "available")


def department_bed_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Occupied against available bed days per department and month, and the days over capacity."""
    checkpoint_root(spark)
    month = F.trunc("census_date", "month").alias("census_month")
    occupied = department_occupancy(marts.fact_without_flags(spark, root)).checkpoint()
    last_day = occupied.agg(F.last_day(F.max("census_date"))).first()[0]
    beds = available_beds(read_table(spark, root, "bed_notices"), last_day)
    per_month = beds.groupBy("department_id", month).agg(F.sum("available").alias("available_bed_days"))
    used = occupied.join(beds, ["department_id", "census_date"], "left").groupBy("department_id", month).agg(
        F.sum("occupied_beds").alias("occupied_bed_days"),
        F.count_if(F.col("occupied_beds") > F.coalesce("available", F.lit(0))).alias("days_over_capacity"))
    available = F.coalesce("available_bed_days", F.lit(0))
    return used.join(per_month, ["department_id", "census_month"], "left").join(
        marts.dim_departments(spark, root), "department_id", "left"
    ).select("department_id", "department_name", "census_month", "occupied_bed_days",
             available.alias("available_bed_days"),
             F.try_divide(F.col("occupied_bed_days").cast("double"), available).alias("utilisation"),
             "days_over_capacity")


def _hour(c: str) -> Column:
    """Full hours from the epoch to a time, rounded down."""
    micros = F.unix_micros(c)
    return ((micros - F.pmod(micros, F.lit(HOUR))) / HOUR).cast("bigint")


def _next_full_hour(c: str) -> Column:
    return _hour(c) + F.when(F.pmod(F.unix_micros(c), F.lit(HOUR)) > 0, 1).otherwise(0)


def hourly_ward_census(spark: SparkSession, root: str) -> DataFrame:
    """Patients present per department at every full hour, from completed stays.

    Like the daily census: +1 and -1 per stay, summed per hour before the running total.
    """
    stays = read_table(spark, root, "ward_stays").select(
        strip_text("department_id").alias("department_id"), _next_full_hour("arrived_at").alias("first"),
        _next_full_hour("left_at").alias("end")).where("first < end")
    changes = stays.select("department_id", F.inline(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("hour"), F.lit(-1).alias("change")),
    ))).groupBy("department_id", "hour").agg(F.sum("change").alias("change"))
    department = Window.partitionBy("department_id").orderBy("hour")
    return changes.select(
        "department_id", "hour", F.sum("change").over(department).alias("patients"),
        F.lead("hour").over(department).alias("next")
    ).where("patients > 0").select(
        "department_id", F.explode(F.sequence("hour", F.col("next") - 1)).alias("hour"), "patients"
    ).select("department_id", F.timestamp_seconds(F.col("hour") * 3600).alias("census_hour"), "patients")


def peak_arrival_hours(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per department and hour of the day, with their share and rank."""
    arrivals = read_table(spark, root, "ward_stays").where(F.col("arrived_at").isNotNull()).groupBy(
        strip_text("department_id").alias("department_id"),
        F.pmod(_hour("arrived_at"), F.lit(24)).cast("int").alias("arrival_hour"),
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    department = Window.partitionBy("department_id")
    return arrivals.withColumns({
        "share": F.col("arrivals") / F.sum("arrivals").over(department),
        "peak_rank": F.rank().over(department.orderBy(F.desc("arrivals"))),
    })


def missing_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken stretches of days on which a site sent no admissions, up to the latest run date of all sites."""
    site = F.coalesce(F.try_element_at(F.split("source_file", "/"), F.lit(2)), F.lit(""))
    rows = read_table(spark, root, "admission_rows")
    latest = rows.agg(F.max("run_date")).first()[0]
    following = F.lead("run_date").over(Window.partitionBy("site").orderBy("run_date"))
    return rows.select(site.alias("site"), "run_date").distinct().select(
        "site", F.date_add("run_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub(following, 1), F.lit(latest).cast("date")).alias("gap_end"),
        following.isNull().alias("still_missing"),
    ).where("gap_start <= gap_end").select(
        "site", "gap_start", "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("days_missing"), "still_missing")


def time_to_readmission_curve(spark: SparkSession, root: str, excluded=PLACEHOLDER_PATIENT_IDS) -> DataFrame:
    """Per department, the share of admissions not followed by another after any number of days (Kaplan-Meier).

    On each day of a patient, all admissions but the last are followed at once.
    So only the last one is carried on, and a patient's window spans days, not rows.
    """
    rows = _known_patients(latest_admissions(spark, root), excluded)
    days = rows.groupBy("patient_id", "admission_date").agg(F.max(F.struct("admission_id", "department_id"))["department_id"].alias("last"))
    end = rows.agg(F.max("admission_date")).scalar()
    following = F.lead("admission_date").over(Window.partitionBy("patient_id").orderBy("admission_date"))
    lasts = days.select(F.col("last").alias("department_id"), F.datediff(F.coalesce(following, end), "admission_date").alias("days"),
                        following.isNotNull().alias("followed"))
    # Every admission counts as followed on its own day, and the last ones of a day are taken out again.
    counts = rows.select("department_id", F.lit(0).alias("days"), F.lit(1).alias("followed"), F.lit(1).alias("n")).union(
        lasts.select("department_id", F.lit(0), F.lit(-1), F.lit(-1))).union(
        lasts.select("department_id", "days", F.col("followed").cast("int"), F.lit(1)))
    steps = counts.groupBy("department_id", F.col("days").cast("bigint").alias("days")).agg(
        F.sum("followed").alias("readmitted"), F.sum("n").alias("n"))
    department = Window.partitionBy("department_id")
    at_risk = F.sum("n").over(department.orderBy(F.desc("days")))
    return steps.withColumn("at_risk", at_risk).where("readmitted > 0").select(
        "department_id", "days", "at_risk", "readmitted",
        F.product(1 - F.col("readmitted") / F.col("at_risk")).over(department.orderBy("days")).alias("share_free"))


def ward_stay_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Admissions whose clock times in the wards disagree with the admission records, and in what."""
    times = read_table(spark, root, "ward_stays").groupBy(strip_text("admission_id").alias("admission_id")).agg(
        F.count(F.lit(1)).alias("stays"), F.to_date(F.min("arrived_at")).alias("arrived_on"),
        F.to_date(F.when(F.count("left_at") == F.count(F.lit(1)), F.max("left_at"))).alias("left_on"),
        F.collect_set(strip_text("department_id")).alias("wards"))
    recorded = latest_admissions(spark, root).select(
        "admission_id", "admission_date", "discharge_date", "department_id", F.lit(True).alias("recorded"))
    checks = F.array(
        F.when(~F.col("arrived_on").eqNullSafe(F.col("admission_date")), "arrival_date"),
        F.when(~F.array_contains("wards", F.col("department_id")), "department"),
        F.when(F.col("left_on") != F.col("discharge_date"), "discharge_date"))
    problems = F.when(F.col("recorded"), F.array_compact(checks)).otherwise(F.array(F.lit("no_admission")))
    return times.join(recorded, "admission_id", "left").withColumn("problems", problems).where(F.size("problems") > 0).select(
        "admission_id", "stays", "arrived_on", "left_on", "admission_date", "discharge_date", "problems")


def restated_monthly_figures(spark: SparkSession, root: str, delay: int = 7) -> DataFrame:
    """Each month's admissions and readmissions as first reported, ``delay`` days after its end, and as known now.

    A version of an admission is in force from its run date to that of the
    next one. It goes into each first report made in that time whose month,
    with the 30 days before it, holds its admission date: two or three months
    at most. The current report is the same for all months.
    """
    following = F.lead("run_date").over(Window.partitionBy("admission_id").orderBy("run_date"))
    versions = admission_versions(spark, root, ("patient_id", "admission_date")).withColumn("next_run", following)

    def in_first(month: Column) -> Column:
        made = F.date_add(F.last_day(month), delay)
        return (F.col("run_date") <= made) & (F.col("next_run").isNull() | (F.col("next_run") > made))

    # A report holds one version of an admission at most. Whether the month's other report has the admission
    # too is settled here, while all versions of an admission are together.
    month, current = F.trunc("admission_date", "month"), F.col("next_run").isNull()
    others = Window.partitionBy("admission_id", month)
    versions = versions.withColumns({"_first": F.max(in_first(month)).over(others), "_current": F.max(current).over(others)})
    months = F.sequence(month, F.trunc(F.date_add("admission_date", READMISSION_DAYS), "month"), F.expr("interval 1 month"))
    reports = F.concat(F.filter(months, in_first), F.when(current, F.array(F.lit(None).cast("date"))).otherwise(F.array()))
    rows = versions.select("patient_id", "admission_date", "admission_id", F.explode(reports).alias("report"),
                           (F.col("_first") & F.col("_current")).alias("in_both"))
    # Flags look back inside one report, so the month of a first report becomes part of the patient.
    flagged = flag_readmissions(rows.select(
        F.concat_ws("|", "patient_id", F.coalesce(F.date_format("report", "yyyy-MM"), F.lit(""))).alias("patient_id"),
        "admission_date", "admission_id", "report", "in_both"), heavy=marts.heavy_patients(spark, root, suffix="|"))
    is_first, only = F.col("report").isNotNull(), ~F.col("in_both")
    return flagged.where("report is null or report = trunc(admission_date, 'month')").groupBy(month.alias("admission_month")).agg(
        F.count_if(is_first).alias("first_admissions"), F.count_if(~is_first).alias("current_admissions"),
        F.count_if(is_first & F.col("readmission_flag")).alias("first_readmissions"),
        F.count_if(~is_first & F.col("readmission_flag")).alias("current_readmissions"),
        F.count_if(~is_first & only).alias("admissions_added"), F.count_if(is_first & only).alias("admissions_removed"))
