"""Reports on what was received: rejects, late rows, files, copies, conflicts, history.

These jobs read the received-row tables directly (cleaned where the report
needs typed values) rather than the de-duplicated marts, because they
describe the intake itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.entities import ENTITIES
from wardbook.functions import DATE_FORMATS, date_outcome, is_ambiguous, parse_date, strip_or_null, strip_text
from wardbook.operators.history import previous_in_arrival_order
from wardbook.plans import marts as m
from wardbook.sources.tables import read_received, read_table


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected admissions per run date and reason, against all rows received that day."""
    tagged = m.tagged_admissions(spark, root).select("run_date", "reject_reason")
    per_reason = tagged.groupBy("run_date", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    received = F.sum("n").over(Window.partitionBy("run_date"))
    return (
        per_reason.withColumn("received_rows", received)
        .where(F.col("reject_reason").isNotNull())
        .select(
            "run_date", "reject_reason", F.col("n").alias("rejected_rows"),
            F.col("received_rows").cast("bigint").alias("received_rows"),
            (F.col("n") / F.col("received_rows")).alias("reject_share"),
        )
    )


def late_arrival_report(spark: SparkSession, root: str, late_after_days: int = 7) -> DataFrame:
    """Per run date, valid admissions that arrived more than ``late_after_days`` after the stay ended."""
    valid = m.clean_admissions(spark, root)
    lag_days = F.datediff("run_date", F.greatest("admission_date", "discharge_date"))
    return valid.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(lag_days > F.lit(late_after_days)).alias("late_rows"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
        F.min("admission_date").alias("oldest_admission_date"),
    )


def drop_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every received file with its entity, run date and record counts."""
    parts = [
        read_table(spark, root, e.table).select(
            F.lit(e.name).alias("entity"), "source_file", "run_date", "line_no"
        )
        for e in ENTITIES
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("entity", "source_file", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("last_line"),
    )


def duplicate_admission_report(spark: SparkSession, root: str) -> DataFrame:
    """Admissions received more than once: copies, distinct versions and run-date span."""
    valid = m.clean_admissions(spark, root)
    version = F.struct("patient_id", "doctor_id", "department_id", "treatment_id",
                       "admission_date", "discharge_date")
    return (
        valid.groupBy("admission_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .where(F.col("copies") >= 2)
    )


_CONFLICT_ATTRIBUTES = {
    "patients": ("patient_id", ("age", "gender", "city")),
    "doctors": ("doctor_id", ("name", "specialization")),
    "departments": ("department_id", ("department_name",)),
    "treatments": ("treatment_id", ("treatment_name", "treatment_cost")),
}


def dimension_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys received with more than one attribute tuple on the same run date."""
    parts = []
    for entity, (key, attrs) in _CONFLICT_ATTRIBUTES.items():
        clean = m.clean_entity(spark, root, entity)
        parts.append(
            clean.groupBy(F.col(key).alias("key_value"), "run_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*attrs)).alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(entity).alias("entity"), "key_value", "run_date", "rows", "versions")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """How admission and discharge dates were written: winning format, ambiguity, failures."""
    raw = read_received(spark, root, "admissions").select("admission_date", "discharge_date")
    values = raw.select(F.explode(F.array(
        F.struct(F.lit("admission_date").alias("column_name"), F.col("admission_date").alias("v")),
        F.struct(F.lit("discharge_date").alias("column_name"), F.col("discharge_date").alias("v")),
    )).alias("x")).select("x.column_name", "x.v")
    return (
        values.select("column_name", date_outcome("v").alias("outcome"), is_ambiguous("v").alias("amb"))
        .groupBy("column_name", "outcome")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if("amb").alias("ambiguous"))
    )


def treatment_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a treatment's price across received records, in arrival order."""
    clean = m.clean_entity(spark, root, "treatments")
    with_prev = previous_in_arrival_order(clean, "treatment_id", ["treatment_cost"])
    return with_prev.where(
        F.col("_has_prev") & (F.col("treatment_cost") != F.col("prev_treatment_cost"))
    ).select(
        "treatment_id",
        F.col("run_date").alias("changed_on"),
        F.col("prev_treatment_cost").alias("old_cost"),
        F.col("treatment_cost").alias("new_cost"),
        F.when(F.col("prev_treatment_cost") != 0, F.col("treatment_cost") / F.col("prev_treatment_cost"))
        .alias("change_ratio"),
    )


def patient_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each patient's attributes; a new version starts at every change."""
    clean = m.clean_entity(spark, root, "patients")
    attrs = ["age", "gender", "city"]
    with_prev = previous_in_arrival_order(clean, "patient_id", attrs)
    changed = ~F.col("_has_prev")
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = with_prev.where(changed).select("patient_id", *attrs, "run_date", "source_file", "line_no")
    # Copies of a starting row are one version.
    starts = starts.dropDuplicates(["patient_id", "run_date", "source_file", "line_no"])
    w = Window.partitionBy("patient_id").orderBy("run_date", "source_file", "line_no")
    return starts.select(
        "patient_id",
        F.row_number().over(w).cast("int").alias("version"),
        *attrs,
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(w).alias("valid_to"),
        F.lead("run_date").over(w).isNull().alias("is_current"),
    )


def latest_run_date(spark: SparkSession, root: str) -> dt.date | None:
    """The largest run date of the admission rows (one scalar to the driver)."""
    return read_received(spark, root, "admissions").agg(F.max("run_date")).first()[0]


def open_admissions(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Admissions whose latest received record has no discharge yet, with days open at ``as_of``."""
    raw = read_received(spark, root, "admissions")
    if as_of is None:
        as_of = latest_run_date(spark, root)
    latest = (
        raw.select(
            strip_text("admission_id").alias("admission_id"),
            F.struct("run_date", "source_file", "line_no",
                     strip_text("patient_id").alias("patient_id"),
                     strip_text("department_id").alias("department_id"),
                     F.col("admission_date").alias("raw_admission"),
                     F.col("discharge_date").alias("raw_discharge")).alias("r"),
        )
        .groupBy("admission_id")
        .agg(F.max("r").alias("r"))
    )
    discharge = strip_or_null(F.col("r.raw_discharge"))
    admitted = parse_date(F.col("r.raw_admission"), DATE_FORMATS)
    is_open = discharge.isNull() | (discharge == "") | (F.lower(discharge) == "pending")
    return latest.where(is_open & admitted.isNotNull()).select(
        "admission_id",
        F.col("r.patient_id").alias("patient_id"),
        F.col("r.department_id").alias("department_id"),
        admitted.alias("admission_date"),
        F.datediff(F.lit(as_of).cast("date"), admitted).cast("bigint").alias("days_open"),
    )
