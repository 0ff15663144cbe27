"""Ward operation reports against independent SQL, and the k-anonymous export against its own promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from wardbook.plans import operations, operations_sql

CASES = [
    (operations.department_transfer_flows, operations_sql.DEPARTMENT_TRANSFER_FLOWS_SQL),
    (operations.doctor_weekday_roster, operations_sql.DOCTOR_WEEKDAY_ROSTER_SQL),
    (operations.stay_outliers_by_treatment, operations_sql.STAY_OUTLIERS_BY_TREATMENT_SQL),
    (operations.risk_adjusted_readmissions_by_doctor, operations_sql.RISK_ADJUSTED_READMISSIONS_SQL),
    (operations.department_bed_utilisation, operations_sql.DEPARTMENT_BED_UTILISATION_SQL),
    (operations.admission_charges_at_price_in_force, operations_sql.ADMISSION_CHARGES_SQL),
    (operations.hourly_ward_census, operations_sql.HOURLY_WARD_CENSUS_SQL),
    (operations.peak_arrival_hours, operations_sql.PEAK_ARRIVAL_HOURS_SQL),
    (operations.missing_delivery_report, operations_sql.MISSING_DELIVERY_REPORT_SQL),
    (operations.time_to_readmission_curve, operations_sql.TIME_TO_READMISSION_CURVE_SQL),
    (operations.restated_monthly_figures, operations_sql.RESTATED_MONTHLY_FIGURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(job(spark, root), sql, root)


def test_ward_times_match_sql_statement(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = operations.ward_stay_reconciliation(spark, root).withColumn("problems", F.array_join("problems", ","))
    assert {r.problems for r in found.select("problems").distinct().collect()} >= {"no_admission", "department"}
    assert_same_rows(found, operations_sql.WARD_STAY_RECONCILIATION_SQL, root)


def test_export_hides_patients_in_groups(spark):
    """Invented patients: five in one city, three and two in others of the same band, one alone in a band."""
    people = [(f"P{i}", "Senior", "Male", city) for i, city in enumerate("AAAAABBBCC")] + [("P10", "Adult", "Male", "A")]
    patients = spark.createDataFrame(people, "patient_id string, age_band string, gender string, city string")
    rows = patients.select("patient_id", F.lit("W").alias("department_id"), F.lit("2024-02-03").cast("date").alias("admission_date"),
                           F.lit(2).cast("bigint").alias("length_of_stay"))
    rows = rows.union(rows).union(rows.limit(1).withColumn("patient_id", F.lit("PAT-0000000000")))
    out = operations.deidentified_admissions(rows, patients, "made-up secret")
    assert {(r.city, r.n, r.patients) for r in out.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_key").alias("patients")).collect()} == {("A", 10, 5), (None, 10, 5)}
    assert out.where("age_band = 'Adult'").count() == 0
