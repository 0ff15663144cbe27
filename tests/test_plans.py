"""Physical-plan checks: the core jobs stay in the JVM and filters reach the scan."""

from __future__ import annotations

import pytest

from wardbook.plans import intake, marts, quality, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    marts.fact_admissions, marts.dim_patients, marts.star_join, reports.department_occupancy,
    reports.avg_stay_by_department, intake.date_format_profile, quality.check_relationships,
])
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_run_date_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = plan_of(marts.clean_admissions(spark, sf0001, run_dates=["2022-03-01", "2022-03-02"]))
    assert "PushedFilters: [IsNotNull(run_date), In(run_date" in plan or "PushedFilters: [In(run_date" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.avg_stay_by_department(spark, sf0001))
    assert "readmission_flag" not in plan.split("ReadSchema: struct<")[1].split(">")[0]


def test_cleaning_reads_and_tidies_only_the_fields_a_job_uses(spark, sf0001):
    counts = marts.clean_admissions(spark, sf0001).groupBy("department_id", "admission_date").count()
    read = plan_of(counts).split("ReadSchema: struct<")[1].split(">")[0]
    assert "department_id" in read
    assert not [c for c in ("patient_id", "doctor_id", "treatment_id", "admission_id") if c in read]


def test_filter_on_the_stay_keeps_cleaning_narrow(spark, sf0001):
    stays = marts.clean_admissions(spark, sf0001).where("length_of_stay > 0").select("department_id", "discharge_date")
    read = plan_of(stays).split("ReadSchema: struct<")[1].split(">")[0]
    assert not [c for c in ("patient_id", "doctor_id", "treatment_id", "admission_id") if c in read]


def test_sequencing_never_windows_the_patient_rows(spark, sf0001):
    """The only window keyed by patient alone runs over per-day aggregates, not admission rows."""
    plan = plan_of(marts.fact_admissions(spark, sf0001))
    for line in plan.split("\n"):
        if "Window [" in line and "windowspecdefinition(patient_id" in line:
            assert "admission_id" not in line.split("Window [")[1].split("windowspecdefinition")[0]


def test_top_k_runs_before_the_shuffle(spark, sf0001):
    """rank() <= k becomes a per-partition limit on both sides of the exchange."""
    plan = plan_of(reports.top_doctors_by_bed_days(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2
