"""A small hospital's spring run end to end, with expected values worked out by hand.

The records are invented for this test: six admissions of three patients in
two wards, all clean, two of them readmissions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wardbook.plans import marts, quality, reports

RUN = dt.date(2023, 6, 5)


def rows(entity, lines):
    return [(*line, RUN, f"raw/site-007/2023-06-05/{entity}.csv", i + 2) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("sample")
    lineage = "run_date date, source_file string, line_no bigint"
    tables = {
        "admission_rows": ("admission_id string, patient_id string, doctor_id string, department_id string, "
                           "treatment_id string, admission_date string, discharge_date string, "
                           "readmission_flag string", rows("admissions", [
                               ("A-11", "P-7", "D-2", "W-1", "T-3", "2023-03-10", "2023-03-11", ""),
                               ("A-12", "P-8", "D-2", "W-1", "T-1", "2023-03-12", "2023-03-18", ""),
                               ("A-13", "P-7", "D-3", "W-2", "T-2", "2023-04-02", "2023-04-02", ""),
                               ("A-14", "P-9", "D-2", "W-2", "T-3", "2023-04-20", "2023-04-24", ""),
                               ("A-15", "P-8", "D-3", "W-1", "T-4", "2023-05-30", "2023-06-01", ""),
                               ("A-16", "P-9", "D-3", "W-2", "T-3", "2023-05-01", "2023-05-03", ""),
                           ])),
        "patient_rows": ("patient_id string, age string, gender string, city string", rows("patients", [
            ("P-7", "71", "other", "low quay"), ("P-8", "24", "female", "highmoor"), ("P-9", "50", "male", "low quay"),
        ])),
        "doctor_rows": ("doctor_id string, name string, specialization string", rows("doctors", [
            ("D-2", "dr. ash", "surgery"), ("D-3", "dr. elm", "geriatrics"),
        ])),
        "department_rows": ("department_id string, department_name string", rows("departments", [
            ("W-1", "north ward"), ("W-2", "south ward"),
        ])),
        "treatment_rows": ("treatment_id string, treatment_name string, treatment_cost string", rows("treatments", [
            ("T-1", "dressing", "450"), ("T-2", "scan", "7300.5"), ("T-3", "repair", "21000"), ("T-4", "graft", "64000"),
        ])),
    }
    for name, (schema, data) in tables.items():
        spark.createDataFrame(data, f"{schema}, {lineage}").write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_stays_and_flags(spark, sample):
    got = {r.admission_id: (r.length_of_stay, r.readmission_flag)
           for r in marts.fact_admissions(spark, sample).collect()}
    assert got == {"A-11": (1, False), "A-12": (6, False), "A-13": (0, True), "A-14": (4, False),
                   "A-15": (2, False), "A-16": (2, True)}
    assert marts.dead_letter_admissions(spark, sample).count() == 0


def test_bands_and_star(spark, sample):
    star = {r.admission_id: (r.age_band, r.doctor_name, r.department_name, r.cost_band)
            for r in marts.star_join(spark, sample).collect()}
    assert len(star) == 6
    assert star["A-12"] == ("Young Adult", "Dr. Ash", "North Ward", "Low")
    assert star["A-13"] == ("Senior", "Dr. Elm", "South Ward", "Medium")
    assert star["A-14"] == ("Middle-Aged", "Dr. Ash", "South Ward", "High")
    assert star["A-15"] == ("Young Adult", "Dr. Elm", "North Ward", "Critical")


def test_reports(spark, sample):
    avg = {r.department_id: r.avg_length_of_stay for r in reports.avg_stay_by_department(spark, sample).collect()}
    assert avg == {"W-1": 3.0, "W-2": 2.0}
    months = reports.readmission_rate_by_month(spark, sample).collect()
    assert sorted((r.admissions, r.readmissions, r.readmission_rate) for r in months) == [(2, 0, 0.0), (2, 1, 0.5), (2, 1, 0.5)]
    load = {r.doctor_id: (r.admissions, r.distinct_patients, r.bed_days)
            for r in reports.doctor_patient_load(spark, sample).collect()}
    assert load == {"D-2": (3, 3, 11), "D-3": (3, 3, 4)}
    bands = {r.cost_band: (r.admissions, r.total_cost) for r in reports.treatment_cost_by_band(spark, sample).collect()}
    assert bands == {"Low": (1, Decimal("450.00")), "Medium": (1, Decimal("7300.50")),
                     "High": (3, Decimal("63000.00")), "Critical": (1, Decimal("64000.00"))}
    assert sum(r.occupied_beds for r in reports.department_occupancy(spark, sample).collect()) == 15


def test_all_checks_pass(spark, sample):
    report = quality.quality_report(spark, sample).collect()
    assert len(report) == 22 and all(r.status == "pass" for r in report)
