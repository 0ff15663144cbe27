"""Inbox jobs on small listings and lines built here (file names and contents are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

FILES_SCHEMA = "file_path string, run_date date, size_bytes bigint, modified_at timestamp"
LINES_SCHEMA = "file_path string, line_no bigint, line string"
D = dt.date(2024, 1, 10)
T = dt.datetime(2024, 1, 11, 2, 0)
ADM_HEADER = "admission_id,patient_id,doctor_id,department_id,treatment_id,admission_date,discharge_date"


@pytest.fixture()
def listing(spark):
    p = "inbox/site-001/2024-01-10/"
    q = "inbox/site-002/2024-01-10/"
    files = [
        (p + "admissions.csv", D, 100, T), (p + "patients.csv", D, 50, T), (p + "doctors.csv", D, 0, T),
        (p + "notes.csv", D, 10, T), (p + "_SUCCESS", D, 0, T), (p + "PATIENTS.CSV", D, 10, T),
        (p + "outpatients.csv", D, 30, T), (p + "patients_admissions.csv", D, 30, T),
        (p + "admissions.jsonl", D, 60, T), (p + "patients.json", D, 60, T),
        (q + "departments.csv", D, 40, T),
    ]
    lines = [
        (p + "admissions.csv", 1, ADM_HEADER),
        (p + "admissions.csv", 2, 'ADM-1,PAT-1,DOC-1,DEPT-001,TRT-1,2024-01-05,2024-01-08,true'),
        (p + "admissions.csv", 3, ''),
        (p + "admissions.csv", 4, 'ADM-2,"PAT, 2",DOC-2'),
        (p + "admissions.csv", 5, 'ADM-3,"a ""b"", c",DOC-3,DEPT-002,TRT-3,03/04/2024,2024-04-05,x,extra'),
        (p + "admissions.csv", 6, 'ADM-4,"open quote,DOC-4'),
        (p + "patients.csv", 1, "\ufeffpatient_id,age,gender"),  # starts with a byte-order mark
        (p + "notes.csv", 1, "anything"),
        (p + "PATIENTS.CSV", 1, "patient_id,age,gender,city"),
        (p + "outpatients.csv", 1, "patient_id,age,gender,city"),
        (p + "patients_admissions.csv", 1, "patient_id,admission_id"),
        (p + "admissions.jsonl", 1, '{"admission_id": "ADM-9", "patient_id": 45, "readmission_flag": true}'),
        (p + "admissions.jsonl", 2, ''),
        (p + "admissions.jsonl", 3, '{"admission_id": "ADM-10", "patient_id": null'),
        (p + "admissions.jsonl", 4, 'true'),
        (p + "patients.json", 1, '['),
        (p + "patients.json", 2, ' {"patient_id": "PAT-1", "age": 45},'),
        (p + "patients.json", 3, ' {"patient_id": "PAT-2", "gender": "male", "city": null}'),
        (p + "patients.json", 4, ']'),
        (q + "departments.csv", 1, "department_name,department_id"),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def test_nightly_run_refuses_a_failing_drop(listing, spark, tmp_path):
    from wardbook.plans.loading import nightly_run_into
    files, lines = listing
    root = tmp_path / "tables"
    files.write.parquet(str(root / "inbox_files.parquet"))
    lines.write.parquet(str(root / "inbox_lines.parquet"))
    out = tmp_path / "out"
    assert nightly_run_into(spark, str(root), str(out), "2024-01-10").count() == 0
    assert not out.exists()
    assert nightly_run_into(spark, str(root), str(out), "2024-01-11").count() == 0
    assert not out.exists()
