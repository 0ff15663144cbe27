"""JSON drop folders loaded from disk, and array files cut into elements; all files are made up for the test."""

from __future__ import annotations

import json

import pytest

from wardbook.plans.json_drops import load_json_folder

ADMISSION = {"admission_id": "A1", "patient_id": "P1", "doctor_id": "D1", "department_id": "W1", "treatment_id": "T1",
             "admission_date": "2024-02-01", "discharge_date": "2024-02-04"}
WITHOUT_DOCTOR = {k: v for k, v in ADMISSION.items() if k != "doctor_id"}
FILES = {
    "north/2024-03-01/admissions.jsonl": "\n".join([
        json.dumps(ADMISSION), "", json.dumps(WITHOUT_DOCTOR), json.dumps(ADMISSION | {"admission_date": "soon"}),
        json.dumps(ADMISSION | {"admission_id": "A2", "doctor_id": None}), '{"admission_id": "A3"']) + "\n",
    "north/2024-03-01/patients.json": '[\n {"patient_id": "P1", "age": 50},\n {"patient_id": "P2", "gender": null, "city": "oslo"}\n]\n',
    "north/2024-03-02/patients.json": '[\n {"patient_id": "P1", "age": 51\n]\n',
    "south/2024-03-01/admissions.jsonl": json.dumps(ADMISSION) + "\n",
    "south/2024-03-01/doctors.csv": "doctor_id,name\nD9,x\n",  # lacks a column
}


def test_folder_is_validated_loaded_and_built(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    out = str(tmp_path / "out")
    for _ in range(2):  # loading again leaves the same tables
        report = {r.file_path: (r.entity, r.status, r.rows_read, r.rows_loaded, r.rows_rejected)
                  for r in load_json_folder(spark, str(tmp_path / "inbox"), out).collect()}
        assert report == {
            "inbox/north/2024-03-01/admissions.jsonl": ("admissions", "loaded", 5, 2, 3),
            "inbox/north/2024-03-01/patients.json": ("patients", "loaded", 2, 2, 0),
            "inbox/north/2024-03-02/patients.json": ("patients", "loaded", 1, 0, 1),
            "inbox/south/2024-03-01/admissions.jsonl": ("admissions", "refused", 0, 0, 0),
        }
        fact = spark.read.parquet(f"{out}/mart/fact_admissions").collect()
        assert sorted((r.admission_id, r.doctor_id) for r in fact) == [("A1", "D1"), ("A2", "")]
        dead = spark.read.parquet(f"{out}/dead_letters").collect()
        assert sorted((r.reject_reason, r.line_no or 0) for r in dead) == [
            ("invalid_date", 4), ("malformed", 0), ("malformed", 6), ("missing_fields", 3)]
        patients = spark.read.parquet(f"{out}/mart/dim_patients").collect()
        assert sorted((r.patient_id, r.gender, r.city) for r in patients) == [("P1", "Unknown", "Unknown"), ("P2", "", "Oslo")]


ARRAYS = [
    '[]', ' [ \n ] ', '[,]', '[{}]', '[{},]', '[{} {}]', '[{}],[{}]', '[{}]]', '[[{}]', '{}', '', '\n', '[{"age": 1}\n,\n{"age": 2}]',
    '[{"age": "a,]}[{\\"", "city": [1, {"x": [2, 3]}]}, {"age": "\\\\"}]', '[{"age": "1\n2"}]', '[{"age": 1\n2}]', '[1, {}]', '[{"age": 1}, null]',
    '[{"age": 1}, {"age": 2}] 3', '{"a": [{}, {}]}', '][', '[{"age": 1]}', '[\n' + ",\n".join(f'{{"age":\n{i}}}' for i in range(40)) + '\n]',
]
