"""CSV drop folders loaded from disk; all files are made up for the test."""

from __future__ import annotations

from wardbook.plans.csv_drops import load_csv_folder
from wardbook.sources.folders import read_drop_lines

ADMISSIONS = "admission_id,patient_id,doctor_id,department_id,treatment_id,admission_date,discharge_date\n"
FILES = {
    "north/2024-03-01/admissions.csv": ADMISSIONS + 'A1,"P,1",D1,W1,T1,2024-02-01,2024-02-04\n\nA2,P2,D1,W1,T1,soon,2024-02-04\nA3,P2\n',
    "north/2024-03-01/patients.csv": 'patient_id,age,gender,city\n"P,1",50,male,oslo\n',
    "north/2024-03-01/departments.csv": "department_name,department_id\nward,W1\n",  # columns in another order
    "south/2024-03-01/admissions.csv": ADMISSIONS + "A9,P9,D9,W9,T9,2024-02-01,2024-02-04\n",
    "south/2024-03-01/doctors.csv": "doctor_id,name\nD9,x\n",  # lacks a column
}


def test_folder_is_validated_loaded_and_built(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    out = str(tmp_path / "out")
    for _ in range(2):  # loading again leaves the same tables
        report = {r.file_path: (r.status, r.rows_read, r.rows_loaded, r.rows_rejected)
                  for r in load_csv_folder(spark, str(tmp_path / "inbox"), out).collect()}
        assert report == {
            "inbox/north/2024-03-01/admissions.csv": ("loaded", 3, 1, 2),
            "inbox/north/2024-03-01/patients.csv": ("loaded", 1, 1, 0),
            "inbox/north/2024-03-01/departments.csv": ("refused", 0, 0, 0),
            "inbox/south/2024-03-01/admissions.csv": ("refused", 0, 0, 0),
            "inbox/south/2024-03-01/doctors.csv": ("refused", 0, 0, 0),
        }
        fact = spark.read.parquet(f"{out}/mart/fact_admissions").collect()
        assert [(r.admission_id, r.patient_id, r.length_of_stay) for r in fact] == [("A1", "P,1", 3)]
        assert {r.reject_reason for r in spark.read.parquet(f"{out}/dead_letters").collect()} == {"invalid_date", "missing_fields"}
        assert spark.read.parquet(f"{out}/mart/dim_patients").first().city == "Oslo"


def test_blank_last_line_is_kept(spark, tmp_path):
    path = tmp_path / "inbox" / "s" / "2024-03-01"
    path.mkdir(parents=True)
    (path / "notes.csv").write_text("a\n\n")
    assert [r.line for r in read_drop_lines(spark, str(tmp_path / "inbox")).orderBy("line_no").collect()] == ["a", ""]
