"""Loads that keep tables between runs: clean nights, absent entities, restarts, backfills, re-processing."""

from __future__ import annotations

import datetime as dt

import pytest
from wardbook.plans import loading

LINEAGE = "run_date date, source_file string, line_no bigint"
NIGHTS = [dt.date(2023, 5, d) for d in (1, 2, 3)]


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Three invented nights: the second has a reject that an extra date spelling recovers; no doctors at all."""
    root = tmp_path_factory.mktemp("nights")
    admissions, patients = [], []
    for n, night in enumerate(NIGHTS):
        for i in range(4):
            day = f"2023-0{n + 3}-1{i}" if (n, i) != (1, 3) else "2023/04/13"
            admissions.append((f"A-{n}{i}", f"P-{i}", "D-1", "W-1", "T-1", day, f"2023-0{n + 3}-20", "", night, f"f{n}", i + 2))
        patients.append((f"P-{n}", "40", "male", "x", night, f"p{n}", 2))
    columns = "admission_id string, patient_id string, doctor_id string, department_id string, treatment_id string, " \
              "admission_date string, discharge_date string, readmission_flag string"
    tables = {
        "admission_rows": (admissions, columns), "patient_rows": (patients, "patient_id string, age string, gender string, city string"),
        "doctor_rows": ([], "doctor_id string, name string, specialization string"),
        "department_rows": ([("W-1", "ward", NIGHTS[0], "d", 2)], "department_id string, department_name string"),
        "treatment_rows": ([("T-1", "cast", "10", NIGHTS[0], "t", 2)], "treatment_id string, treatment_name string, treatment_cost string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, f"{schema}, {LINEAGE}").write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_night_without_rejects_reports_every_entity(spark, nights, tmp_path):
    found = {r.entity: (r.rows_read, r.rows_loaded, r.rows_rejected)
             for r in loading.load_star_schema_into(spark, nights, str(tmp_path), [NIGHTS[0]]).collect()}
    assert found["admissions"][2] == 0 and found["admissions"][0] > 0
    assert found["doctors"] == (0, 0, 0) and len(found) == 5


def test_restart_skips_finished_dates(spark, nights, tmp_path, monkeypatch):
    out, days = str(tmp_path), [str(d) for d in NIGHTS]
    loading.resume_load(spark, nights, out, days[:2])
    loading.load_entities(spark, nights, out, days[2:], replace="dates", record_audit=False)  # stopped before its record
    loaded, load = [], loading.load_entities
    monkeypatch.setattr(loading, "load_entities", lambda s, r, o, dates, *a, **k: (loaded.extend(dates), load(s, r, o, dates, *a, **k)))
    audit = loading.resume_load(spark, nights, out, days).collect()
    assert loaded == days[2:]
    assert {str(r.run_date) for r in audit} == set(days)
    assert loading.staged(spark, out, "admissions").count() + spark.read.parquet(f"{out}/dead_letters").count() == 12


def test_marts_hold_the_last_load_only(spark, nights, tmp_path):
    out = str(tmp_path)
    for night in NIGHTS[:2]:
        loading.load_entities(spark, nights, out, [night])
        fact = loading.build_marts_from_staging(spark, out)["fact_admissions"]
        assert {r.admission_id[:3] for r in fact.collect()} == {f"A-{NIGHTS.index(night)}"}


def test_backfill_of_one_date_keeps_the_others(spark, nights, tmp_path):
    out = str(tmp_path)
    before = loading.backfill_into(spark, nights, out).count()
    assert loading.backfill_into(spark, nights, out, str(NIGHTS[2]), str(NIGHTS[2])).count() == 4
    assert spark.read.parquet(f"{out}/mart/fact_admissions").count() == before
