"""Every check kind fails on an injected fault (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardbook.operators import quality

FACT = ("admission_id string, patient_id string, doctor_id string, department_id string, treatment_id string, "
        "admission_date date, length_of_stay bigint")


def test_each_check_kind_fails_on_its_fault(spark):
    d = dt.date(2024, 1, 1)
    marts = {
        "fact_admissions": spark.createDataFrame([
            ("A1", "P1", "D1", "X1", "T1", d, 2),
            ("A1", "P1", "D1", "X1", "T1", d, 2),        # duplicated key
            ("A2", None, "D9", "x1", "T1", d, -1),       # NULL patient, orphan doctor and department, negative stay
        ], FACT),
        "dim_patients": spark.createDataFrame([("P1", "Male"), ("P2", "M"), ("P3", "")], "patient_id string, gender string"),
        "dim_doctors": spark.createDataFrame([("D1",)], "doctor_id string"),
        "dim_departments": spark.createDataFrame([("X1",), (None,)], "department_id string"),
        "dim_treatments": spark.createDataFrame([("T1", -5.0)], "treatment_id string, treatment_cost double"),
    }
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.quality_report(marts).collect()}
    assert len(got) == 22
    assert got[("fact_admissions", "admission_id", "unique")] == 1
    assert got[("fact_admissions", "patient_id", "not_null")] == 1
    assert got[("fact_admissions", "patient_id", "relationships")] == 0
    assert got[("fact_admissions", "doctor_id", "relationships")] == 1
    assert got[("fact_admissions", "department_id", "relationships")] == 1
    assert got[("fact_admissions", "length_of_stay", "accepted_range")] == 1
    assert got[("dim_patients", "gender", "accepted_values")] == 2
    assert got[("dim_departments", "department_id", "not_null")] == 1
    assert got[("dim_treatments", "treatment_cost", "accepted_range")] == 1
    assert got[("dim_doctors", "doctor_id", "unique")] == 0


def test_keys_of_a_large_table_are_counted_by_many_tasks(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("admission_id"))
    twice = quality.duplicated_keys(keys.union(keys), "admission_id", tasks=40)
    per_task = twice.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 1000 and per_task[1] == 20_000
