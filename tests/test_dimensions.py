"""Latest-record-wins de-duplication: idempotent and independent of partitioning."""

from __future__ import annotations

from collections import Counter

from wardbook.operators import dimensions
from wardbook.plans import marts


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_per_key_is_idempotent(spark, sf001):
    clean = marts.clean_patients(spark, sf001)
    once = dimensions.latest_per_key(clean, "patient_id")
    twice = dimensions.latest_per_key(once, "patient_id")
    assert bag(once.select(*clean.columns)) == bag(twice.select(*clean.columns))


def test_dimension_is_independent_of_partitioning(spark, sf001):
    clean = marts.clean_patients(spark, sf001)
    a = dimensions.dim_patients(clean.repartition(1))
    b = dimensions.dim_patients(clean.repartition(17, "city"))
    assert bag(a) == bag(b)


def test_latest_row_wins(spark):
    rows = [
        ("P1", 30, "Male", "Pune", "2024-01-01", "raw/s/2024-01-01/patients.csv", 2),
        ("P1", 31, "Male", "Delhi", "2024-02-01", "raw/s/2024-02-01/patients.csv", 5),
        ("P1", 32, "Male", "Goa", "2024-02-01", "raw/s/2024-02-01/patients.csv", 3),
        ("", 0, "", "", "2024-01-01", "raw/s/2024-01-01/patients.csv", 9),
    ]
    df = spark.createDataFrame(rows, "patient_id string, age long, gender string, city string, run_date string, "
                                     "source_file string, line_no long").selectExpr(
        "patient_id", "age", "gender", "city", "cast(run_date as date) run_date", "source_file", "line_no")
    got = {r.patient_id: (r.age, r.city, r.age_band) for r in dimensions.dim_patients(df).collect()}
    assert got == {"P1": (31, "Delhi", "Young Adult"), "": (0, "", "Paediatric")}
