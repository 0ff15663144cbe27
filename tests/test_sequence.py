"""Readmission flags, gaps and episodes against a brute-force computation in Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from wardbook.operators import skew
from wardbook.operators.readmission import annotate_sequence

SCHEMA = ("admission_id string, patient_id string, admission_date date, doctor_id string, "
          "run_date date, source_file string, line_no bigint")


def brute_force(rows):
    """Per patient, order by (date, admission_id, run_date, source_file, line_no) and walk the rows."""
    by_patient = defaultdict(list)
    for r in rows:
        by_patient[r[1]].append(r)
    out = []
    for pid, rs in by_patient.items():
        rs.sort(key=lambda r: (r[2], r[0], r[4], r[5], r[6]))
        episode = 0
        for i, r in enumerate(rs):
            gap = (r[2] - rs[i - 1][2]).days if i else None
            flag = gap is not None and gap <= 30
            episode += 0 if flag else 1
            nxt = (rs[i + 1][2] - r[2]).days if i + 1 < len(rs) else None
            out.append((*r, flag, gap, episode, nxt))
    return sorted(out, key=repr)


def test_known_gaps(spark):
    base = dt.date(2024, 1, 1)
    rows = [
        ("A1", "P", base, "D", base, "f", 2),
        ("A2", "P", base + dt.timedelta(days=25), "D", base, "f", 3),
        ("A3", "P", base + dt.timedelta(days=50), "D", base, "f", 4),
        ("B1", "Q", base, "D", base, "f", 5),
        ("B2", "Q", base + dt.timedelta(days=30), "D", base, "f", 6),
        ("B3", "Q", base + dt.timedelta(days=61), "D", base, "f", 7),
        ("C1", "R", base, "D", base, "f", 8),
        ("C1", "R", base, "D", base, "f", 8),  # an exact repeat of the line above
    ]
    got = annotate_sequence(spark.createDataFrame(rows, SCHEMA)).collect()
    flags = sorted((r.admission_id, r.readmission_flag) for r in got)
    assert flags == [("A1", False), ("A2", True), ("A3", True), ("B1", False), ("B2", True), ("B3", False),
                     ("C1", False), ("C1", True)]


def test_rows_move_once(spark):
    rows = spark.range(1000).selectExpr("concat('A', id) admission_id", "concat('P', id % 300) patient_id",
                                        "date_add(date '2024-01-01', cast(id % 90 as int)) admission_date")
    plan = annotate_sequence(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_tasks_grow_with_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    rows = spark.range(20_000).selectExpr("concat('A', id) admission_id", "concat('P', if(id % 4 = 0, 0, id % 9000)) patient_id",
                                          "date_add(date '2024-01-01', cast(id % 900 as int)) admission_date")
    per_task = annotate_sequence(rows).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 2000 and per_task[1] == 20_000


def test_random_against_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(2023, 1, 1)
    rows = []
    for i in range(3000):
        # One patient holds a large share of rows, as the shared placeholder does.
        pid = "HOT" if rng.random() < 0.3 else f"P{rng.randint(0, 150)}"
        day = base + dt.timedelta(days=rng.randint(0, 400))
        row = (f"A{rng.randint(0, 2500)}", pid, day, f"D{rng.randint(0, 9)}",
               base + dt.timedelta(days=rng.randint(0, 3)), f"f{rng.randint(0, 3)}", i)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    got = annotate_sequence(spark.createDataFrame(rows, SCHEMA)).collect()
    mine = sorted(
        ((r.admission_id, r.patient_id, r.admission_date, r.doctor_id, r.run_date, r.source_file, r.line_no,
          r.readmission_flag, r.gap_days, r.episode_no, r.next_gap_days) for r in got),
        key=repr,
    )
    assert mine == brute_force(rows)
