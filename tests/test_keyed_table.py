"""The table with one row per key, on made-up admissions."""

from __future__ import annotations

import datetime as dt

from wardbook.operators import keyed_table
from wardbook import sinks
from wardbook.operators.keyed_table import merge_run_dates, merged_rows

COLUMNS = "admission_id string, run_date date, source_file string, line_no long, ward string"


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_merge_rewrites_only_touched_parts(spark, tmp_path):
    root = str(tmp_path)

    def merge(date: int, rows: list[tuple]) -> list[int]:
        frame = spark.createDataFrame([(i, day(date), "f", line, ward) for i, line, ward in rows], COLUMNS)
        return merge_run_dates(frame, root, "wards", "admission_id", ["ward"], [str(day(date))])

    def state() -> dict:
        return {r.admission_id: tuple(r)[1:] for r in merged_rows(spark, root, "wards", "admission_id", ["ward"]).collect()}

    first = [(f"ADM-{n:07}", n, "A") for n in range(0, 400_000, 5_000)] + [("", 1, "none")]
    merge(2, first)
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("wards/part=*/*.parquet")}
    second = [("ADM-0000000", 7, "B"), ("ADM-0000000", 9, "C"), ("ADM-0000003", 8, "D")]
    parts = merge(5, second)
    assert len(parts) == 1  # neighbouring IDs share a part
    left = {p for p in files if p.exists() and p.stat().st_mtime_ns == files[p]}
    assert {p.parent.name for p in files.keys() - left} == {f"part={parts[0]}"}
    after = state()
    assert after["ADM-0000000"] == ("C", 3, day(2), day(5)) and after["ADM-0000003"] == ("D", 1, day(5), day(5))
    assert len(after) == len(first) + 1 == sinks.read_table(spark, root, "wards").count()
    merge(5, second)
    assert state() == after
    merge(1, [("ADM-0000000", 1, "Z")])  # a late date doesn't replace newer values
    assert state()["ADM-0000000"] == ("C", 4, day(1), day(5))
    merge(5, [("ADM-0000000", 7, "B")])  # a date sent again without some of its rows
    assert state()["ADM-0000000"] == ("B", 3, day(1), day(5)) and "ADM-0000003" not in state()


def test_a_new_table_is_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "work_dir", None)  # no place for copies on the way
    rows = spark.range(100).selectExpr("concat('K', id % 40) k", "date '2024-01-01' run_date", "'f' source_file", "id line_no", "id v")
    keyed_table.merge_run_dates(rows, str(tmp_path), "t", "k", ["v"])
    found = {r.k: (r.v, r.versions) for r in keyed_table.merged_rows(spark, str(tmp_path), "t", "k", ["v"]).collect()}
    assert len(found) == 40 and found["K3"] == (83, 3) and found["K39"] == (79, 2)
