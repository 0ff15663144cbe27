"""Streams, merges and histories against the batch jobs they must agree with (sf0.001)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from wardbook.entities import FACT_COLUMNS
from wardbook.plans import intake, marts, reports
from wardbook.streaming import admissions as streams


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_ingest_equals_clean(spark, sf0001):
    cols = [c for c in marts.clean_admissions(spark, sf0001).columns if c != "ingested_at"]
    assert bag(streams.stream_admission_ingest(spark, sf0001), cols) == \
        bag(marts.clean_admissions(spark, sf0001), cols)


def test_stream_flags_equal_fact(spark, sf0001):
    cols = ["admission_id", "patient_id", "admission_date", "readmission_flag"]
    assert bag(streams.stream_readmission_flags(spark, sf0001), cols) == \
        bag(marts.fact_admissions(spark, sf0001), cols)


def test_stream_counts_and_census_equal_batch(spark, sf0001):
    fact = marts.fact_admissions(spark, sf0001)
    want = Counter()
    for r in fact.collect():
        want[(r.department_id, r.admission_date)] += 1
    got = {(r.department_id, r.admission_date): r.admissions
           for r in streams.stream_daily_admission_counts(spark, sf0001).collect()}
    assert got == dict(want)
    cols = ["department_id", "department_name", "census_date", "occupied_beds"]
    assert bag(streams.stream_department_census(spark, sf0001), cols) == \
        bag(reports.department_occupancy(spark, sf0001), cols)


def test_occupancy_law(spark, sf0001):
    beds = sum(r.occupied_beds for r in reports.department_occupancy(spark, sf0001).collect())
    stays = sum(r.length_of_stay for r in marts.fact_admissions(spark, sf0001).collect())
    assert beds == stays


def test_scd2_current_equals_dimension(spark, sf0001):
    current = intake.patient_history_scd2(spark, sf0001).where("is_current")
    cols = ["patient_id", "age", "gender", "city"]
    assert bag(current, cols) == bag(marts.dim_patients(spark, sf0001), cols)


def test_backfill_full_range_equals_fact(spark, sf0001):
    cols = [c for c in FACT_COLUMNS if c != "ingested_at"]
    assert bag(marts.backfill_run_dates(spark, sf0001), cols) == bag(marts.fact_admissions(spark, sf0001), cols)


def test_gap_law(spark, sf0001):
    within = sum(r.rows for r in reports.readmission_gap_distribution(spark, sf0001).collect() if r.within_30)
    flagged = marts.fact_admissions(spark, sf0001).where("readmission_flag").count()
    assert within == flagged


def test_episode_law(spark, sf0001):
    episodes = Counter(r.patient_id for r in reports.care_episodes(spark, sf0001).collect())
    starts = Counter(r.patient_id for r in marts.fact_admissions(spark, sf0001).where("not readmission_flag")
                     .collect())
    assert episodes == starts


def test_backfill_writes_a_month_partitioned_fact(spark, sf0001, tmp_path):
    from wardbook.plans.loading import backfill_into
    written = backfill_into(spark, sf0001, str(tmp_path), "2022-01-01", "2022-06-30")
    cols = [c for c in FACT_COLUMNS if c != "ingested_at"]
    assert bag(written, cols) == bag(marts.backfill_run_dates(spark, sf0001, "2022-01-01", "2022-06-30"), cols)
    months = {p.name for p in (tmp_path / "mart" / "fact_admissions").iterdir() if p.name.startswith("admission_month=")}
    assert months and all(m.endswith("-01") for m in months)


def test_small_files_share_a_batch(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/admission_rows.parquet")
    rows.repartition(5).write.parquet(str(tmp_path / "admission_rows.parquet"))
    streams.ingest(streams.admission_stream(spark, str(tmp_path)), str(tmp_path / "out"))
    assert [p.name for p in (tmp_path / "out/staging").glob("batch_id=*")] == ["batch_id=0"]


def test_streams_read_a_folder_of_part_files_in_batches(spark, sf0001, tmp_path, monkeypatch):
    """Three part files arrive in three batches, the oldest admissions last, so most rows are late."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    rows = spark.read.parquet(f"{sf0001}/admission_rows.parquet")
    rows.repartitionByRange(3, F.desc("run_date")).write.parquet(str(tmp_path / "admission_rows.parquet"))
    spark.read.parquet(f"{sf0001}/department_rows.parquet").write.parquet(str(tmp_path / "department_rows.parquet"))
    root = str(tmp_path)
    flags = ["admission_id", "patient_id", "admission_date", "readmission_flag"]
    assert bag(streams.stream_readmission_flags(spark, root), flags) == bag(marts.fact_admissions(spark, sf0001), flags)
    assert streams.stream_admission_ingest(spark, root).count() == marts.clean_admissions(spark, sf0001).count()
    counts = streams.stream_daily_admission_counts(spark, root)
    assert counts.agg(F.sum("admissions")).first()[0] == marts.clean_admissions(spark, sf0001).count()
    census = ["department_id", "department_name", "census_date", "occupied_beds"]
    assert bag(streams.stream_department_census(spark, root), census) == bag(reports.department_occupancy(spark, sf0001), census)


def test_flags_go_on_after_a_restart(spark, sf0001, tmp_path, monkeypatch):
    """A stream stopped after two files goes on with a third one, of late rows, and rewrites only what that touches."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    source, late, out = str(tmp_path / "admission_rows.parquet"), str(tmp_path / "late"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{sf0001}/admission_rows.parquet")
    few = (F.col("source_file").contains("site-001")) & (F.dayofmonth("run_date") < 8)
    rows.where(~few | few.isNull()).repartition(2).write.parquet(source)
    rows.where(few).coalesce(1).write.parquet(late)
    streams.readmission_flags(streams.admission_stream(spark, str(tmp_path)), out)
    batches = spark.read.parquet(f"{out}/readmission_days").groupBy("batch_id").count().count()
    spark.read.parquet(late).write.mode("append").parquet(source)
    streams.readmission_flags(streams.admission_stream(spark, str(tmp_path)), out)
    flags = ["admission_id", "patient_id", "admission_date", "readmission_flag"]
    assert bag(streams.current_flags(spark, out), flags) == bag(marts.fact_admissions(spark, sf0001), flags)
    changed = spark.read.parquet(f"{out}/readmission_days").where(F.col("batch_id") >= batches)
    touched = spark.read.parquet(f"{out}/admissions").where(F.col("batch_id") >= batches)
    assert 0 < changed.count() <= 2 * touched.select("patient_id", "admission_date").distinct().count()


def test_flags_clean_each_row_once_and_keep_their_state_in_tables(spark, sf0001, tmp_path):
    streams.readmission_flags(streams.admission_stream(spark, sf0001), str(tmp_path))
    assert [p.name for p in tmp_path.glob("_checkpoint*")] == ["_checkpoint_flags"]
    assert not (tmp_path / "_checkpoint_flags/state").exists()


def test_flags_look_back_exactly_thirty_days_across_periods(spark, tmp_path):
    """Two admissions of a patient, 29 to 32 days apart, from every day of a period on, before and after 1970."""
    firsts = [dt.date(1969, 11, 1) + dt.timedelta(i) for i in range(140)]
    rows = [(f"{k}", f"{first}/{gap}", first + dt.timedelta(k * gap))
            for first in firsts for gap in (0, 1, 29, 30, 31, 32, 63, 64, 65, 94) for k in (0, 1)]
    admissions = spark.createDataFrame(rows, "admission_id string, patient_id string, admission_date date")
    for batch in (0, 1):  # the earlier admission arrives last
        part = admissions.where(F.col("admission_id") == str(1 - batch))
        streams._write_batch(part, str(tmp_path), "admissions", batch)
        streams._write_batch(streams.admission_days(part), str(tmp_path), "readmission_days", batch)
    found = streams.current_flags(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert all(r.readmission_flag == (r.admission_id == "1" and int(r.patient_id.split("/")[1]) <= 30) for r in found)
