"""The star schema, built from a folder of received-row tables.

Every function takes the SparkSession and the folder holding the tables and
returns a lazy DataFrame. Only the few patients with a large share of all
admissions, such as the placeholder for unknown ones, are looked for at once.
Run-date filters are applied at the scan, before cleaning, so they prune
Parquet row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.entities import ADMISSIONS, FACT_COLUMNS
from wardbook.functions.text import strip_text
from wardbook.operators import cleansing, dimensions
from wardbook.operators.readmission import PART, annotate_sequence, flag_readmissions
from wardbook.operators.skew import HeavyKeys, heavy_keys, join_spread
from wardbook.sources.tables import filter_run_dates, read_received, read_table


def tagged_admissions(spark: SparkSession, root: str, run_dates: Iterable | None = None,
                      first: str | None = None, last: str | None = None) -> DataFrame:
    return cleansing.tag_admissions(read_received(spark, root, "admissions", run_dates, first, last))


def clean_admissions(spark: SparkSession, root: str, ingested_at=None, run_dates: Iterable | None = None,
                     first: str | None = None, last: str | None = None, with_flag: bool = True) -> DataFrame:
    """Typed admission rows with lineage, rejects left out, repeats kept."""
    raw = read_received(spark, root, "admissions", run_dates, first, last)
    if not with_flag:
        raw = raw.drop("readmission_flag")
    return cleansing.clean_admissions(raw, ingested_at, with_flag=with_flag)


def dead_letter_admissions(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    """Rejected admission rows, unchanged, with the reason."""
    return cleansing.dead_letter_admissions(read_received(spark, root, "admissions", run_dates))


def clean_entity(spark: SparkSession, root: str, entity: str, run_dates: Iterable | None = None) -> DataFrame:
    """Cleaned rows of one dimension entity (patients, doctors, departments, treatments)."""
    return cleansing.CLEANERS[entity](read_received(spark, root, entity, run_dates))


def clean_patients(spark: SparkSession, root: str) -> DataFrame:
    return clean_entity(spark, root, "patients")


def clean_doctors(spark: SparkSession, root: str) -> DataFrame:
    return clean_entity(spark, root, "doctors")


def clean_departments(spark: SparkSession, root: str) -> DataFrame:
    return clean_entity(spark, root, "departments")


def clean_treatments(spark: SparkSession, root: str) -> DataFrame:
    return clean_entity(spark, root, "treatments")


def dim_patients(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    return dimensions.dim_patients(clean_entity(spark, root, "patients", run_dates))


def dim_doctors(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    return dimensions.dim_doctors(clean_entity(spark, root, "doctors", run_dates))


def dim_departments(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    return dimensions.dim_departments(clean_entity(spark, root, "departments", run_dates))


def dim_treatments(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    return dimensions.dim_treatments(clean_entity(spark, root, "treatments", run_dates))


def heavy_patients(spark: SparkSession, root: str, run_dates: Iterable | None = None,
                   first: str | None = None, last: str | None = None, suffix: str = "") -> HeavyKeys:
    """The patients with a large share of the received admissions, such as the placeholder for unknown ones.

    ``suffix`` is added to their IDs.
    """
    received = filter_run_dates(read_table(spark, root, ADMISSIONS.table), run_dates, first, last)
    return heavy_keys(received.select(F.concat(strip_text("patient_id"), F.lit(suffix)).alias("patient_id")))


def admissions_of(spark: SparkSession, root: str, patients: HeavyKeys, run_dates: Iterable | None = None,
                  first: str | None = None, last: str | None = None) -> DataFrame:
    """Cleaned admissions of some patients; only their rows are cleaned."""
    raw = read_received(spark, root, "admissions", run_dates, first, last).drop("readmission_flag")
    return cleansing.clean_admissions(raw.where(strip_text("patient_id").isin(*patients.parts)), with_flag=False)


def fact_from_clean(clean: DataFrame, with_run_date: bool = False) -> DataFrame:
    """The admission fact from cleaned rows: flags recomputed, lineage dropped (but for the run date, if asked)."""
    return flag_readmissions(clean).select(*FACT_COLUMNS, *(["run_date"] if with_run_date else []))


def fact_admissions(spark: SparkSession, root: str, ingested_at=None, run_dates: Iterable | None = None,
                    first: str | None = None, last: str | None = None) -> DataFrame:
    """One row per valid admission row, with the 30-day readmission flag from history."""
    run_dates = None if run_dates is None else list(run_dates)
    clean = clean_admissions(spark, root, ingested_at, run_dates, first, last, with_flag=False).drop("ingested_at")
    heavy = heavy_patients(spark, root, run_dates, first, last)
    flagged = flag_readmissions(clean, heavy=heavy, heavy_rows=admissions_of(spark, root, heavy, run_dates, first, last))
    # One value for the whole run, so it is added after the rows have moved.
    return flagged.withColumn("ingested_at", cleansing.run_stamp(ingested_at)).select(*FACT_COLUMNS)


def fact_without_flags(spark: SparkSession, root: str, ingested_at=None) -> DataFrame:
    """The fact's rows and columns except ``readmission_flag``, without sequencing.

    The fact has exactly one row per valid admission row, so reports that do
    not read the recomputed flag take these rows and skip the sequencing
    shuffles (the optimizer cannot drop them itself: it cannot tell that the
    join back to admission days keeps one row per row).
    """
    clean = clean_admissions(spark, root, ingested_at, with_flag=False)
    return clean.select(*[c for c in FACT_COLUMNS if c != "readmission_flag"])


def sequenced_admissions(spark: SparkSession, root: str, heavy: HeavyKeys | None = None) -> DataFrame:
    """Fact rows with lineage and the sequence facts of ``annotate_sequence``."""
    heavy = heavy_patients(spark, root) if heavy is None else heavy
    return annotate_sequence(clean_admissions(spark, root, with_flag=False), heavy=heavy,
                             heavy_rows=admissions_of(spark, root, heavy))


def backfill_run_dates(spark: SparkSession, root: str, first: str | None = None, last: str | None = None,
                       ingested_at=None) -> DataFrame:
    """The fact rebuilt over an inclusive run-date range in one computation.

    Readmission look-back spans every date in the range; rows outside it play
    no part. With no bounds it equals the full fact.
    """
    return fact_admissions(spark, root, ingested_at, first=first, last=last)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its patient, doctor, department and treatment attributes."""
    heavy = heavy_patients(spark, root)
    return star_join_frames(
        sequenced_admissions(spark, root, heavy).select(*FACT_COLUMNS, PART),
        dim_patients(spark, root),
        dim_doctors(spark, root),
        dim_departments(spark, root),
        dim_treatments(spark, root),
        heavy,
    )


def star_join_frames(fact: DataFrame, patients: DataFrame, doctors: DataFrame, departments: DataFrame,
                     treatments: DataFrame, heavy_patients: HeavyKeys = HeavyKeys({})) -> DataFrame:
    """Left-join the fact to de-duplicated dimensions; the fact's row count is unchanged.

    The patient dimension grows with the data and is never forced into a
    broadcast; rows of heavy patients, such as the placeholder for unknown
    ones, are spread over many tasks. A fact that still has the parts of its
    sequencing stays grouped as it is. Other joins are left to adaptive execution. Small dimensions are
    broadcast by the optimizer when their measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    doc = doctors.select("doctor_id", F.col("name").alias("doctor_name"), "specialization")
    return (
        join_spread(fact, patients, "patient_id", heavy_patients, PART if PART in fact.columns else None)
        .join(doc, "doctor_id", "left")
        .join(departments, "department_id", "left")
        .join(treatments, "treatment_id", "left")
        .select(
            *FACT_COLUMNS, "age", "gender", "city", "age_band", "doctor_name", "specialization",
            "department_name", "treatment_name", "treatment_cost", "cost_band",
        )
    )
