"""Quality-check jobs over the five marts built from a folder of received rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.entities import ACCEPTED_GENDERS, ADMISSIONS
from wardbook.operators import quality
from wardbook.operators.skew import tasks_needed
from wardbook.plans import marts as m
from wardbook.session import checkpoint_root
from wardbook.sources.tables import read_table

FACT_FOREIGN_KEYS = (
    ("patient_id", "dim_patients"),
    ("doctor_id", "dim_doctors"),
    ("department_id", "dim_departments"),
    ("treatment_id", "dim_treatments"),
)


def build_marts(spark: SparkSession, root: str, run_dates: Iterable | None = None,
                ingested_at=None) -> dict[str, DataFrame]:
    """The fact and four dimensions, optionally from a subset of run dates.

    No check reads the recomputed readmission flag, so the fact's rows are
    taken without sequencing. They are checkpointed: checks read them several
    times (uniqueness, four relationships, row-wise counts), and one
    materialisation in the shared checkpoint folder is cheaper than
    re-cleaning each time.
    """
    checkpoint_root(spark)
    fact = m.clean_admissions(spark, root, ingested_at, run_dates, with_flag=False)
    return {
        "fact_admissions": fact.drop("run_date", "source_file", "line_no").checkpoint(),
        "dim_patients": m.dim_patients(spark, root, run_dates),
        "dim_doctors": m.dim_doctors(spark, root, run_dates),
        "dim_departments": m.dim_departments(spark, root, run_dates),
        "dim_treatments": m.dim_treatments(spark, root, run_dates),
    }


def fact_tasks(spark: SparkSession, root: str) -> int:
    """How many tasks the keys of the fact need; the received rows are counted from the files' footers."""
    return tasks_needed(spark, read_table(spark, root, ADMISSIONS.table).count())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 22 declared checks on the five marts, with failures and status."""
    return quality.quality_report(build_marts(spark, root), fact_tasks=fact_tasks(spark, root))


def check_unique_keys_from(marts: Mapping[str, DataFrame], fact_tasks: int = 0) -> DataFrame:
    parts = [
        quality.duplicated_keys(marts[table], key, fact_tasks if table == "fact_admissions" else 0).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "key_value", "occurrences"
        )
        for table, key in quality.MART_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every declared-unique key value occurring more than once."""
    return check_unique_keys_from(build_marts(spark, root), fact_tasks(spark, root))


def check_not_null_from(marts: Mapping[str, DataFrame]) -> DataFrame:
    checks = [c for c in quality.DECLARED_CHECKS if c.kind == "not_null"]
    return quality.quality_report(marts, checks).select(
        "table_name", "column_name", F.col("failures").alias("null_rows")
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of each declared not-null mart column."""
    return check_not_null_from(build_marts(spark, root))


def check_relationships_from(marts: Mapping[str, DataFrame]) -> DataFrame:
    fact = marts["fact_admissions"]
    parts = []
    for column, parent in FACT_FOREIGN_KEYS:
        parts.append(
            quality.orphans(fact, column, marts[parent]).select(
                "admission_id", "admission_date", F.lit(column).alias("column_name"),
                F.col(column).alias("key_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose patient, doctor, department or treatment has no dimension row."""
    return check_relationships_from(build_marts(spark, root))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dangling reference value: fact rows pointing at it and their admission-date span."""
    return check_relationships(spark, root).groupBy("column_name", "key_value").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("admission_date").alias("first_admission_date"),
        F.max("admission_date").alias("last_admission_date"),
    )


def check_accepted_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender values of the patient dimension outside the accepted set, with patient counts."""
    patients = m.dim_patients(spark, root)
    return quality.outside_values(patients, "gender", ACCEPTED_GENDERS).select(
        "gender", F.col("rows").alias("patients")
    )


def check_nonnegative_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a negative stay and treatment rows with a negative cost."""
    fact = m.fact_without_flags(spark, root)
    treatments = m.dim_treatments(spark, root)
    stays = fact.where(F.col("length_of_stay") < 0).select(
        F.lit("fact_admissions").alias("table_name"), F.lit("length_of_stay").alias("column_name"),
        F.col("admission_id").alias("row_key"), F.col("length_of_stay").cast("double").alias("value"),
    )
    costs = treatments.where(F.col("treatment_cost") < 0).select(
        F.lit("dim_treatments").alias("table_name"), F.lit("treatment_cost").alias("column_name"),
        F.col("treatment_id").alias("row_key"), F.col("treatment_cost").alias("value"),
    )
    return stays.unionByName(costs)
