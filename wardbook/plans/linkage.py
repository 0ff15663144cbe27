"""People registered under several patient IDs.

Two registrations belong to one person if they share the birth date and the
given name, and also the family name or the phone number: names change at
marriage and phones with a move, seldom both between two visits. A shared
family name and phone alone is a household, and twins differ in their given
names. Unknown people (no name, or the birth date 1900-01-01) match nobody.

Registrations that agree meet at a common key, so no pairs are formed however
many share it. Connected IDs are one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.entities import PLACEHOLDER_PATIENT_IDS
from wardbook.functions.text import strip_text
from wardbook.operators.graph import components_by_shared_key
from wardbook.operators.readmission import READMISSION_DAYS
from wardbook.plans import merging
from wardbook.session import checkpoint_root
from wardbook.sources.tables import read_table

UNKNOWN_BIRTH_DATE = "1900-01-01"
UNKNOWN_NAME = "unknown"


def _spoken(name: str) -> Column:
    """A name without case and surrounding space, NULL if it says nothing."""
    plain = F.lower(strip_text(name))
    return F.when(~plain.isin("", UNKNOWN_NAME), plain)


def link_registrations(registrations: DataFrame) -> DataFrame:
    """Every patient ID that shares its person with another: patient_id, person_id (the smallest) and patient_ids (how many)."""
    digits = F.regexp_replace("phone", r"\D", "")
    known = registrations.select(
        strip_text("patient_id").alias("patient_id"), "birth_date", _spoken("given_name").alias("given"),
        F.array(F.concat(F.lit("name "), _spoken("family_name")), F.concat(F.lit("phone "), F.when(digits != "", digits))).alias("also"),
    ).where(~F.col("patient_id").isin(*PLACEHOLDER_PATIENT_IDS) & F.col("given").isNotNull()
            & (F.col("birth_date") != F.lit(UNKNOWN_BIRTH_DATE).cast("date")))
    checkpoint_root(registrations.sparkSession)
    shared = known.withColumn("also", F.explode("also")).where(F.col("also").isNotNull())
    people = components_by_shared_key(shared.select(F.col("patient_id").alias("node"), F.struct("birth_date", "given", "also").alias("shared")))
    return people.where("component_size > 1").select(
        F.col("node").alias("patient_id"), F.col("component").alias("person_id"), F.col("component_size").alias("patient_ids"))


def patient_record_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Patient IDs under which one person was registered more than once."""
    return link_registrations(read_table(spark, root, "patient_registrations"))


def readmissions_across_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    """Admissions within 30 days of another one of the same person under a different patient ID, which no flag shows."""
    # Only people with several IDs can have such an admission, so the shared placeholder plays no part.
    people = patient_record_linkage(spark, root).select("patient_id", "person_id")
    rows = merging.latest_admissions(spark, root).join(people, "patient_id")
    own = Window.partitionBy("patient_id").orderBy("admission_date", "admission_id")
    person = Window.partitionBy("person_id").orderBy("admission_date", "admission_id")
    own_gap = F.datediff("admission_date", F.lag("admission_date").over(own))
    gap = F.datediff("admission_date", F.lag("admission_date").over(person)).cast("bigint")
    return rows.select(
        "admission_id", "patient_id", "person_id", "department_id", "admission_date",
        F.lag("admission_id").over(person).alias("previous_admission_id"),
        F.lag("patient_id").over(person).alias("previous_patient_id"), gap.alias("gap_days"),
        F.coalesce(own_gap <= READMISSION_DAYS, F.lit(False)).alias("flagged"),
    ).where(~F.col("flagged") & (F.col("gap_days") <= READMISSION_DAYS)).drop("flagged")
