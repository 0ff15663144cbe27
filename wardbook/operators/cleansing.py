"""Row cleaners for the five received entities.

Each cleaner is one ``select`` of native expressions over the whole table:
no shuffle, no Python per row. Admissions are tagged with a reject reason in
the same pass, and the valid and rejected sides are two filters of that one
tagged DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.entities import ADMISSIONS, LINEAGE, REQUIRED_ADMISSION_FIELDS
from wardbook.functions import (
    DATE_FORMATS,
    capitalize_first,
    clean_name,
    coerce_double,
    coerce_integer,
    parse_flag,
    strip_or_null,
    strip_text,
)
from wardbook.functions.dates import parse_stripped_date

MISSING_FIELDS = "missing_fields"
INVALID_DATE = "invalid_date"
MALFORMED = "malformed"

CLEAN_ADMISSION_COLUMNS = (
    "admission_id", "patient_id", "doctor_id", "department_id", "treatment_id",
    "admission_date", "discharge_date", "length_of_stay", "readmission_flag", "ingested_at",
    *LINEAGE,
)
DEAD_LETTER_COLUMNS = (*ADMISSIONS.columns, "reject_reason", *LINEAGE)


def run_stamp(ingested_at: dt.datetime | str | None = None) -> Column:
    """One load timestamp for a whole run: the given value, else the query start time."""
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")


def fill_absent(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add columns the input lacks, with their defaults; present columns are kept as they are."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def tag_admissions(raw: DataFrame, formats: Sequence = DATE_FORMATS) -> DataFrame:
    """Parse admission dates and add ``reject_reason`` (NULL for valid rows).

    A row is ``missing_fields`` when a required field is absent from the input
    or either raw date is NULL, else ``invalid_date`` when either date does not
    parse. IDs never reject a row.
    """
    absent = [c for c in REQUIRED_ADMISSION_FIELDS if c not in raw.columns]
    df = fill_absent(raw, {c: F.lit(None).cast("string") for c in ADMISSIONS.columns})
    # Strip each date once; the format readings below all reuse the result.
    df = df.withColumns({
        "_adm_s": strip_or_null("admission_date"),
        "_dis_s": strip_or_null("discharge_date"),
    })
    df = df.withColumns({
        "_adm": parse_stripped_date(F.col("_adm_s"), formats),
        "_dis": parse_stripped_date(F.col("_dis_s"), formats),
    })
    missing = F.lit(bool(absent)) | F.col("admission_date").isNull() | F.col("discharge_date").isNull()
    reason = (
        F.when(missing, F.lit(MISSING_FIELDS))
        .when(F.col("_adm").isNull() | F.col("_dis").isNull(), F.lit(INVALID_DATE))
    )
    return df.withColumn("reject_reason", reason).drop("_adm_s", "_dis_s")


def _clean_admission_projection(ingested_at, with_flag: bool = True) -> list[Column]:
    flag = [parse_flag("readmission_flag").alias("readmission_flag")] if with_flag else []
    return [
        strip_text("admission_id").alias("admission_id"),
        strip_text("patient_id").alias("patient_id"),
        strip_text("doctor_id").alias("doctor_id"),
        strip_text("department_id").alias("department_id"),
        strip_text("treatment_id").alias("treatment_id"),
        F.col("_adm").alias("admission_date"),
        F.col("_dis").alias("discharge_date"),
        F.greatest(F.datediff("_dis", "_adm"), F.lit(0)).cast("bigint").alias("length_of_stay"),
        *flag,
        run_stamp(ingested_at).alias("ingested_at"),
    ]


def _route(tagged: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """Rows where ``keep`` holds, projected to ``columns``.

    The parsed dates and the reason become an array of zero or one struct that
    a generator unpacks. A plain filter on ``reject_reason`` would be pushed
    below the projection that parses the dates, so the parsing would run once
    in the filter and again in the projection; routing through the generator
    parses once. The other fields stay outside it, so a job reads and cleans
    only those that it uses.
    """
    parsed = ["_adm", "_dis", "reject_reason"]
    empty = F.array().cast("array<struct<_adm:date,_dis:date,reject_reason:string>>")
    found = F.inline(F.when(keep, F.array(F.struct(*parsed))).otherwise(empty))
    return tagged.select(*[c for c in tagged.columns if c not in parsed], found).select(*columns)


def valid_admissions(tagged: DataFrame, ingested_at=None, with_flag: bool = True) -> DataFrame:
    """The loadable side of tagged admissions, as typed rows with lineage.

    ``with_flag=False`` leaves out the sender's readmission flag, for jobs that
    recompute it.
    """
    return _route(
        tagged, F.col("reject_reason").isNull(),
        [*_clean_admission_projection(ingested_at, with_flag), *[F.col(c) for c in LINEAGE]],
    )


def rejected_admissions(tagged: DataFrame) -> DataFrame:
    """The rejected side of tagged admissions: raw fields unchanged, with the reason."""
    return _route(tagged, F.col("reject_reason").isNotNull(), [F.col(c) for c in DEAD_LETTER_COLUMNS])


def clean_admissions(raw: DataFrame, ingested_at=None, formats: Sequence = DATE_FORMATS,
                     with_flag: bool = True) -> DataFrame:
    """Typed admission rows for every row that is not rejected; repeats are kept."""
    return valid_admissions(tag_admissions(raw, formats), ingested_at, with_flag)


def dead_letter_admissions(raw: DataFrame, formats: Sequence = DATE_FORMATS) -> DataFrame:
    """Every admission row that cannot be loaded, unchanged, with its reject reason."""
    return rejected_admissions(tag_admissions(raw, formats))


def clean_patients(raw: DataFrame) -> DataFrame:
    """Typed patient rows; never rejects. Absent gender or city default to ``Unknown``."""
    df = fill_absent(raw, {"age": F.lit(None).cast("string"),
                           "gender": F.lit("Unknown"), "city": F.lit("Unknown")})
    return df.select(
        strip_text("patient_id").alias("patient_id"),
        coerce_integer("age").alias("age"),
        capitalize_first(strip_text("gender")).alias("gender"),
        clean_name("city").alias("city"),
        *LINEAGE,
    )


def clean_doctors(raw: DataFrame) -> DataFrame:
    """Tidy doctor rows; never rejects. An absent specialization defaults to ``General``."""
    df = fill_absent(raw, {"name": F.lit(""), "specialization": F.lit("General")})
    return df.select(
        strip_text("doctor_id").alias("doctor_id"),
        clean_name("name").alias("name"),
        clean_name("specialization").alias("specialization"),
        *LINEAGE,
    )


def clean_departments(raw: DataFrame) -> DataFrame:
    """Tidy department rows; never rejects."""
    df = fill_absent(raw, {"department_name": F.lit("")})
    return df.select(
        strip_text("department_id").alias("department_id"),
        clean_name("department_name").alias("department_name"),
        *LINEAGE,
    )


def clean_treatments(raw: DataFrame) -> DataFrame:
    """Typed treatment rows; never rejects. Unreadable costs become 0.0."""
    df = fill_absent(raw, {"treatment_name": F.lit(""), "treatment_cost": F.lit(None).cast("string")})
    return df.select(
        strip_text("treatment_id").alias("treatment_id"),
        clean_name("treatment_name").alias("treatment_name"),
        coerce_double("treatment_cost").alias("treatment_cost"),
        *LINEAGE,
    )


CLEANERS = {
    "patients": clean_patients,
    "doctors": clean_doctors,
    "departments": clean_departments,
    "treatments": clean_treatments,
}
