"""The five received entities: file names, raw columns, keys and typed schemas.

This registry is the single place where column order and keys are spelled
out; readers, cleaners, header checks and the star schema all take them
from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Lineage columns carried by every received-row table.
LINEAGE = ("run_date", "source_file", "line_no")


@dataclass(frozen=True)
class Entity:
    name: str           # entity name, also the CSV file stem: admissions, patients, ...
    table: str          # received-row table name
    key: str            # natural key column
    columns: tuple[str, ...]    # raw columns, in positional order
    optional: tuple[str, ...] = ()  # trailing columns a header may omit

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.optional)

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(c, StringType()) for c in self.columns])


ADMISSIONS = Entity(
    "admissions",
    "admission_rows",
    "admission_id",
    ("admission_id", "patient_id", "doctor_id", "department_id", "treatment_id",
     "admission_date", "discharge_date", "readmission_flag"),
    optional=("readmission_flag",),
)
PATIENTS = Entity("patients", "patient_rows", "patient_id", ("patient_id", "age", "gender", "city"))
DOCTORS = Entity("doctors", "doctor_rows", "doctor_id", ("doctor_id", "name", "specialization"))
DEPARTMENTS = Entity("departments", "department_rows", "department_id", ("department_id", "department_name"))
TREATMENTS = Entity(
    "treatments", "treatment_rows", "treatment_id", ("treatment_id", "treatment_name", "treatment_cost")
)

# Order matters: a file path is labelled with the first entity name it contains.
ENTITIES: tuple[Entity, ...] = (ADMISSIONS, PATIENTS, DOCTORS, DEPARTMENTS, TREATMENTS)
BY_NAME = {e.name: e for e in ENTITIES}

# Admission fields whose absence rejects a row.
REQUIRED_ADMISSION_FIELDS = ADMISSIONS.columns[:7]

FACT_COLUMNS = (
    "admission_id", "patient_id", "doctor_id", "department_id", "treatment_id",
    "admission_date", "discharge_date", "length_of_stay", "readmission_flag", "ingested_at",
)

FACT_SCHEMA = StructType([
    StructField("admission_id", StringType()),
    StructField("patient_id", StringType()),
    StructField("doctor_id", StringType()),
    StructField("department_id", StringType()),
    StructField("treatment_id", StringType()),
    StructField("admission_date", DateType()),
    StructField("discharge_date", DateType()),
    StructField("length_of_stay", LongType()),
    StructField("readmission_flag", BooleanType()),
    StructField("ingested_at", TimestampType()),
])

DIM_SCHEMAS = {
    "dim_patients": StructType([
        StructField("patient_id", StringType()), StructField("age", LongType()),
        StructField("gender", StringType()), StructField("city", StringType()),
        StructField("age_band", StringType()),
    ]),
    "dim_doctors": StructType([
        StructField("doctor_id", StringType()), StructField("name", StringType()),
        StructField("specialization", StringType()),
    ]),
    "dim_departments": StructType([
        StructField("department_id", StringType()), StructField("department_name", StringType()),
    ]),
    "dim_treatments": StructType([
        StructField("treatment_id", StringType()), StructField("treatment_name", StringType()),
        StructField("treatment_cost", DoubleType()), StructField("cost_band", StringType()),
    ]),
}

# Accepted gender values in the patient dimension.
ACCEPTED_GENDERS = ("Male", "Female", "Other", "Unknown")

# Shared placeholder ID for unidentified patients, and the blank ID; graph
# and network jobs ignore both by default because they are not one person.
PLACEHOLDER_PATIENT_IDS = ("", "PAT-0000000000")
