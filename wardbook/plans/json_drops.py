"""Loading arriving JSON files into staging and the star schema.

A drop is checked before anything is written and refused whole if a CSV header
in it lacks a column. Records are cleaned like those of CSV files; what can't
be read or loaded becomes a dead letter. Output has the layout of ``plans.loading``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.entities import ADMISSIONS, PATIENTS, REQUIRED_ADMISSION_FIELDS
from wardbook.operators import cleansing
from wardbook.plans import loading
from wardbook.session import checkpoint_root, work_dir
from wardbook.sources import inbox
from wardbook.sources.folders import list_drop_files, read_drop_lines
from wardbook.sources.tables import read_table

FILES = {"admissions.jsonl": ADMISSIONS.name, "patients.json": PATIENTS.name}


def json_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed JSON file with its entity and whether it may be loaded (``loaded`` or ``refused``)."""
    name = inbox.file_name(F.col("file_path"))
    named = files.where(name.isin(*FILES)).select(
        "file_path", "run_date", inbox.drop_folder(F.col("file_path")).alias("drop_path"),
        F.when(name == "patients.json", PATIENTS.name).otherwise(ADMISSIONS.name).alias("entity"))
    drops = inbox.validate_drops(files, lines).select("drop_path", "passed")
    return named.join(drops, "drop_path", "left").select(
        "file_path", "run_date", "entity", F.when(F.col("passed"), "loaded").otherwise("refused").alias("status"))


def tag_json_admissions(records: DataFrame) -> DataFrame:
    """Admissions with parsed dates and a ``reject_reason``; a record that lacks a required key misses fields."""
    required = F.array(*[F.lit(c) for c in REQUIRED_ADMISSION_FIELDS])
    reason = (F.when(F.col("malformed"), cleansing.MALFORMED)
              .when(F.arrays_overlap("absent", required), cleansing.MISSING_FIELDS).otherwise(F.col("reject_reason")))
    return cleansing.tag_admissions(records).withColumn("reject_reason", reason)


def clean_json_patients(records: DataFrame) -> DataFrame:
    """Typed patients; gender and city are ``Unknown`` where a record has no such key, and blank where it is null."""
    filled = {c: F.when(F.array_contains("absent", c), "Unknown").otherwise(F.col(c)) for c in ("gender", "city")}
    return cleansing.clean_patients(records.where(~F.col("malformed")).withColumns(filled))


def load_json_drops_into(spark: SparkSession, files: DataFrame, lines: DataFrame, out: str,
                         ingested_at=None) -> DataFrame:
    """Load the JSON files of all listed drops into ``out``, replacing its tables; one report row per file."""
    checkpoint_root(spark)
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    manifest = json_manifest(files, lines).checkpoint()
    chosen = manifest.where(F.col("status") == "loaded").select("file_path", "run_date", "entity")

    def received(entity: str, read, number: str) -> DataFrame:
        own = chosen.where(F.col("entity") == entity).drop("entity")
        records = read(lines.join(own, "file_path", "left_semi"), entity).join(own, "file_path")
        return records.withColumnsRenamed({"file_path": "source_file", number: "line_no"}).withColumn(
            "line_no", F.col("line_no").cast("bigint"))

    admissions = tag_json_admissions(received(ADMISSIONS.name, inbox.json_line_records, "line_no"))
    patients = received(PATIENTS.name, inbox.json_array_records, "element_no")
    unread = patients.where("malformed").withColumn("reject_reason", F.lit(cleansing.MALFORMED))
    rejects = cleansing.rejected_admissions(admissions).unionByName(
        unread.select("patient_id", "reject_reason", "run_date", "source_file", "line_no"), allowMissingColumns=True)
    loading.write_dead_letters(spark, rejects, out)
    loading.write_staging(cleansing.valid_admissions(admissions, stamp), out, ADMISSIONS.name)
    loading.write_staging(clean_json_patients(patients), out, PATIENTS.name)
    loading.build_marts_from_staging(spark, out, ("fact_admissions", "dim_patients"))
    # Every record went to exactly one of these tables, so the files needn't be read again to count them.
    written = loading.dead_letters(spark, out).select("source_file", F.lit(1).alias("rejected"))
    for entity in FILES.values():
        written = written.union(loading.staged(spark, out, entity).select("source_file", F.lit(0)))
    counts = written.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count("rejected").alias("rows_read"), F.count_if(F.col("rejected") == 0).alias("rows_loaded"),
        F.count_if(F.col("rejected") == 1).alias("rows_rejected"))
    return manifest.join(counts, "file_path", "left").select(
        *manifest.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]])


def load_json_folder(spark: SparkSession, inbox_root: str, out: str, ingested_at=None) -> DataFrame:
    """Load the JSON files of drop folders on a file system (``<root>/<site>/<run_date>/``)."""
    return load_json_drops_into(spark, list_drop_files(spark, inbox_root), read_drop_lines(spark, inbox_root), out,
                                ingested_at)


def load_json_drops(spark: SparkSession, root: str) -> DataFrame:
    """Load the recorded inbox's JSON files under a fresh folder and report what became of each file."""
    return load_json_drops_into(spark, read_table(spark, root, "inbox_files"), read_table(spark, root, "inbox_lines"),
                                work_dir(spark, "load_json_drops"))
