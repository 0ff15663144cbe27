"""Loading arriving CSV files into staging and the star schema.

A drop is checked before anything is written and refused whole if a header
lacks a column. Fields bind by position, so a file whose columns stand in
another order is refused alone. Output has the layout of ``plans.loading``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import sinks
from wardbook.entities import ENTITIES
from wardbook.plans import loading
from wardbook.session import checkpoint_root, work_dir
from wardbook.sources import inbox
from wardbook.sources.folders import list_drop_files, read_drop_lines
from wardbook.sources.tables import read_table


def csv_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed entity CSV file with its entity and whether it may be loaded (``loaded`` or ``refused``)."""
    named = files.where(inbox.file_name(F.col("file_path")).isin(*[f"{e.name}.csv" for e in ENTITIES])).select(
        "file_path", "run_date", inbox.drop_folder(F.col("file_path")).alias("drop_path"),
        F.regexp_extract("file_path", r"([^/]*)[.]csv$", 1).alias("entity"))
    drops = inbox.validate_drops(files, lines).select("drop_path", "passed")
    headers = inbox.validate_headers(files, lines).select("file_path", "in_order")
    fit = F.coalesce(F.col("passed") & F.col("in_order"), F.lit(False))
    return named.join(drops, "drop_path", "left").join(headers, "file_path", "left").select(
        "file_path", "run_date", "entity", F.when(fit, "loaded").otherwise("refused").alias("status"))


def load_csv_drops_into(spark: SparkSession, files: DataFrame, lines: DataFrame, out: str,
                        ingested_at=None) -> DataFrame:
    """Load the CSV files of all listed drops into ``out``, replacing its tables; one report row per file."""
    checkpoint_root(spark)
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    manifest = csv_manifest(files, lines).checkpoint()
    counts = []
    for e in ENTITIES:
        chosen = manifest.where((F.col("status") == "loaded") & (F.col("entity") == e.name))
        raw = inbox.csv_records(lines.join(chosen, "file_path", "left_semi"), e.name).join(
            chosen.select("file_path", "run_date"), "file_path").withColumnRenamed("file_path", "source_file")
        loading.write_entity(spark, e.name, raw, out, stamp)
        counts.append(raw.select("source_file", F.lit("rows_read").alias("kind")))
        counts.append(loading.staged(spark, out, e.name).select("source_file", F.lit("rows_loaded")))
    counts.append(loading.dead_letters(spark, out).select("source_file", F.lit("rows_rejected")))
    loading.build_marts_from_staging(spark, out)
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.union(c)
    kinds = ("rows_read", "rows_loaded", "rows_rejected")
    per_file = rows.groupBy(F.col("source_file").alias("file_path")).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    return manifest.join(per_file, "file_path", "left").select(
        *manifest.columns, *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])


def load_csv_folder(spark: SparkSession, inbox_root: str, out: str, ingested_at=None) -> DataFrame:
    """Load the CSV files of drop folders on a file system (``<root>/<site>/<run_date>/``)."""
    return load_csv_drops_into(spark, list_drop_files(spark, inbox_root), read_drop_lines(spark, inbox_root), out,
                               ingested_at)


def load_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    """Load the recorded inbox's CSV files under a fresh folder and report what became of each file."""
    return load_csv_drops_into(spark, read_table(spark, root, "inbox_files"), read_table(spark, root, "inbox_lines"),
                               work_dir(spark, "load_csv_drops"))
