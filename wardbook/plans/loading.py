"""Load jobs: staging, dead letters, audit, marts, nightly run and restartable loads.

Layout under an output root ``out``:

- ``staging/<entity>``: typed cleaned rows with lineage, partitioned by run_date;
- ``dead_letters``: rejected admission rows with reasons, partitioned by run_date;
- ``audit``: one appended row per (load, run_date, entity): rows read, loaded, rejected;
- ``completed``: one appended row per run date whose load has finished;
- ``mart/<table>``: the fact (partitioned by admission month) and four dimensions.

Validation happens before any write. The completion record of a run date is
written last; a restart skips dates that have one and rewrites the others,
whose partial output the partition overwrite replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import sinks
from wardbook.entities import BY_NAME, ENTITIES, FACT_COLUMNS
from wardbook.operators import cleansing, dimensions, quality
from wardbook.plans import marts
from wardbook.session import checkpoint_root, work_dir
from wardbook.sources import inbox
from wardbook.sources.tables import read_received, read_table

STAGING = "staging"
DEAD_LETTERS = "dead_letters"
AUDIT = "audit"
COMPLETED = "completed"
MART = "mart"
# The five marts and the staging tables they are built from.
MARTS = {"fact_admissions": "admissions", "dim_patients": "patients", "dim_doctors": "doctors",
         "dim_departments": "departments", "dim_treatments": "treatments"}

AUDIT_COLUMNS = ("run_date", "entity", "rows_read", "rows_loaded", "rows_rejected")


def _staging(entity: str) -> str:
    return f"{STAGING}/{entity}"


def clean_rows(entity: str, raw: DataFrame, stamp=None) -> DataFrame:
    """An entity's typed rows as staging keeps them."""
    if entity == "admissions":
        return cleansing.valid_admissions(cleansing.tag_admissions(raw), stamp)
    return cleansing.CLEANERS[entity](raw)


def staged(spark: SparkSession, out: str, entity: str) -> DataFrame:
    """An entity's staging table; empty if nothing was loaded."""
    columns = ", ".join(f"{c} string" for c in BY_NAME[entity].columns)
    nothing = spark.createDataFrame([], f"{columns}, run_date date, source_file string, line_no bigint")
    return sinks.read_table(spark, out, _staging(entity), clean_rows(entity, nothing).schema)


def _dates_literal(run_dates: Iterable | None):
    return None if run_dates is None else sorted({str(d) for d in run_dates})


def load_entities(spark: SparkSession, root: str, out: str, run_dates: Iterable | None = None,
                  ingested_at=None, replace: str = "all", record_audit: bool = True) -> DataFrame:
    """Clean and write the five entities for a set of run dates; return per-date audit rows.

    ``replace='all'`` replaces each staging table as a whole; ``'dates'``
    replaces only the run-date partitions loaded, for date-by-date loads.
    Dead letters always replace the loaded dates' partitions, even for dates
    without rejects. Audit rows are appended last.
    """
    dates = _dates_literal(run_dates)
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for e in ENTITIES:
        write_entity(spark, e.name, read_received(spark, root, e.name, dates), out, stamp, dates, replace)
    audit = audit_counts(spark, root, out, dates)
    if record_audit:
        load_id = uuid.uuid4().hex
        sinks.write_table(
            audit.withColumns({"load_id": F.lit(load_id), "loaded_at": F.lit(stamp).cast("timestamp")}),
            out, AUDIT, mode="append",
        )
        finished = audit.select("run_date").distinct() if dates is None else spark.createDataFrame(
            [(dt.date.fromisoformat(d),) for d in dates], "run_date date")
        sinks.write_table(finished, out, COMPLETED, mode="append")
    return audit


def write_entity(spark: SparkSession, entity: str, raw: DataFrame, out: str, stamp, dates=None,
                 replace: str = "all") -> None:
    """Clean an entity's received rows into its staging table; rejected admissions become dead letters."""
    if entity == "admissions":
        write_dead_letters(spark, cleansing.rejected_admissions(cleansing.tag_admissions(raw)), out, dates)
    write_staging(clean_rows(entity, raw, stamp), out, entity, replace)


def write_staging(rows: DataFrame, out: str, entity: str, replace: str = "all") -> None:
    """Write typed rows to an entity's staging table, replacing all of it or only the run dates found."""
    sinks.write_partitions(rows, out, _staging(entity), ["run_date"],
                           ["source_file", "line_no"], "all" if replace == "all" else "found")


def dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """Where rejected admissions came from; empty if nothing was rejected."""
    return sinks.read_table(spark, out, DEAD_LETTERS, "run_date date, source_file string, line_no bigint")


def write_dead_letters(spark: SparkSession, rejects: DataFrame, out: str, dates=None) -> None:
    """Replace the dead letters of the given run dates (default all)."""
    sinks.write_partitions(rejects, out, DEAD_LETTERS, ["run_date"], ["source_file", "line_no"])
    # Dates loaded without rejects must not keep rejects from an earlier load.
    written = {str(r[0]) for r in rejects.select("run_date").distinct().collect()}
    stale = [
        d for d in sinks.existing_partitions(spark, out, DEAD_LETTERS, "run_date")
        if d not in written and (dates is None or d in dates)
    ]
    sinks.clear_partitions(spark, rejects, out, DEAD_LETTERS, "run_date", stale)


def audit_counts(spark: SparkSession, root: str, out: str, dates=None) -> DataFrame:
    """Rows read (source), loaded (staging) and rejected (dead letters) per run date and entity."""
    parts = []
    for e in ENTITIES:
        read = read_received(spark, root, e.name, dates).groupBy("run_date").agg(
            F.count(F.lit(1)).alias("rows_read")
        )
        loaded = sinks.read_table(spark, out, _staging(e.name), "run_date date")
        if dates is not None:
            loaded = loaded.where(F.col("run_date").isin(*[F.lit(d).cast("date") for d in dates]))
        loaded = loaded.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_loaded"))
        counts = read.join(loaded, "run_date", "left")
        if e.name == "admissions":
            dead = sinks.read_table(spark, out, DEAD_LETTERS, "run_date date")
            if dates is not None:
                dead = dead.where(F.col("run_date").isin(*[F.lit(d).cast("date") for d in dates]))
            counts = counts.join(
                dead.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_rejected")), "run_date", "left"
            )
        else:
            counts = counts.withColumn("rows_rejected", F.lit(0))
        parts.append(counts.select(
            "run_date", F.lit(e.name).alias("entity"), F.col("rows_read").cast("bigint").alias("rows_read"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        ))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def load_star_schema_into(spark: SparkSession, root: str, out: str, run_dates: Iterable | None = None,
                          ingested_at=None) -> DataFrame:
    """Load a set of run dates into ``out``; one row per entity with read/loaded/rejected counts."""
    load_entities(spark, root, out, run_dates, ingested_at, replace="all")
    counts = audit_counts(spark, root, out, _dates_literal(run_dates))
    columns = ("rows_read", "rows_loaded", "rows_rejected")
    nothing = spark.createDataFrame([(None, e.name, 0, 0, 0) for e in ENTITIES], counts.schema)
    return counts.union(nothing).groupBy("entity").agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


def build_marts_from_staging(spark: SparkSession, out: str, names: Iterable[str] = MARTS) -> dict[str, DataFrame]:
    """Rebuild and write the named marts (default all five) from the staging tables; return them read back."""
    result = {}
    for name in names:
        rows = staged(spark, out, MARTS[name])
        if name == "fact_admissions":
            built = marts.fact_from_clean(rows, with_run_date=True)
            sinks.write_fact(built, out, f"{MART}/{name}")
        else:
            built = getattr(dimensions, name)(rows)
            sinks.write_table(built, out, f"{MART}/{name}")
        result[name] = sinks.read_table(spark, out, f"{MART}/{name}", built.schema)
    if "fact_admissions" in result:
        result["fact_admissions"] = result["fact_admissions"].select(*FACT_COLUMNS)
    return result


def nightly_run_into(spark: SparkSession, root: str, out: str, run_date: str | dt.date) -> DataFrame:
    """Validate a night's drops, load its rows, rebuild the marts and return the 22 checks.

    When any drop of the date fails validation, or the date has no drop,
    nothing is written and the result is empty.
    """
    day = str(run_date)
    files = read_table(spark, root, "inbox_files").where(F.col("run_date") == F.lit(day).cast("date"))
    lines = read_table(spark, root, "inbox_lines")
    verdict = inbox.validate_drops(files, lines).agg(
        F.count(F.lit(1)).alias("drops"), F.count_if(~F.col("passed")).alias("failed")
    ).first()
    empty = spark.createDataFrame([], "table_name string, column_name string, check_name string, "
                                      "failures bigint, status string")
    if verdict["drops"] == 0 or verdict["failed"] > 0:
        return empty
    load_entities(spark, root, out, [day], replace="all")
    return quality.quality_report(build_marts_from_staging(spark, out))


def completed_dates(spark: SparkSession, out: str) -> set[str]:
    """Run dates whose load has finished."""
    return {str(r[0]) for r in sinks.read_table(spark, out, COMPLETED, "run_date date").distinct().collect()}


def resume_load(spark: SparkSession, root: str, out: str, run_dates: Sequence, batch_size: int = 1,
                ingested_at=None) -> DataFrame:
    """Load the listed run dates, skipping those already recorded as finished.

    Dates are loaded ``batch_size`` at a time; each batch replaces its own
    run-date partitions (discarding partial output of an interrupted
    attempt) and then records its audit rows. Returns the audit rows of the
    listed dates, each date once.
    """
    listed = sorted({str(d) for d in run_dates})
    done = completed_dates(spark, out)
    pending = [d for d in listed if d not in done]
    for i in range(0, len(pending), batch_size):
        load_entities(spark, root, out, pending[i:i + batch_size], ingested_at, replace="dates")
    audit = sinks.read_table(spark, out, AUDIT).where(
        F.col("run_date").isin(*[F.lit(d).cast("date") for d in listed])
    )
    # The latest record of a date and entity wins, should a date ever be recorded twice.
    latest = audit.groupBy("run_date", "entity").agg(
        F.max(F.struct("loaded_at", "load_id", "rows_read", "rows_loaded", "rows_rejected")).alias("a")
    )
    return latest.select("run_date", "entity", "a.rows_read", "a.rows_loaded", "a.rows_rejected")


# ---------------------------------------------------------------- jobs over a table folder
# Each job below writes under a fresh folder inside the session's shared
# checkpoint folder and returns its report as a DataFrame.

def load_star_schema(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    """Clean and load the received rows of a set of run dates (default all) and report counts."""
    return load_star_schema_into(spark, root, work_dir(spark, "load_star_schema"), run_dates)


def load_audit(spark: SparkSession, root: str, run_dates: Iterable | None = None) -> DataFrame:
    """Load the received rows and return the audit rows recorded for the load."""
    out = work_dir(spark, "load_audit")
    load_entities(spark, root, out, run_dates, replace="all")
    return sinks.read_table(spark, out, AUDIT).select(*AUDIT_COLUMNS)


def latest_drop_date(spark: SparkSession, root: str) -> dt.date | None:
    """The latest run date in the inbox listing (one scalar to the driver)."""
    return read_table(spark, root, "inbox_files").agg(F.max("run_date")).first()[0]


def nightly_run(spark: SparkSession, root: str, run_date: str | dt.date | None = None) -> DataFrame:
    """One night's job for a run date (default the latest drop date): validate, load, rebuild, check."""
    day = run_date or latest_drop_date(spark, root)
    return nightly_run_into(spark, root, work_dir(spark, "nightly_run"), day)


def backfill_into(spark: SparkSession, root: str, out: str, first: str | None = None,
                  last: str | None = None, ingested_at=None) -> DataFrame:
    """Rebuild the fact over an inclusive run-date range and write it to ``mart/fact_admissions``.

    The fact is computed in one pass over the range, so readmission look-back
    spans all of it. Every admission month that holds rows of the range, old
    or new, is rewritten with the new rows and the rows of other run dates.
    Returns the range's rows, read back.
    """
    checkpoint_root(spark)
    name = f"{MART}/fact_admissions"
    month = F.trunc("admission_date", "month").alias("admission_month")
    new = marts.fact_from_clean(marts.clean_admissions(spark, root, ingested_at, None, first, last, with_flag=False),
                                with_run_date=True)
    stored = sinks.read_table(spark, out, name, new.schema)
    in_range = F.lit(True)
    if first is not None:
        in_range &= F.col("run_date") >= F.lit(first).cast("date")
    if last is not None:
        in_range &= F.col("run_date") <= F.lit(last).cast("date")
    new = new.checkpoint()
    touched = new.select(month).union(stored.where(in_range).select(month)).distinct().checkpoint()
    others = stored.where(~in_range).withColumn("admission_month", F.trunc("admission_date", "month"))
    rows = new.unionByName(others.join(touched, "admission_month", "left_semi").drop("admission_month")).checkpoint()
    sinks.write_fact(rows, out, name, replace="found")
    emptied = touched.join(rows.select(month).distinct(), "admission_month", "left_anti").collect()
    sinks.clear_partitions(spark, rows.withColumn("admission_month", F.lit(None)), out, name, "admission_month",
                           [r[0] for r in emptied])
    return sinks.read_table(spark, out, name, new.schema).where(in_range).select(*FACT_COLUMNS)
