"""Structured Streaming jobs over arriving admission rows.

Every job reads a stream of raw admission rows, cleans each micro-batch with
the same expressions as the batch jobs, and writes through ``foreachBatch``
into tables under an output folder. Each micro-batch writes its own
``batch_id=<n>`` partition with overwrite, so a batch replayed after a
failure replaces its earlier attempt instead of duplicating it; together
with the stream checkpoint this makes restarts lose and repeat nothing.

Aggregating jobs use Spark's streaming state (update mode, no watermark:
rows hundreds of days late still count); their result tables keep, per key,
the value from the latest batch that updated it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook import sinks
from wardbook.entities import ADMISSIONS, LINEAGE
from wardbook.operators import cleansing
from wardbook.operators.readmission import READMISSION_DAYS
from wardbook.operators.skew import tasks_needed
from wardbook.plans import marts
from wardbook.session import work_dir
from wardbook.sources.tables import table_path

BATCH = "batch_id"
BATCH_BYTES = 1 << 30  # of files in one batch
PERIOD_DAYS = 64  # the bits of a long; longer than the look-back, so that a day matters to two periods at most


def admission_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Received admission rows as a stream of the files of the ``admission_rows`` table under ``root``.

    A batch takes files of BATCH_BYTES together, so that small files don't
    each cost the fixed time of a batch; or ``files_per_trigger`` of them.
    """
    path = table_path(root, ADMISSIONS.table)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option(*(("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)))
        # A file source takes a table in a single file only if the path is a pattern.
        .parquet(f"{path[:-1]}[{path[-1]}]")
        .select(*ADMISSIONS.columns, *LINEAGE)
    )


def _write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    sinks.write_table(df, out, f"{name}/{BATCH}={batch_id}")


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest(stream: DataFrame, out: str) -> StreamingQuery:
    """Clean arriving rows per batch: valid rows to ``staging``, rejects to ``dead_letters``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = cleansing.tag_admissions(batch)
        _write_batch(cleansing.valid_admissions(tagged), out, "staging", batch_id)
        _write_batch(cleansing.rejected_admissions(tagged), out, "dead_letters", batch_id)

    return _run(stream, handle, f"{out}/_checkpoint_ingest")


def _upsert_updates(stream_agg: DataFrame, out: str, name: str) -> StreamingQuery:
    """Write each batch's updated aggregate rows; the table keeps every batch's updates."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, name, batch_id)

    query = (
        stream_agg.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint_{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _latest_updates(spark: SparkSession, out: str, name: str, keys: list[str]) -> DataFrame:
    updates = sinks.read_table(spark, out, name)
    w = F.max(F.struct(BATCH, *[c for c in updates.columns if c not in keys and c != BATCH]))
    latest = updates.groupBy(*keys).agg(w.alias("_u"))
    return latest.select(*keys, "_u.*").drop(BATCH)


def _period(day: Column) -> Column:
    return F.shiftright(F.unix_date(day), 6)


def _shift(name: str, bits: Column, by: Column | int) -> Column:
    return F.call_function(name, bits, F.lit(by) if isinstance(by, int) else by)


def admission_days(admissions: DataFrame) -> DataFrame:
    """Per patient and period, the admission days in it (``days``) and in the period before (``earlier``).

    Both are the bits of a number, one for each day of a period, so the state
    of a patient and period has the same small size however many rows a
    patient has. Of the period before, only days that the next one may look
    back to count. States of several batches are combined by ``or``.
    """
    day = F.col("admission_date")
    bit = _shift("shiftleft", F.lit(1).cast("long"), F.unix_date(day).bitwiseAND(PERIOD_DAYS - 1))
    none = F.lit(0).cast("long")
    own = F.struct(_period(day).alias("period"), bit.alias("days"), none.alias("earlier"))
    after = F.struct((_period(day) + 1).alias("period"), none.alias("days"), bit.alias("earlier"))
    looked_back_to = _period(F.date_add(day, READMISSION_DAYS)) > _period(day)
    seen_by = F.when(looked_back_to, F.array(own, after)).otherwise(F.array(own))
    return _merged_days(admissions.select("patient_id", F.inline(seen_by)))


def _merged_days(days: DataFrame) -> DataFrame:
    return days.groupBy("patient_id", "period").agg(F.bit_or("days").alias("days"), F.bit_or("earlier").alias("earlier"))


def _readmitted(day: Column) -> Column:
    """Whether one of the 30 days before is an admission day too, by the state of the patient and period."""
    at = F.unix_date(day).bitwiseAND(PERIOD_DAYS - 1)
    # The 64 days before, the last of them as the highest bit.
    before = _shift("shiftleft", _shift("shiftleft", F.col("days"), PERIOD_DAYS - 1 - at), 1).bitwiseOR(
        _shift("shiftrightunsigned", F.col("earlier"), at))
    return _shift("shiftrightunsigned", before, PERIOD_DAYS - READMISSION_DAYS) != 0


def readmission_flags(stream: DataFrame, out: str) -> StreamingQuery:
    """Keep 30-day readmission flags current as rows arrive, late ones included.

    Each batch cleans its rows once and appends them to ``admissions``, and
    the admission days of its patients to ``readmission_days``. That table is
    the state: it outlives a restart, needs no memory between batches, and a
    late row changes the flags of rows stored before it.
    """
    spark = stream.sparkSession
    valid = cleansing.clean_admissions(stream).select("admission_id", "patient_id", "admission_date", *LINEAGE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, "admissions", batch_id)
        rows = sinks.read_table(spark, out, f"admissions/{BATCH}={batch_id}", valid.schema)
        _write_batch(admission_days(rows), out, "readmission_days", batch_id)

    return _run(valid, handle, f"{out}/_checkpoint_flags")


def current_flags(spark: SparkSession, out: str) -> DataFrame:
    """All admissions received so far with their flags.

    On each day all rows of a patient but the first follow another one; the
    first is a readmission if its day is.
    """
    rows = sinks.read_table(spark, out, "admissions").select("admission_id", "patient_id", "admission_date")
    rows = rows.withColumn("period", _period(F.col("admission_date")))
    days = sinks.read_table(spark, out, "readmission_days").drop(BATCH)
    tasks = tasks_needed(spark, rows.count())
    if tasks:
        rows, days = (df.repartition(tasks, "patient_id", "period") for df in (rows, days))
    same_day = Window.partitionBy("patient_id", "period", "admission_date").orderBy("admission_id")
    flagged = rows.join(_merged_days(days), ["patient_id", "period"]).withColumn("place", F.row_number().over(same_day))
    return flagged.select("admission_id", "patient_id", "admission_date",
                          ((F.col("place") > 1) | _readmitted(F.col("admission_date"))).alias("readmission_flag"))


def daily_admission_counts(stream: DataFrame, out: str) -> StreamingQuery:
    """Streaming count of valid admissions per department and admission day (event time)."""
    valid = cleansing.clean_admissions(stream)
    counts = valid.groupBy("department_id", "admission_date").agg(F.count(F.lit(1)).alias("admissions"))
    return _upsert_updates(counts, out, "daily_counts")


def current_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    return _latest_updates(spark, out, "daily_counts", ["department_id", "admission_date"])


def census_deltas(stream: DataFrame, out: str) -> StreamingQuery:
    """Streaming net bed changes per department and day: +1 on admission, -1 on discharge."""
    valid = cleansing.clean_admissions(stream).where(F.col("length_of_stay") > 0)
    events = valid.select(
        "department_id",
        F.explode(F.array(
            F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select("department_id", "e.day", "e.delta")
    sums = events.groupBy("department_id", "day").agg(F.sum("delta").cast("bigint").alias("delta"))
    return _upsert_updates(sums, out, "census_deltas")


def current_census(spark: SparkSession, out: str, departments: DataFrame) -> DataFrame:
    """Occupied beds per department and day from the latest net changes."""
    deltas = _latest_updates(spark, out, "census_deltas", ["department_id", "day"])
    w = Window.partitionBy("department_id").orderBy("day")
    runs = deltas.select(
        "department_id", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("beds"),
        F.lead("day").over(w).alias("next_day"),
    ).where((F.col("beds") > 0) & F.col("next_day").isNotNull())
    census = runs.select(
        "department_id", F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("census_date"),
        F.col("beds").cast("bigint").alias("occupied_beds"),
    )
    return census.join(departments, "department_id", "left").select(
        "department_id", "department_name", "census_date", "occupied_beds"
    )


# ---------------------------------------------------------------- jobs over a table folder

def stream_admission_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest stream over the arriving rows to completion; return the staged rows."""
    out = work_dir(spark, "stream_admission_ingest")
    ingest(admission_stream(spark, root), out)
    return sinks.read_table(spark, out, "staging").drop(BATCH)


def stream_readmission_flags(spark: SparkSession, root: str) -> DataFrame:
    """Run the flag-maintaining stream to completion; return the current flags."""
    out = work_dir(spark, "stream_readmission_flags")
    readmission_flags(admission_stream(spark, root), out)
    return current_flags(spark, out)


def stream_daily_admission_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the event-time counting stream to completion; return the current counts."""
    out = work_dir(spark, "stream_daily_admission_counts")
    daily_admission_counts(admission_stream(spark, root), out)
    return current_daily_counts(spark, out)


def stream_department_census(spark: SparkSession, root: str) -> DataFrame:
    """Run the census stream to completion; return occupied beds per department and day."""
    out = work_dir(spark, "stream_department_census")
    census_deltas(admission_stream(spark, root), out)
    return current_census(spark, out, marts.dim_departments(spark, root))

