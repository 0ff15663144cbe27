"""Patient admission sequences: readmission flags, gaps, episodes, next-row labels.

The rule: order each patient's rows by admission date, then admission ID; a
row is a readmission when the row just before it is at most ``window_days``
earlier. The obvious plan is a ``lag`` window partitioned by patient, but one
patient ID (the shared placeholder for unidentified patients) can hold a
large share of all rows, and a window puts every row of a key into one task.

Here the rows move once, grouped by patient and part. All rows of a patient
make up one part, but for patients with a large share of all rows: their
admission days are dealt over many parts. What such a patient's day needs to
know of other days comes from a small table of these patients' distinct days,
which the calendar bounds however many rows they have. The number of tasks
grows with the rows, so that each sorts its share in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.entities import LINEAGE
from wardbook.operators.skew import HeavyKeys, heavy_keys, part_of

READMISSION_DAYS = 30

PART = "_part"

_PATIENT = "patient_id"
_DAY = "admission_date"


def _heavy_days(rows: DataFrame, heavy: HeavyKeys, window_days: int) -> DataFrame:
    """The distinct admission days of heavy patients, with what came before and after each."""
    days = rows.where(F.col(_PATIENT).isin(*heavy.parts)).groupBy(_PATIENT, _DAY).agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy(_PATIENT).orderBy(_DAY)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.datediff(F.col(_DAY), F.lag(_DAY).over(by_day))
    return days.withColumn("_day_gap", gap).select(
        _PATIENT, _DAY, "_day_gap",
        F.datediff(F.lead(_DAY).over(by_day), F.col(_DAY)).alias("_day_next_gap"),
        F.sum(F.coalesce(F.col("_day_gap") > window_days, F.lit(True)).cast("int")).over(so_far).alias("_day_episode"),
        (F.sum("_n").over(so_far) - F.col("_n")).alias("_day_earlier"),
    )


def annotate_sequence(rows: DataFrame, window_days: int = READMISSION_DAYS, heavy: HeavyKeys | None = None,
                      heavy_rows: DataFrame | None = None) -> DataFrame:
    """Add per-row sequence facts to admission rows, keeping every row and copy.

    Added columns:
      - ``readmission_flag``: previous row of the patient is 0..window_days earlier;
      - ``gap_days``: days since the previous row (NULL for the patient's first);
      - ``episode_no``: 1-based episode, a new one starting at every non-readmission;
      - ``next_gap_days``: days to the patient's next row (NULL for the last);
      - ``earlier_rows``: the patient's rows on earlier admission days;
      - ``_part``: the part of the patient's rows that this one was grouped with.

    An existing ``readmission_flag`` column is replaced. The input needs
    ``patient_id``, ``admission_date`` and ``admission_id``. Ties on those
    break by arrival order (run_date, source_file, line_no) when present, then
    by the other columns; rows tied on all columns are interchangeable copies.

    ``heavy`` names the patients with a large share of the rows. Without it,
    they are looked for in the rows, which reads them once more. So does
    finding those patients' days, unless ``heavy_rows`` gives their rows.
    """
    base = rows.drop("readmission_flag")
    cols = base.columns
    lineage = [c for c in LINEAGE if c in cols]
    rest = [c for c in cols if c not in (_PATIENT, _DAY, "admission_id", *lineage)]
    # Rows received on the same line of the same file are copies, so with full
    # lineage the admission ID and lineage already order rows up to copies; a
    # narrow key lets jobs that need few columns move few.
    tiebreak = ["admission_id", *lineage] if len(lineage) == len(LINEAGE) else ["admission_id", *lineage, *rest]
    heavy = heavy_keys(base.select(_PATIENT)) if heavy is None else heavy

    in_order = Window.partitionBy(_PATIENT, PART).orderBy(_DAY, *tiebreak)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = base.withColumn(PART, part_of(_PATIENT, heavy, F.unix_date(_DAY)))
    if heavy.tasks:
        placed = placed.repartition(heavy.tasks, _PATIENT, PART)
    placed = placed.withColumns({
        "_prev": F.lag(_DAY).over(in_order), "_next": F.lead(_DAY).over(in_order), "_row": F.row_number().over(in_order)})
    gap, next_gap = F.datediff(F.col(_DAY), F.col("_prev")), F.datediff(F.col("_next"), F.col(_DAY))
    new_day = ~F.col("_prev").eqNullSafe(F.col(_DAY))
    if heavy.parts:
        days = _heavy_days(base if heavy_rows is None else heavy_rows, heavy, window_days)
        placed = placed.join(F.broadcast(days), [_PATIENT, _DAY], "left")
        is_heavy = F.col("_day_episode").isNotNull()
        gap = F.when(is_heavy & new_day, F.col("_day_gap")).otherwise(gap)
        next_gap = F.when(is_heavy & ~F.col("_next").eqNullSafe(F.col(_DAY)), F.col("_day_next_gap")).otherwise(next_gap)
    found = placed.withColumns({"_gap": gap, "_next_gap": next_gap})
    readmitted = F.coalesce(F.col("_gap") <= window_days, F.lit(False))
    episode = F.sum((~readmitted).cast("int")).over(so_far)
    earlier = F.max(F.when(new_day, F.col("_row") - 1)).over(so_far)
    if heavy.parts:
        episode, earlier = F.coalesce("_day_episode", episode), F.coalesce("_day_earlier", earlier)
    return found.select(
        *cols,
        readmitted.alias("readmission_flag"),
        F.col("_gap").cast("bigint").alias("gap_days"),
        episode.cast("int").alias("episode_no"),
        F.col("_next_gap").cast("bigint").alias("next_gap_days"),
        earlier.cast("bigint").alias("earlier_rows"),
        PART,
    )


def flag_readmissions(rows: DataFrame, window_days: int = READMISSION_DAYS, heavy: HeavyKeys | None = None,
                      heavy_rows: DataFrame | None = None) -> DataFrame:
    """Replace ``readmission_flag`` by the history-based 30-day rule, keeping column order."""
    out_cols = rows.columns if "readmission_flag" in rows.columns else [*rows.columns, "readmission_flag"]
    return annotate_sequence(rows, window_days, heavy, heavy_rows).select(*out_cols)
