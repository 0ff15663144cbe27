"""Daily bed occupancy from admission stays.

A stay occupies one bed on each day d with admission_date <= d < discharge_date.
Exploding every stay into its days multiplies the fact by the mean stay; this
plan instead emits two events per stay (+1 on admission, -1 on discharge),
sums them per (department, day) with a partial aggregate, takes a running
sum over each department's distinct event days (bounded by the calendar),
and only then expands each constant-occupancy run into its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def department_occupancy(fact: DataFrame, key: str = "department_id") -> DataFrame:
    """Occupied beds per ``key`` and census day, for days with at least one bed."""
    stays = fact.where(F.col("length_of_stay") > 0).select(key, "admission_date", "discharge_date")
    events = stays.select(
        key,
        F.explode(F.array(
            F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select(key, F.col("e.day").alias("day"), F.col("e.delta").alias("delta"))
    per_day = events.groupBy(key, "day").agg(F.sum("delta").cast("bigint").alias("delta"))
    w = Window.partitionBy(key).orderBy("day")
    runs = per_day.select(
        key,
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("beds"),
        F.lead("day").over(w).alias("next_day"),
    ).where((F.col("beds") > 0) & F.col("next_day").isNotNull())
    return runs.select(
        key,
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("census_date"),
        F.col("beds").cast("bigint").alias("occupied_beds"),
    )
