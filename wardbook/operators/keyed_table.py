"""A stored table with one row per key, into which run dates are merged.

Parquet has no row-level merge, so the table is divided by a hash of the key
and a merge rewrites only the parts whose keys it changes. Keys that differ in
their last characters only share a part: IDs given out one after the other,
such as those of one day, touch few parts.

A row keeps, per run date on which its key was received, the number of rows
and the last one. Merging a date again replaces what that date had added, so
it changes nothing, and dates may come in any order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import sinks
from wardbook.entities import LINEAGE
from wardbook.session import work_dir

PARTS = 64
TOGETHER = 4  # last characters that do not matter for a key's part


def _part(key: str, parts: int) -> Column:
    stem = F.substr(key, F.lit(1), F.greatest(F.length(key) - TOGETHER, F.lit(0)))
    return F.pmod(F.xxhash64(stem), F.lit(parts)).cast("int")


def merge_run_dates(received: DataFrame, root: str, name: str, key: str, values: Iterable[str],
                    run_dates: Iterable[str] | None = None, parts: int = PARTS) -> list[int]:
    """Merge received rows (key, lineage and values) of some run dates, or of all, into the table; the parts rewritten.

    `parts` must stay the same for the life of a table. A stop before the last
    step leaves the table as it was.
    """
    spark = received.sparkSession
    # Rows move once: a piece holds all rows of its keys and belongs to one part of the table.
    pieces = max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // parts)
    place = ["part", "piece", key]
    placed = received.select(key, *LINEAGE, *values).withColumns({
        "part": _part(key, parts), "piece": F.pmod(F.xxhash64(key, F.lit(1)), F.lit(pieces))}).repartition("part", "piece")
    days = placed.groupBy(*place, "run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct(*LINEAGE, *values)).alias("last"))
    new = days.groupBy(*place).agg(F.collect_list(F.struct("run_date", "rows", "last")).alias("receipts")).drop("piece")
    if not sinks.table_exists(spark, root, name):
        new.select("part", key, "receipts").sortWithinPartitions("part", key).write.partitionBy("part").parquet(
            f"{root.rstrip('/')}/{name}")
        return sorted(r.part for r in sinks.read_table(spark, root, name).select("part").distinct().collect())
    path = work_dir(spark, f"merge_{name}")
    new.write.parquet(f"{path}/received")
    new = spark.read.parquet(f"{path}/received")
    old = sinks.read_table(spark, root, name)
    again = F.lit(True) if run_dates is None else F.col("receipt.run_date").isin(*[F.lit(d).cast("date") for d in run_dates])
    kept = old.select("part", key, F.explode("receipts").alias("receipt"))
    touched = new.select("part").union(kept.where(again).select("part")).distinct()
    touched = [r.part for r in touched.collect()]  # at most `parts` numbers
    merged = kept.where(F.col("part").isin(touched) & ~again).select("part", key, "receipt").union(
        new.select("part", key, F.explode("receipts")))
    new = merged.groupBy("part", key).agg(F.collect_list("receipt").alias("receipts"))
    new.select("part", key, "receipts").write.parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    sinks.write_partitions(merged, root, name, ["part"], [key])
    written = {r.part for r in merged.select("part").distinct().collect()}
    sinks.clear_partitions(spark, merged, root, name, "part", sorted({*touched} - written))
    return sorted(written.union(touched))


def merged_rows(spark: SparkSession, root: str, name: str, key: str, values: Iterable[str]) -> DataFrame:
    """One row per key: the values last received, versions (rows received), first_run_date and last_run_date."""
    receipts = F.array_sort("receipts")
    last = F.array_max(F.transform("receipts", lambda r: r["last"]))
    rows = F.aggregate("receipts", F.lit(0).cast("bigint"), lambda n, r: n + r["rows"])
    return sinks.read_table(spark, root, name).select(
        key, last.alias("last"), rows.alias("versions"), receipts[0]["run_date"].alias("first_run_date"),
        F.element_at(receipts, -1)["run_date"].alias("last_run_date"),
    ).select(key, *[F.col(f"last.{c}").alias(c) for c in values], "versions", "first_run_date", "last_run_date")
