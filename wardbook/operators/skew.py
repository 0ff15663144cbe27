"""Joins in which a few keys hold a large share of all rows.

A frequency sketch finds the heaviest keys in one pass, with memory that does
not grow with the data. Rows of such a key are dealt over many join keys
(the key and a number), and the other side's row is repeated for each number.
So no task gets all rows of a heavy key, whatever the session's settings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_KEYS = 100
TRACKED = 10_000
HEAVY_SHARE = 0.01
ROWS_PER_TASK = 500_000  # so that a task can sort its rows in memory


@dataclass(frozen=True)
class HeavyKeys:
    """Keys with at least HEAVY_SHARE of the rows, and over how many tasks each is spread.

    `tasks` is the number of tasks that all rows need; 0 leaves it to the session's settings.
    """

    parts: dict[str, int]
    tasks: int = 0


def tasks_needed(spark: SparkSession, rows: int) -> int:
    """How many tasks can hold this many rows in memory; 0 if the session's usual number can."""
    needed = -(-rows // ROWS_PER_TASK)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else 0


def heavy_keys(keys: DataFrame, share: float = HEAVY_SHARE) -> HeavyKeys:
    """The values of the only column of keys that hold at least `share` of its rows.

    At most MOST_KEYS are returned; with a share of 0.01 or more no others can exist.
    """
    column = keys.columns[0]
    found = keys.agg(F.count(F.lit(1)).alias("rows"), F.call_function("approx_top_k", F.col(column), F.lit(MOST_KEYS), F.lit(TRACKED)).alias("top")).first()
    needed = tasks_needed(keys.sparkSession, found["rows"])
    tasks = needed or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return HeavyKeys({item["item"]: max(2, round(4 * tasks * item["count"] / found["rows"]))
                      for item in found["top"] or [] if item["item"] is not None and item["count"] >= share * found["rows"]},
                     needed)


def _parts(column: str, heavy: HeavyKeys) -> Column:
    """Over how many parts the rows of a key are dealt: 1 for all but heavy ones."""
    if not heavy.parts:
        return F.lit(1)
    return F.coalesce(F.create_map(*[F.lit(v) for pair in heavy.parts.items() for v in pair])[F.col(column)], F.lit(1))


def part_of(column: str, heavy: HeavyKeys, number: Column) -> Column:
    """The part of its key that a row belongs to; rows of a key with the same number stay together."""
    return F.pmod(number, _parts(column, heavy)).cast("int")


def join_spread(rows: DataFrame, attributes: DataFrame, column: str, heavy: HeavyKeys, part: str | None = None) -> DataFrame:
    """`rows` left-joined with `attributes` (one row per key), with the rows of heavy keys spread over many tasks.

    `part` names a column of `rows` made by `part_of`. Rows already grouped by key and part are not moved again.
    """
    if part is None:
        if not heavy.parts:
            return rows.join(attributes, column, "left")
        part = "part"
        while part in rows.columns or part in attributes.columns:
            part += "_"
        rows = rows.withColumn(part, part_of(column, heavy, F.xxhash64(*[c for c in rows.columns if c != column])))
    repeated = attributes.withColumn(part, F.explode(F.sequence(F.lit(0), _parts(column, heavy) - 1)))
    return rows.join(repeated, [column, part], "left").drop(part)
