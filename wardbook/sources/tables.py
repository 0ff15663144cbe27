"""Readers for the received-row tables and the inbox listing.

Each table is one Parquet dataset under a root folder. Readers select only
the columns a job needs, so the scan's ``ReadSchema`` stays narrow, and
filters on ``run_date`` reach the scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.entities import BY_NAME, LINEAGE


SCAN_TASKS = "spark.wardbook.scanTasks"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_received(
    spark: SparkSession,
    root: str,
    entity: str,
    run_dates: Iterable | None = None,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Read one entity's received rows (raw strings plus lineage).

    ``run_dates`` restricts to a set of drop days; ``first``/``last`` to an
    inclusive range. Both filters are pushed to the Parquet scan.
    """
    e = BY_NAME[entity]
    df = read_table(spark, root, e.table).select(*e.columns, *LINEAGE)
    return spread(filter_run_dates(df, run_dates, first, last))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as the session's SCAN_TASKS setting says; without it, leave them.

    Only local sessions set it: a small file with one or two row groups would
    leave most of their cores idle. On a cluster the scan's own splits do.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks), "source_file", "line_no") if tasks else df


def filter_run_dates(
    df: DataFrame, run_dates: Iterable | None = None, first: str | None = None, last: str | None = None
) -> DataFrame:
    if run_dates is not None:
        dates = [F.lit(d).cast("date") for d in run_dates]
        df = df.where(F.col("run_date").isin(*dates)) if dates else df.where(F.lit(False))
    if first is not None:
        df = df.where(F.col("run_date") >= F.lit(first).cast("date"))
    if last is not None:
        df = df.where(F.col("run_date") <= F.lit(last).cast("date"))
    return df
