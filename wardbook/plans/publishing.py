"""The five marts, published together as one version.

A publication writes all five tables to a new folder and then creates one
empty marker file that names it. Readers use the version of the last marker.
Creating an empty file either happens or doesn't, on every file system, so no
reader ever mixes old and new tables, and a failure before it leaves the last
version in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import sinks
from wardbook.entities import FACT_COLUMNS
from wardbook.plans import marts
from wardbook.session import work_dir

MARTS = ("fact_admissions", "dim_patients", "dim_doctors", "dim_departments", "dim_treatments")
PUBLISHED = "published"


def _markers(spark: SparkSession, out: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/{PUBLISHED}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def published_version(spark: SparkSession, out: str) -> str | None:
    """The version that readers use now, None before the first publication."""
    files, path = _markers(spark, out)
    return max((f.getPath().getName() for f in files.listStatus(path)), default=None) if files.exists(path) else None


def read_mart(spark: SparkSession, out: str, name: str, version: str | None = None) -> DataFrame:
    """A mart of the published version, or of an earlier one; pass the same version to read several together."""
    table = sinks.read_table(spark, out, f"versions/{version or published_version(spark, out)}/{name}")
    return table.select(*FACT_COLUMNS) if name == "fact_admissions" else table


def publish_into(spark: SparkSession, root: str, out: str, run_dates: Iterable | None = None) -> DataFrame:
    """Build the marts from the rows of the given run dates (default all) and publish them; rows per mart as now read."""
    last = published_version(spark, out)
    version = f"{int(last.split('-')[0]) + 1 if last else 1:010}-{uuid.uuid4().hex}"
    folder = f"versions/{version}"
    run_dates = None if run_dates is None else list(run_dates)
    sinks.write_fact(marts.fact_admissions(spark, root, run_dates=run_dates), out, f"{folder}/fact_admissions")
    for name in MARTS[1:]:
        sinks.write_table(getattr(marts, name)(spark, root, run_dates), out, f"{folder}/{name}")
    files, path = _markers(spark, out)
    files.mkdirs(path)
    files.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(path, version))
    counts = [read_mart(spark, out, name, version).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(version).alias("version"), "rows") for name in MARTS]
    result = counts[0]
    for count in counts[1:]:
        result = result.union(count)
    return result


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts of all run dates to a folder of its own; one row per mart."""
    return publish_into(spark, root, work_dir(spark, "publish_marts"))
