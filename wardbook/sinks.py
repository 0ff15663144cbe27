"""Writers for staging, mart, dead-letter and audit tables (Parquet).

Partitioned tables are written with dynamic partition overwrite, so a load
replaces exactly the partitions it produces and leaves the others alone.
Large tables are range-partitioned on their clustering keys before the
write: each task then writes a contiguous, sorted slice, and no single task
has to hold a whole month or run date.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_RECORDS_PER_FILE = 5_000_000


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write a whole table, replacing it (or appending with ``mode='append'``)."""
    path = _path(root, name)
    df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
    return path


def write_partitions(df: DataFrame, root: str, name: str, partition_by: Iterable[str],
                     cluster_by: Iterable[str] = (), replace: str = "found") -> str:
    """Write a partitioned table.

    ``replace='found'`` replaces the partitions present in ``df`` and leaves
    the others, ``'all'`` replaces the whole table, ``'none'`` adds rows.
    """
    parts = list(partition_by)
    order = [*parts, *cluster_by]
    path = _path(root, name)
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static" if replace == "all" else "dynamic")
    try:
        (
            df.repartitionByRange(*[F.col(c) for c in order])
            .sortWithinPartitions(*order)
            .write.mode("append" if replace == "none" else "overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*parts)
            .parquet(path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return path


def clear_partitions(spark: SparkSession, df_schema_source: DataFrame, root: str, name: str,
                     column: str, values: Iterable) -> None:
    """Replace the given partitions with empty ones (for dates that produced no rows).

    Each listed partition folder is overwritten by Spark with an empty
    DataFrame of the table's schema, so stale rows from an earlier load go
    away even when the new load has none for that partition.
    """
    empty = df_schema_source.limit(0).drop(column)
    for value in values:
        empty.write.mode("overwrite").parquet(f"{_path(root, name)}/{column}={value}")


def write_text_files(lines: DataFrame, root: str) -> DataFrame:
    """Write each ``path``'s lines, ordered by ``line_no``, as one text file of that name under ``root``.

    A path whose only line is NULL gives an empty file. A file appears, or replaces its earlier copy, when it
    is complete, so a repeated task does no harm. Lines are streamed, whatever the size of a file. Returns
    ``path`` and ``lines`` per file; every action on that DataFrame writes the files again.
    """
    uri = re.sub(r"^file:/+", "file:///", root.rstrip("/"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(uri)
        rows = (row for b in batches for row in zip(b["path"].to_pylist(), b["line"].to_pylist()))
        for path, group in groupby(rows, itemgetter(0)):
            folder, _, name = f"{base}/{path}".rpartition("/")
            target.create_dir(folder, recursive=True)
            unfinished, written = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
            with target.open_output_stream(unfinished, buffer_size=1 << 20) as out:
                for _, line in group:
                    if line is not None:
                        out.write(line.encode() + b"\n")
                        written += 1
            target.move(unfinished, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [path], "lines": [written]})

    ordered = lines.select("path", "line_no", "line").repartition("path").sortWithinPartitions("path", "line_no")
    return ordered.mapInArrow(write, "path string, lines bigint")


def write_fact(fact: DataFrame, root: str, name: str = "fact_admissions", replace: str = "all") -> str:
    """The admission fact, partitioned by admission month and clustered by department then doctor."""
    with_month = fact.withColumn("admission_month", F.trunc("admission_date", "month"))
    return write_partitions(with_month, root, name, ["admission_month"], ["department_id", "doctor_id"], replace)


def read_table(spark: SparkSession, root: str, name: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read a table. With a schema, one that was never written, or holds no files, is empty."""
    if schema is None:
        return spark.read.parquet(_path(root, name))
    if not table_exists(spark, root, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the table folder exists (checked through the Hadoop file system)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(_path(root, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def existing_partitions(spark: SparkSession, root: str, name: str, column: str) -> list[str]:
    """Values of the partition folders ``column=value`` present under a table."""
    if not table_exists(spark, root, name):
        return []
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(_path(root, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(path):
        n = status.getPath().getName()
        if status.isDirectory() and n.startswith(prefix):
            out.append(n[len(prefix):])
    return out
