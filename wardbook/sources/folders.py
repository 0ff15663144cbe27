"""Readers for drop folders on a file system: the listing and the lines of every file.

They turn a folder tree ``<root>/<site>/<run_date>/<file>`` into the two
tables the inbox jobs work on, so validation, parsing and landing run on real
files as they do on recorded listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _relative(path_col, root: str):
    """File paths relative to the folder above ``root``, so they read ``<root name>/<site>/<day>/<file>``."""
    base = root.rstrip("/").rsplit("/", 1)[0] + "/"
    return F.substr(F.regexp_replace(path_col, r"^file:(//)?", ""), F.lit(len(_strip_scheme(base)) + 1))


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def list_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: file_path, run_date (from its folder), size_bytes, modified_at.

    The listing comes from the Hadoop file system, as Spark's own file index
    lists a table's files: names, sizes and times only, no contents. Unlike
    the binary-file source it keeps zero-byte files and names starting with an
    underscore, which validation must see.
    """
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    entries = []
    it = fs.listFiles(base, True)
    while it.hasNext():
        status = it.next()
        entries.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    listing = spark.createDataFrame(entries, "path string, length bigint, mtime bigint")
    path = _relative(F.col("path"), root)
    return listing.select(
        path.alias("file_path"),
        F.to_date(F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1)).alias("run_date"),
        F.col("length").alias("size_bytes"),
        F.timestamp_millis("mtime").alias("modified_at"),
    )


def read_drop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every non-empty file under ``root``: file_path, line_no (from 1), line.

    Large files are read in splits by several tasks. A line's number is its
    place in its split plus the lines of the splits before it. Spark's line
    reader leaves out a byte-order mark at the start of a file.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    # Row ids rise by one inside a split, and Spark plans the splits of one reader alike in both uses below.
    lines = text.select(_relative(F.input_file_name(), root).alias("file_path"),
                        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"), "value")
    splits = lines.groupBy("file_path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file_path", "split"]).select(
        "file_path", (F.col("row") + F.col("shift") + 1).alias("line_no"), F.regexp_replace("value", r"\r\z", "").alias("line"))
