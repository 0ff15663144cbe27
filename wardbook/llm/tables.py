"""Small helpers shared by the corpus operators: tables kept on shared storage, and graph components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import work_dir

FILTER_BITS = 1 << 25  # in half a million rows of 64 at most, whatever the number of keys


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write the rows to the shared work folder and read them back.

    Later steps then start from files that outlive any executor, and Spark
    plans their joins from the files' real size.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (a, b): rows (node, label), label the smallest node reached.

    Each round takes the smallest label among a node's neighbours, then
    follows that label's own label, so the rounds grow with the logarithm of
    the longest path. It ends when no label changes.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    both = stored(both.where("a <> b").distinct(), "component_edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lowered = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("label", "near").alias("low"), F.col("label").alias("before"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("further"))
        after = stored(lowered.join(jump, "low").select(
            "node", F.least("low", "further").alias("label"), "before"), "labels")
        labels = after.select("node", "label")
        if after.where("label <> before").isEmpty():
            return labels


def star_edges(stars: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the same nodes as the pairs (centre a, member b), but with one edge per member.

    A member that belongs to many stars is linked to its smallest centre only,
    and its other centres to that one.
    """
    own = stars.groupBy("b").agg(F.array_sort(F.collect_set("a")).alias("centres"))
    first = F.col("centres")[0]
    return own.select(F.inline(F.transform(F.array_append("centres", F.col("b")), lambda n: F.struct(
        first.alias("a"), n.alias("b"))))).where("a <> b").distinct()


def _split_by_filter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose value may be among the keys, and rows whose value isn't.

    One bit stands for each hash value, and the bits that are set are
    broadcast. The more keys there are, the more other values may pass, so an
    exact join has to follow.
    """
    word, bits = "word", "bits"
    while {word, bits} & {*rows.columns}:
        word, bits = word + "_", bits + "_"
    place = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS))
    bit = (place % 64).cast("int")
    at = F.floor(place / 64)
    words = keys.select(at.alias(word), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias(bits))
    words = words.groupBy(word).agg(F.bit_or(bits).alias(bits))
    marked = rows.withColumn(word, at).join(F.broadcast(words), word, "left")
    possible = F.coalesce(F.call_function("shiftright", F.col(bits), bit).bitwiseAND(1) == 1, F.lit(False))
    return marked.where(possible).select(rows.columns), marked.where(~possible).select(rows.columns)


def rows_with(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose value is among the keys (one column, of the same name and type in both).

    For few keys and wide rows: only rows that pass a small filter are shuffled.
    """
    return _split_by_filter(rows, keys)[0].join(keys, keys.columns[0], "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose value is not among the keys; only rows that might have to go are shuffled."""
    possible, others = _split_by_filter(rows, keys)
    return others.unionByName(possible.join(keys, keys.columns[0], "left_anti"))
