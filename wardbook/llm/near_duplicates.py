"""Near-duplicate documents, found with SetSketch registers and confirmed on full shingle sets.

A document is the set of its distinct n-word shingles. Its sketch holds, per
register, the truncated minimum of exponentially distributed hashes on an
exponentially spaced scale (SetSketch). Sketches of parts merge by taking the
larger register, and registers of similar sets are often equal, so:

1. documents with equal sets become one class;
2. classes that agree in all registers of a band meet in a bucket; two that
   meet alone are compared by the joint likelihood of their registers, and go
   on only if the wanted similarity is plausible;
3. buckets chain the classes into clusters; every link has both ends in one;
4. inside each cluster the full sets decide, in blocks of bounded size.

Nothing is capped. A cluster larger than a block is split; a few of its sets
go to every block, which joins the blocks' main groups, and what is then
still outside the main group is compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import components, rows_with, rows_without, star_edges, stored
from wardbook.llm.words import chunks, mix, shingles, split_words
from wardbook.sources.tables import read_table

REGISTERS = 196
BASE, RATE, TOP = 1.001, 20.0, 65535
MISSED = 1e-4
BLOCK_SHINGLES = 1 << 16
PIVOTS = 4

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 1 << 32, REGISTERS, np.uint64).astype(np.uint32)


def band_rows(threshold: float) -> int:
    """Registers per band: the most for which at most MISSED of the pairs at the threshold share no band."""
    return max([r for r in range(1, 17) if (1 - threshold**r) ** (REGISTERS // r) <= MISSED], default=1)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty run of hashes `bounds[i]:bounds[i + 1]`."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(bounds) - 1, REGISTERS), np.uint32)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(short * _FACTORS[i] + _SHIFTS[i], bounds[:-1])
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float,
              slack: float = 8.0) -> np.ndarray:
    """Whether a similarity of at least the threshold is plausible, from the registers' joint likelihood.

    With shares u and v of the two sizes and similarity J, a register is
    larger in the first sketch with probability p(u - vJ) and in the second
    with p(v - uJ). A pair is dropped if the best J above the threshold is
    less likely than the best J at all by a factor of more than exp(slack).
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    wanted = np.linspace(0, 1, 21)[None] * np.maximum(most - threshold, 0) + np.minimum(threshold, most)
    grid = np.concatenate([np.linspace(0, 1, 60)[None] * most, wanted], axis=1)

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    first, second = chance(u - v * grid), chance(v - u * grid)
    tiny = 1e-12
    fit = (more * np.log(first + tiny) + less * np.log(second + tiny)
           + (a.shape[1] - more - less) * np.log(np.maximum(1 - first - second, tiny)))
    return (most[:, 0] >= threshold - 1e-9) & (fit[:, 60:].max(1) >= fit.max(1) - slack)


def _sketch(shingle: int, rows: int):
    bands = REGISTERS // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                hashes, bounds = shingles(words.hashes(), words.bounds, shingle)
                sizes = np.zeros(part.num_rows, np.int64)
                nodes = np.zeros(part.num_rows, np.int64)
                filled = np.flatnonzero(np.diff(bounds))
                sketches = np.zeros((part.num_rows, REGISTERS), np.uint16)
                keys = np.zeros((part.num_rows, bands), np.int64)
                if len(filled):
                    for i in filled:
                        own = np.unique(hashes[bounds[i] : bounds[i + 1]])
                        sizes[i] = len(own)
                        nodes[i] = (mix(own).sum() ^ np.uint64(len(own))).view(np.int64)
                    sketches[filled] = registers(hashes, np.append(bounds[filled], len(hashes)))
                    banded = sketches[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
                    keys = mix((banded * weights).sum(2) + mix(np.arange(bands, dtype=np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes), pa.array(nodes),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()),
                                             pa.array(keys.ravel())),
                ], ["doc_id", "n_shingles", "node", "sketch", "bands"])

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                hashes, bounds = shingles(words.hashes(), words.bounds, shingle)
                own = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                nodes = [int((mix(x).sum() ^ np.uint64(len(x))).view(np.int64)) for x in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())],
                    ["node", "shingles"])

    return run


def link_sets(sets: list[np.ndarray], groups: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets whose intersection is at least `percent` of their union.

    Sets of one group are known to be connected. Every set marked as asked is
    compared with all sets outside its group, unless all that are left to
    ask, or to be asked about, belong to its group already.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(values), np.int32)
    group = np.unique(groups, return_inverse=True)[1]
    waiting, links = asked.copy(), []
    partners = np.ones(len(sets), bool)  # sets not yet compared with all others
    while waiting.any():
        members = np.bincount(group)
        at = int(np.flatnonzero(waiting)[np.argmin(members[group[waiting]])])
        waiting[at] = partners[at] = False
        others = partners & (group != group[at])
        if not others.any():
            if len(np.unique(group[partners])) <= 1:
                break
            continue
        own = codes[starts[at] : starts[at + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts[:-1])
        marked[own] = 0
        linked = others & (100 * common >= percent * (sizes + sizes[at] - common))
        for other in np.flatnonzero(linked):
            if group[other] != group[at]:
                links.append((at, int(other)))
                group[group == group[other]] = group[at]
    return links


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster")
        clusters = table["cluster"].to_numpy()
        nodes, labels = table["node"].to_numpy(), table["label"].to_numpy()
        asked = table["asked"].to_numpy()
        raw = table["shingles"].to_pylist()
        edges: list[tuple[int, int]] = []
        cuts = np.flatnonzero(np.diff(clusters)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(clusters)], strict=True):
            once = i + np.unique(nodes[i:j], return_index=True)[1]
            found = link_sets([np.frombuffer(raw[k], np.uint64) for k in once], labels[once], asked[once], percent)
            edges += [(int(nodes[once[a]]), int(nodes[once[b]])) for a, b in found]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()),
                         "b": pa.array([b for _, b in edges], pa.int64())})

    return run


def _clusters(classes: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, cluster) of the classes that share a bucket with another class."""
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = stored(banded.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b"),
                                                  F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")

    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        first, second = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
        return pa.array(plausible(first, second, size_a.to_numpy(), size_b.to_numpy(), threshold))

    alone = stored(buckets.where("n = 2").select("a", "b").distinct(), "lone_pairs")
    met = stored(rows_with(classes.select("node", "sketch", "n_shingles"),
                           alone.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "paired_sketches")

    def side(name: str) -> DataFrame:
        return met.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"),
                          F.col("n_shingles").alias(f"size_{name}"))

    alone = alone.join(side("a"), "a").join(side("b"), "b")
    alone = alone.where(likely("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b")
    crowded = buckets.where("n > 2")
    crowds = rows_with(banded, crowded.select("bucket")).join(crowded.select("bucket", "a"), "bucket")
    return components(star_edges(alone.union(crowds.select("a", F.col("node").alias("b"))))).withColumnRenamed("label", "cluster")


def _links(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all linked sets of each cluster."""
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        *[F.min(F.struct(F.xxhash64("node", F.lit(k)), "node")).alias(f"pivot{k}") for k in range(PIVOTS)])
    wanted = rows_with(docs, members.select("doc_id")).select("text")
    sets = wanted.mapInArrow(_sets(shingle), "node long, shingles binary")
    pivot = F.array(*[F.col(f"pivot{k}.node") for k in range(PIVOTS)])
    placed = stored(
        members.select("node", "cluster").join(sizes, "cluster").withColumn("pivot", F.array_contains(pivot, F.col("node")))
        .select("node", "cluster", "blocks", "pivot").join(sets, "node"), "cluster_sets")
    bins = max(1, placed.agg(F.sum(F.length("shingles"))).first()[0] or 0) // (8 * BLOCK_SHINGLES) + 1
    own = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(
        F.xxhash64("cluster", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    every = F.expr("transform(sequence(0, blocks - 1), i -> xxhash64(cluster, i))")

    def linked(rows: DataFrame, everywhere) -> DataFrame:
        spread = rows.withColumn("bin", F.explode(F.when(everywhere & (F.col("blocks") > 1), every)
                                                  .otherwise(F.array(own))))
        return spread.select("bin", "cluster", "node", "label", "asked", "shingles").groupBy("bin").applyInArrow(
            _link(percent), "a long, b long")

    first = stored(linked(placed.withColumn("label", F.col("node")).withColumn("asked", F.lit(True)),
                          F.col("pivot")), "links")
    split = placed.where("blocks > 1")
    if split.isEmpty():
        return first
    labels = components(first)
    split = split.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = split.groupBy("cluster", "label").count().groupBy("cluster").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"))
    split = split.join(main, "cluster").withColumn("asked", F.col("label") != F.col("main"))
    return first.union(linked(split, F.col("asked")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least `percent` in a hundred.

    Returns a row per row of docs: doc_id, n_shingles (distinct shingles),
    component_id (the smallest doc_id reachable over links, its own included)
    and kept (doc_id equals component_id). A-Z count as a-z. A text with
    fewer words than a shingle is one shingle of all its words. A null or
    blank text has no shingle and is linked with nothing. Rows without a
    doc_id are left out of the comparison and kept; an empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", "text")
    threshold = percent / 100
    seen = docs.mapInArrow(_sketch(shingle, band_rows(threshold)),
                           "doc_id long, n_shingles long, node long, sketch binary, bands array<long>")
    seen = stored(seen.withColumn("row", F.monotonically_increasing_id()), "sketches")
    named = seen.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("node").agg(F.min("row").alias("first"))
    copies = named.select("row", "node").join(first, "node").where("row <> first").select("row")
    classes = stored(rows_without(named, stored(copies, "copies")), "classes")
    clusters = _clusters(classes, threshold)
    members = stored(classes.select("node", "doc_id", "n_shingles").join(clusters, "node"), "cluster_members")
    groups = components(_links(docs, members, shingle, percent))
    ids = seen.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    ids = ids.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = ids.groupBy("label").agg(F.min("least").alias("component_id"))
    named = ids.join(least, "label").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return seen.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree by 85 in a hundred or more."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, percent=85)
