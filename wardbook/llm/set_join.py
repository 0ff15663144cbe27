"""Documents whose sets of word shingles overlap, joined with R-trees over count vectors.

Hashing puts every shingle in one of GROUPS groups; the number of a
document's shingles in each is a point. Two documents share at most as many
shingles as the smaller of their counts, summed over the groups. An R-tree
keeps the largest counts below each node, so the same sum bounds the overlap
with everything below it. What passes is verified on the full sets.

The trees are kept small, and a pair meets in one, by exact rules:

1. documents with equal sets become one class;
2. the hash range is cut into more slices than linked sets of that size can
   have differing shingles, so linked sets agree in some slice; classes
   that agree in one are chained into a cluster;
3. a large cluster is cut by size and then into blocks. Blocks that could
   hold a linked pair are joined two at a time, unless it is known already
   that all their sets are connected.

Nothing is capped, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import components, rows_with, rows_without, star_edges, stored
from wardbook.llm.words import chunks, mix, shingles, split_words
from wardbook.sources.tables import read_table

GROUPS = 64
LEAF = 8
BLOCK_SHINGLES = 1 << 19
FILLED = 2
PIVOTS = 4


def _own_sets(texts: pa.Array, shingle: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's sorted distinct shingle hashes, and a number that names the set."""
    words = split_words(texts)
    hashes, bounds = shingles(words.hashes(), words.bounds, shingle)
    own = [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    return own, np.array([(mix(s).sum() ^ np.uint64(len(s))).view(np.int64) for s in own], np.int64)


def slice_keys(own: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sets, of which linked sets share at least one: which set each belongs to, and the key.

    Sets within a size range use the same slices, and those near its upper end
    also the next range's. With `spare` more slices than differences, linked
    sets agree in more than `spare` slices. So slices with hardly any
    shingle can be left out, unless a set has more than `spare` of them.
    """
    share = percent / 100
    sizes = np.array([len(s) for s in own], np.int64)
    every = np.concatenate([np.empty(0, np.uint64), *own])
    scale = np.log(np.maximum(sizes, 1)) / (-2 * np.log(share)) if percent < 100 else np.zeros(len(own))
    sets, keys = [], []
    for further in (0, 1):
        level = np.floor(scale).astype(np.int64) + further
        differ = np.floor(2 * (1 - share) / (1 + share) * share ** (-2.0 * (level + 1)) + 1e-6).astype(np.int64)
        spare = np.where(differ > 4, 1 + differ // 6, 0)
        slices = differ + 1 + spare
        taken = (sizes > 0) & (differ > 0) & (scale - np.floor(scale) >= (0.5 - 1e-6) * further)
        used = np.repeat(taken, sizes)
        values, owner = every[used], np.repeat(np.arange(len(own)), sizes)[used]
        if not len(values):
            continue
        place = (values >> np.uint64(32)) * slices[owner].astype(np.uint64) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(place.astype(np.int64), prepend=-1))
        filled = np.diff(np.append(starts, len(values))) >= FILLED
        sums, of, at = np.add.reduceat(mix(values), starts), owner[starts], place[starts]
        bare = slices - np.bincount(of[filled], minlength=len(own)) > spare
        wanted = filled | bare[of]
        empty = [(i, np.setdiff1d(np.arange(slices[i], dtype=np.uint64), at[of == i])) for i in np.flatnonzero(bare & taken)]
        of = np.concatenate([of[wanted], *[np.full(len(e), i) for i, e in empty]])
        at = np.concatenate([at[wanted], *[e for _, e in empty]])
        sums = np.concatenate([sums[wanted], np.zeros(len(of) - int(wanted.sum()), np.uint64)])
        sets.append(of)
        keys.append(mix(sums + mix(level[of].astype(np.uint64) << np.uint64(40) | at)))
    if not sets:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(sets), np.concatenate(keys)


def _keyed(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                own, nodes = _own_sets(part.column("text"), shingle)
                of, keys = slice_keys(own, percent)
                order = np.argsort(of, kind="stable")
                bounds = np.searchsorted(of[order], np.arange(len(own) + 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in own], pa.int64()), pa.array(nodes),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[order].view(np.int64))),
                ], ["doc_id", "n_shingles", "node", "keys"])

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                own, nodes = _own_sets(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([s.tobytes() for s in own], pa.binary())],
                                                 ["node", "shingles"])

    return run


class CountTree:
    """An R-tree over the count vectors of some sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        groups = (np.concatenate(sets) >> np.uint64(58)).astype(np.int64)
        self.counts = np.bincount(groups + GROUPS * np.repeat(np.arange(len(sets)), self.sizes),
                                  minlength=GROUPS * len(sets)).reshape(-1, GROUPS)
        # Tiles: by size first, then by the count that varies most.
        rank = np.argsort(np.argsort(self.sizes, kind="stable"))
        self.order = np.lexsort((self.counts[:, self.counts.var(0).argmax()], rank // LEAF**2))
        self.starts = np.arange(0, len(sets), LEAF)
        self.largest = np.maximum.reduceat(self.counts[self.order], self.starts)
        self.smallest_size = np.minimum.reduceat(self.sizes[self.order], self.starts)

    def _possible(self, at: int, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        most = np.minimum(counts, self.counts[at]).sum(1)
        return 100 * most >= self.percent * (sizes + self.sizes[at] - most)

    def partners(self, at: int, wanted: np.ndarray) -> np.ndarray:
        """Sets among the wanted ones whose counts allow a link with set `at`."""
        leaves = self.starts[self._possible(at, self.largest, self.smallest_size)]
        found = self.order[(leaves[:, None] + np.arange(LEAF)).ravel().clip(max=len(self.order) - 1)]
        found = np.unique(found[wanted[found]])
        return found[self._possible(at, self.counts[found], self.sizes[found])]


def connecting_links(sets: list[np.ndarray], groups: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of which one is asked for; sets of one group are connected already."""
    tree = CountTree(sets, percent)
    group = np.unique(groups, return_inverse=True)[1]
    waiting = np.ones(len(sets), bool)
    links = []
    for at in np.flatnonzero(asked):
        waiting[at] = False
        others = waiting & (group != group[at])
        if not others.any():
            continue
        for other in tree.partners(at, others):
            common = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
            if group[other] != group[at] and 100 * common >= percent * (tree.sizes[at] + tree.sizes[other] - common):
                links.append((int(at), int(other)))
                group[group == group[other]] = group[at]
    return links


def _joined(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("node", "ascending"), ("asked", "descending")])
        clusters, nodes, labels = (table[c].to_numpy() for c in ("cluster", "node", "label"))
        asked, raw = table["asked"].to_numpy(), table["shingles"]
        first = np.ones(len(nodes), bool)
        first[1:] = (nodes[1:] != nodes[:-1]) | (clusters[1:] != clusters[:-1])
        rows = np.flatnonzero(first)
        edges: list[tuple[int, int]] = []
        cuts = np.flatnonzero(np.diff(clusters[rows])) + 1
        for own in np.split(rows, cuts):
            if len(own) > 1:
                sets = [np.frombuffer(raw[int(i)].as_buffer(), np.uint64) for i in own]
                edges += [(nodes[own[a]], nodes[own[b]]) for a, b in connecting_links(sets, labels[own], asked[own], percent)]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()),
                         "b": pa.array([b for _, b in edges], pa.int64())})

    return run


def _each(count: Column) -> Column:
    """The numbers below count, none if it is null or 0."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def _linked_sets(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets of each cluster."""
    texts = rows_with(docs, members.select("doc_id")).select("text")
    sets = stored(texts.mapInArrow(_sets(shingle), "node long, shingles binary"), "cluster_sets")
    total = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    near = F.floor(F.log("n_shingles") / -np.log(min(percent, 99) / 100)).cast("int")  # linked sizes differ by one at most
    whole = members.groupBy("cluster").agg((total > 1).alias("large"))
    placed = stored(members.join(whole, "cluster").select("node", "cluster", "n_shingles", "large", near.alias("near")), "placed_sets")

    def links(rows: DataFrame) -> DataFrame:
        return stored(rows.join(sets.dropDuplicates(["node"]), "node").groupBy("bin").applyInArrow(_joined(percent), "a long, b long"), "links")

    bins = (placed.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1
    small = placed.where("not large").select(
        F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("bin"), "cluster", "node", F.col("node").alias("label"), F.lit(True).alias("asked"))
    large = placed.where("large")
    if large.isEmpty():
        return links(small)
    # Each block by itself, with a few sets of its size and the next smaller size: that connects most groups.
    few = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(PIVOTS)]
    cells = stored(large.groupBy("cluster", "near").agg(total.alias("blocks"), F.array_distinct(F.array(*few)).alias("pivots")), "cells")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    at = stored(large.join(cells, ["cluster", "near"]).select("cluster", "near", "node", "n_shingles", block.alias("block")), "blocks")
    pivots = cells.select("cluster", "near", F.explode("pivots").alias("node")).withColumn(
        "near", F.explode(F.array("near", F.col("near") + 1)))
    pivots = pivots.join(cells.select("cluster", "near", "blocks"), ["cluster", "near"]).withColumn("block", F.explode(_each(F.col("blocks"))))
    alone = at.select("cluster", "near", "node", "block").unionByName(pivots.select("cluster", "near", "node", "block"))
    first = links(small.unionByName(alone.select(
        F.xxhash64("cluster", "near", "block").alias("bin"), "cluster", "node", F.col("node").alias("label"), F.lit(True).alias("asked"))))
    # What is outside its cluster's main group meets all blocks of its own and the neighbouring sizes.
    known = at.join(components(first), "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = known.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    known = stored(known.join(main, "cluster").withColumn("outside", F.col("label") != F.col("main")), "known_groups")
    outside = known.where("outside").groupBy("cluster", "near").agg(total.alias("parts"))
    grid = cells.select("cluster", "near", "blocks").join(outside, ["cluster", "near"], "left")
    beside = known.withColumn("other", F.explode(F.array(*[F.col("near") + d for d in (-1, 0, 1)]))).join(
        grid.select("cluster", F.col("near").alias("other"), F.col("blocks").alias("other_blocks"), F.col("parts").alias("other_parts")),
        ["cluster", "other"]).join(outside, ["cluster", "near"], "left")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    asking = beside.where("outside").withColumn("i", F.explode(_each(F.col("other_blocks")))).select(
        F.xxhash64("cluster", "near", part, "other", F.col("i").cast("long")).alias("bin"), "cluster", "node", "label", F.lit(True).alias("asked"))
    answering = beside.withColumn("i", F.explode(_each(F.col("other_parts")))).select(
        F.xxhash64("cluster", "other", F.col("i").cast("long"), "near", "block").alias("bin"), "cluster", "node", "label", F.lit(False).alias("asked"))
    return first.union(links(asking.union(answering)))


def overlapping_sets(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose shared shingles are at least `percent` in a hundred of all their shingles.

    Returns a row per row of docs: doc_id, n_shingles (distinct shingles) and
    component_id (the smallest doc_id reachable over links, its own included).
    A-Z count as a-z. A text with fewer words than a shingle is one shingle of
    all its words; a null or blank text has none and is linked with nothing.
    Rows without a doc_id are left out of the comparison and have no
    component_id. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    seen = docs.mapInArrow(_keyed(shingle, percent), "doc_id long, n_shingles long, node long, keys array<long>")
    seen = seen.withColumn("row", F.monotonically_increasing_id())
    seen = stored(seen, "keyed_sets")
    named = seen.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("node").agg(F.min("row").alias("first"))
    copies = named.select("row", "node").join(first, "node").where("row <> first").select("row")
    classes = stored(rows_without(named, stored(copies, "copies")), "classes")
    # Row numbers stand for the classes here: most of what moves is a key and a class, and hashes hardly compress.
    keys = classes.select("row", F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.min("row").alias("a"), F.max("row").alias("b"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1"), "shared_keys")
    crowded = shared.where("n > 2")
    crowds = rows_with(keys, crowded.select("key")).join(crowded.select("key", "a"), "key").select("a", F.col("row").alias("b"))
    chained = components(star_edges(shared.where("n = 2").select("a", "b").union(crowds)))
    members = stored(classes.select("row", "node", "doc_id", "n_shingles").join(
        chained.select(F.col("node").alias("row"), F.col("label").alias("cluster")), "row").drop("row"), "members")
    groups = components(_linked_sets(docs, members, shingle, percent))
    ids = named.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left")
    ids = stored(ids.withColumn("label", F.coalesce("label", "node")), "labelled_sets")
    least = ids.groupBy("label").agg(F.min("least").alias("component_id"))
    found = ids.join(least, "label").select("node", "component_id")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return seen.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 in a hundred or more of their three-word shingles."""
    return overlapping_sets(read_table(spark, root, "documents"), shingle=3, percent=90)
