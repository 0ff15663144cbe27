"""A Merkle manifest of a document table, and proofs that climb it with a recursive query.

Every row is a leaf. Eight leaves in a row make a node, eight nodes the next,
until each language has one digest; those are joined in the same way to the
root. Two manifests with equal roots describe equal tables.

Built levels are stored as rows (id, parent, before, after): a node, the node
above it, and the digests of its siblings to the left and right. To check a
leaf, a recursive query starts with its digest and goes from parent to parent,
appending the siblings to the proof and folding the digest with them. Leaves
of one run share all siblings above it, so they climb in one row, each with
its own digest.

Digests are stored as 32 bytes and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.session import work_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
LINKS = "id long, parent long, before binary, after binary"


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or `-` if null."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with `at`, their place from 0 in the order of the given columns, without a sort in one task."""
    parts = [F.col(c).asc_nulls_first() for c in order]
    placed = rows.repartitionByRange(*parts).sortWithinPartitions(*parts).withColumn("row", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("row", 33)), "ordered_rows")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").count().select(  # one row per partition
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.col("row") - F.shiftleft("part", 33)
    return placed.join(starts, "part").withColumn("at", F.col("start") + within).drop("row", "part", "start")


def _siblings(children: str, at: Column) -> list[Column]:
    """The digests in an array of children before and after place `at`, each side in one binary."""
    def joined(array: Column) -> Column:
        return F.aggregate(array, F.lit(b""), lambda all_, child: F.concat(all_, child["digest"]))

    all_ = F.col(children)
    return [joined(F.slice(all_, F.lit(1), at)), joined(F.slice(all_, at + 2, F.lit(FAN_OUT)))]


def _grown(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Join nodes (tree, at, id, digest, nodes) until one is left per tree: those, and the stored links of each level.

    `nodes` is the number of nodes of the tree on this level. A new node's id
    is that of its first child plus one.
    """
    tops, links = [], []
    while True:
        tops.append(nodes.where("nodes = 1"))
        nodes = nodes.where("nodes > 1")
        if nodes.isEmpty():
            return reduce(DataFrame.union, tops), links
        families = stored(
            nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at")).agg(
                F.ceil(F.first("nodes") / FAN_OUT).alias("nodes"),
                F.array_sort(F.collect_list(F.struct("at", "id", "digest"))).alias("children")), "manifest_level")
        parent = F.col("children")[0]["id"] + 1
        links.append(families.select(parent.alias("parent"), "children", F.posexplode("children").alias("place", "child")).select(
            F.col("child.id").alias("id"), "parent", *[s.alias(n) for s, n in zip(
                _siblings("children", F.col("place")), ("before", "after"), strict=True)]))
        texts = F.array_join(F.transform("children", lambda c: _hex(c["digest"])), "")
        nodes = families.select("tree", "at", parent.alias("id"), F.unhex(F.sha2(texts, 256)).alias("digest"), "nodes")


def _climbed(runs: DataFrame, links: DataFrame, root_id: int) -> DataFrame:
    """Runs (id, run, folded) taken up to the root: run, folded and proof (the siblings' digests on the way)."""
    spark = runs.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has a row per run and level, however many there are
    try:
        return stored(spark.sql(
            """
            WITH RECURSIVE climb (id, run, folded, proof) AS (
                SELECT id, run, folded, CAST('' AS BINARY) FROM {runs}
                UNION ALL
                SELECT parent, run,
                       transform(folded, own -> unhex(sha2(lower(hex(before || own || after)), 256))),
                       proof || before || after
                FROM climb JOIN {links} USING (id)
            )
            SELECT run, folded, proof FROM climb WHERE id = {root_id}
            """, runs=runs, links=links, root_id=root_id), "climbed_runs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def proven_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of all documents, and check each against it as it was received.

    `docs` has the columns FIELDS; the column named by `received` holds the
    text as it arrived, to be checked in place of `text`. Returns a row per
    row of docs: doc_id, leaf, subroot (of the language), root, proof_sha256
    (digest of the siblings from the leaf up to the root), folded_root (worked
    out from the received text) and verified (whether it equals root).

    Leaves of a language follow each other by doc_id, equal or missing ones by
    digest. A null language is one of its own, before the others. No rows
    give an empty result.
    """
    spark: SparkSession = docs.sparkSession
    fields = [F.col(c) for c in FIELDS]
    leaves = stored(docs.select("doc_id", "lang", leaf_digest(*fields).alias("leaf"),
                                leaf_digest(*fields[:-1], F.col(received)).alias("received")), "leaves")
    if leaves.isEmpty():
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                         "folded_root string, verified boolean")
    placed = stored(_numbered(leaves, "lang", "doc_id", "leaf", "received"), "placed_leaves")
    trees = stored(placed.groupBy("lang").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("leaves"))
                   .withColumnRenamed("lang", "tree_lang"), "languages")
    inside = F.col("at") - F.col("tree")
    runs = stored(
        placed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang")))
        .groupBy("tree", F.floor(inside / FAN_OUT).alias("at")).agg(
            F.first("leaves").alias("leaves"),
            F.array_sort(F.collect_list(F.struct("at", F.col("leaf").alias("digest"), "received", "doc_id"))).alias("children")),
        "leaf_runs")
    # Sixty-four ids belong to each leaf: itself, and the nodes that begin with it.
    alone = F.col("leaves") == 1
    run_id = F.col("children")[0]["at"] * 64 + F.when(alone, 0).otherwise(1)
    texts = F.array_join(F.transform("children", lambda c: _hex(c["digest"])), "")
    digest = F.when(alone, F.col("children")[0]["digest"]).otherwise(F.unhex(F.sha2(texts, 256)))
    subroots, links = _grown(runs.select("tree", "at", run_id.alias("id"), digest.alias("digest"),
                                         F.ceil(F.col("leaves") / FAN_OUT).alias("nodes")))
    subroots = stored(subroots.select("tree", "id", "digest"), "subroots")
    ranked = _numbered(subroots, "tree")
    root, upper = _grown(ranked.select(F.lit(0).alias("tree"), "at", "id", "digest", F.lit(subroots.count()).alias("nodes")))
    top = root.select("id", _hex("digest").alias("digest")).first()
    path = work_dir(spark, "manifest_links")
    for level in [*links, *upper]:
        level.write.mode("append").parquet(path)
    known = spark.read.schema(LINKS).parquet(path) if links or upper else spark.createDataFrame([], LINKS)

    def fold(child: Column, place: Column) -> Column:
        before, after = _siblings("children", place)
        return F.when(alone, child["received"]).otherwise(
            F.unhex(F.sha2(_hex(F.concat(before, child["received"], after)), 256)))

    start = runs.select(run_id.alias("id"), run_id.alias("run"), F.transform("children", fold).alias("folded"))
    climbed = _climbed(start, known, top["id"])
    each = runs.select("tree", run_id.alias("run"), "children").join(climbed, "run").join(
        subroots.select("tree", _hex("digest").alias("subroot")), "tree").select(
        "subroot", "folded", "proof", "children", F.posexplode("children").alias("place", "leaf"))
    before, after = _siblings("children", F.col("place"))
    folded = _hex(F.col("folded")[F.col("place")])
    return each.select(
        "leaf.doc_id", _hex("leaf.digest").alias("leaf"), "subroot", F.lit(top["digest"]).alias("root"),
        F.sha2(_hex(F.concat(before, after, "proof")), 256).alias("proof_sha256"), folded.alias("folded_root"),
        (folded == top["digest"]).alias("verified"))
