"""A training corpus from raw documents: filtered, de-duplicated, decontaminated and packed.

STAGES lists the steps in order. Each takes the session, the documents its
predecessor kept, and the folder of tables, and returns a DataFrame; all but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import toxicity
from wardbook.llm.decontamination import benchmark_passages
from wardbook.llm.near_duplicates import near_duplicates
from wardbook.llm.packing import pack
from wardbook.llm.repetition import repetition
from wardbook.llm.tables import rows_without, stored
from wardbook.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    return docs.where(repetition("text")["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an offending sentence, as learned from the labels of the documents at hand."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", model)["score"] < toxicity.TOXIC)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id can be missing or repeated.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    grouped = stored(rows.select(row, "doc_id").join(groups, row), "grouped_documents")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = grouped.groupBy("component_id").agg(F.min(order)[row].alias("first"))
    others = stored(grouped.join(first, "component_id").where(F.col(row) != F.col("first")).select(row), "other_documents")
    return rows_without(rows, others).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return docs.where(F.size(benchmark_passages("text", read_table(spark, sf_dir, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; the rows hold the token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
