"""The join that spreads heavy keys, on made-up rows of which one patient holds a third."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wardbook.operators.skew import HeavyKeys, heavy_keys, join_spread


@pytest.fixture
def separate_partitions(spark):
    """Shuffles keep all their partitions, and nothing is broadcast, as with large tables."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_heavy_patient_is_spread(spark, separate_partitions):
    patient = F.when(F.col("id") % 3 == 0, "PAT-0").when(F.col("id") % 1000 == 1, None).otherwise(
        F.concat(F.lit("PAT-"), F.col("id") % 5000))
    stays = spark.range(30_000).select(patient.alias("patient_id"), F.col("id").alias("part"))
    patients = spark.range(0, 5000, 2).select(F.concat(F.lit("PAT-"), "id").alias("patient_id"), F.col("id").alias("age"))
    heavy = heavy_keys(stays.select("patient_id"))
    assert set(heavy.parts) == {"PAT-0"} and heavy.parts["PAT-0"] > 8
    found = join_spread(stays, patients, "patient_id", heavy)
    plain = stays.join(patients, "patient_id", "left")
    assert found.columns == plain.columns
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()

    def most_in_a_task(joined):
        return joined.where("patient_id = 'PAT-0'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert most_in_a_task(plain) >= 10_000
    assert most_in_a_task(found) < 5000


def test_no_heavy_keys(spark):
    keys = spark.range(1000).select(F.col("id").cast("string").alias("patient_id"))
    assert heavy_keys(keys) == HeavyKeys({}) == heavy_keys(keys.limit(0))
    assert join_spread(keys, keys, "patient_id", HeavyKeys({})).count() == 1000
