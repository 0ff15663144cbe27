"""Spark jobs against independent DuckDB statements of the same results, over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows
from wardbook.entities import FACT_COLUMNS
from wardbook.plans import  marts, marts_sql


def test_fact_matches_sql_statement(spark, sf001):
    fact = marts.fact_admissions(spark, sf001)
    cols = [c for c in FACT_COLUMNS if c != "ingested_at"]
    assert_same_rows(fact, marts_sql.FACT_ADMISSIONS_WITHOUT_STAMP_SQL, sf001, cols)


def test_fact_on_odd_tables_matches_sql_statement(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.exists(os.path.join(root, "admission_rows.parquet")):
        pytest.skip("no odd tables in the test folder")
    fact = marts.fact_admissions(spark, root)
    cols = [c for c in FACT_COLUMNS if c != "ingested_at"]
    assert_same_rows(fact, marts_sql.FACT_ADMISSIONS_WITHOUT_STAMP_SQL, root, cols)
