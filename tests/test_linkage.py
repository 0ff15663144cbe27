"""People with several patient IDs: planted registrations, and a plain grouping of the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from wardbook.plans import linkage

SCHEMA = "registration_no long, patient_id string, given_name string, family_name string, birth_date date, phone string"


def test_planted_people(spark):
    """Made-up people: changed family names, new phones, a household with twins, and unknown persons."""
    born, unknown = dt.date(1980, 5, 1), dt.date(1900, 1, 1)
    rows = [("PAT-3", " ADA", "Lorn", born, "0001 22"), ("PAT-1 ", "Ada", "Fenn", born, "0001-22"), ("PAT-7", "ada", "FENN", born, "none"),
            ("PAT-4", "Bea", "Lorn", born, "000122"), ("PAT-5", "Ada", "Lorn", dt.date(1981, 5, 1), "000122"),
            ("PAT-8", "Unknown", "Unknown", unknown, None), ("PAT-9", "Unknown", "Unknown", unknown, None),
            ("PAT-10", "Cy", None, born, None), ("PAT-11", "Cy", "", born, "none"), ("PAT-12", None, "Fenn", born, "000122"),
            ("PAT-0000000000", "Ada", "Fenn", born, "000122"), ("PAT-13", "Ada", "Fenn", None, "000122"), ("PAT-3", "Ada", "Lorn", born, None)]
    found = linkage.link_registrations(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA))
    assert {tuple(r) for r in found.collect()} == {(p, "PAT-1", 3) for p in ("PAT-1", "PAT-3", "PAT-7")}
    assert linkage.link_registrations(spark.createDataFrame([], SCHEMA)).count() == 0
