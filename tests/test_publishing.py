"""Marts published together: readers see whole versions only, also after a failure."""

from __future__ import annotations

import pytest

from wardbook.plans import marts, publishing


def test_failed_publication_leaves_the_last_version(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path)
    assert publishing.published_version(spark, out) is None
    first = publishing.publish_into(spark, sf0001, out, ["2023-05-02", "2023-05-03"]).collect()
    version = first[0].version
    assert {r.table_name for r in first} == set(publishing.MARTS) and {r.version for r in first} == {version}

    def fails(*_):
        raise RuntimeError("third mart")

    with monkeypatch.context() as patched:
        patched.setattr(marts, "dim_doctors", fails)
        with pytest.raises(RuntimeError):
            publishing.publish_into(spark, sf0001, out)
    assert publishing.published_version(spark, out) == version
    assert {r.table_name: publishing.read_mart(spark, out, r.table_name).count() for r in first} == \
        {r.table_name: r.rows for r in first}
    second = {r.table_name: r for r in publishing.publish_into(spark, sf0001, out).collect()}
    assert publishing.published_version(spark, out) == second["dim_patients"].version > version
    assert second["fact_admissions"].rows == marts.fact_admissions(spark, sf0001).count()
    assert second["dim_patients"].rows == marts.dim_patients(spark, sf0001).count()
