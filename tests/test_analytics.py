"""Graph, sampling, sketch and model jobs against brute-force or exact computations (sf0.01)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from wardbook.plans import marts, models


@pytest.fixture(scope="module")
def fact_rows(spark, sf001):
    return marts.fact_admissions(spark, sf001).collect()


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    order = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if order[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_risk_model_auc(spark, sf001):
    feats = models.admission_features(spark, sf001)
    labels = {(r.admission_id, r.admission_date): r.next_gap_days is not None and r.next_gap_days <= 30
              for r in feats.select("admission_id", "admission_date", "next_gap_days").collect()}
    scored = models.readmission_risk(spark, sf001).collect()
    assert all(0.0 <= r.risk <= 1.0 for r in scored)
    assert _auc([(r.risk, labels[(r.admission_id, r.admission_date)]) for r in scored]) >= 0.6


def test_stay_prediction_cleans_admissions_once(spark, sf0001):
    plan = models.length_of_stay_prediction(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "ExistingRDD" in plan


def test_stay_prediction_beats_median(spark, sf001, fact_rows):
    cut = dt.date(2024, 7, 1)
    train = sorted(r.length_of_stay for r in fact_rows if r.admission_date < cut)
    median = train[len(train) // 2]
    actual = Counter()
    for r in fact_rows:
        if r.admission_date >= cut:
            actual[(r.admission_id, r.admission_date, r.length_of_stay)] += 1
    preds = models.length_of_stay_prediction(spark, sf001).collect()
    truth = {(r.admission_id, r.admission_date): r.length_of_stay for r in fact_rows if r.admission_date >= cut}
    assert len(preds) == sum(actual.values())
    mae = np.mean([abs(p.predicted_stay - truth[(p.admission_id, p.admission_date)]) for p in preds])
    base = np.mean([abs(median - truth[(p.admission_id, p.admission_date)]) for p in preds])
    assert all(p.predicted_stay >= 0 for p in preds) and mae <= base


def test_forecast_beats_mean(spark, sf001, fact_rows):
    got = models.admission_volume_forecast(spark, sf001).collect()
    by_dept = defaultdict(list)
    for r in got:
        by_dept[r.department_id].append(r)
    assert all(len(rs) == 28 for rs in by_dept.values())
    assert all(r.forecast >= 0 for r in got)
    days = [r.admission_date for r in fact_rows]
    lo, hi = min(days), max(days)
    start = hi - dt.timedelta(days=27)
    counts = Counter((r.department_id, r.admission_date) for r in fact_rows)
    train_days = (start - lo).days
    for dept, rows in by_dept.items():
        assert all(r.actual == counts.get((dept, r.forecast_date), 0) for r in rows)
        mean = sum(c for (d, day), c in counts.items() if d == dept and day < start) / train_days
        mae = np.mean([abs(r.forecast - r.actual) for r in rows])
        base = np.mean([abs(mean - r.actual) for r in rows])
        assert mae <= 1.1 * base + 1e-9, (dept, mae, base)
