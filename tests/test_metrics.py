"""Metrics and order statistics against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.functions.columns import auc_grade
from tabula.operators import analysis as A
from tabula.operators import metrics as MET
from tabula.operators import ranking


def test_confusion_golden_case():
    m = MET.confusion_metrics(tp=71, fp=96, fn=1003, tn=73198)
    assert m["precision"] == pytest.approx(0.4251497005988024, rel=1e-12)
    assert m["recall"] == pytest.approx(0.06610800744878957, rel=1e-12)
    assert m["accuracy"] == pytest.approx(0.9852221385542169, rel=1e-12)
    assert m["f1_score"] == pytest.approx(0.11442385173247381, rel=1e-12)


def test_zero_denominators_give_zero():
    m = MET.confusion_metrics(0, 0, 5, 10)
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1_score"] == 0.0


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_counts_ties_as_half(spark):
    rng = np.random.default_rng(1)
    scores = [float(v) for v in np.round(rng.random(300), 1)]  # many ties
    labels = [int(v) for v in (rng.random(300) < np.array(scores))]
    df = spark.createDataFrame(list(zip([float(y) for y in labels], scores)), "__y double, __p double")
    assert MET.roc_auc(df) == pytest.approx(brute_auc(scores, labels), abs=1e-12)


@pytest.mark.parametrize("n", [1, 2, 7, 10, 41])
def test_exact_median_with_ties(spark, n):
    values = [float(v % 5) + (0.5 if v % 3 == 0 else 0.0) for v in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert ranking.exact_median(df, F.col("v"), n) == pytest.approx(float(np.median(values)))


def test_kth_key_searches_past_the_final_candidate_limit(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FINAL_CANDIDATES", 50)
    monkeypatch.setattr(ranking, "PIVOTS", 8)
    rng = np.random.default_rng(5)
    values = [float(v) for v in rng.integers(0, 400, size=3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for k in (1, 17, 1500, 2999, 3000):
        assert ranking.kth_key(df, F.col("v"), k) == ordered[k - 1]


def test_kth_key_orders_structs_lexicographically(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FINAL_CANDIDATES", 20)
    rows = [(float(i % 7), f"id{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "s double, t string")
    key = F.struct((-F.col("s")).alias("s"), F.col("t").alias("t"))
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 50, 123, 200):
        got = ranking.kth_key(df, key, k)
        assert (-got["s"], got["t"]) == ordered[k - 1]


def test_lift_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(500):
        visitor = int(rng.integers(0, 150))
        label = int(visitor % 4 == 0)
        prob = float(np.round(rng.random() * (0.6 + 0.4 * label), 2))
        rows.append((prob, f"{visitor:05d}-{i % 37}", label))
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "p double, sid string, y long")
    got = A.lift_at_fraction(spark, df, "p", "y", "sid", 0.06).first()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    k = math.ceil(0.06 * len(rows))
    hits = sum(r[2] for r in ordered[:k])
    pos = sum(r[2] for r in rows)
    assert got["top_rows"] == k
    assert got["hit_rate"] == pytest.approx(hits / k)
    assert got["reach"] == pytest.approx(hits / pos)
    assert got["base_rate"] == pytest.approx(pos / len(rows))
    assert got["lift"] == pytest.approx((hits / k) / (pos / len(rows)))


@pytest.mark.parametrize("auc,grade", [(0.95, "good"), (0.9, "fair"), (0.85, "fair"), (0.8, "decent"),
                                       (0.7, "not great"), (0.6, "poor"), (None, "poor")])
def test_auc_grades_are_strict(spark, auc, grade):
    df = spark.createDataFrame([(auc,)], "a double")
    assert df.select(auc_grade("a")).first()[0] == grade
