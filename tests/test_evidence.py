"""Standard errors, resampled gains and calibrated chances, against plain NumPy versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.operators import calibration, certainty, resampling
from tabula.operators.model import ModelError, load_model
from tabula.plans import evidence, tournament
from tabula.plans.common import Job
from tests.conftest import dataset


def test_weights_and_errors_equal_a_plain_newton_fit(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([True, False]), draw.randrange(6), draw.randrange(2)) for _ in range(200)]
    rows += rows[:20]  # repeats count
    df = spark.createDataFrame([*rows, ("a", True, 1, None)], "kind string, flag boolean, n long, label long")
    found = {(r[0], r[1]): r[2:] for r in certainty.fit_with_errors(df, "label", ["kind", "flag"], ["n"])}

    names = [("intercept", None), ("n", None), ("kind", None), ("kind", "a"), ("kind", "b"), ("flag", "false"), ("flag", "true")]
    x = np.array([[1.0, n, kind is None, kind == "a", kind == "b", not flag, flag] for kind, flag, n, _ in rows], dtype=float)
    y = np.array([r[3] for r in rows], dtype=float)
    shrink = np.diag([0.0] + [1.0] * 6)
    w = np.zeros(7)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + shrink
        w -= np.linalg.solve(bend, x.T @ (p - y) + shrink @ w)
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    assert found.keys() == set(names)
    for k, name in enumerate(names):
        assert found[name] == pytest.approx((x[:, k].sum() if name[0] in ("kind", "flag") else len(rows), w[k], errors[k]), abs=1e-7), name


def test_one_label_has_no_weights(spark):
    with pytest.raises(ModelError, match="both labels"):
        certainty.fit_with_errors(spark.createDataFrame([("a", 1)], "kind string, label long"), "label", ["kind"], [])


def counts_of(df, unit: str, resamples: int) -> np.ndarray:
    return resampling.unit_counts(np.array([r[0] for r in df.select(F.xxhash64(unit)).collect()]), resamples)


def test_resampled_auc_equals_counting_pairs(spark):
    """Few distinct scores, so ties span tasks and slices; units have several rows."""
    draw = random.Random(5)
    rows = [(draw.choice([0.1, 0.1, 0.1, 0.4, 0.5, 0.9, draw.random()]), draw.randrange(2), draw.randrange(40)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label int, unit int").coalesce(1)
    counts = counts_of(df, "unit", 30).astype(float)
    score, label = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    better = (score[:, None] > score[None, :]) + 0.5 * (score[:, None] == score[None, :])
    ones, zeros = counts * (label == 1)[:, None], counts * (label == 0)[:, None]
    expected = np.einsum("ib,ij,jb->b", ones, better, zeros) / (ones.sum(axis=0) * zeros.sum(axis=0))
    for tasks in (1, 3, 7):
        assert resampling.roc_auc_resampled(df, "score", "label", F.col("unit"), 30, tasks) == pytest.approx(expected)
    assert np.isnan(resampling.roc_auc_resampled(df.where("label = 1"), "score", "label", F.col("unit"), 5)).all()
    assert np.isnan(resampling.roc_auc_resampled(df.limit(0), "score", "label", F.col("unit"), 5)).all()


def test_slices_do_not_change_the_auc(spark, monkeypatch):
    df = spark.range(3000).select((F.col("id") % 701).alias("score"), (F.xxhash64("id") % 2 == 0).cast("int").alias("label"), "id")
    whole = resampling.roc_auc_resampled(df, "score", "label", F.col("id"), 4, 2)
    rows = df.orderBy("score").select("score", "label", F.xxhash64("id").alias("unit")).toPandas()
    ranking = resampling._Ranking(5)
    for start in range(0, len(rows), 7):
        for piece in resampling._pieces(*[rows[c].to_numpy()[start:start + 7] for c in rows], 4):
            ranking.add(*piece)
    ranking.add(None, *np.zeros((3, 5)))
    assert whole == pytest.approx(ranking.won / (ranking.ones * ranking.zeros))


def test_resampled_means_and_their_interval(spark):
    df = spark.range(500).select((F.col("id") % 50).alias("unit"), F.col("id").cast("double").alias("v")).coalesce(1)
    counts = counts_of(df, "unit", 2000).astype(float)
    means = resampling.means_resampled(df, ["v"], F.col("unit"), 2000)[0]
    assert means == pytest.approx(np.arange(500.0) @ counts / counts.sum(axis=0)) and means[0] == 249.5
    assert counts[:, 1:].mean() == pytest.approx(1, abs=0.02) and counts[:, 1:].var() == pytest.approx(1, abs=0.05)
    assert resampling.interval(means - means) == (0.0, 0.0, 0.0)
    assert resampling.interval(np.array([np.nan, 1.0])) == (None, None, None)


def test_model_gains_repeat(spark):
    base = dataset("sf0.01")
    first, second = (sorted(evidence.model_gains(spark, base).collect()) for _ in range(2))
    assert first == second and [r["pair"] for r in first] == ["fare", "return"]
    job = Job(spark, base)
    model = evidence.taxi.fare_model(job)
    same = evidence.error_gain(model, model, evidence.fare_gain_rows(job), "pickup")
    assert same[3:] == (0.0, 0.0, 0.0, False) and same[0] == first[0]["rows_scored"]


def test_correction_undoes_overconfidence(spark):
    """Stated log odds are twice the true ones, so the slope is about a half; chances of 0 and 1 are allowed."""
    draw = np.random.default_rng(1)
    true = draw.normal(size=4000)
    won = draw.random(4000) < 1 / (1 + np.exp(-true))
    df = spark.createDataFrame([(float(1 / (1 + np.exp(-2 * t))), int(w)) for t, w in zip(true, won)] + [(0.0, 0), (1.0, 1)], "p double, won int")
    slope, shift = calibration.learn(df, "p", "won")
    assert slope == pytest.approx(0.5, abs=0.06) and shift == pytest.approx(0, abs=0.1)
    backwards = df.select((1 - F.col("p")).alias("p"), "won")
    assert calibration.learn(backwards, "p", "won")[0] == pytest.approx(0, abs=1e-9)  # never turns the order round


def test_reliability_lists_every_tenth(spark):
    df = spark.createDataFrame([("a", 0.1, 0), ("a", 0.19, 1), ("a", 1.0, 1), ("a", 0.3, 0)], "period string, p double, won int")
    rows = {r["tenth"]: r for r in calibration.reliability(df, ["period"], "p", "won").collect()}
    assert sorted(rows) == list(range(1, 11)) and {t: r["rows"] for t, r in rows.items() if r["rows"]} == {2: 2, 4: 1, 10: 1}
    assert rows[2][3:5] == (pytest.approx(0.145), 0.5) and rows[1][3:5] == (None, None)
    assert rows[5]["log_loss"] == pytest.approx(-(np.log(0.9) + np.log(0.19) + np.log(0.7)) / 4)


def test_calibrated_chances_are_no_worse_where_learnt(spark):
    base = dataset("sf0.001")
    rows = evidence.win_calibration_job(spark, base).collect()
    assert len(rows) == 40
    loss = {(r["period"], r["version"]): r["log_loss"] for r in rows}
    assert loss["learning", "calibrated"] <= loss["learning", "plain"]
    total = {key: sum(r["rows"] for r in rows if (r["period"], r["version"]) == key) for key in loss}
    assert total["test", "plain"] == total["test", "calibrated"] > 0 and total["learning", "plain"] == total["learning", "calibrated"]
    job = Job(spark, base)
    assert len(load_model(job.store, tournament.STATS_MODEL).params["calibration"]) == 2
    assert job.store.read_table("bracket_chances").count() == 68 * 67
