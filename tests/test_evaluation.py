"""Tuning, back-testing and playing a bracket through, against plain versions."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.operators import metrics as MET
from tabula.operators import model as M
from tabula.plans import taxi, tournament, web
from tabula.plans.common import Job
from tests.conftest import dataset


def test_bracket_chances_equal_full_enumeration(spark):
    """Eight places and one extra team that must first play for its place."""
    draw = random.Random(2)
    teams = {**{f"t{k}": k for k in range(8)}, "extra": 3}
    beats = {}
    for a in teams:
        for b in teams:
            if a < b:
                beats[a, b] = draw.random()
                beats[b, a] = 1 - beats[a, b]
    expected = {t: [0.0] * 4 for t in teams}
    first = [[t for t in teams if teams[t] == k] for k in range(8)]

    def play(alive: list[list[str]], chance: float, number: int) -> None:
        for winners in product(*alive):
            p = chance
            for game, winner in zip(alive, winners):
                for loser in game:
                    p *= beats[winner, loser] if loser != winner else 1
            for t in winners:
                expected[t][number] += p
            if len(winners) > 1:
                play([list(winners[k:k + 2]) for k in range(0, len(winners), 2)], p, number + 1)

    play(first, 1.0, 0)
    pairs = spark.createDataFrame([(a, b, teams[a], teams[b], p) for (a, b), p in beats.items()],
                                  "team string, opponent string, place long, opponent_place long, beats double")
    found = {r[0]: list(r[1:]) for r in tournament.bracket_chances(pairs, ("r0", "r1", "r2", "r3")).collect()}
    assert found.keys() == expected.keys()
    for team, chances in found.items():
        assert chances == pytest.approx(expected[team]), team


def test_title_odds_add_up(spark):
    rows = tournament.title_odds(spark, dataset("sf0.001")).collect()
    for name, size in zip(tournament.ROUNDS, (64, 32, 16, 8, 4, 2, 1)):
        assert sum(r[name] for r in rows) == pytest.approx(size)
    assert all(a >= b - 1e-12 for r in rows for a, b in zip(r[3:], r[4:]))
    assert [(-r["title"], r["school_ncaa"]) for r in rows] == sorted((-r["title"], r["school_ncaa"]) for r in rows) and len(rows) == 68


def test_backtest_errors_equal_separate_fits(spark):
    base = dataset("sf0.001")
    found = {r["month"]: r for r in taxi.fare_backtest(spark, base).collect()}
    rides = Job(spark, base).table("taxi_rides")
    for month in (sorted(found)[3], sorted(found)[-1]):
        start = F.lit(month).cast("timestamp")
        earlier = taxi.distance_rows(rides.where(F.col("pickup_datetime") < start))
        own = taxi.distance_rows(rides.where(F.trunc("pickup_datetime", "month") == F.lit(month)))
        values = MET.regression_summary(M.fit(earlier, "total_fare", M.LINEAR, "m"), own, median=None)
        mean = earlier.agg(F.avg("total_fare")).first()[0]
        constant = own.agg(F.sqrt(F.avg(F.pow(F.col("total_fare") - mean, 2)))).first()[0]
        row = found[month]
        assert (row["train_rows"], row["test_rows"]) == (earlier.count(), own.count())
        assert row["rmse"] == pytest.approx(MET.rmse(values), rel=1e-3) and row["baseline_rmse"] == pytest.approx(constant)


def test_no_visitor_is_in_two_folds(spark):
    sessions = web._sessions(web.Job(spark, dataset("sf0.01")))
    rows = web.tuning_rows(sessions, 5)
    assert rows.drop("fold").columns == web.rich_rows(sessions, *web.RETURN_TRAIN_DATES).columns
    visitors = rows.groupBy(F.substring("unique_session_id", 1, 19).alias("visitor")).agg(F.count_distinct("fold").alias("folds"), F.min("fold").alias("fold"))
    assert visitors.where("folds > 1").count() == 0
    sizes = [r["count"] for r in visitors.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.3 * min(sizes)


def test_cross_validation_scores_folds_by_the_others(spark):
    """Label follows x in folds 0 and 1 and its opposite in fold 2, so fold 2 is ranked backwards; fold 3 has one class."""
    draw = np.random.default_rng(0)
    rows = [(float(x), int(x > 0) if fold < 2 else int(x < 0), fold) for fold in (0, 1, 2) for x in draw.normal(size=80)] + [(0.5, 1, 3)]
    found = M.cross_validate(spark.createDataFrame(rows, "x double, label long, fold int"), "label", [M.Feature("x", M.NUMERIC)], [0.01, 1.0], "fold")
    assert set(found) == {0.01, 1.0} and all(len(aucs) == 3 and aucs[2] == 0.0 for aucs in found.values())


def test_cross_validation_counts_equal_rows_and_finds_the_same_weights(spark, monkeypatch):
    """Made-up rows, most of them equal: each fit sees a row once and weighs it as often as it comes."""
    draw = np.random.default_rng(1)
    kinds = [(float(x), c, y, f) for x in (0, 1, 5) for c in "ab" for y in (0, 1) for f in (0, 1, 2)]
    df = spark.createDataFrame([k for k in kinds for _ in range(int(draw.integers(1, 40)) * (1 + 8 * (k[0] == 0)))], "x double, c string, label long, fold int")
    features = [M.Feature("x", M.NUMERIC), M.Feature("c", M.CATEGORY)]
    fit, seen = M.LogisticRegression.fit, []

    def watched(self, rows):
        fitted = fit(self, rows)
        seen.append((rows.count(), fitted.coefficients.toArray()))
        return fitted

    monkeypatch.setattr(M.LogisticRegression, "fit", watched)
    found = M.cross_validate(df, "label", features, [0.5], "fold", parallel=1)[0.5]
    monkeypatch.undo()
    for left_out, (rows, weights) in enumerate(seen):
        model = M.fit(df.where(F.col("fold") != left_out), "label", M.LOGISTIC, "m", features=features, reg=0.5)
        plain = [model.numeric_weights["x"], *[w for _, w in model.category_weights["c"]]]
        assert rows == 24 and weights == pytest.approx(plain, rel=1e-3, abs=1e-4)
        assert found[left_out] == pytest.approx(MET.classifier_summary(model, df.where(F.col("fold") == left_out))["roc_auc"])


def test_auc_by_group_counts_pairs_over_many_ranges(spark):
    draw = np.random.default_rng(2)
    rows = [(g, float(draw.integers(0, 60)), float(draw.integers(0, 2)), float(draw.integers(1, 4))) for g in "ab" for _ in range(300)] + [("one class", 0.5, 1.0, 1.0)]
    found = MET.roc_auc_by_group(spark.createDataFrame(rows, "g string, p double, y double, n double"), "g", "y", "p", "n")
    for g in "ab":
        good, bad = ([(p, n) for h, p, y, n in rows if h == g and y == value] for value in (1.0, 0.0))
        won = sum(n * m * ((p > q) + (p == q) / 2) for p, n in good for q, m in bad)
        assert found[g] == pytest.approx(won / sum(n for _, n in good) / sum(m for _, m in bad))
    assert found["one class"] is None


def test_tuning_stores_the_chosen_model(spark):
    base = dataset("sf0.01")
    rows = web.return_model_tuning(spark, base).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 4 and len(chosen) == 1 and chosen[0]["mean_roc_auc"] == max(r["mean_roc_auc"] for r in rows)
    assert all(r["lowest_roc_auc"] <= r["mean_roc_auc"] for r in rows)
    stored = M.load_model(web.Job(spark, base).store, web.RETURN_TUNED_MODEL)
    assert stored.params["reg"] == chosen[0]["penalty"] and stored.params["rows"] == chosen[0]["rows_scored"]
