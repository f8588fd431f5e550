"""Model fitting, scoring, storage and warm start on small hand-built rows."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.operators import model as M
from tabula.sources.store import Store


def test_one_category_regression_predicts_group_means(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 14.0), ("c", 7.0), (None, 5.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    model = M.fit(df, "y", M.LINEAR, "m")
    scored = {r["g"]: r["predicted_y"] for r in M.predict(model, df).collect()}
    assert scored["a"] == pytest.approx(2.0, abs=1e-3)
    assert scored["b"] == pytest.approx(12.0, abs=1e-3)
    assert scored["c"] == pytest.approx(7.0, abs=1e-3)
    assert scored[None] == pytest.approx(7.0, abs=1e-3)  # NULL is a category of its own


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -3.0, 0.25]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = M.fit(df, "y", M.LINEAR, "m")
    design = np.column_stack([np.ones(200), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert model.intercept == pytest.approx(coef[0], abs=1e-3)
    assert [model.numeric_weights[k] for k in "abc"] == pytest.approx(list(coef[1:]), abs=1e-3)


def test_constant_feature_gets_zero_weight(spark):
    df = spark.createDataFrame([(float(i), 2019, float(3 * i + 1)) for i in range(20)], "x double, year long, y double")
    model = M.fit(df, "y", M.LINEAR, "m")
    assert model.numeric_weights["year"] == pytest.approx(0.0, abs=1e-9)
    assert model.numeric_weights["x"] == pytest.approx(3.0, abs=1e-4)


def test_classifier_probabilities_follow_group_rates(spark):
    rows = [("x", 1)] * 30 + [("x", 0)] * 10 + [("y", 1)] * 10 + [("y", 0)] * 30
    df = spark.createDataFrame(rows, "g string, label long")
    model = M.fit(df, "label", M.LOGISTIC, "m")
    out = {r["g"]: r for r in M.predict(model, df).dropDuplicates(["g"]).collect()}
    assert out["x"]["predicted_label_probs"][0]["prob"] == pytest.approx(0.75, abs=0.02)
    assert out["y"]["predicted_label_probs"][0]["prob"] == pytest.approx(0.25, abs=0.02)
    assert out["x"]["predicted_label"] == 1 and out["y"]["predicted_label"] == 0
    probs = out["x"]["predicted_label_probs"]
    assert probs[0]["label"] == 1 and probs[0]["prob"] + probs[1]["prob"] == pytest.approx(1.0)


def test_text_label_positive_is_the_greater_class(spark):
    rows = [("a", "win"), ("a", "win"), ("a", "loss"), ("b", "loss"), ("b", "loss"), ("b", "win")]
    model = M.fit(spark.createDataFrame(rows, "g string, label string"), "label", M.LOGISTIC, "m")
    assert model.classes == ["loss", "win"]
    scored = M.predict(model, spark.createDataFrame([("a",)], "g string")).first()
    assert scored["predicted_label"] == "win"
    assert [e["label"] for e in scored["predicted_label_probs"]] == ["win", "loss"]


def test_scoring_binds_by_name_and_passes_columns_through(spark):
    rows = [(float(i), "p" if i % 2 else "q", float(i % 3), float(2 * i + (i % 2))) for i in range(40)]
    df = spark.createDataFrame(rows, "x double, g string, z double, y double")
    model = M.fit(df, "y", M.LINEAR, "m")
    # made-up row id column, and columns in another order and case
    other = df.select(F.monotonically_increasing_id().alias("row_id"), F.col("z").alias("Z"), "g", "x")
    a = {round(r["x"]): r["predicted_y"] for r in M.predict(model, df).collect()}
    b = M.predict(model, other).collect()
    assert set(b[0].asDict()) == {"predicted_y", "row_id", "Z", "g", "x"}
    for r in b:
        assert r["predicted_y"] == pytest.approx(a[round(r["x"])])


def test_unseen_category_adds_nothing_and_null_numbers_take_the_mean(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 5.0), ("a", 5.0, 9.0), ("b", 7.0, 12.0)],
                               "g string, x double, y double")
    model = M.fit(df, "y", M.LINEAR, "m")
    probe = spark.createDataFrame([("zzz", None)], "g string, x double")
    got = M.predict(model, probe).first()["predicted_y"]
    assert got == pytest.approx(model.intercept + model.numeric_weights["x"] * 4.0)


def test_two_classes_are_required(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "g string, label long")
    with pytest.raises(M.ModelError):
        M.fit(df, "label", M.LOGISTIC, "m")


def test_empty_input_is_an_error(spark):
    df = spark.createDataFrame([], "g string, y double")
    with pytest.raises(M.ModelError):
        M.fit(df, "y", M.LINEAR, "m")


def test_store_replaces_and_reloads(spark, scratch):
    store = Store(spark, "unit_models", root=scratch).create_namespace()
    df = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 0), ("a", 0.5, 1), ("b", 3.0, 0), ("a", 2.5, 0)],
                               "g string, x double, label long")
    model = M.fit(df, "label", M.LOGISTIC, "m")
    M.save_model(store, model)
    M.save_model(store, model)
    assert M.stored_versions(store, "m") == 1
    again = M.load_model(store, "m")
    assert again.weight_rows() == model.weight_rows()
    a = [r["predicted_label_probs"][0]["prob"] for r in M.predict(model, df).collect()]
    b = [r["predicted_label_probs"][0]["prob"] for r in M.predict(again, df).collect()]
    assert a == b


def test_weights_table_has_one_row_per_value_and_an_intercept(spark):
    df = spark.createDataFrame([("a", True, 1.0, 1.0), ("b", False, 2.0, 3.0), ("c", None, 3.0, 2.0)],
                               "g string, flag boolean, x double, y double")
    rows = M.weights(spark, M.fit(df, "y", M.LINEAR, "m")).collect()
    keys = {(r["feature"], r["category"]) for r in rows}
    assert keys == {("g", "a"), ("g", "b"), ("g", "c"), ("flag", "true"), ("flag", "false"), ("flag", None),
                    ("x", None), ("intercept", None)}


def _newton_reference(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (y - p)
        h = x.T @ (x * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(h, g)
    return w


def test_warm_start_continues_to_the_optimum_of_the_new_rows(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=n)
    g = rng.integers(0, 2, size=n)
    logit = -0.5 + 1.2 * x + 0.8 * g
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(float(a), "u" if b else "v", int(c)) for a, b, c in zip(x, g, y)]
    df = spark.createDataFrame(rows, "x double, g string, label long")
    old = M.fit(df.limit(100), "label", M.LOGISTIC, "m")
    new = M.warm_start(old, df, reg=1e-9)
    design = np.column_stack([np.ones(n), x, (g == 1).astype(float)])
    ref = _newton_reference(design, y.astype(float), np.zeros(3))
    # category weights are identified only up to a shift against the intercept
    cw = dict(new.category_weights["g"])
    assert new.numeric_weights["x"] == pytest.approx(ref[1], abs=2e-3)
    assert cw["u"] - cw["v"] == pytest.approx(ref[2], abs=2e-3)
    assert new.intercept + cw["v"] == pytest.approx(ref[0], abs=2e-3)


def test_warm_start_refuses_changed_features(spark):
    df = spark.createDataFrame([(1.0, "a", 1), (0.0, "b", 0), (2.0, "a", 1), (0.5, "b", 0)],
                               "x double, g string, label long")
    model = M.fit(df, "label", M.LOGISTIC, "m")
    changed = df.withColumn("x", F.col("x").cast("string"))
    with pytest.raises(M.ModelError):
        M.warm_start(model, changed)
    with pytest.raises(M.ModelError):
        M.warm_start(model, df.withColumn("extra", F.lit(1.0)))


def _wide_rows(spark):
    """300 station-like values (one of them holding a third of the rows), a
    NULL group, a numeric feature, repeated rows and a 0/1 label."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(1500):
        g = "s000" if i % 3 == 0 else (None if i % 97 == 0 else f"s{rng.integers(1, 300):03d}")
        x = float(rng.normal())
        p = 1 / (1 + np.exp(-(0.8 * x + (0.5 if g and int(g[1:]) % 2 else -0.5))))
        rows.append((g, x, int(rng.random() < p)))
    rows += rows[:40]  # repeated rows
    return spark.createDataFrame(rows, "g string, x double, label long")


def test_wide_category_join_path_matches_map_lookup(spark, monkeypatch):
    df = _wide_rows(spark)
    probe = df.unionByName(spark.createDataFrame([("never-seen", 0.3, None)], "g string, x double, label long"))
    joined = M.fit(df, "label", M.LOGISTIC, "m")
    assert M.is_wide(joined.category_weights["g"])
    by_join = {(r["g"], round(r["x"], 9)): r["predicted_label_probs"][0]["prob"]
               for r in M.predict(joined, probe).collect()}
    assert M.predict(joined, probe).count() == probe.count()

    monkeypatch.setattr(M, "BROADCAST_MAX_BYTES", 0)  # shuffle join on the value
    shuffled = {(r["g"], round(r["x"], 9)): r["predicted_label_probs"][0]["prob"]
                for r in M.predict(joined, probe).collect()}
    monkeypatch.setattr(M, "MAP_LOOKUP_MAX", 10**9)  # literal maps everywhere
    mapped = M.fit(df, "label", M.LOGISTIC, "m")
    by_map = {(r["g"], round(r["x"], 9)): r["predicted_label_probs"][0]["prob"]
              for r in M.predict(mapped, probe).collect()}

    assert mapped.intercept == pytest.approx(joined.intercept, abs=1e-9)
    assert dict(mapped.category_weights["g"]) == pytest.approx(dict(joined.category_weights["g"]), abs=1e-9)
    assert by_join.keys() == by_map.keys() == shuffled.keys()
    for k in by_map:
        assert by_join[k] == pytest.approx(by_map[k], abs=1e-12)
        assert shuffled[k] == pytest.approx(by_map[k], abs=1e-12)
    unseen = next(v for (g, _), v in by_join.items() if g == "never-seen")
    x_only = 1 / (1 + np.exp(-(joined.intercept + joined.numeric_weights["x"] * 0.3)))
    assert unseen == pytest.approx(x_only, abs=1e-12)


def test_wide_margin_needs_prepared_rows(spark):
    df = _wide_rows(spark)
    model = M.fit(df, "label", M.LOGISTIC, "m")
    with pytest.raises(M.ModelError):
        M.margin(model, df)
    prepared = M.prepare(model, df)
    assert prepared.select(M.margin(model, prepared)).count() == df.count()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_wide_category_plan_broadcasts_only_under_the_bound(spark, monkeypatch):
    df = _wide_rows(spark)
    model = M.fit(df, "label", M.LOGISTIC, "m")
    small = _plan(M.predict(model, df))
    assert "BroadcastHashJoin" in small
    monkeypatch.setattr(M, "BROADCAST_MAX_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = _plan(M.predict(model, df))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_continuous_label_does_not_count_against_the_vocabulary(spark):
    # 5,000 distinct label values, one category with three values, a bound of 10
    df = spark.range(5000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 0.37 + (F.col("id") % 3)).alias("y"))
    model = M.fit(df, "y", M.LINEAR, "m", max_vocabulary=10)
    assert len(model.category_weights["g"]) == 3
    wide = spark.range(5000).select(F.col("id").cast("string").alias("g"), (F.col("id") * 0.37).alias("y"))
    with pytest.raises(M.ModelError):
        M.fit(wide, "y", M.LINEAR, "m", max_vocabulary=10)


def test_warm_start_past_the_normal_equation_width_reaches_the_same_optimum(spark, monkeypatch):
    rng = np.random.default_rng(5)
    n = 400
    x = rng.normal(size=n)
    g = rng.integers(0, 2, size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(-0.5 + 1.2 * x + 0.8 * g)))).astype(int)
    df = spark.createDataFrame([(float(a), "u" if b else "v", int(c)) for a, b, c in zip(x, g, y)],
                               "x double, g string, label long")
    old = M.fit(df.limit(100), "label", M.LOGISTIC, "m")
    normal = M.warm_start(old, df, reg=1e-9)
    monkeypatch.setattr(M, "MAX_NORMAL_WIDTH", 2)  # force the iterative solver
    iterative = M.warm_start(old, df, reg=1e-9)
    assert iterative.numeric_weights["x"] == pytest.approx(normal.numeric_weights["x"], abs=5e-3)
    a, b = dict(iterative.category_weights["g"]), dict(normal.category_weights["g"])
    assert a["u"] - a["v"] == pytest.approx(b["u"] - b["v"], abs=5e-3)
    assert iterative.intercept + a["v"] == pytest.approx(normal.intercept + b["v"], abs=5e-3)
