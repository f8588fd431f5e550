"""Logistic weights with their standard errors, by Newton's method.

Equal rows are counted first. Each step then adds up, in one pass, the slopes
and second derivatives of the penalised loss: a row touches only its own few
inputs, so what reaches the driver is at most one number per pair of inputs.
The inverse of the last matrix of second derivatives holds the variances.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.operators.model import ModelError

# The matrix of second derivatives is inverted on the driver: 2,048 inputs take 32 MiB.
MAX_INPUTS = 2048
MAX_STEPS = 100
SCHEMA = "feature string, category string, sessions long, weight double, standard_error double"


def _loss_parts(patterns: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Unpenalised loss, its slope and its second derivatives at ``weights``."""
    known = F.lit([float(w) for w in weights])
    margin = F.aggregate("inputs", F.lit(0.0), lambda total, e: total + e["x"] * F.get(known, e["at"]))
    chance = 1 / (1 + F.exp(-F.col("margin")))
    rows = patterns.withColumn("margin", margin).select(
        "inputs", (F.col("rows") * (chance - F.col("label"))).alias("slope"), (F.col("rows") * chance * (1 - chance)).alias("bend"),
        # ln(1 + e^m) - label * m, without overflow
        (F.col("rows") * (F.greatest("margin", F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin"))) - F.col("label") * F.col("margin"))).alias("loss"))
    none = F.lit(-1)

    def part(i: Column, j: Column, value: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), value.alias("value"))

    slopes = F.transform("inputs", lambda a: part(a["at"], none, F.col("slope") * a["x"]))
    bends = F.flatten(F.transform("inputs", lambda a: F.transform(
        F.filter("inputs", lambda b: b["at"] >= a["at"]), lambda b: part(a["at"], b["at"], F.col("bend") * a["x"] * b["x"]))))
    parts = rows.select(F.inline(F.concat(F.array(part(none, none, F.col("loss"))), slopes, bends)))
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()  # at most one row per pair of inputs
    i, j, value = (sums.column(c).to_numpy() for c in ("i", "j", "value"))
    slope, bend = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    slope[i[(i >= 0) & (j < 0)]] = value[(i >= 0) & (j < 0)]
    pair = j >= 0
    bend[i[pair], j[pair]] = bend[j[pair], i[pair]] = value[pair]
    return float(value[i < 0][0]), slope, bend


def fit_with_errors(rows: DataFrame, label: str, categories: list[str], numbers: list[str], penalty: float = 1.0) -> list[tuple]:
    """Weights of a logistic regression of the 0/1 ``label``, as rows of ``SCHEMA``.

    Every value of a category has an input of its own, a NULL one too; numbers are used as they are. The weights
    minimise the summed log loss plus ``penalty`` / 2 times their squares, the intercept's left out. ``sessions``
    counts the rows with a category value. One label alone has no finite weights and is an error.
    Rows with a NULL label or number take no part.
    """
    patterns = rows.dropna(subset=[label, *numbers]).groupBy(*[F.col(c).cast("string").alias(c) for c in categories], *[F.col(c).cast("double").alias(c) for c in numbers],
        F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    encoded = None
    try:
        labels = {r["label"]: r["rows"] for r in patterns.groupBy("label").agg(F.sum("rows").alias("rows")).limit(3).collect()}
        if set(labels) != {0.0, 1.0}:
            raise ModelError(f"weights need rows of both labels 0 and 1, found {sorted(labels)}")
        total = sum(labels.values())
        inputs = [("intercept", None, total), *[(c, None, total) for c in numbers]]
        entries = [F.struct(F.lit(k).alias("at"), (F.col(n) if k else F.lit(1.0)).alias("x")) for k, n in enumerate([None, *numbers])]
        encoded = patterns
        for c in categories:
            values = patterns.groupBy(c).agg(F.sum("rows").alias("rows")).limit(MAX_INPUTS).collect()
            if len(inputs) + len(values) > MAX_INPUTS:
                raise ModelError(f"standard errors are limited to {MAX_INPUTS} inputs; group the rare values of {c!r} first")
            values.sort(key=lambda r: (r[c] is not None, r[c] or ""))
            places = patterns.sparkSession.createDataFrame([(r[c], len(inputs) + k) for k, r in enumerate(values)], f"value string, `at_{c}` int")
            encoded = encoded.join(F.broadcast(places), encoded[c].eqNullSafe(places["value"])).drop("value")  # MAX_INPUTS rows at most
            entries.append(F.struct(F.col(f"at_{c}").alias("at"), F.lit(1.0).alias("x")))
            inputs += [(c, r[c], r["rows"]) for r in values]
        encoded = encoded.select("label", "rows", F.array(*entries).alias("inputs")).persist(StorageLevel.MEMORY_AND_DISK)
        weights, bend = _minimum(encoded, len(inputs), penalty)
    finally:
        patterns.unpersist()
        if encoded is not None:
            encoded.unpersist()
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    return [(*named, float(w), float(e)) for named, w, e in zip(inputs, weights, errors)]


def _minimum(encoded: DataFrame, size: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The weights of least penalised loss, and its second derivatives there."""
    shrink = np.full(size, penalty)
    shrink[0] = 0.0

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, bend = _loss_parts(encoded, weights)
        return loss + float(shrink @ weights**2) / 2, slope + shrink * weights, bend + np.diag(shrink)

    weights = np.zeros(size)
    loss, slope, bend = at(weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-9:
            return weights, bend
        while True:
            tried = at(weights - step)
            if tried[0] <= loss * (1 + 1e-12) or np.abs(step).max() < 1e-9:
                break
            step = step / 2  # too far: the loss rose
        weights, (loss, slope, bend) = weights - step, tried
    raise ModelError(f"the weights have not converged after {MAX_STEPS} steps")
