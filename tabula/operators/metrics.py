"""Evaluation metrics as one-row DataFrames.

Classifier metrics are for the positive class: counts and log loss come from
one aggregation; ROC AUC is exact (every distinct score is a threshold, tied
scores count as half) and comes from MLlib's distributed evaluator with
binning switched off.  Regression metrics come from one aggregation plus an
order statistic for the median absolute error.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.operators import model as M
from tabula.operators.ranking import exact_median

CLASSIFIER_COLUMNS = ["precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc"]
REGRESSION_COLUMNS = [
    "mean_absolute_error", "mean_squared_error", "mean_squared_log_error",
    "median_absolute_error", "r2_score", "explained_variance",
]
EPS = 1e-15


def _ratio(a: float, b: float) -> float:
    return float(a) / float(b) if b else 0.0


def confusion_metrics(tp: int, fp: int, fn: int, tn: int) -> dict:
    """Precision, recall, accuracy and F1 of the positive class; 0 when a denominator is 0."""
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {
        "precision": precision,
        "recall": recall,
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "f1_score": _ratio(2 * precision * recall, precision + recall),
    }


def roc_auc(scored: DataFrame, y: str = "__y", p: str = "__p") -> float | None:
    """Exact ROC AUC of score ``p`` against 0/1 label ``y``; None with one class."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=p, labelCol=y, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def roc_auc_by_group(scored: DataFrame, group: str, y: str, p: str, rows: str) -> dict:
    """Exact ROC AUC of score ``p`` against 0/1 label ``y`` per value of ``group``, each row counting ``rows`` times.

    It is the share of (positive, negative) pairs that the scores put in order, tied
    pairs counting half.  Scores are dealt out in order, so each task counts the pairs
    of its own range, and only one sum per range and group meets the others here.
    A group of one class has None.
    """
    counts = scored.groupBy(group, p).agg(*[
        F.sum(F.when(F.col(y) == value, F.col(rows)).otherwise(0.0)).alias(name) for name, value in (("pos", 1.0), ("neg", 0.0))])
    ranges = counts.repartitionByRange(group, p).withColumn("range", F.spark_partition_id())
    below = F.sum("neg").over(Window.partitionBy(group, "range").orderBy(p)) - F.col("neg") / 2
    sums = ranges.withColumn("ordered", F.col("pos") * below).groupBy(group, "range").agg(
        *[F.sum(c).alias(c) for c in ("pos", "neg", "ordered")]).collect()
    totals: dict = {}
    for r in sorted(sums, key=lambda r: r["range"]):
        pos, neg, ordered = totals.get(r[group], (0.0, 0.0, 0.0))
        totals[r[group]] = (pos + r["pos"], neg + r["neg"], ordered + r["ordered"] + r["pos"] * neg)
    return {g: ordered / (pos * neg) if pos and neg else None for g, (pos, neg, ordered) in totals.items()}


def classifier_summary(model: M.Model, df: DataFrame) -> dict:
    """Confusion counts, the six classifier metrics and the row count of ``df``
    scored by ``model``; rows with a NULL label are left out."""
    label = M._resolve(df, model.label)
    rows = M.prepare(model, df.where(F.col(label).isNotNull()))
    y = F.when(F.col(label) == M._typed_literal(model.positive, model.label_type), 1.0).otherwise(0.0)
    scored = rows.select(y.alias("__y"), M.positive_probability(model, rows).alias("__p"))
    # two numbers per row, read by the counts and again by the AUC
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _classifier_values(scored)
    finally:
        scored.unpersist()


def _classifier_values(scored: DataFrame) -> dict:
    clipped = F.least(F.greatest(F.col("__p"), F.lit(EPS)), F.lit(1 - EPS))
    pred = F.col("__p") > 0.5
    pos = F.col("__y") == 1.0
    c = scored.agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.avg(-F.when(pos, F.log(clipped)).otherwise(F.log(1 - clipped))).alias("log_loss"),
    ).first()
    tp, fp, fn, tn = (int(c[x]) for x in ("tp", "fp", "fn", "tn"))
    out = {"tp": tp, "fp": fp, "fn": fn, "tn": tn, **confusion_metrics(tp, fp, fn, tn)}
    out["log_loss"] = float(c["log_loss"]) if c["log_loss"] is not None else None
    both = (tp + fn) > 0 and (fp + tn) > 0
    out["roc_auc"] = roc_auc(scored) if both else None
    out["rows"] = tp + fp + fn + tn
    return out


def regression_summary(model: M.Model, df: DataFrame, median: str | None = "exact", accuracy: int = 10_000) -> dict:
    """The six regression metrics of ``model`` on ``df``.

    With e = y - prediction: ``r2_score`` is 1 - mean(e^2)/var(y) and
    ``explained_variance`` 1 - var(e)/var(y), both with divisor n; the log
    error uses log(1 + max(v, 0)).  ``median='approx'`` takes the median
    absolute error from ``percentile_approx`` (rank error about n/accuracy)
    instead of the exact order statistic; ``median=None`` skips it.
    """
    label = M._resolve(df, model.label)
    rows = M.prepare(model, df.where(F.col(label).isNotNull()))
    y = F.col(label).cast("double")
    scored = rows.select(y.alias("y"), M.margin(model, rows).alias("p"))
    # two numbers per row, read by the aggregation and again by the median search
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _regression_values(scored, median, accuracy)
    finally:
        scored.unpersist()


def _regression_values(scored: DataFrame, median: str | None, accuracy: int) -> dict:
    e = F.col("y") - F.col("p")
    sle = F.pow(F.log1p(F.greatest(F.col("y"), F.lit(0.0))) - F.log1p(F.greatest(F.col("p"), F.lit(0.0))), 2)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(sle).alias("msle"),
        F.var_pop(F.col("y")).alias("var_y"),
        F.var_pop(e).alias("var_e"),
    ]
    if median == "approx":
        aggs.append(F.percentile_approx(F.abs(e), 0.5, accuracy).alias("med"))
    r = scored.agg(*aggs).first()
    n = int(r["n"])
    if median == "approx":
        med = float(r["med"]) if r["med"] is not None else None
    elif median == "exact":
        med = exact_median(scored, F.abs(e), n)
    else:
        med = None
    var_y = r["var_y"]

    def _explained(v):
        if v is None or var_y is None or var_y == 0:
            return None
        return 1.0 - float(v) / float(var_y)

    return {
        "rows": n,
        "mean_absolute_error": r["mae"],
        "mean_squared_error": r["mse"],
        "mean_squared_log_error": r["msle"],
        "median_absolute_error": med,
        "r2_score": _explained(r["mse"]),
        "explained_variance": _explained(r["var_e"]),
    }


def evaluate(model: M.Model, df: DataFrame, median: str = "exact") -> dict:
    """Metrics of ``model`` on ``df``, by model type."""
    if model.model_type == M.LOGISTIC:
        return classifier_summary(model, df)
    return regression_summary(model, df, median=median)


def metrics_frame(spark: SparkSession, values: dict, columns: list[str]) -> DataFrame:
    """One-row DataFrame of ``columns`` (all double) taken from ``values``."""
    schema = ", ".join(f"`{c}` double" for c in columns)
    row = tuple(None if values.get(c) is None else float(values[c]) for c in columns)
    return spark.createDataFrame([row], schema)


def rmse(values: dict) -> float | None:
    mse = values.get("mean_squared_error")
    return None if mse is None else float(mse) ** 0.5
