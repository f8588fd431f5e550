"""Analysis of predictions: misclassified rows, confident calls, lift, model comparison."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.ranking import kth_key


def misclassified(predictions: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Rows whose predicted label differs from the actual one."""
    return predictions.where(F.col(predicted) != F.col(label))


def probability_entries(predictions: DataFrame, probs: str = "predicted_label_probs") -> DataFrame:
    """One row per (prediction row, probability entry), with ``entry_label`` and ``entry_prob``.

    Filter on the stored predicted label before renaming anything, so an
    output alias never shadows it.
    """
    return predictions.select("*", F.explode(probs).alias("__e")).select(
        "*", F.col("__e.label").alias("entry_label"), F.col("__e.prob").alias("entry_prob")
    ).drop("__e")


def whole_percent(probability: str | Column) -> Column:
    """A probability rounded to 2 places, times 100, written as a whole number."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.round(F.round(p, 2) * 100).cast("long").cast("string")


def lift_at_fraction(
    spark: SparkSession,
    scored: DataFrame,
    score: str,
    label: str,
    tie_key: str,
    fraction: float = 0.06,
) -> DataFrame:
    """Buyer rate, reach, base rate and lift in the top ``fraction`` of rows by score.

    Rows are ranked by ``score`` descending, ties by ``tie_key`` ascending;
    the top set is the first ceil(fraction x n) rows.  The cut is found as an
    exact order statistic (``kth_key``), then one aggregation counts the hits
    before it; rows that share the cut key share one label (it is a function
    of the tie key), so the part of the cut group inside the top set is exact.
    """
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(tie_key).alias("t"),
                         F.col(label).cast("long").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _lift(spark, rows, fraction)
    finally:
        rows.unpersist()


def _lift(spark: SparkSession, rows: DataFrame, fraction: float) -> DataFrame:
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).first()
    n, pos = int(total["n"]), int(total["pos"] or 0)
    schema = "top_rows long, hit_rate double, reach double, base_rate double, lift double"
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None)], schema)
    k = max(1, math.ceil(fraction * n - 1e-9))
    k = min(k, n)
    key = F.struct((-F.col("s")).alias("s"), F.col("t").alias("t"))
    cut = kth_key(rows, key, k)
    cut_lit = F.struct(F.lit(cut["s"]).alias("s"), F.lit(cut["t"]).alias("t"))
    before = rows.agg(
        F.count_if(key < cut_lit).alias("c"),
        F.sum(F.when(key < cut_lit, F.col("y")).otherwise(0)).alias("h"),
        F.max(F.when(key == cut_lit, F.col("y"))).alias("y_cut"),
    ).first()
    hits = int(before["h"] or 0) + (k - int(before["c"])) * int(before["y_cut"] or 0)
    hit_rate = hits / k
    base_rate = pos / n
    reach = hits / pos if pos else 0.0
    lift = hit_rate / base_rate if base_rate else None
    return spark.createDataFrame([(k, hit_rate, reach, base_rate, lift)], schema)
