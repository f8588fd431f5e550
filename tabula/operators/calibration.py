"""Correct a classifier's probabilities so that they match how often the event happens.

The correction is a straight line on the log odds, with a slope of at least 0: it keeps
the order of all rows, gives no certain 0 or 1, and has two numbers to learn.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.operators.metrics import EPS
from tabula.operators.model import MAX_STEPS

UNCHANGED = (1.0, 0.0)
TENTHS = [k / 10 for k in range(1, 10)]


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def log_loss(p: Column, label: Column) -> Column:
    """Mean log loss of probability ``p`` against the 0/1 ``label``, as an aggregate."""
    return F.avg(-F.when(label == 1, F.log(clipped(p))).otherwise(F.log(1 - clipped(p))))


def log_odds(p: Column) -> Column:
    return F.log(clipped(p) / (1 - clipped(p)))


def corrected(p: Column, correction: tuple[float, float]) -> Column:
    """Probability ``p`` after a (slope, shift) ``correction`` of its log odds."""
    if tuple(correction) == UNCHANGED:
        return p
    slope, shift = correction
    return 1 / (1 + F.exp(-(F.lit(float(slope)) * log_odds(p) + F.lit(float(shift)))))


def learn(scored: DataFrame, p: str, label: str) -> tuple[float, float]:
    """The (slope, shift) with the least log loss on ``scored``; ``UNCHANGED`` if none is better than that."""
    rows = scored.select(array_to_vector(F.array(log_odds(F.col(p)))).alias("features"), F.col(label).cast("double").alias("label"))
    fitted = LogisticRegression(regParam=0.0, maxIter=MAX_STEPS, tol=1e-9, lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0])).fit(rows)
    found = (float(fitted.coefficients[0]), float(fitted.intercept))
    before, after = scored.agg(*[log_loss(corrected(F.col(p), c), F.col(label)) for c in (UNCHANGED, found)]).first()
    return found if after < before else UNCHANGED


def reliability(scored: DataFrame, group: list[str], p: str, label: str) -> DataFrame:
    """Per ``group`` and tenth of the probability: rows, mean probability and share of label 1, beside the group's log loss.

    Tenth 1 is below 0.1 and tenth 10 from 0.9 on. Tenths without a row are listed too.
    """
    tenth = F.lit(1) + sum((F.col(p) >= edge).cast("int") for edge in TENTHS)
    counted = scored.groupBy(*group, tenth.cast("long").alias("tenth")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"), F.avg(label).alias("win_share"))
    every = scored.groupBy(*group).agg(log_loss(F.col(p), F.col(label)).alias("log_loss")).withColumn(
        "tenth", F.explode(F.sequence(F.lit(1), F.lit(10)).cast("array<long>")))
    return every.join(counted, [*group, "tenth"], "left").select(
        *group, "tenth", F.coalesce("rows", F.lit(0)).alias("rows"), "mean_probability", "win_share", "log_loss")
