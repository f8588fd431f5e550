"""Classifiers of sets of values too many to list: each value is hashed to one of a fixed number of weights.

No vocabulary is gathered, so a feature may have any number of values and the
model stays the same size. Values that share a weight blur each other a little.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from tabula.operators.model import LOGISTIC_REG, MAX_STEPS, ModelError

WIDTH = 1 << 18


def encoded(df: DataFrame, values: str, width: int = WIDTH) -> DataFrame:
    """Add the sparse vector ``features`` of text array ``values``; a value counts once, a NULL array is an error."""
    return HashingTF(numFeatures=width, binary=True, inputCol=values, outputCol="features").transform(df)


def fit(df: DataFrame, values: str, label: str, width: int = WIDTH, reg: float = LOGISTIC_REG) -> LogisticRegressionModel:
    """Fit a logistic classifier of the 0/1 ``label`` on the ``values`` of each row."""
    rows = encoded(df, values, width).select("features", label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = LogisticRegression(labelCol=label, regParam=reg, standardization=False, maxIter=MAX_STEPS, tol=1e-5).fit(rows)
        if fitted.summary.totalIterations >= MAX_STEPS:
            raise ModelError(f"the fit has not converged after {MAX_STEPS} steps")
        return fitted
    finally:
        rows.unpersist()


def predict(model: LogisticRegressionModel, df: DataFrame, values: str) -> DataFrame:
    """Add MLlib's ``rawPrediction``, ``probability`` and ``prediction``."""
    return model.transform(encoded(df, values, model.numFeatures)).drop("features")
