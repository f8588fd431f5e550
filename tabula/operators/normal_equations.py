"""Linear regression from sums that add up.

The products of every two columns, summed over the rows of a group, hold all
that a linear fit needs and all that its squared error depends on. Groups are
read once; any union of them is then fitted and tested by adding small matrices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_sums(df: DataFrame, group: str, columns: list[Column]) -> dict:
    """Per value of ``group`` the matrix of summed products of ``columns``, from one pass over ``df``."""
    size = len(columns)
    staged = df.select(F.col(group).alias("group"), *[c.cast("double").alias(f"c{k}") for k, c in enumerate(columns)])
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = {}
    for row in staged.groupBy("group").agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{j}")) for i, j in pairs]).collect():
        sums = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[1:]):
            sums[i, j] = sums[j, i] = value or 0.0
        found[row[0]] = sums
    return found


def filled(sums: np.ndarray, column: int, missing: int, fill: float) -> np.ndarray:
    """``sums`` as if ``column`` held ``fill`` wherever the 0/1 column ``missing`` is set, which is dropped."""
    change = np.eye(len(sums))
    change[column, missing] = fill
    change = np.delete(change, missing, axis=0)
    return change @ sums @ change.T


def fitted(sums: np.ndarray, reg: float) -> np.ndarray:
    """Weights of a ridge regression on standardized features: the first column is 1, the last one the label.

    A feature that is constant in these rows gets weight 0.
    """
    mean = sums[0] / sums[0, 0]
    spread = sums / sums[0, 0] - np.outer(mean, mean)
    variance = np.diag(spread)
    used = np.flatnonzero(variance[:-1] > 1e-12 * np.maximum(mean[:-1] ** 2, 1e-12))
    weights = np.zeros(len(sums) - 1)
    if used.size:
        weights[used] = np.linalg.solve(spread[np.ix_(used, used)] + reg * np.diag(variance[used]), spread[used, -1])
    weights[0] = mean[-1] - weights[1:] @ mean[1:-1]
    return weights


def squared_error(sums: np.ndarray, weights: np.ndarray) -> float:
    """Summed squared error of ``weights`` over the rows that ``sums`` stands for."""
    signed = np.append(weights, -1.0)
    return max(0.0, float(signed @ sums @ signed))
