"""How certain a difference between two models is, from resampled units such as visitors.

Drawing whole units with replacement gives each of them a count that follows a
Poisson distribution. The counts come from a hash of the unit, so no sample is ever stored, all
resamples share one pass, and a rerun repeats them. Resample 0 is the data itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
SLICE_ROWS = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNT_OF = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(8)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(31))


def unit_counts(units: np.ndarray, resamples: int) -> np.ndarray:
    """How often each unit (a 64-bit hash) is drawn in resamples 0 to ``resamples``; always once in resample 0."""
    steps = np.arange(1, (resamples + 3) // 4 + 1, dtype=np.uint64) * _STEP
    drawn = _COUNT_OF[_mixed(_mixed(units.view(np.uint64))[:, None] + steps).view(np.uint16)][:, :resamples]
    return np.concatenate([np.ones((len(units), 1), np.uint8), drawn], axis=1)


class _Ranking:
    """Running sums over rows in ascending score order, one number per resample.

    ``zeros`` are the rows of label 0 so far, ``won`` the pairs in which label 1 has the higher score, ties as half.
    Rows that share the newest score stay apart as ``tied``, as more of them may follow.
    """

    def __init__(self, size: int) -> None:
        self.ones, self.zeros, self.won = np.zeros(size), np.zeros(size), np.zeros(size)
        self.tied: tuple | None = None

    def add(self, score: float | None, ones: np.ndarray, zeros: np.ndarray, won: np.ndarray) -> None:
        """Rows of one score, or without ``score`` rows of scores between all others, which won ``won`` pairs among themselves."""
        if self.tied and self.tied[0] == score:
            ones, zeros = self.tied[1] + ones, self.tied[2] + zeros
            self.tied = (score, ones, zeros, ones * zeros / 2)
            return
        if self.tied:
            _, *held = self.tied
            self.tied = None
            self.add(None, *held)
        if score is not None:
            self.tied = (score, ones, zeros, won)
        else:
            self.won = self.won + won + ones * self.zeros
            self.ones, self.zeros = self.ones + ones, self.zeros + zeros


def _pieces(score: np.ndarray, label: np.ndarray, unit: np.ndarray, resamples: int) -> Iterator[tuple]:
    """What :class:`_Ranking` adds up, from a slice of sorted rows: its lowest score, all between, its highest score."""
    counts = unit_counts(unit, resamples).astype(np.float64)
    edges = np.flatnonzero(np.concatenate([[True], score[1:] != score[:-1]]))
    ones = np.add.reduceat(counts * label[:, None], edges, axis=0)
    zeros = np.add.reduceat(counts, edges, axis=0) - ones
    won = ones * zeros / 2
    yield float(score[0]), ones[0], zeros[0], won[0]
    if len(edges) > 2:
        below = np.cumsum(zeros[1:-1], axis=0) - zeros[1:-1]
        yield None, ones[1:-1].sum(axis=0), zeros[1:-1].sum(axis=0), (won[1:-1] + ones[1:-1] * below).sum(axis=0)
    if len(edges) > 1:
        yield float(score[-1]), ones[-1], zeros[-1], won[-1]


def _ranked_parts(batches: Iterator[pa.RecordBatch], resamples: int) -> Iterator[pa.RecordBatch]:
    """Sum up a task's sorted rows (score, label, unit), with those of its first and last score apart: other tasks may hold more of them."""
    first, rest = _Ranking(resamples + 1), _Ranking(resamples + 1)
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.slice(start, SLICE_ROWS).columns]
            for piece in _pieces(*columns, resamples):
                (first if first.tied is None or first.tied[0] == piece[0] else rest).add(*piece)
    between = (None, rest.ones, rest.zeros, rest.won) if (rest.ones + rest.zeros).any() else None  # else the next task may continue the first tie
    found = [p for p in (first.tied, between, rest.tied) if p]
    if first.tied:
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([task] * len(found), pa.int32()), pa.array(range(len(found)), pa.int32()), pa.array([p[0] for p in found], pa.float64()),
             *[pa.array([p[k] for p in found], pa.list_(pa.float64())) for k in (1, 2, 3)]], ["task", "part", "score", "ones", "zeros", "won"])


def roc_auc_resampled(rows: DataFrame, score: str, label: str, unit: Column, resamples: int = RESAMPLES, tasks: int | None = None) -> np.ndarray:
    """Exact ROC AUC of ``score`` against the 0/1 ``label`` on the data (first value) and on every resample; NaN with one label.

    Rows are sorted over ``tasks`` ranges of the score; a score shared by many rows may span several of them.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = rows.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"), F.xxhash64(unit).alias("unit"))
    parts = ranked.repartitionByRange(tasks, "score", "unit").sortWithinPartitions("score").mapInArrow(
        lambda batches: _ranked_parts(batches, resamples),
        "task int, part int, score double, ones array<double>, zeros array<double>, won array<double>")
    whole = _Ranking(resamples + 1)
    for r in sorted(parts.collect(), key=lambda r: (r["task"], r["part"])):  # three rows a task
        whole.add(r["score"], *[np.array(r[name]) for name in ("ones", "zeros", "won")])
    whole.add(None, *np.zeros((3, resamples + 1)))  # settles the highest score
    pairs = whole.ones * whole.zeros
    return np.divide(whole.won, pairs, out=np.full(len(pairs), np.nan), where=pairs > 0)


def means_resampled(rows: DataFrame, values: list[str], unit: Column, resamples: int = RESAMPLES) -> np.ndarray:
    """Mean of each of ``values`` (one line each) on the data (first column) and on every resample; NaN without a row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(values) + 1, resamples + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                unit_hash, *found = (c.to_numpy(zero_copy_only=False) for c in batch.slice(start, SLICE_ROWS).columns)
                counts = unit_counts(unit_hash, resamples).astype(np.float64)
                sums += np.stack([v @ counts for v in (np.ones(len(unit_hash)), *found)])  # one by one, so that equal values round alike
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([sums.ravel()], pa.list_(pa.float64()))], ["task", "sums"])

    parts = rows.select(F.xxhash64(unit).alias("unit"), *[F.col(v).cast("double").alias(v) for v in values]).mapInArrow(add, "task int, sums array<double>")
    sums = np.zeros((len(values) + 1, resamples + 1))
    for r in sorted(parts.collect(), key=lambda r: r["task"]):  # one row a task; in order, so that a rerun rounds alike
        sums += np.array(r["sums"]).reshape(sums.shape)
    return np.divide(sums[1:], sums[0], out=np.full_like(sums[1:], np.nan), where=sums[0] > 0)


def interval(gains: np.ndarray) -> tuple[float | None, float | None, float | None]:
    """The gain on the data, and the 2.5% and 97.5% points over the resamples that have one; None without any."""
    usable = gains[1:][~np.isnan(gains[1:])]
    if np.isnan(gains[0]) or not len(usable):
        return None, None, None
    low, high = np.quantile(usable, [0.025, 0.975])
    return float(gains[0]), float(low), float(high)
