"""Exact order statistics without a global sort or an unpartitioned window.

``kth_key`` finds the key of the k-th row of a DataFrame in ascending key order.
Rows are first reduced to distinct keys with their multiplicity (a partial,
map-side-combined aggregation, so a key holding a third of all rows is one
row afterwards).  Then, while too many distinct keys remain, a small sample
of pivots splits them into buckets, one aggregation counts rows per bucket,
and the search narrows to the bucket that holds rank k.  Each round shrinks
the candidates by about the number of pivots; only pivots, bucket counts and
the final small candidate set reach the driver.

Keys may be any orderable, non-NULL expression, including a struct, which
orders lexicographically (for example ``struct(-prob, id)``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidates small enough to finish on the driver after a sort.
FINAL_CANDIDATES = 20_000
PIVOTS = 64


def _literal(value) -> Column:
    if isinstance(value, Row):
        return F.struct(*[_literal(v).alias(n) for n, v in zip(value.__fields__, value)])
    return F.lit(value)


def kth_key(df: DataFrame, key: Column, k: int):
    """Value of ``key`` at 1-based rank ``k`` (ascending, ties adjacent).

    Raises ``ValueError`` if ``k`` is outside ``[1, row count]``.
    """
    return kth_keys(df, key, [k])[0]


def kth_keys(df: DataFrame, key: Column, ks: list[int]) -> list:
    """Values of ``key`` at each 1-based rank of ``ks``, sharing one grouping pass."""
    grouped = df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = {}
        for k in sorted(set(ks)):
            out[k] = _search(grouped, k)
        return [out[k] for k in ks]
    finally:
        grouped.unpersist()


def _search(grouped: DataFrame, k: int):
    """Key at rank ``k`` among distinct keys ``k`` with row counts ``w``."""
    if k < 1:
        raise ValueError(f"rank must be at least 1, got {k}")
    region = grouped
    target = k
    seed = 17
    while True:
        size = region.count()
        if size == 0:
            raise ValueError(f"rank {k} is beyond the number of rows")
        if size <= FINAL_CANDIDATES:
            seen = 0
            for r in region.orderBy("k").collect():
                seen += r["w"]
                if seen >= target:
                    return r["k"]
            raise ValueError(f"rank {k} is beyond the number of rows")
        fraction = min(1.0, 8.0 * PIVOTS / size)
        pivots = [
            r["k"] for r in region.sample(fraction=fraction, seed=seed).select("k").distinct().orderBy("k").collect()
        ]
        seed += 1
        if len(pivots) > PIVOTS:
            step = len(pivots) / PIVOTS
            pivots = [pivots[int(i * step)] for i in range(PIVOTS)]
        if not pivots:
            continue
        bucket = sum((F.col("k") > _literal(p)).cast("int") for p in pivots)
        counts = {
            r["b"]: r["n"]
            for r in region.groupBy(bucket.alias("b")).agg(F.sum("w").alias("n")).collect()
        }
        seen = 0
        chosen = None
        for b in range(len(pivots) + 1):
            n = counts.get(b, 0)
            if seen + n >= target:
                chosen = b
                break
            seen += n
        if chosen is None:
            raise ValueError(f"rank {k} is beyond the number of rows")
        target -= seen
        region = region.where(bucket == chosen)


def exact_median(df: DataFrame, value: Column, n: int):
    """Exact median of ``value`` over ``n`` non-NULL rows (mean of the two middle values if n is even)."""
    if n == 0:
        return None
    rows = df.where(value.isNotNull())
    lo, hi = kth_keys(rows, value, [(n + 1) // 2, n // 2 + 1])
    return (float(lo) + float(hi)) / 2.0
