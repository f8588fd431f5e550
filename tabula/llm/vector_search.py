"""Exact top-k inner products, pruned with segment statistics from coarse to fine.

Cut into segments, two vectors are at least as far apart as their segment means
and deviations are. With the norms known, a least distance is a greatest inner
product, so a candidate whose bound is below the k-th best score so far is out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.common import runs, settle
from tabula.sources.tables import read_table

TOP = 5
SEGMENTS = (4, 16)
BLOCK_NUMBERS = 1 << 18
SCALE = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their inner product bounds the vectors' own from above."""
    width = vectors.shape[1]
    starts = np.unique(np.arange(segments) * width // segments) if width else np.zeros(0, int)
    if not len(starts):
        return np.zeros((len(vectors), 0))
    sizes = np.diff([*starts, width])
    means = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(sizes)
    spread = np.sqrt(np.maximum(np.add.reduceat(vectors * vectors, starts, axis=1) - means**2, 0))
    return np.concatenate([means, spread], axis=1)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                  top: int = TOP, levels=SEGMENTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``top`` candidates of each query: row numbers of the queries, candidate ids, scores.

    A first look at the most promising candidates sets the score to beat; each
    level then drops candidates whose bounds fall short of it for all queries of a slice. Ties go to smaller ids.
    """
    statistics = [(segment_statistics(queries, n), segment_statistics(candidates, n)) for n in levels]
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(candidates, axis=1).max(initial=0))
    out = []
    for at in range(0, len(queries), 64):
        part = slice(at, at + 64)
        left = np.arange(len(ids))
        if len(ids) > top + 1:
            bound = statistics[0][0][part] @ statistics[0][1].T + slack[part]
            bound[query_ids[part][:, None] == ids] = -np.inf
            first = np.argpartition(-bound, top, axis=1)[:, :top + 1]
            scores = np.einsum("qd,qkd->qk", queries[part], candidates[first])
            scores[np.take_along_axis(bound, first, axis=1) == -np.inf] = -np.inf
            floor = np.sort(scores, axis=1)[:, [-top]]
            left = left[(bound >= floor).any(axis=0)]
            for ours, theirs in statistics[1:]:
                left = left[(ours[part] @ theirs[left].T + slack[part] >= floor).any(axis=0)]
        score = queries[part] @ candidates[left].T
        score[query_ids[part][:, None] == ids[left]] = -np.inf
        least = np.partition(score, -top, axis=1)[:, [-top]] if len(left) > top else -np.inf
        q, c = np.nonzero((score >= least) & (score > -np.inf))
        score, c = score[q, c], left[c]
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        out.append((at + q, ids[c], score, place))
    rows, found, score, place = (np.concatenate(x) for x in zip(*out))
    return rows[place < top], found[place < top], score[place < top].astype(np.int64)


def blocks(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Vectors (``vec_id``, ``twin``, ``width``, ``embedding``) packed into blocks of about ``BLOCK_NUMBERS`` components; and the number of block ids."""
    count = max(1, -(-(vectors.agg(F.sum(F.greatest("width", F.lit(1)))).first()[0] or 0) // BLOCK_NUMBERS))

    def pack(batches):
        for run in runs(batches, 2):
            table = np.floor(SCALE * np.array([r[4] for r in run], dtype=np.float64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([run[0][0]], pa.int64()), pa.array([run[0][1]], pa.int32()),
                 pa.array([np.array([r[2:4] for r in run], dtype=np.int64).tobytes()]), pa.array([table.tobytes()])],
                [name, "width", f"{name}_ids", f"{name}_rows"])

    return vectors.select(
        F.pmod(F.xxhash64("vec_id", "twin"), F.lit(count)).alias(name), "width", "vec_id", "twin", "embedding",
    ).repartition(name, "width").sortWithinPartitions(name, "width").mapInArrow(
        pack, f"{name} long, width int, {name}_ids binary, {name}_rows binary"), count


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """Each query's ``top`` highest integer inner products with all other vectors of its length.

    ``vectors`` has vec_id and embedding. Rows with a null id or embedding, or a null or non-finite
    component take no part. Different vectors under one id are candidates each, and each gets a ranking of
    its own if the id is a query's; equal rows count once. Components become floor(256 * x); sums must stay
    within 53 bits. Every block of queries meets every block of vectors once.
    """
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    clean = settle(
        vectors.select("vec_id", "embedding").where(usable).distinct()
        .withColumn("twin", F.xxhash64("embedding")).withColumn("width", F.size("embedding")))
    (queries, n_queries), (candidates, n_candidates) = (
        blocks(clean.where(is_query), "query"), blocks(clean, "candidate"))
    # a merge join, as the planner takes the copied blocks for small and would collect them for a broadcast
    pairs = queries.withColumn("candidate", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_candidates - 1).cast("long")))).hint("merge").join(
        candidates.withColumn("query", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long")))),
        ["query", "candidate", "width"])

    def search(batches):
        for batch in batches:
            for width, *data in zip(*(batch.column(c).to_pylist() for c in ("width", "query_ids", "query_rows", "candidate_ids", "candidate_rows"))):
                (query_ids, twins), (ids, _) = (np.frombuffer(x, np.int64).reshape(-1, 2).T for x in data[::2])
                queries, rows = (np.frombuffer(x).reshape(-1, width) if width else np.zeros((n, 0)) for x, n in zip(data[1::2], (len(query_ids), len(ids))))
                at, *found = best_of_block(query_ids, queries, ids, rows, top)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[at], twins[at], *found)], ["query_id", "twin", "vec_id", "score"])

    ranked = Window.partitionBy("query_id", "twin").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, twin long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``, against all of them."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
