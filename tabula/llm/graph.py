"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import settle


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every linked node.

    Alternates two local rewirings until nothing changes: each node hands its
    larger neighbours to its smallest one, then its smaller ones. Each round
    is one minimum per node and a join, both of which spread over the cluster
    even if one node has most links. A link with a null end is ignored.
    """
    edges = settle(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    state = None
    while True:
        ends = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = ends.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = settle(
            ends.join(lowest, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = settle(
            large.join(lowest, "node").where("root != low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(lowest.select("node", F.col("low").alias("root"))).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
