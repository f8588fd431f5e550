"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a word budget. Whole passes over a source (epochs) come
first; the rest of the budget goes to a weighted sample: every document draws
an exponential key divided by its quality weight, and the smallest keys are
taken until their words fill the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.common import settle, utf8
from tabula.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
SLICE_ROWS = 1000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(0x80, 0x100), 32, 10]] = True


def measured(text: str | Column = "text") -> Column:
    """Words of each text (``size``), and a ``quality`` weight from 0.1 to 1: the share of letters and blanks."""

    @F.arrow_udf("struct<size long, quality double>")
    def measure(column: pa.Array) -> pa.Array:
        texts = utf8(column)
        clean = [float(_LETTERS[np.frombuffer(t, np.uint8)].mean()) if t else 0.0 for t in texts]
        return pa.StructArray.from_arrays([pa.array([len(t.split()) for t in texts], pa.int64()),
                                           pa.array([0.1 + 0.9 * c for c in clean], pa.float64())], ["size", "quality"])

    return measure(text)


def sampling_key(doc_id: str | Column, quality: str | Column, seed: int) -> Column:
    """An exponential draw over the quality weight; the same on every run."""
    draw = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(draw) / F.col(quality) if isinstance(quality, str) else -F.log(draw) / quality


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Add each source's word ``target`` to a table of ``source`` and ``source_size``.

    ``weights`` repeat over the sources by code point, null last. Together the
    targets are ``share`` of all words. None is above ``most`` times its
    source; what such a source can't take goes to the others by weight. The
    common level of words per weight at which all of it is placed is the
    highest one met when sources are filled from the most constrained on.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0)))
    return (
        sizes.withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("target", F.least(most * F.col("source_size"), F.max("level").over(everything) * F.col("weight")).cast("double"))
        .drop("rank", "weight", "level")
    )


def sampling_plan(drawn: DataFrame) -> DataFrame:
    """Per source: its target, whole epochs, and where its weighted sample ends.

    ``drawn`` has source, doc_id, size, quality and draw. Keys are cut into slices
    of about ``SLICE_ROWS`` documents, so that summing words in key order works
    on slice totals and then on the one slice where the budget runs out, never
    on a whole source in one task. The document on the edge is taken if that
    brings the source nearer to its target.
    """
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"), F.avg("quality").alias("pace"))
    plan = settle(
        source_targets(sources)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS))
    )
    sliced = with_plan(drawn, plan)
    totals = sliced.groupBy("source", "slice", "rest").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = settle(
        totals.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .where("before <= rest and rest < before + words").select(F.col("source").alias("edge_source"), F.col("slice").alias("edge"), "before")
    )
    by_draw = Window.partitionBy("source").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        sliced.join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("slice") == F.col("edge")))
        .withColumn("through", F.col("before") + F.sum("size").over(by_draw))
        .groupBy("edge_source", "edge")
        .agg(F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("rest"), F.struct("draw", "doc_id", "size"))).alias("last"))
    )
    return settle(plan.join(last, plan["source"].eqNullSafe(last["edge_source"]), "left").drop("edge_source"))


def with_plan(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan and the document's slice of its source's key range."""
    plan = plan.withColumnRenamed("source", "plan_source")
    place = F.floor((1 - F.exp(-F.col("draw") * F.col("pace"))) * F.col("slices"))
    return (
        drawn.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
        .withColumn("slice", F.least(place, F.col("slices") - 1))
    )


def copies() -> Column:
    """How often the mix takes a document that :func:`with_plan` has placed."""
    sampled = (F.col("slice") < F.col("edge")) | (
        (F.col("slice") == F.col("edge")) & (F.struct("draw", "doc_id", "size") <= F.col("last")))
    return (F.col("epochs") + F.when(sampled & (F.col("size") > 0), 1).otherwise(0)).cast("int")


def drawn_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """doc_id, source, size, quality weight and sampling key of every document."""
    return (
        docs.select("doc_id", "source", measured("text").alias("found")).select("doc_id", "source", "found.*")
        .withColumn("draw", sampling_key("doc_id", "quality", seed))
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target.

    One row per row of ``documents``. Rows that agree in id, source and size are
    taken or left together; null is a source of its own; texts without a word
    take no budget. An empty table gives no rows.
    """
    drawn = settle(drawn_documents(read_table(spark, folder, "documents")))
    return with_plan(drawn, sampling_plan(drawn)).select(
        "doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"), "source", "quality")


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns unchanged.

    The plan is a small table with a row per source, so deciding on a document
    takes no shuffle of the texts while that table is small enough to broadcast.
    """
    plan = sampling_plan(settle(drawn_documents(docs, seed)))
    whole = docs.select("doc_id", "source", measured("text").alias("found"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    drawn = whole.select("doc_id", "source", "found.*", "document").withColumn("draw", sampling_key("doc_id", "quality", seed))
    return (
        with_plan(drawn, plan).withColumn("times", copies()).where("times > 0")
        .select(F.explode(F.array_repeat("document", F.col("times"))).alias("document")).select("document.*")
    )
