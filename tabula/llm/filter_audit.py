"""How text filters interact: what each removes, wastes and costs in every order.

Each filter stores the ids of the documents that fail it. Left-semi and left-anti
joins with these tables part the documents, filter by filter, into those that
fail it and those that survive. Documents that fail the same filters share their
fate in every order, so all orders are then worked out on the sizes of these groups.
"""

from __future__ import annotations

import re
from itertools import combinations, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabula.llm.common import ROW_KEY, join_groups, row_key, settle, utf8
from tabula.sources.tables import read_table

FEWEST_WORDS = 50
LEAST_DISTINCT = 65  # percent of the words
MOST_CAPITALS = 5  # percent of the characters
_CAPITALS = bytes(range(65, 91))
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))
_MARKUP = re.compile(rb"[#$%&*|]")


def text_faults(text: str | Column = "text") -> Column:
    """Which limits each whole text breaks: A too few words, B too repetitive, C too many capitals, D markup signs."""

    @F.arrow_udf("struct<A boolean, B boolean, C boolean, D boolean>")
    def judge(column: pa.Array) -> pa.Array:
        found = []
        for t in utf8(column):
            words = t.split()
            length = len(t.translate(None, _FOLLOWING_BYTES))
            found.append((
                len(words) < FEWEST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
                100 * (len(t) - len(t.translate(None, _CAPITALS))) > MOST_CAPITALS * length, _MARKUP.search(t) is not None))
        return pa.StructArray.from_arrays([pa.array(list(x), pa.bool_()) for x in (zip(*found) if found else [()] * 4)], ["A", "B", "C", "D"])

    return judge(text)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """Ids (``ROW_KEY``) of documents whose text a smaller doc_id has too.

    ``docs`` has ``ROW_KEY``, doc_id and ``text_sha256``. A document without an id is neither a repeat nor an original.
    """
    firsts = settle(
        docs.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_rows")).where("group_rows > 1"))
    return join_groups(docs, firsts, "text_sha256").where("doc_id > first_id").select(*ROW_KEY)


def parted(docs: DataFrame, ids: DataFrame, on: list[str], name: str) -> DataFrame:
    """``docs`` with a boolean column ``name``: true for those whose id is in ``ids``."""
    ids = ids.select(*on)
    return settle(
        docs.join(ids, on, "left_semi").withColumn(name, F.lit(True)).unionByName(docs.join(ids, on, "left_anti").withColumn(name, F.lit(False))))


def audit(docs: DataFrame, on: list[str], failing: dict[str, DataFrame], lost: dict[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Effect of each filter at each step of every order of the filters, per ``part``.

    ``docs`` has the id columns ``on`` and ``part``. ``failing`` names the filters, one letter each, with the ids
    that fail each. ``lost`` names groups of documents whose loss is counted, with their id columns and ids. Counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed earlier),
    ``unique_fails`` (fail no other filter), one column per name in ``lost``, and ``shapley``, what the
    filter removes summed over all orders. Orders grow as the factorial of the filters: up to seven are practical.
    """
    for name, ids in failing.items():
        docs = parted(docs, ids, on, f"fails_{name}")
    for name, (columns, ids) in lost.items():
        docs = parted(docs, ids, columns, name)
    names = list(failing)
    bit = {name: 1 << k for k, name in enumerate(names)}
    fails = sum((F.when(F.col(f"fails_{n}"), bit[n]).otherwise(0) for n in names), F.lit(0))
    groups = settle(docs.groupBy("part", fails.alias("fails"), *lost).agg(F.count("*").alias("docs")))

    steps = [(sum(bit[x] for x in before), bit[name], factorial(size) * factorial(len(names) - 1 - size))
             for name in names for size in range(len(names)) for before in combinations([n for n in names if n != name], size)]
    step = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter"), F.lit(w).alias("orders")) for b, f, w in steps]))
    failed, early = F.col("fails").bitwiseAND(F.col("filter")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    number = lambda which: F.sum(F.when(which, F.col("docs")).otherwise(0))
    effects = (
        groups.select("*", step.alias("step")).select("part", "fails", "docs", *lost, "step.*")
        .groupBy("part", "before", "filter", "orders")
        .agg(number(~failed & ~early).alias("kept"), number(failed & ~early).alias("removed"), number(failed & early).alias("redundant"),
             number(F.col("fails") == F.col("filter")).alias("unique_fails"), *[number(failed & ~early & F.col(n)).alias(n) for n in lost])
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    )
    orders = [("".join(order), k + 1, sum(bit[x] for x in order[:k]), bit[order[k]]) for order in permutations(names) for k in range(len(names))]
    order_table = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    return effects.join(F.broadcast(order_table), ["before", "filter"]).select(  # one row per order and step
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters over ``documents``, per source: the four :func:`text_faults` and E, repeated texts.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels`` marks as good or toxic. A null source
    is the source '', a null text is empty. Repeated rows count each time; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    docs = settle(read_table(spark, folder, "documents").select(
        *row_key(), "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_sha256"),
        text_faults("text").alias("faults")))
    failing = {name: settle(docs.where(f"faults.{name}").select(*ROW_KEY)) for name in "ABCD"} | {"E": settle(repeated_texts(docs))}
    labels = read_table(spark, folder, "labels")
    return audit(docs.select(*ROW_KEY, "doc_id", "part"), ROW_KEY, failing, {
        "good_lost": (["doc_id"], labels.where("quality = 1")), "toxic_lost": (["doc_id"], labels.where("toxic = 1"))})
