"""What the corpus operators share: document columns, settled tables, runs of sorted rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import checkpoint_root


BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand documents to Python workers in batches of ``BATCH_BYTES``: counted in rows alone, a batch of long texts could fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder and read it back.

    Later steps start from the written files, so neither a lost executor nor a
    second use repeats the work before them, only the columns in use are read,
    and the planner knows the table's true size when it picks a join.
    """
    small_batches(df.sparkSession)
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW_KEY = ["key_a", "key_b"]


def row_key() -> list[Column]:
    """Hashes (``ROW_KEY``) that tell documents apart even if ids repeat or are null; equal rows share them."""
    return [F.xxhash64("doc_id", "text").alias("key_a"), F.hash("text", "doc_id").alias("key_b")]


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows that agree in their first ``keys`` columns, from input sorted by them."""
    run: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if run and run[0][:keys] != row[:keys]:
                yield run
                run = []
            run.append(row)
    if run:
        yield run


def meeting_blocks(items: DataFrame, group: list[str], item: str, most: int) -> DataFrame:
    """Deal the items of each group into blocks so that every two items of a group meet.

    A group of up to ``most`` items is one block. A larger one is cut into parts
    by hash and each two parts form a block, so no block holds much over
    ``2 * most`` items however large the group. Groups of one item have no pair
    and are left out. Adds the block's columns ``part_a`` and ``part_b``.
    """
    sizes = settle(items.groupBy(*group).agg(F.count("*").alias("group_items")).where("group_items > 1"))
    parts = F.ceil(F.col("group_items") / most)
    return (
        items.join(sizes, group)
        .withColumn("part", F.pmod(F.xxhash64(item), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("part_a", F.least("part", "other"))
        .withColumn("part_b", F.greatest("part", "other"))
        .drop("part", "other", "group_items")
    )


HOT_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str]) -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per ``key`` and says in ``group_rows`` how many rows share it.

    Keys with over a thousandth of these rows are broadcast, as there are fewer
    than ``HOT_KEYS`` of them, so a key that most rows share is no hot spot in the
    shuffle of the others. Both tables are read twice and should be settled.
    """
    total = groups.agg(F.sum("group_rows")).first()[0] or 0
    hot = F.broadcast(groups.where(F.col("group_rows") * HOT_KEYS > total))
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(groups.where(F.col("group_rows") * HOT_KEYS <= total), key))


FILTER_BITS = 1 << 26


def bitmap(numbers: DataFrame, bits: int = FILTER_BITS) -> bytes:
    """A map of ``bits`` bits with those of column ``number`` (taken modulo ``bits``) set; its size is fixed."""
    place = F.pmod("number", F.lit(bits)) + 1
    chunks = (
        numbers.groupBy(F.bitmap_bucket_number(place).alias("chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # bits / 8 bytes at most
    )
    whole = bytearray(bits // 8)
    for chunk in chunks:
        at = (chunk["chunk"] - 1) * len(chunk["bits"])
        whole[at:at + len(chunk["bits"])] = chunk["bits"]
    return bytes(whole[:bits // 8])


def may_be_in(numbers: DataFrame, column: str) -> Column:
    """False only for values of ``column`` that aren't among ``numbers``: spares a shuffle most rows before an exact join."""
    known = np.frombuffer(bitmap(numbers), np.uint8)
    if not known.any():
        return F.lit(False)
    shared = numbers.sparkSession.sparkContext.broadcast(known)  # FILTER_BITS / 8 bytes

    @F.arrow_udf("boolean")
    def check(values: pa.Array) -> pa.Array:
        at = values.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return check(column)


def with_texts(docs: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join whole documents with ``facts`` (one row per ``ROW_KEY``) without shuffling those that have none.

    Returns the documents that may have a fact, joined with it if they do, and all others; both as column ``document``
    beside ``ROW_KEY``. ``facts`` is read twice and should be settled.
    """
    keyed = docs.select(*row_key(), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    touched = may_be_in(facts.select(F.col("key_a").alias("number")), "key_a")
    return keyed.where(touched).join(facts, ROW_KEY, "left"), keyed.where(~touched)


class Union:
    """Disjoint sets over the items of one block."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, x):
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    def join(self, a, b) -> bool:
        """Merge the sets of ``a`` and ``b``; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True
