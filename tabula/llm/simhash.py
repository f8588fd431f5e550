"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints within ``radius`` bits agree in some choice of equal bit blocks,
so a tree per choice and block value (a shard) finds every link without
comparing all fingerprints. A BK-tree keeps children by their distance to the
parent, and a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabula.llm.common import ROW_KEY, Union, meeting_blocks, row_key, runs, settle, utf8, with_texts
from tabula.llm.graph import components
from tabula.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
SHARD_ITEMS = 256
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the 64-bit hashes.

    Eight shifts line the bits up in byte lanes, which add up without overflow
    over 255 hashes at a time.
    """
    starts = np.arange(0, len(hashes), 255)
    bits = 0
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        ones = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * ones > len(hashes)):
            bits |= 1 << (8 * int(byte) + shift)
    return bits


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text: words in ASCII lower case, shingles with repeats; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def fingerprint(text: str | Column = "text", shingle: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle) for t in utf8(column)], dtype=np.uint64).view(np.int64))

    return hashed(text)


class BKTree:
    """Fingerprints by Hamming distance: each child hangs on its distance to the parent."""

    def __init__(self) -> None:
        self.items: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, item: int) -> None:
        at = 0
        while self.items:
            step = (self.items[at] ^ item).bit_count()
            if step not in self.children[at]:
                self.children[at][step] = len(self.items)
                break
            at = self.children[at][step]
        self.items.append(item)
        self.children.append({})

    def near(self, item: int, radius: int) -> Iterator[int]:
        """Every stored fingerprint within ``radius`` bits."""
        left = [0] if self.items else []
        while left:
            at = left.pop()
            away = (self.items[at] ^ item).bit_count()
            if away <= radius:
                yield self.items[at]
            left += [child for step, child in self.children[at].items() if abs(step - away) <= radius]


def shard_masks(radius: int, fingerprints: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` bits share one.

    ``radius`` flipped bits touch at most that many blocks, so the others agree.
    More fingerprints are cut into more blocks, whose masks cover more bits and
    keep shards small; the links found are the same.
    """
    blocks = radius + 1
    while fingerprints >> (64 * (blocks - radius) // blocks) > SHARD_ITEMS and blocks < 8:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    part = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(part, blocks - radius)]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join the same fingerprints as all pairs within ``radius`` bits.

    ``distinct`` has each ``fingerprint`` once. A shard's tree is built and
    searched in one task; only links between fingerprints that the task has not
    joined yet are passed on, so a dense group yields no more links than members.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in shard_masks(radius, distinct.count())]
    shards = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "bits"))

    def search(batches):
        for run in runs(batches, 4):
            tree, joined = BKTree(), Union()
            found: list[tuple[int, int]] = []
            for row in run:
                item = row[4] & 0xFFFFFFFFFFFFFFFF
                found += [(item, other) for other in tree.near(item, radius) if joined.join(item, other)]
                tree.add(item)
            if found:
                a, b = np.array(found, dtype=np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keys = ["mask", "bits", "part_a", "part_b"]
    return (
        meeting_blocks(shards, ["mask", "bits"], "fingerprint", SHARD_ITEMS).select(*keys, "fingerprint")
        .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")
    )


def duplicate_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``component_id``, the smallest doc_id reachable over links, and ``root`` to doc_id and ``fingerprint``.

    Equal fingerprints are first reduced to one, so thousands of copies cost
    one search. A group none of whose documents has an id gets a null
    ``component_id``; ``root``, a fingerprint of the group, tells groups apart
    even if ids are null or repeated.
    """
    heads = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head")))
    roots = components(fingerprint_links(heads.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    known = heads.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = settle(known.groupBy("root").agg(F.min("head").alias("component_id")))
    mapping = settle(known.join(lowest, "root").select("fingerprint", "root", "component_id"))
    return prints.join(mapping, "fingerprint")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    One row per row of ``documents``. Texts without a word, null ones included,
    have fingerprint zero and form one group. An empty table gives no rows.
    """
    docs = read_table(spark, folder, "documents")
    prints = settle(docs.select("doc_id", fingerprint().alias("fingerprint")))
    return duplicate_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, columns unchanged.

    Rows that repeat an id are told apart by their text; of equal rows one stays.
    """
    prints = settle(docs.select(*row_key(), "doc_id", fingerprint().alias("fingerprint")))
    chosen = (
        duplicate_groups(prints, radius).groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)).alias("first"))
        .select(*[f"first.{k}" for k in ROW_KEY], F.lit(True).alias("stays"))
    )
    # most documents have no near copy: only those that go, or occur more than once, are looked up
    doubtful = settle(prints.groupBy(*ROW_KEY).agg(F.count("*").alias("rows")).join(chosen, ROW_KEY, "left").where("rows > 1 or stays is null"))
    touched, others = with_texts(docs, doubtful)
    kept = touched.where("rows is null or stays").dropDuplicates(ROW_KEY)
    return kept.select("document.*").unionByName(others.select("document.*"))
