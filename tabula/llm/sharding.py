"""Deal documents into shards in a shuffled order that can be computed instead of stored.

Every row has a number from 0 to n - 1, and a Feistel permutation sends that
number to a place in the shuffled order; place p is slot ``p // shards`` of
shard ``p % shards``. So a reader that knows n and the seed can tell where any
row went, and which row any slot holds, without an index.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.common import settle
from tabula.sources.tables import read_table

SHARDS = 16
SEED = 11
ROUNDS = 4
SLICES = 4096
MOST_STEPS = 64


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the numbers from 0 to ``rows`` - 1.

    A number is a cell of a grid with ``high`` rows and ``low`` columns that is
    just large enough. Each round moves one coordinate by a hash of the other,
    which can be undone. A number that lands outside the range moves on until
    it is back inside (cycle walking), so no two numbers meet.
    """

    rows: int
    seed: int = SEED

    @property
    def high(self) -> int:
        return isqrt(max(self.rows, 1) - 1) + 1

    @property
    def low(self) -> int:
        return max(1, -(-self.rows // self.high))

    def place(self, number: str | Column) -> Column:
        """Where a row number goes."""
        return self._walk(number, range(ROUNDS), 1)

    def number(self, place: str | Column) -> Column:
        """The row number that went to a place."""
        return self._walk(place, reversed(range(ROUNDS)), -1)

    def _walk(self, number: str | Column, rounds, sign: int) -> Column:
        rounds = list(rounds)
        inside = lambda x: x < F.lit(self.rows)
        first = self._moved(F.col(number) if isinstance(number, str) else number, rounds, sign)
        outside = self.high * self.low - self.rows
        if outside <= 0:
            return first
        # One step ends outside with a chance below 1 / high, and a walk has at most `outside` such steps.
        again = F.aggregate(F.sequence(F.lit(1), F.lit(min(outside, MOST_STEPS))), first,
                            lambda x, _: F.when(inside(x), x).otherwise(self._moved(x, rounds, sign)))
        checked = F.when(inside(again), again).otherwise(F.raise_error(F.lit("a row found no place; use another seed")).cast("long"))
        return F.when(inside(first), first).otherwise(checked)

    def _moved(self, x: Column, rounds: list[int], sign: int) -> Column:
        high, low = F.call_function("div", x, F.lit(self.low).cast("long")), F.pmod(x, F.lit(self.low).cast("long"))
        for k in rounds:
            if k % 2:
                low = F.pmod(low + sign * F.pmod(F.xxhash64(F.lit(self.seed), F.lit(k), high), F.lit(self.low)), F.lit(self.low))
            else:
                high = F.pmod(high + sign * F.pmod(F.xxhash64(F.lit(self.seed), F.lit(k), low), F.lit(self.high)), F.lit(self.high))
        return high * self.low + low


def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``row`` (all columns of ``rows``) and its ``number``, gapless from 0 and the same on every run.

    Rows are cut into ``SLICES`` by a hash of ``keys`` and numbered by them
    within each, so no task sorts more than its slices. Rows equal in all keys
    take neighbouring numbers. ``rows`` is read twice and should be settled.
    """
    sliced = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.pmod(F.xxhash64(*[rows[k] for k in keys]), F.lit(SLICES)).alias("slice"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("slice").count().select("slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("slice").orderBy(*[F.col(f"row.`{k}`") for k in keys])
    return (
        sliced.withColumn("nth", F.row_number().over(within) - 1).join(F.broadcast(starts), "slice")  # at most SLICES rows
        .select("row", (F.col("start") + F.col("nth")).alias("number"))
    )


def dealt(rows: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``row`` (all columns of ``rows``), its ``shard`` from 0 and its ``slot`` there, gapless from 0.

    Shards differ by one row at most. An empty table gives no rows.
    """
    place = Shuffle(rows.count(), seed).place("number")
    return numbered(rows, keys).select("row", place.alias("place")).select(
        "row", F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.call_function("div", F.col("place"), F.lit(shards).cast("long")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, file_rows: int = 100_000) -> None:
    """Write whole documents to ``path``, one folder per shard, each file a run of ``file_rows`` slots in order.

    ``docs`` needs doc_id and text; its columns are kept as struct ``row``, so none can clash with ``shard`` or ``slot``.
    """
    placed = dealt(settle(docs), ["doc_id", "text"], shards, seed)
    run = F.call_function("div", F.col("slot"), F.lit(file_rows).cast("long"))
    placed.repartition("shard", run).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text.

    Shards hold equal numbers of rows (law ``rows``); equal texts are dealt
    apart like any others. One row per row of ``documents``, repeated rows
    included. A null text counts as empty, a null id is an id like others.
    """
    docs = read_table(spark, folder, "documents")
    sizes = settle(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32")))
    return dealt(sizes, sizes.columns).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
