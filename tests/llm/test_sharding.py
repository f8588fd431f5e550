"""Sharding by a computable permutation, on numbers and documents made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from tabula.llm.sharding import Shuffle, shard_plan, write_shards


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 5, 16, 17, 1000, 4097])
def test_every_number_gets_a_place_of_its_own_and_finds_back(spark, rows):
    shuffle = Shuffle(rows, seed=3)
    moved = spark.range(rows).select("id", shuffle.place("id").alias("place")).select("*", shuffle.number("place").alias("back")).collect()
    assert sorted(r["place"] for r in moved) == list(range(rows))
    assert all(r["id"] == r["back"] for r in moved)
    if rows >= 1000:
        near = sum(abs(r["place"] - r["id"]) < rows / 20 for r in moved)
        assert near < rows / 5  # a shuffle leaves few rows about where they were


def test_large_numbers_stay_in_range(spark):
    shuffle = Shuffle(10**12 + 7)
    moved = spark.range(10**12, 10**12 + 7).select("id", shuffle.place("id").alias("p")).select("*", shuffle.number("p").alias("back")).collect()
    assert all(0 <= r["p"] < 10**12 + 7 and r["back"] == r["id"] for r in moved)


ROWS = [(k, f"text {k % 7}", "x", 1) for k in range(90)] + [(None, "no id", "x", 1), (None, None, None, None), (5, "text 5", "x", 1), (5, "text 5", "y", 2), (6, "", "z", 3)]


def test_plan_is_balanced_gapless_and_repeatable(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, shard string, slot int")
    docs.repartition(5).write.parquet(f"{scratch}/a/documents.parquet")
    docs.orderBy(F.rand(1)).repartition(2).write.parquet(f"{scratch}/b/documents.parquet")
    plan, again = ([tuple(r) for r in shard_plan(spark, f"{scratch}/{x}").collect()] for x in "ab")
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(plan, key=key) == sorted(again, key=key) and len(plan) == len(ROWS)
    sizes = Counter(r[4] for r in plan)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, count in sizes.items():
        assert sorted(r[5] for r in plan if r[4] == shard) == list(range(count))
    assert {r[0]: r[1] for r in plan}[None] in (1, 6) and {r[3] for r in plan} == {"rows"}


def test_empty_table_gives_no_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert shard_plan(spark, scratch).count() == 0


def test_written_shards_hold_whole_rows_in_slot_order(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, shard string, slot int")
    write_shards(docs, f"{scratch}/shards", shards=4, file_rows=10)
    back = spark.read.parquet(f"{scratch}/shards")
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, back.select("row.*").collect()), key=key) == sorted(ROWS, key=key)
    for file in back.select("slot", F.input_file_name().alias("f")).groupBy("f").agg(F.collect_list("slot").alias("slots")).collect():
        assert file["slots"] == list(range(file["slots"][0], file["slots"][0] + len(file["slots"])))
