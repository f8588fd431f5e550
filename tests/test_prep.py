"""Dataset preparation operators on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabula.functions.columns import hash_bucket
from tabula.operators import prep


def test_hash_split_is_disjoint_and_keeps_equal_keys_together(spark):
    df = spark.range(5000).select((F.col("id") % 700).cast("string").alias("k"))
    a = prep.hash_split(df, "k", 10, [0, 1])
    b = prep.hash_split(df, "k", 10, [2])
    ka = {r.k for r in a.collect()}
    kb = {r.k for r in b.collect()}
    assert not ka & kb
    assert a.count() + b.count() + prep.hash_split(df, "k", 10, range(3, 10)).count() == 5000
    per_key = df.groupBy("k").agg(F.countDistinct(hash_bucket("k", 10)).alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_fingerprint_matches_first_fifteen_hex_digits_of_md5(spark):
    import hashlib

    text = "2015-06-01 12:30:00"
    got = spark.createDataFrame([(text,)], "s string").select(hash_bucket("s", 1000)).first()[0]
    assert got == int(hashlib.md5(text.encode()).hexdigest()[:15], 16) % 1000


def test_funnel_progress_compares_steps_as_numbers(spark):
    schema = "hits array<struct<eCommerceAction: struct<action_type: string>>>"
    rows = [([{"eCommerceAction": {"action_type": "9"}}, {"eCommerceAction": {"action_type": "10"}}],),
            ([{"eCommerceAction": {"action_type": None}}, {"eCommerceAction": {"action_type": "x"}}],),
            ([],), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(prep.funnel_progress("hits")).collect()]
    assert got == [10, None, None, None]


def test_entity_label_treats_null_as_not_met(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("c", 0)], "k string, t long")
    got = {r.k: r.flag for r in prep.entity_label(df, "k", F.col("t") > 0, "flag").collect()}
    assert got == {"a": 1, "b": 0, "c": 0}


def test_mirror_outcomes_swaps_sides(spark):
    df = spark.createDataFrame([(2017, "01", "A", "16", "B")],
                               "season long, win_seed string, win_school string, lose_seed string, lose_school string")
    rows = prep.mirror_outcomes(df, ["season"], ["seed", "school"]).orderBy("label").collect()
    assert [tuple(r) for r in rows] == [(2017, "loss", "16", "B", "01", "A"), (2017, "win", "01", "A", "16", "B")]


def test_pair_features_keep_missing_sides_and_fan_out_doubles(spark):
    pairs = spark.createDataFrame([("A", "B", 2018), ("C", "A", 2018)], "team string, opp string, season long")
    stats = spark.createDataFrame([("A", 2018, 1.0), ("B", 2018, 2.0), ("B", 2018, 3.0)],
                                  "name string, season long, m double")
    out = prep.pair_features(pairs, stats, "team", "opp", "name", "season", ["m"]).collect()
    got = sorted((r.team, r.opp, r.m, r.opp_m) for r in out)
    assert got == [("A", "B", 1.0, 2.0), ("A", "B", 1.0, 3.0), ("C", "A", None, 1.0)]


def test_all_pairs_counts_ordered_pairs(spark):
    df = spark.createDataFrame([(f"t{i}", i) for i in range(9)], "name string, seed long")
    out = prep.all_pairs(df, "name", ["name", "seed"], "a_", "b_")
    assert out.count() == 9 * 8
    assert out.where("a_name = b_name").count() == 0


def test_first_failed_rule_in_order(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (None, 1)], "a long, b long")
    rules = [("a_positive", F.col("a") > 0), ("b_positive", F.col("b") > 0)]
    got = [r[0] for r in df.select(prep.first_failed_rule(rules)).collect()]
    assert got == [None, "a_positive", "a_positive", "a_positive"]


def test_busiest_key_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "s string")
    assert prep.busiest_key(df, "s").first()[0] == "a"


@pytest.mark.parametrize("value,expected", [(-75.0, False), (-74.0, True), (-73.0, False)])
def test_box_is_strict(spark, value, expected):
    df = spark.createDataFrame([(value, 41.0)], "lon double, lat double")
    cond = prep.within_box(["lon"], ["lat"], (-75.0, -73.0), (40.0, 42.0))
    assert df.select(cond).first()[0] is expected


def test_layout_dedupe_spreads_a_hot_value_and_stays_exact(spark):
    # one day holds almost every row, with many repeats; another day is tiny
    rows = [("20170101", i % 500, "x") for i in range(3000)] + [("20170102", 1, "y")] * 2 + [("20170103", 7, None)]
    df = spark.createDataFrame(rows, "day string, k long, v string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = prep.distinct_for_layout(df, "day", ["k"], rows_per_file=100)
        got = sorted(out.collect(), key=lambda r: (r["day"], r["k"]))
        tasks = {r[0] for r in out.where(F.col("day") == "20170101").select(F.spark_partition_id()).collect()}
        small = {r[0] for r in out.where(F.col("day") == "20170102").select(F.spark_partition_id()).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [tuple(r) for r in got] == sorted(set(rows), key=lambda r: (r[0], r[1]))
    assert len(tasks) > 1 and len(small) == 1


def test_layout_tasks_hold_a_bounded_number_of_rows(spark):
    # 60 days of 90 rows, one of 1,000 and one without a name, in a session with 8 shuffle partitions
    rows = [(f"day{d:02d}", i) for d in range(60) for i in range(90)] + [("hot", i) for i in range(1000)] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "day string, k long")
    out = prep.distinct_for_layout(df, "day", ["k"], rows_per_file=100)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange REPARTITION") <= 1
    per_task = {r[0]: r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()}
    assert sum(per_task.values()) == 60 * 90 + 1000 + 1
    assert max(per_task.values()) <= 150


def test_all_pairs_beyond_the_broadcast_bound_gives_the_same_pairs(spark, monkeypatch):
    # 40 entrants, one school listed twice and one without a name
    rows = [(f"school{i:02d}", i % 16 + 1) for i in range(38)] + [("school05", 9), (None, 3)]
    df = spark.createDataFrame(rows, "name string, seed long")
    small = sorted(map(tuple, prep.all_pairs(df, "name", ["name", "seed"], "a_", "b_").collect()), key=str)
    monkeypatch.setattr(prep, "MAX_PAIR_ENTRANTS", 7)  # six hash groups
    grouped = prep.all_pairs(df, "name", ["name", "seed"], "a_", "b_")
    assert sorted(map(tuple, grouped.collect()), key=str) == small
    brute = sorted(((a, s, b, t) for a, s in rows for b, t in rows if a is not None and b is not None and a != b),
                   key=str)
    assert small == brute
