"""Streaming jobs over small shards built here: equal to batch, and restartable."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tabula.operators import model as M
from tabula.sources.schemas import WEB_SESSIONS
from tabula.streaming import sessions as S


def session(visitor, visit, date, shard, country, os_name, views, transactions=None, revenue=None):
    # made-up sessions for the test
    return {
        "fullVisitorId": visitor, "visitId": visit, "visitNumber": 1, "visitStartTime": visit,
        "date": date, "table_suffix": shard, "channelGrouping": "Direct",
        "totals": {"visits": 1, "hits": 1, "pageviews": views, "timeOnSite": None, "bounces": None,
                   "transactions": transactions, "transactionRevenue": revenue, "newVisits": 1,
                   "totalTransactionRevenue": revenue},
        "trafficSource": {"source": "direct", "medium": "(none)", "campaign": None, "keyword": None},
        "device": {"browser": "b", "operatingSystem": os_name, "isMobile": False, "deviceCategory": "desktop"},
        "geoNetwork": None if country is None else {"continent": "c", "country": country, "city": "x"},
        "hits": [],
    }


ROWS = [
    session("001", 1, "20170101", "20170101", "Spain", "Windows", 3),
    session("002", 2, "20170101", "20170101", "Spain", "Macintosh", 12, 1, 25_500_000),
    session("002", 2, "20170101", "20170101", "Spain", "Macintosh", 12, 1, 25_500_000),  # exact repeat
    session("003", 3, "20170101", "20170102", None, "Linux", None),                       # late, no geo
    session("004", 4, "20170102", "20170102", "Perú", "Windows", 40, 2, 99_000_000),
    session("002", 2, "20170101", "20170102", "Spain", "Macintosh", 12, 1, 25_500_000),  # repeat, later shard
    session("005", 5, "20170103", "20170103", "(not set)", None, 1),
]


@pytest.fixture
def shards(spark, scratch):
    df = spark.createDataFrame(ROWS, WEB_SESSIONS)
    path = os.path.join(scratch, "shards")
    for shard in sorted({r["table_suffix"] for r in ROWS}):
        df.where(F.col("table_suffix") == shard).drop("table_suffix").coalesce(1).write.parquet(
            os.path.join(path, f"table_suffix={shard}"))
    return df, path


def toy_model(spark):
    rows = [("Windows", False, "Spain", 3, 0), ("Macintosh", False, "Spain", 12, 1), ("Linux", False, "", 0, 0),
            ("Windows", False, "Perú", 40, 1), ("", False, "(not set)", 1, 0), ("Macintosh", True, "Spain", 30, 1)]
    df = spark.createDataFrame(rows, "os string, is_mobile boolean, country string, pageviews long, label long")
    return M.fit(df, "label", M.LOGISTIC, "toy")


def test_scoring_stream_equals_batch(spark, shards, scratch):
    df, path = shards
    model = toy_model(spark)
    out = os.path.join(scratch, "out")
    cp = os.path.join(scratch, "cp")
    streamed = sorted(tuple(r) for r in S.score_shards(spark, path, model, out, cp).collect())
    batch = sorted(tuple(r) for r in S.predicted_purchases_by_country(df, model).collect())
    assert streamed == batch
    assert sum(r[1] for r in streamed) == len(ROWS)
    # a restart from the checkpoint with no new shard changes nothing
    again = sorted(tuple(r) for r in S.score_shards(spark, path, model, out, cp).collect())
    assert again == streamed


def test_daily_sales_counts_late_rows_in_their_day_and_repeats_once(spark, shards, scratch):
    df, path = shards
    out = os.path.join(scratch, "daily")
    cp = os.path.join(scratch, "daily_cp")
    got = {r.date: (r.sessions, r.transactions, r.revenue) for r in S.daily_sales(spark, path, out, cp).collect()}
    assert got == {"20170101": (3, 1, 25.5), "20170102": (1, 2, 99.0), "20170103": (1, 0, 0.0)}
    batch = {r.date: (r.sessions, r.transactions, r.revenue) for r in S.daily_sales_batch(df).collect()}
    assert got == batch
    assert {r.date: (r.sessions, r.transactions, r.revenue)
            for r in S.daily_sales(spark, path, out, cp).collect()} == got


def test_daily_sales_reads_stored_rows_of_the_arriving_dates_only(spark, scratch):
    whole = spark.createDataFrame(ROWS, WEB_SESSIONS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as those of large tables
    try:
        for shard in ("20170101", "20170103"):
            whole.where(F.col("table_suffix") == shard).coalesce(1).write.mode("append").partitionBy("table_suffix").parquet(f"{scratch}/shards")
            found = S.daily_sales(spark, f"{scratch}/shards", f"{scratch}/out", f"{scratch}/checkpoint").collect()
            # damaged on purpose for the test: the stored rows of a day that gets no more sessions
            for stored in glob.glob(f"{scratch}/out/rows/date=20170101/*/*.parquet"):
                with open(stored, "wb") as file:
                    file.write(b"not a table")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r["date"], r["sessions"]) for r in found) == [("20170101", 2), ("20170103", 1)]
