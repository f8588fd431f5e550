"""The store under many writers and readers, and the jobs that share it."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabula.operators import model as M
from tabula.plans import nightly, publishing, taxi, tournament
from tabula.plans.common import Job
from tabula.sources.store import Store
from tests.conftest import dataset


@pytest.fixture
def store(spark):
    return Store(spark, f"t_{uuid.uuid4().hex[:8]}").create_namespace()


def folders(store, name):
    return [f for f in os.listdir(f"{store.location}/{name}") if "=" in f]


def test_tables_and_models_are_replaced_while_others_read_them(spark, store):
    """Version k holds k rows that all say k, so a mixture or a missing version would show."""
    fitted = M.fit(spark.createDataFrame([("a", 1.0), ("b", 3.0)], "g string, y double"), "y", M.LINEAR, "m")

    def replace_and_read(k: int) -> None:
        store.write_table(spark.range(k).select(F.lit(k).alias("k")), "numbers")
        rows = [r["k"] for r in store.read_table("numbers").collect()]
        assert rows and set(rows) == {len(rows)}
        rows = [r["k"] for r in spark.table(f"{store.namespace}.numbers").collect()]
        assert rows and set(rows) == {len(rows)}
        M.save_model(store, fitted)
        assert M.load_model(store, "m").weight_rows() == fitted.weight_rows()

    with ThreadPoolExecutor(10) as pool:
        list(pool.map(replace_and_read, range(1, 31)))
    assert M.stored_versions(store, "m") == 1
    newest = store.read_table("numbers").count()
    assert spark.table(f"{store.namespace}.numbers").count() == newest
    assert len(folders(store, "numbers")) == 30 and store.remove_replaced() == 58
    assert len(folders(store, "numbers")) == 1 and store.read_table("numbers").count() == newest


def test_shards_replaced_side_by_side_all_arrive(spark, store):
    shard = lambda k, n: spark.range(n).select(F.lit(f"2017010{k}").alias("day"), "id")
    store.write_table(shard(0, 3).unionByName(shard(9, 4)), "shards", ["day"])
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda k: store.write_table(shard(k, k + 1), "shards", ["day"], replace_partitions=True), range(7)))
    store.write_table(shard(0, 2).limit(0), "shards", ["day"], replace_partitions=True, drop=["20170109"])
    expected = {f"2017010{k}": k + 1 for k in range(7)}
    for rows in (store.read_table("shards", "id long, day string"), spark.table(f"{store.namespace}.shards")):
        assert {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()} == expected


def test_predictions_are_scored_again_only_after_a_change(spark, scratch):
    base = dataset("sf0.001")
    job = Job(spark, base, Store(spark, f"t_{uuid.uuid4().hex[:8]}"))
    version = lambda: job.store.commit_of("seed_predictions")["folders"]
    tournament.seed_predictions(job).count()
    first = version()
    tournament.seed_predictions(job).count()
    assert version() == first
    job.save(tournament.train_seed_model(job))
    tournament.seed_predictions(job).count()
    assert version() != first


def test_nightly_run_counts_each_job_twice_and_leaves_one_version(spark):
    base = dataset("sf0.01")
    rows = nightly.nightly_job(spark, base).collect()
    assert sorted((r["job"], r["run"]) for r in rows) == sorted((j, k) for j in nightly.JOBS for k in (1, 2))
    counts = {}
    for r in rows:
        assert counts.setdefault(r["job"], r["rows"]) == r["rows"] > 0
    store = Store(spark, nightly.dataset_namespace(base, "nightly"))
    assert len(folders(store, "bracket_predictions")) == 1 and store.read_table("bracket_predictions").count() == counts["bracket_job"]


def test_a_failing_job_is_named(spark, monkeypatch):
    def fails(*_):
        raise ValueError("made to fail")

    monkeypatch.setattr(nightly, "JOBS", {"duration_model_job": fails})
    with pytest.raises(RuntimeError, match="duration_model_job"):
        nightly.nightly_job(spark, dataset("sf0.001"))


def test_a_failed_load_takes_no_name(spark, monkeypatch):
    name = f"d_{uuid.uuid4().hex[:8]}"
    monkeypatch.setattr(publishing, "CLEAN_TABLES", {"x": lambda *_: 1 / 0})
    with pytest.raises(ZeroDivisionError):
        publishing.create_dataset(spark, "", name)
    assert not spark.catalog.databaseExists(name)


def test_an_hour_of_instant_rides_has_no_speed(spark, scratch):
    ride = lambda hour, seconds, micros: (datetime(2015, 3, 1, hour, 0, 0), datetime(2015, 3, 1, hour, 0, seconds, micros), 2.0, 8.0)
    rides = spark.createDataFrame([ride(5, 0, 400_000), ride(6, 50, 0), ride(6, 0, 9)],
                                  "pickup_datetime timestamp, dropoff_datetime timestamp, trip_distance double, fare_amount double")
    rides.write.parquet(f"{scratch}/taxi_rides.parquet")
    assert [tuple(r) for r in taxi.speed_by_hour(spark, scratch).collect()] == [(6, 144.0)]
