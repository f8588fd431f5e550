"""Replacing tables, models and shards: what stays readable, what goes, what converges."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabula.operators import metrics as MET
from tabula.operators import model as M
from tabula.plans import bikes, publishing, relational, taxi, tournament, web
from tabula.sources.schemas import WEB_SESSIONS
from tabula.sources.store import Store
from tabula.streaming import sessions as S
from tests.conftest import dataset
from tests.test_streaming import ROWS, session


def test_a_replaced_table_leaves_earlier_results_readable(spark):
    store = Store(spark, f"t_{uuid.uuid4().hex[:8]}").create_namespace()
    store.write_table(spark.range(3), "numbers")
    before = store.read_table("numbers")
    store.write_table(spark.range(5), "numbers")
    assert (before.count(), spark.table(f"{store.namespace}.numbers").count()) == (3, 5)


def test_predictions_survive_a_job_that_scores_again(spark):
    predicted = tournament.seed_predict(spark, dataset("sf0.001"))
    tournament.seed_misses(spark, dataset("sf0.001")).collect()
    assert predicted.count() > 0


def test_create_dataset_publishes_and_refuses_a_taken_name(spark):
    name = f"d_{uuid.uuid4().hex[:8]}"
    rows = {r["table"]: r["rows"] for r in publishing.create_dataset(spark, dataset("sf0.001"), name).collect()}
    assert rows["bike_trips_load"] == spark.table(f"{name}.bike_trips_load").count() > 0 and len(rows) == 4
    with pytest.raises(AnalysisException):
        publishing.create_dataset(spark, dataset("sf0.001"), name)


def test_a_full_load_drops_shards_that_left_the_export(spark, scratch):
    rows = spark.createDataFrame(ROWS, WEB_SESSIONS)
    rows.write.parquet(f"{scratch}/web_sessions.parquet")
    assert web.sessions_load(spark, scratch).select("table_suffix").distinct().count() == 3
    rows.where("table_suffix < '20170103'").write.mode("overwrite").parquet(f"{scratch}/web_sessions.parquet")
    assert {r["table_suffix"] for r in relational.sharded_scan(spark, scratch).collect()} == {"20170101", "20170102"}
    assert web.sessions_load(spark, scratch).count() == 5


def test_a_loading_task_holds_a_bounded_number_of_sessions(spark, scratch):
    # made-up sessions of one day, without hits
    rows = spark.range(120_000).selectExpr("cast(id AS string) AS fullVisitorId", "id AS visitId", "'20170101' AS date", "'20170101' AS table_suffix")
    missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in WEB_SESSIONS if f.name not in rows.columns]
    rows.selectExpr("*", *missing).select(*WEB_SESSIONS.names).write.parquet(f"{scratch}/web_sessions.parquet")
    per_file = [r["count"] for r in web.sessions_load(spark, scratch).groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 120_000 and max(per_file) <= 55_000


def test_daily_totals_ignore_the_order_of_shards(spark, scratch):
    """Two made-up sessions differ only in where a NULL stands."""
    rows = [*ROWS, session("009", 9, "20170101", "20170103", "Spain", "Linux", None, 1), session("009", 9, "20170101", "20170103", "Spain", "Linux", 1)]
    whole = spark.createDataFrame(rows, WEB_SESSIONS)
    found = None
    for shard in sorted({r["table_suffix"] for r in rows}, reverse=True):
        whole.where(F.col("table_suffix") == shard).coalesce(1).write.mode("append").partitionBy("table_suffix").parquet(f"{scratch}/shards")
        found = S.daily_sales(spark, f"{scratch}/shards", f"{scratch}/out", f"{scratch}/checkpoint").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, S.daily_sales_batch(whole).collect()))


@pytest.mark.parametrize("reg", [0.001, 0.1])
def test_warm_start_on_its_own_rows_stays_put(spark, reg):
    rows = [(float(i % 7), "abc"[i % 3], int((i * 7919) % 11 < 3 + i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "x double, g string, label long")
    model = M.fit(df, "label", M.LOGISTIC, "m", reg=reg)
    again = M.warm_start(model, df)
    assert again.intercept == pytest.approx(model.intercept, abs=1e-3)
    assert again.numeric_weights["x"] == pytest.approx(model.numeric_weights["x"], abs=1e-3)
    assert dict(again.category_weights["g"]) == pytest.approx(dict(model.category_weights["g"]), abs=1e-3)


def test_warm_start_replaces_the_stored_model(spark):
    base = dataset("sf0.01")
    weights = web.model_warm_start(spark, base).collect()
    job = web.Job(spark, base)
    stored = M.load_model(job.store, web.RETURN_RICH_MODEL)
    assert "warm_start_rows" in stored.params and all(abs(r["weight"]) < 100 for r in weights), weights


def test_cap_keeps_rows_of_any_total():
    for total in (200_000, 10**9, 10**12):
        assert web.cap_threshold(100_000, total) / web.HASH_RANGE * total == pytest.approx(105_000, rel=1e-2)


def test_only_the_funnel_steps_of_hits_are_read(spark):
    rows = web.rich_rows(web._sessions(web.Job(spark, dataset("sf0.001"))), *web.RETURN_TRAIN_DATES)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in plan.splitlines() if "hits" in line and "ReadSchema" in line]
    assert schema and all("productSKU" not in x and "pagePath" not in x for x in schema)


def test_jobs_over_whole_tables_return_their_rows(spark):
    base = dataset("sf0.01")
    for job in (bikes.location_train, bikes.subscriber_train, bikes.subscriber_eval, bikes.station_duration, taxi.fare_train, taxi.fare_rmse,
                taxi.fare_distance_train, taxi.fare_distance_rmse, tournament.seed_train, tournament.seed_eval, tournament.stats_eval,
                tournament.stats_weights, tournament.stats_predict, tournament.bracket_predict, web.purchases_by_visitor, web.return_train):
        assert job(spark, base).count() > 0, job.__name__


def test_regression_metrics_by_hand(spark):
    """y = 0, 0, 4, 4 by group; the fit gives the group means, so each error is known."""
    df = spark.createDataFrame([("a", 0.0), ("a", 2.0), ("b", 4.0), ("b", 8.0)], "g string, y double")
    found = MET.regression_summary(M.fit(df, "y", M.LINEAR, "m"), df)
    assert found["mean_absolute_error"] == pytest.approx(1.5, abs=1e-3)
    assert found["mean_squared_error"] == pytest.approx(2.5, abs=1e-3)
    assert found["r2_score"] == pytest.approx(1 - 10 / 35, abs=1e-3)
