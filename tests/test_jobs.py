"""Laws of the model and load jobs over the sf0.01 tables.

Model values are left open, so these tests check what must hold whatever
the fitted weights: row sets, consistency between jobs, and bounds.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabula.functions.columns import auc_grade
from tabula.operators import model as M
from tabula.plans import bikes, comparison, taxi, tournament, web
from tabula.plans.common import Job
from tests.conftest import dataset, duck

BASE = "sf0.01"


@pytest.fixture(scope="module")
def base():
    return dataset(BASE)


def test_purchase_confusion_counts_every_row(spark, base):
    c = web.purchase_confusion(spark, base).first()
    con = duck(base)
    total, bought = con.execute(
        "SELECT COUNT(*), COUNT(totals.transactions) FROM web_sessions "
        "WHERE table_suffix BETWEEN '20170701' AND '20170801'").fetchone()
    assert c["tp"] + c["fp"] + c["fn"] + c["tn"] == total
    assert c["tp"] + c["fn"] == bought
    e = web.purchase_eval(spark, base).first()
    for k in ("precision", "recall", "accuracy", "f1_score"):
        assert c[k] == pytest.approx(e[k])
    assert all(0 <= e[k] <= 1 for k in ("precision", "recall", "accuracy", "f1_score"))
    assert e["log_loss"] >= 0


def test_purchase_model_ranks_buyers_above_chance_on_its_rows(spark, base):
    from tabula.operators import metrics as MET

    job = Job(spark, base)
    model = web.purchase_model(job)
    rows = web.purchase_rows(web._sessions(job), *web.PURCHASE_TRAIN_SHARDS)
    assert MET.classifier_summary(model, rows)["roc_auc"] > 0.5
    keys = {(r.feature, r.category) for r in web.purchase_train(spark, base).collect()}
    assert ("pageviews", None) in keys and ("intercept", None) in keys


def test_top_predicted_countries(spark, base):
    rows = web.purchases_by_country(spark, base).collect()
    assert len(rows) <= 10
    totals = [r.total_predicted_purchases for r in rows]
    assert totals == sorted(totals, reverse=True) and all(t >= 0 for t in totals)


def test_purchase_model_job_reports_table_sizes(spark, base):
    got = {r.table: r.rows for r in web.purchase_model_job(spark, base).collect()}
    con = duck(base)
    countries, visitors = con.execute(
        "SELECT COUNT(DISTINCT COALESCE(geoNetwork.country, '')), COUNT(DISTINCT fullVisitorId) FROM web_sessions "
        "WHERE table_suffix BETWEEN '20170701' AND '20170801'").fetchone()
    assert got == {"purchase_eval": 1, "purchases_by_country": min(10, countries),
                   "purchases_by_visitor": min(10, visitors)}


def test_return_grades_match_their_auc(spark, base):
    for job in (web.return_eval, web.return_rich_eval):
        r = job(spark, base).first()
        expected = spark.createDataFrame([(r.roc_auc,)], "a double").select(auc_grade("a")).first()[0]
        assert r.model_quality == expected


def test_return_predict_rows_and_order(spark, base):
    rows = web.return_predict(spark, base).collect()
    preds = [r.predicted_will_buy_on_return_visit for r in rows]
    assert preds == sorted(preds, reverse=True)
    for r in rows:
        assert r.predicted_will_buy_on_return_visit == int(r.probability_of_buy > 0.5)
        assert r.unique_session_id.count("-") == 1
    lift = web.lift_at_fraction(spark, base).first()
    assert lift.top_rows == math.ceil(0.06 * len(rows))


def test_return_buyer_job_labels_match_visitor_labels(spark, base):
    out = web.return_buyer_job(spark, base)
    labels = web.visitor_labels(spark, base)
    joined = out.withColumn("fullVisitorId", F.split("unique_session_id", "-")[0]).join(labels, "fullVisitorId")
    assert joined.where(out.will_buy_on_return_visit != labels.will_buy_on_return_visit).count() == 0
    assert joined.count() == out.count() > 0


def test_warm_start_keeps_every_stored_key(spark, base):
    cold = {(r.feature, r.category) for r in web.return_rich_train(spark, base).collect()}
    warm = {(r.feature, r.category) for r in web.model_warm_start(spark, base).collect()}
    assert cold <= warm


def test_fare_fit_beats_the_mean_on_its_rows(spark, base):
    from tabula.operators import metrics as MET

    job = Job(spark, base)
    model = taxi.fare_model(job)
    v = MET.regression_summary(model, taxi.fare_rows(taxi._rides(job), taxi.TRAIN_BUCKET), median=None)
    assert v["r2_score"] >= -1e-9


def test_fare_model_job_splits_are_disjoint(spark, base):
    r = taxi.fare_model_job(spark, base).first()
    rides = taxi._rides(Job(spark, base))
    qualifying = rides.where(taxi.in_fare_range() & taxi.in_city_box())
    assert r.train_rows + r.eval_rows <= qualifying.count()
    times = qualifying.select(taxi.pickup_bucket().alias("b"), "pickup_datetime").where("b in (1, 2)")
    assert times.groupBy("pickup_datetime").agg(F.countDistinct("b").alias("n")).where("n > 1").count() == 0
    assert r.rmse is None or r.rmse >= 0


def test_rides_load_keeps_only_valid_distinct_rides(spark, base):
    out = taxi.rides_load(spark, base)
    rules = taxi.ride_rules()
    ok = rules[0][1]
    for _, test in rules[1:]:
        ok = ok & test
    assert out.where(~ok).count() == 0
    assert out.count() == out.distinct().count()
    job = Job(spark, base)
    quarantined = job.store.read_table("rides_quarantine").count()
    valid_with_repeats = taxi._rides(job).where(ok).count()
    assert quarantined + valid_with_repeats == taxi._rides(job).count()


def test_seed_predictions_are_well_formed(spark, base):
    rows = tournament.seed_predict(spark, base).collect()
    assert len(rows) == duck(base).execute("SELECT COUNT(*) FROM tourney_results").fetchone()[0]
    for r in rows:
        probs = r.predicted_label_probs
        assert probs[0].label == "win" and probs[1].label == "loss"
        assert probs[0].prob + probs[1].prob == pytest.approx(1.0)
        assert r.predicted_label == ("win" if probs[0].prob > 0.5 else "loss")
    misses = tournament.seed_misses(spark, base).collect()
    assert all(m.predicted_label != m.label for m in misses)


def test_stats_model_stores_holdout_metrics(spark, base):
    tournament.stats_train(spark, base).collect()
    model = M.load_model(Job(spark, base).store, tournament.STATS_MODEL)
    assert model.metrics is not None and 0 <= model.metrics["accuracy"] <= 1


def test_upset_tables_follow_their_filters(spark, base):
    for r in tournament.upset_narratives(spark, base).collect():
        assert r.predicted_label != r.label and r.narrative.startswith(r.school_ncaa)
    for r in tournament.called_upsets(spark, base).collect():
        assert r.predicted_label == "loss" == r.label and r.seed_diff > 2 and r.probability >= 0.55


def test_bracket_job_scores_every_ordered_pair(spark, base):
    n = duck(base).execute("SELECT COUNT(*) FROM tourney_seeds").fetchone()[0]
    rows = tournament.bracket_job(spark, base).collect()
    assert len(rows) == n * (n - 1)
    assert all((r.predicted_label == "win") == (r.win_probability > 0.5) for r in rows)
    outlook = tournament.team_outlook(spark, base).collect()
    assert len({r.opponent_school_ncaa for r in outlook}) == n - 1


def test_team_stats_check_partitions_the_input(spark, base):
    out = tournament.team_stats_check(spark, base)
    assert out.groupBy("season", "team_id").count().where("count > 1").count() == 0
    quarantined = Job(spark, base).store.read_table("team_stats_quarantine").count()
    assert out.count() + quarantined == duck(base).execute("SELECT COUNT(*) FROM team_stats").fetchone()[0]


def test_model_store_round_trip(spark, base):
    r = bikes.model_store_reload(spark, base).first()
    assert (r.stored_models, r.max_difference) == (1, 0.0)
    assert r.rows_scored == bikes.subscriber_rows(Job(spark, base)).count()


def test_approximate_median_is_within_rank_tolerance(spark, base):
    exact = bikes.location_eval(spark, base).first()
    approx = bikes.location_eval_approx(spark, base).first()
    for k in ("mean_absolute_error", "mean_squared_error", "r2_score", "explained_variance"):
        assert approx[k] == pytest.approx(exact[k])
    job = Job(spark, base)
    model = bikes.location_model(job)
    rows = M.prepare(model, bikes.location_rows(job))
    errs = sorted(r[0] for r in rows.select(F.abs(F.col("durationMinutes") - M.margin(model, rows))).collect())
    n = len(errs)
    rank = next(i for i, e in enumerate(errs) if e >= approx.median_absolute_error - 1e-9)
    assert abs(rank - (n - 1) / 2) <= 0.01 * n + 1


def test_duration_job_agrees_with_its_parts(spark, base):
    r = bikes.duration_model_job(spark, base).first()
    assert r.busiest_station == bikes.busiest_station(spark, base).first()[0]
    expected = duck(base).execute(
        "SELECT COUNT(*) FROM bike_trips WHERE start_station_name = ? AND subscriber_type = 'Single Trip' "
        "AND start_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2020-01-01 00:00:00+00'",
        [r.busiest_station]).fetchone()[0]
    assert r.trips_scored == expected
    assert r.avg_predicted_duration == pytest.approx(bikes.busiest_station_duration(spark, base).first()[0])


def test_bike_trips_load_keeps_one_row_per_trip(spark, base):
    out = bikes.bike_trips_load(spark, base)
    assert out.count() == out.select("trip_id").distinct().count()
    types = [r.rider_type for r in out.select("rider_type").distinct().collect() if r.rider_type is not None]
    assert len({t.lower() for t in types}) == len(types)
    assert all(t == t.strip() for t in types)


def test_sessions_load_is_the_same_in_one_run_or_by_shard(spark, base):
    whole = web.sessions_load(spark, base)
    n = whole.count()
    shards = [r[0] for r in whole.select("table_suffix").distinct().orderBy(F.desc("table_suffix")).take(3)]
    again = web.sessions_load(spark, base, shards=shards)
    assert again.count() == n
    assert again.schema == web._sessions(Job(spark, base)).schema


def test_compare_models_has_one_row_per_model(spark, base):
    rows = {r.model: r for r in comparison.compare_models(spark, base).collect()}
    assert set(rows) == {"return_train", "return_rich_train", "fare_train", "fare_distance_train",
                         "seed_train", "stats_train"}
    assert rows["fare_train"].roc_auc is None and rows["seed_train"].rmse is None


def test_stored_model_is_refitted_when_its_tables_change(spark, scratch):
    # a private copy of the games table, so a file can be added to it
    source = spark.read.parquet(dataset("sf0.001") + "/tourney_games.parquet")
    base = scratch + "/data"
    source.write.parquet(base + "/tourney_games.parquet")

    def stored_id(job):
        return [r["model_id"] for r in job.store.model_rows(tournament.SEED_MODEL)
                .select("model_id").distinct().collect()]

    job = Job(spark, base)
    first = tournament.seed_model(job)
    assert first.params["inputs"].keys() == {"tourney_games"}
    fitted_id = stored_id(job)
    again = tournament.seed_model(Job(spark, base))
    assert stored_id(job) == fitted_id
    assert again.intercept == pytest.approx(first.intercept)

    # one more file in the table: the stored model no longer describes it
    source.limit(3).write.mode("append").parquet(base + "/tourney_games.parquet")
    refitted = tournament.seed_model(Job(spark, base))
    assert stored_id(job) != fitted_id
    assert refitted.params["inputs"] != first.params["inputs"]
    assert M.stored_versions(job.store, tournament.SEED_MODEL) == 1


def test_clean_sessions_are_reloaded_when_the_export_changes(spark, scratch):
    from tabula.plans import relational

    source = spark.read.parquet(dataset("sf0.001") + "/web_sessions.parquet")
    base = scratch + "/data"
    source.write.parquet(base + "/web_sessions.parquet")
    first = relational.session_shards(spark, base).count()
    job = Job(spark, base)
    assert job.is_fresh("sessions")
    files = sorted(job.store.read_table("sessions").inputFiles())
    relational.session_shards(spark, base)
    assert sorted(job.store.read_table("sessions").inputFiles()) == files  # reused, not reloaded

    # three sessions new to the export, valid and distinct from every stored row
    added = source.where(F.col("table_suffix") >= F.col("date")).limit(3).withColumn(
        "visitId", F.col("visitId") + F.lit(10**12))
    added.write.mode("append").parquet(base + "/web_sessions.parquet")
    assert not job.is_fresh("sessions")
    assert relational.session_shards(spark, base).count() == first + 3

    web.sessions_load(spark, base, shards=["20170801"])  # a partial load is not a whole one
    assert not job.is_fresh("sessions")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_walks_forward(spark, folder):
    rows = taxi.fare_backtest(spark, dataset(folder)).collect()
    con = duck(dataset(folder))
    box = taxi.FARE_PROFILE_IN_BOX_SQL.split("FROM", 1)[1]
    fares = con.execute(f"SELECT date_trunc('month', pickup_datetime)::DATE, tolls_amount + fare_amount FROM {box}").fetchall()
    assert [r["month"] for r in rows] == sorted({m for m, _ in fares})[1:]
    for r in rows:
        earlier, own = [f for m, f in fares if m < r["month"]], [f for m, f in fares if m == r["month"]]
        assert (r["train_rows"], r["test_rows"]) == (len(earlier), len(own))
        guess = sum(earlier) / len(earlier)
        assert r["baseline_rmse"] == pytest.approx((sum((f - guess) ** 2 for f in own) / len(own)) ** 0.5, abs=1e-6)
    if folder == "sf0.01":
        assert sum(r["gain"] > 0 for r in rows) > len(rows) / 2  # the model beats the constant guess in most months
