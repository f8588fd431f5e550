"""How far the models can be trusted: uncertain weights, uncertain gains and honest chances."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import calibration, certainty, resampling
from tabula.operators import model as M
from tabula.plans import taxi, tournament, web
from tabula.plans.common import Job


def purchase_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Every weight of the session purchase classifier with its standard error, from all sessions of the training shards.

    A session with an unknown mobile flag has the category ''.
    """
    rows = web.purchase_rows(web._sessions(Job(spark, base)), *web.PURCHASE_TRAIN_SHARDS)
    rows = rows.withColumn("is_mobile", F.coalesce(F.col("is_mobile").cast("string"), F.lit("")))
    return spark.createDataFrame(certainty.fit_with_errors(rows, "label", ["os", "is_mobile", "country"], ["pageviews"]), certainty.SCHEMA)


# ---------------------------------------------------------------------------
# gains of one model over another
# ---------------------------------------------------------------------------

def ranking_gain(first: M.Model, second: M.Model, rows: DataFrame, unit: str) -> tuple:
    """Rows scored, the ROC AUC of two classifiers of one label, and the second's gain with its 95% interval over resampled units."""
    rows = M.prepare(second, M.prepare(first, rows.where(F.col(first.label).isNotNull())))
    label = (F.col(first.label) == M._typed_literal(first.positive, first.label_type)).cast("int")
    scored = rows.select(M.positive_probability(first, rows).alias("first"), M.positive_probability(second, rows).alias("second"),
                         label.alias("label"), F.col(unit).alias("unit")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        one, two = (resampling.roc_auc_resampled(scored, name, "label", F.col("unit")) for name in ("first", "second"))
        return _compared(scored.count(), one, two, two - one)
    finally:
        scored.unpersist()


def error_gain(first: M.Model, second: M.Model, rows: DataFrame, unit: str) -> tuple:
    """As :func:`ranking_gain` for two regressions, by root mean squared error."""
    rows = M.prepare(second, M.prepare(first, rows.where(F.col(first.label).isNotNull())))
    errors = rows.select(F.col(unit).alias("unit"), *[
        F.pow(M.margin(model, rows) - F.col(first.label), 2).alias(name) for name, model in (("first", first), ("second", second))])
    one, two = np.sqrt(resampling.means_resampled(errors, ["first", "second"], F.col("unit")))
    return _compared(rows.count(), one, two, one - two)


def _compared(rows: int, one: np.ndarray, two: np.ndarray, gains: np.ndarray) -> tuple:
    gain, low, high = resampling.interval(gains)
    values = [None if np.isnan(v[0]) else float(v[0]) for v in (one, two)]
    return rows, *values, gain, low, high, None if low is None else low > 0


def return_gain_rows(job: Job) -> DataFrame:
    """The evaluation months' first visits with their ``visitor``."""
    return web.rich_rows(web._sessions(job), *web.RETURN_EVAL_DATES, fill_pageviews=False, keep=(F.col("fullVisitorId").alias("visitor"),))


def fare_gain_rows(job: Job) -> DataFrame:
    """In-range, in-box rides that neither fare model has seen, with the features of both."""
    raw = [F.col(c).alias(name) for c, name in (
        ("pickup_longitude", "pickuplon"), ("pickup_latitude", "pickuplat"), ("dropoff_longitude", "dropofflon"), ("dropoff_latitude", "dropofflat"))]
    return taxi.distance_rows(taxi._rides(job).where(taxi.pickup_bucket() != taxi.TRAIN_BUCKET), keep=(F.col("pickup_datetime").alias("pickup"), *raw))


def model_gains(spark: SparkSession, base: str) -> DataFrame:
    """Whether the richer returning-buyer and fare models beat the first ones, with a 95% interval for each gain.

    Whole visitors and whole pick-up times are resampled. ``better`` is true if the interval lies above 0.
    """
    job = Job(spark, base)
    plain = job.model(web.RETURN_MODEL, lambda: web.train_return_model(job))
    found = [("return", *ranking_gain(plain, web.rich_model(job), return_gain_rows(job), "visitor")),
             ("fare", *error_gain(taxi.fare_model(job), taxi.distance_model(job), fare_gain_rows(job), "pickup"))]
    return spark.createDataFrame(
        found, "pair string, rows_scored long, first_value double, second_value double, gain double, low double, high double, better boolean")


# ---------------------------------------------------------------------------
# calibrated win chances
# ---------------------------------------------------------------------------

LEARNING_SEASONS = range(2014, tournament.LATEST_SEASON)


def _win_chance(model: M.Model, rows: DataFrame) -> DataFrame:
    """``chance`` of a win and 0/1 label ``won`` of match-up rows."""
    ready = M.prepare(model, rows.where(F.col("label").isNotNull()))
    return ready.select(M.positive_probability(model, ready).alias("chance"), (F.col("label") == "win").cast("int").alias("won"))


def seasons_left_out(rows: DataFrame) -> DataFrame:
    """Win chances of the past seasons' games, each season scored by a model of the others."""
    past = rows.where(F.col("season").isin(list(LEARNING_SEASONS)))

    def scored(season: int) -> DataFrame:
        fold = F.col("season") == season
        model = M.fit(past.where(~fold), "label", M.LOGISTIC, f"without_{season}", features=tournament.STATS_FEATURES)
        return _win_chance(model, past.where(fold))

    with ThreadPoolExecutor(len(LEARNING_SEASONS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(scored, LEARNING_SEASONS))


def win_calibration_job(spark: SparkSession, base: str) -> DataFrame:
    """Correct the statistics model's win chances, and show how well they match the results before and after.

    The correction is learnt from past seasons, each scored by a model that has not seen it, and stored with the model.
    The latest season tests it. Table ``bracket_chances`` gets the corrected chances of all pairings of the next tournament;
    an entrant with several statistics records is an error there, which leaves the report stored as ``win_calibration``.
    """
    job = Job(spark, base)
    rows = tournament.matchup_rows(job).persist(StorageLevel.MEMORY_AND_DISK)
    learning = seasons_left_out(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = tournament.stats_model(job)
        correction = calibration.learn(learning, "chance", "won")
        if model.params.get("calibration") != list(correction):
            model.params["calibration"] = list(correction)
            job.save(model)
        test = _win_chance(model, rows.where(F.col("season") == tournament.LATEST_SEASON))
        both = learning.withColumn("period", F.lit("learning")).unionByName(test.withColumn("period", F.lit("test")))
        versions = F.array(*[F.struct(F.lit(name).alias("version"), chance.alias("probability")) for name, chance in (
            ("plain", F.col("chance")), ("calibrated", calibration.corrected(F.col("chance"), correction)))])
        report = calibration.reliability(both.select("period", "won", F.inline(versions)), ["period", "version"], "probability", "won")
        job.store.write_table(report, "win_calibration")
    finally:
        rows.unpersist()
        learning.unpersist()
    chance = calibration.corrected(F.col("predicted_label_probs")[0]["prob"], correction)
    job.store.write_table(tournament.bracket_predictions(job).select(
        "school_ncaa", "seed", "opponent_school_ncaa", "opponent_seed", "season", chance.alias("win_probability")), "bracket_chances")
    return job.store.read_table("win_calibration")
