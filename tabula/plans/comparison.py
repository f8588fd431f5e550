"""Side-by-side evaluation of the stored models of all subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula.operators import metrics as MET
from tabula.plans import taxi, tournament, web
from tabula.plans.common import Job


def _evaluations(job: Job) -> dict:
    """Per stored model: its type and a call that gives (ROC AUC, RMSE, accuracy)."""
    def classifier(model, rows):
        found = MET.classifier_summary(model(), rows())
        return found["roc_auc"], None, found["accuracy"]

    def regressor(model, rows):
        return None, MET.rmse(MET.regression_summary(model(job), rows(taxi._rides(job), taxi.EVAL_BUCKET), median=None)), None

    def held_out(model):
        stored = model(job).metrics or {}
        return stored.get("roc_auc"), None, stored.get("accuracy")

    return {
        "return_train": ("logistic", lambda: classifier(
            lambda: job.model(web.RETURN_MODEL, lambda: web.train_return_model(job)),
            lambda: web.return_rows(web._sessions(job), *web.RETURN_EVAL_DATES))),
        "return_rich_train": ("logistic", lambda: classifier(
            lambda: web.rich_model(job),
            lambda: web.rich_rows(web._sessions(job), *web.RETURN_EVAL_DATES, fill_pageviews=False))),
        "fare_train": ("linear", lambda: regressor(taxi.fare_model, taxi.fare_rows)),
        "fare_distance_train": ("linear", lambda: regressor(taxi.distance_model, taxi.distance_rows)),
        "seed_train": ("logistic", lambda: held_out(tournament.seed_model)),
        "stats_train": ("logistic", lambda: held_out(tournament.stats_model)),
    }


def compare_models(spark: SparkSession, base: str, models: list[str] | None = None) -> DataFrame:
    """One row per stored model in ``models`` (all by default): its type, ROC AUC and
    accuracy (classifiers) or RMSE (regressions), each as its own evaluation job computes it.

    The returning-buyer classifiers are graded on the evaluation months, the
    fare regressions on the evaluation bucket, and the tournament classifiers
    by the hold-out metrics stored with them.  An unknown name is an error.
    """
    known = _evaluations(Job(spark, base))
    rows = [(name, known[name][0], *known[name][1]()) for name in (known if models is None else models)]
    return spark.createDataFrame(
        rows, "model string, model_type string, roc_auc double, rmse double, accuracy double"
    )
