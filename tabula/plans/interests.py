"""Who comes back to buy, judged by the very pages and products of the first visit."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import hashing
from tabula.operators.metrics import roc_auc
from tabula.plans import web
from tabula.plans.common import Job
from tabula.plans.relational import session_shards
from tabula.sources.tables import in_text_range

INTEREST_MODEL = "first_visit_interest_model"
PERIODS = {"train": web.RETURN_TRAIN_DATES, "eval": web.RETURN_EVAL_DATES}


def seen_on_visit() -> Column:
    """Distinct pages (path up to the first '?') and product ids of a session's hits, told apart by their first letter."""
    pages = F.transform("hits", lambda h: F.concat(F.lit("p"), F.substring_index(h["page"]["pagePath"], "?", 1)))
    products = F.flatten(F.transform("hits", lambda h: F.transform(
        F.coalesce(h["product"], F.array()), lambda p: F.concat(F.lit("s"), p["productSKU"]))))
    return F.coalesce(F.array_distinct(F.array_compact(F.concat(pages, products))), F.array().cast("array<string>"))


def interest_rows(sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """``period``, 0/1 ``label`` and ``seen`` values of every first visit in one of the periods."""
    period = F.coalesce(*[F.when(in_text_range("date", *dates), name) for name, dates in PERIODS.items()])
    rows = web.first_visits(sessions).select("fullVisitorId", period.alias("period"), seen_on_visit().alias("seen"))
    return rows.where("period is not null").join(labels, "fullVisitorId").select("period", F.col(web.LABEL).cast("double").alias("label"), "seen")


def first_visit_interest_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit, store and grade a classifier of later buyers on everything seen on the first visit.

    All values take part through hashed weights. One row per period: its sessions, buyers, distinct pages and products, how
    many of those the training period lacks, and the exact ROC AUC, NULL if there is one label only.
    """
    job = Job(spark, base)
    job.store.write_table(interest_rows(session_shards(spark, base), web.labels_of(web._sessions(job))), "first_visit_interests")
    rows = job.store.read_table("first_visit_interests")
    counts = {(r["period"], r["label"]): r["count"] for r in rows.groupBy("period", "label").count().collect()}
    values = rows.select("period", F.explode("seen").alias("value")).groupBy("value").agg(
        *[F.bool_or(F.col("period") == name).alias(name) for name in PERIODS])
    page = F.col("value").startswith("p")
    distinct = values.agg(*[F.count_if(test).alias(f"{name}_{what}") for name in PERIODS for what, test in (
        ("pages", F.col(name) & page), ("products", F.col(name) & ~page), ("unseen", F.col(name) & ~F.col("train")))]).first()
    both = lambda name: (name, 0.0) in counts and (name, 1.0) in counts
    model = None
    if both("train"):
        job.store.write_model_files(INTEREST_MODEL, hashing.fit(rows.where("period = 'train'"), "seen", "label").save)
        model = LogisticRegressionModel.load(job.store.model_folder(INTEREST_MODEL))
    found = []
    for name in PERIODS:
        auc = roc_auc(hashing.predict(model, rows.where(F.col("period") == name), "seen"), "label", "rawPrediction") if model and both(name) else None
        found.append((name, counts.get((name, 0.0), 0) + counts.get((name, 1.0), 0), counts.get((name, 1.0), 0),
                      *[distinct[f"{name}_{what}"] for what in ("pages", "products", "unseen")], auc))
    return spark.createDataFrame(found, "period string, sessions long, buyers long, pages long, products long, unseen long, roc_auc double")
