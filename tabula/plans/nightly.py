"""The nightly run: all end-to-end jobs at the same time over one set of tables and models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tabula.plans import bikes, taxi, tournament, web
from tabula.sources.store import Store, dataset_namespace

JOBS = {
    "purchase_model_job": web.purchase_model_job,
    "return_buyer_job": web.return_buyer_job,
    "fare_model_job": taxi.fare_model_job,
    "bracket_job": tournament.bracket_job,
    "duration_model_job": bikes.duration_model_job,
}


def nightly_job(spark: SparkSession, base: str, runs: int = 2) -> DataFrame:
    """Run every job ``runs`` times, all side by side, and count the rows each returned.

    The runs overlap as a late and an early night's would, and share the names of their tables and models, in a namespace
    of the nightly run. A failing job stops none of the others; the run then fails with its name. Versions that a later run has replaced are
    deleted once all jobs are done, since only these jobs read them.
    """
    store = Store(spark, dataset_namespace(base, "nightly")).create_namespace()
    with ThreadPoolExecutor(len(JOBS) * runs) as pool:
        started = {(name, run): pool.submit(lambda job=job: job(spark, base, store).count()) for run in range(1, runs + 1) for name, job in JOBS.items()}
    for (name, run), result in started.items():
        if error := result.exception():
            raise RuntimeError(f"{name} failed in run {run}") from error
    rows = [(name, run, result.result()) for (name, run), result in started.items()]
    store.remove_replaced()
    return spark.createDataFrame(rows, "job string, run long, rows long")
