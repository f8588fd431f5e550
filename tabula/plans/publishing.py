"""Publish clean tables under a dataset name of one's own."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabula.plans import bikes, taxi, tournament, web
from tabula.sources.store import Store

CLEAN_TABLES = {
    "sessions_load": web.sessions_load,
    "rides_load": taxi.rides_load,
    "bike_trips_load": bikes.bike_trips_load,
    "team_stats_check": tournament.team_stats_check,
}


def create_dataset(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    """Create ``dataset`` and publish the clean sessions, rides, trips and team statistics in it.

    The default name is a new one on each call.  A name already taken is an
    error that leaves its tables alone.  A load that fails takes no name.  Returns the row count of each table,
    read back by its full name.
    """
    store = Store(spark, dataset or f"dataset_{uuid.uuid4().hex[:12]}")
    if not spark.catalog.databaseExists(store.namespace):  # else the creation below fails, before any load
        loaded = {name: load(spark, base) for name, load in CLEAN_TABLES.items()}
    store.create_namespace(if_not_exists=False)
    for name, rows in loaded.items():
        store.write_table(rows, name)
    rows = [(name, spark.table(f"{store.namespace}.{name}").count()) for name in CLEAN_TABLES]
    return spark.createDataFrame(rows, "table string, rows long")
