"""Incremental jobs over session export shards as they arrive.

Both jobs read a folder of session shards (Parquet, one ``table_suffix=...``
directory per daily export) with Structured Streaming, checkpoint their
progress in a shared folder, and keep a small result table that each
micro-batch replaces.  Restarting from the checkpoint neither skips nor
repeats rows; rerunning a micro-batch rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import model as M
from tabula.sources.schemas import WEB_SESSIONS


def read_shards(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the session shards of ``source`` in arrival (file time) order."""
    return (spark.readStream.schema(WEB_SESSIONS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _replace_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(stream: DataFrame, write, checkpoint: str, mode: str) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def country() -> Column:
    return F.coalesce(F.col("geoNetwork.country"), F.lit(""))


def purchase_features(sessions: DataFrame) -> DataFrame:
    """The purchase model's four features, NULL text as '' and NULL page views 0."""
    return sessions.select(
        country().alias("country"),
        F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).alias("pageviews"),
    )


def predicted_purchases_by_country(sessions: DataFrame, model: M.Model) -> DataFrame:
    """Per country: sessions and sessions the model predicts will buy."""
    rows = M.prepare(model, purchase_features(sessions))
    flag = M.predicted_value(model, rows).cast("long")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(flag).cast("long").alias("predicted_purchases")
    )


def score_shards(
    spark: SparkSession, source: str, model: M.Model, output: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Score each arriving session once with ``model`` and keep a running
    per-country count of sessions and predicted purchases in ``output``."""
    counts = predicted_purchases_by_country(read_shards(spark, source, files_per_batch), model)
    _run(counts, _replace_table(output), checkpoint, "complete")
    return spark.read.parquet(output).select("country", "sessions", "predicted_purchases")


def row_fingerprint(columns: list[str]) -> Column:
    """Fingerprint of a row's values, NULLs and nested lists included, which
    recognises an exact repeat without keeping whole nested rows."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def daily_totals(sessions: DataFrame) -> DataFrame:
    """Per date: distinct sessions, transactions and revenue (currency units)."""
    return sessions.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("totals.transactions"), F.lit(0)).cast("long").alias("transactions"),
        (F.coalesce(F.sum("totals.totalTransactionRevenue"), F.lit(0)) / F.lit(1_000_000)).cast("double")
        .alias("revenue"),
    )


def daily_sales(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Running daily sessions, transactions and revenue over arriving shards.

    A row counts in its own date however late it arrives, and an exact repeat
    (same values apart from the shard it arrived in) counts once.  Each
    micro-batch files its rows' fingerprints and amounts under their dates and
    its own number, then recomputes the dates it touched, so a repeated or
    resumed batch replaces what it wrote before.  Stored rows of other dates
    are not read, so the work follows the arriving rows, not the stored ones.
    """
    stream = read_shards(spark, source, files_per_batch)
    values = [c for c in stream.columns if c != "table_suffix"]
    amounts = F.struct(F.struct("totals.transactions", "totals.totalTransactionRevenue").alias("totals")).alias("row")
    narrow = stream.select("date", row_fingerprint(values).alias("fingerprint"), amounts).select("date", "fingerprint", "row.totals")
    schema = f"fingerprint string, totals {narrow.schema['totals'].dataType.simpleString()}, date string, batch long"

    def count(batch: DataFrame, number: int) -> None:
        def write(rows: DataFrame, path: str, *folders: str) -> None:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)

        write(batch.withColumn("batch", F.lit(number)), f"{output}/rows", "date", "batch")
        seen = batch.sparkSession.read.schema(schema).parquet(f"{output}/rows")
        dates = [r["date"] for r in seen.where(F.col("batch") == number).select("date").distinct().collect()]
        touched = seen.where(F.col("date").isin(dates)).select("date", "fingerprint", "totals")
        write(daily_totals(touched.distinct()), f"{output}/days", "date")

    _run(narrow, count, checkpoint, "append")
    return spark.read.schema("sessions long, transactions long, revenue double, date string").parquet(f"{output}/days").select(
        "date", "sessions", "transactions", "revenue")


def daily_sales_batch(sessions: DataFrame) -> DataFrame:
    """The same daily totals computed over the whole table at once."""
    values = [c for c in sessions.columns if c != "table_suffix"]
    return daily_totals(sessions.dropDuplicates(values))
