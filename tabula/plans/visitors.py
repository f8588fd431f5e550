"""Active visitors of any period from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.prep import split_valid
from tabula.plans import web
from tabula.plans.common import Job

SUMMARIES = "visitor_summaries"
# Sketches of 2^14 places miss the true number by 0.8% (one standard deviation) and take at most 16 KiB.
PRECISION = 14
PERIODS = {"daily": 1, "weekly": 7, "monthly": 28}


def summarise_visitors(job: Job, shards: list[str] | None = None) -> None:
    """Store a sketch of the distinct visitors per shard and date, of all shards or only of ``shards``, whose earlier sketches it replaces.

    Other shards are not read. Invalid sessions are left out; repeated ones change no sketch.
    """
    sessions = web._sessions(job)
    if shards is not None:
        sessions = sessions.where(F.col("table_suffix").isin(list(shards)))
    valid, _ = split_valid(sessions, web.session_rules())
    sketches = valid.groupBy("table_suffix", "date").agg(F.hll_sketch_agg("fullVisitorId", PRECISION).alias("visitors"))
    job.store.write_table(sketches, SUMMARIES, ["table_suffix"], replace_partitions=shards is not None,
                          inputs=job.inputs(["web_sessions"]) if shards is None else {}, drop=shards)


def active_per_day(summaries: DataFrame) -> DataFrame:
    """Distinct visitors of the 1, 7 and 28 days up to each calendar day, from sketches (``date``, ``visitors``) alone.

    Days without a session are listed too. A number is within a few percent of the true one, and 0 only without a visitor.
    """
    days = summaries.groupBy(F.to_date("date", "yyyyMMdd").alias("date")).agg(F.hll_union_agg("visitors").alias("visitors"))
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counted = (
        days.select("visitors", F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS.values()) - 1))).alias("ago"), "date")
        .groupBy(F.date_add("date", F.col("ago")).alias("day"))
        .agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < length, F.col("visitors")))).alias(name) for name, length in PERIODS.items()])
    )
    return calendar.join(counted, "day", "left").select("day", *[F.coalesce(name, F.lit(0)).cast("double").alias(name) for name in PERIODS])


def active_visitors(spark: SparkSession, base: str, shards: list[str] | None = None) -> DataFrame:
    """Daily, weekly and monthly active visitors for every day.

    Sessions are read only if the export has changed since the summaries were
    stored; with ``shards`` only those are read and brought up to date.
    """
    job = Job(spark, base)
    if shards is not None or not job.is_fresh(SUMMARIES):
        summarise_visitors(job, shards)
    return active_per_day(job.store.read_table(SUMMARIES))


#: Exact counts, over a view named after the input table (DuckDB).
ACTIVE_VISITORS_SQL = """
WITH s AS (
  SELECT fullVisitorId AS visitor, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM web_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(table_suffix, '[0-9]{8}') AND table_suffix >= date
    AND try_strptime(date, '%Y%m%d') IS NOT NULL AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.day, COUNT(DISTINCT visitor) FILTER (WHERE s.day = c.day), COUNT(DISTINCT visitor) FILTER (WHERE s.day > c.day - 7),
       COUNT(DISTINCT visitor)
FROM calendar c LEFT JOIN s ON s.day BETWEEN c.day - 27 AND c.day
GROUP BY c.day ORDER BY c.day
"""
