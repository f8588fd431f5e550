"""Scans and joins over the given tables that no other job isolates.

Each function reads whole tables (or a table derived from them by another
job) and returns ordinary rows, so the scan and join strategies can be
inspected with ``explain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.plans import web
from tabula.plans.common import Job
from tabula.sources.schemas import WEB_SESSIONS
from tabula.sources.tables import shard_range


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The tournament games table, read whole with its declared schema."""
    return Job(spark, base).table("tourney_games")


def session_shards(spark: SparkSession, base: str) -> DataFrame:
    """The clean session table, one folder per daily shard, read as one table.

    It is loaded whole from the export first unless the stored table was
    loaded whole from the export's current files.
    """
    job = Job(spark, base)
    if not job.is_fresh("sessions"):
        web.sessions_load(spark, base)
    return job.store.read_table("sessions", WEB_SESSIONS)


def sharded_scan(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and visitors per shard over every shard of the clean session table."""
    shards = session_shards(spark, base)
    return shards.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors")
    ).orderBy("table_suffix")


def shard_range_scan(spark: SparkSession, base: str, lo: str = "20170701", hi: str = "20170801") -> DataFrame:
    """Sessions of the shards in ``[lo, hi]`` (as text) of the clean session
    table; the bound becomes a partition filter, so other shards are not read."""
    return shard_range(session_shards(spark, base), lo, hi).select(
        "fullVisitorId", "visitId", "date", "table_suffix", F.col("totals.transactions").alias("transactions")
    )


def trips_at_known_stations(spark: SparkSession, base: str) -> DataFrame:
    """Each trip with its start station's address; trips from unknown
    stations drop out of the inner join."""
    job = Job(spark, base)
    trips = job.table("bike_trips")
    stations = job.table("bike_stations").select("station_id", "address")
    joined = trips.join(stations, trips["start_station_id"] == stations["station_id"], "inner")
    return joined.select("trip_id", "start_time", "start_station_id", "start_station_name", "address",
                         "duration_minutes")


TABLE_SCAN_SQL = """
SELECT * FROM tourney_games
"""

TRIPS_AT_KNOWN_STATIONS_SQL = """
SELECT t.trip_id, t.start_time, t.start_station_id, t.start_station_name, s.address, t.duration_minutes
FROM bike_trips t JOIN bike_stations s ON t.start_station_id = s.station_id
"""

SHARD_RANGE_SCAN_SQL = """
WITH valid AS (
  SELECT DISTINCT * FROM web_sessions
  WHERE try_strptime(date, '%Y%m%d') IS NOT NULL AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL
    AND table_suffix >= date)
SELECT fullVisitorId, visitId, date, table_suffix, totals.transactions AS transactions
FROM valid WHERE table_suffix BETWEEN '20170701' AND '20170801'
"""

SHARDED_SCAN_SQL = """
WITH valid AS (
  SELECT DISTINCT * FROM web_sessions
  WHERE try_strptime(date, '%Y%m%d') IS NOT NULL AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL
    AND table_suffix >= date)
SELECT table_suffix, COUNT(*) AS sessions, COUNT(DISTINCT fullVisitorId) AS visitors
FROM valid GROUP BY table_suffix ORDER BY table_suffix
"""
