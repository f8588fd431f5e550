"""Departures to expect at each bike station."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.plans.common import Job

FORECAST_MODEL = "station_forecast"
FORECAST_TABLE = "station_forecast"
DAYS = 28
# A week counts this much of the week after it.
DECAY = 0.8


def daily_departures(trips: DataFrame) -> DataFrame:
    """Trips per station and UTC day; a repeated trip id counts once, trips without a station or time don't."""
    return trips.select("trip_id", "start_station_id", F.to_date("start_time").alias("day")).dropDuplicates(["trip_id"]).dropna(
        subset=["start_station_id", "day"]).groupBy(F.col("start_station_id").alias("station_id"), "day").agg(F.count(F.lit(1)).alias("departures"))


def weekday_levels(daily: DataFrame, first: date, until: date) -> DataFrame:
    """Per station and ``slot`` (days after ``until``, modulo 7) the departures to expect, and those of the last such day.

    The expected number is a mean over all such days from ``first`` to the day before ``until``, in which later weeks weigh
    more; days without a trip count as 0. A slot that no day before ``until`` has expects 0.
    """
    back = F.date_diff(F.lit(until), "day") - 1  # 0 for the last day known
    weeks_ago = F.floor(back / 7)
    known = (until - first).days
    weights = [sum(DECAY ** week for week in range((known - (7 - slot)) // 7 + 1)) or 1.0 for slot in range(7)]
    slot = 6 - back % 7
    found = daily.where(F.col("day") < F.lit(until)).groupBy("station_id", slot.alias("slot")).agg(
        F.sum(F.col("departures") * F.pow(F.lit(DECAY), weeks_ago)).alias("weighted"),
        F.sum(F.when(weeks_ago == 0, F.col("departures")).otherwise(0)).alias("week_before"))
    return found.select("station_id", "slot", (F.col("weighted") / F.get(F.lit(weights), "slot")).alias("level"), "week_before")


def expected(levels: DataFrame, until: date) -> DataFrame:
    """Forecast of the ``DAYS`` days from ``until`` on, for every station in ``levels``."""
    ahead = levels.select("station_id").distinct().select("station_id", F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("ahead"))
    days = ahead.select("station_id", F.date_add(F.lit(until), F.col("ahead")).alias("day"), (F.col("ahead") % 7).alias("slot"))
    return days.join(levels, ["station_id", "slot"], "left").select(
        "station_id", "day", F.coalesce("week_before", F.lit(0)).alias("week_before"), F.coalesce("level", F.lit(0.0)).alias("forecast"))


def station_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every station's departures for the next four weeks, and test the method on the last four weeks known.

    Run 'next' starts on the day after the latest trip; its weekday levels are stored as a model. Run 'test'
    forecasts the last 28 days from the trips before them, beside what happened. Both replace the stored forecast table.
    """
    job = Job(spark, base)
    trips = job.table("bike_trips")
    job.store.write_table(daily_departures(trips), "station_departures")
    daily = job.store.read_table("station_departures")
    first, last = trips.agg(F.min(F.to_date("start_time")), F.max(F.to_date("start_time"))).first()
    last = last or date(1970, 1, 1)  # no trip: no station, and so no row
    first = first or last
    following = last + timedelta(days=1)
    job.store.write_model_rows(FORECAST_MODEL, weekday_levels(daily, first, following))
    start = following - timedelta(days=DAYS)
    test = expected(weekday_levels(daily, first, start), start).join(daily, ["station_id", "day"], "left").withColumn(
        "departures", F.coalesce("departures", F.lit(0))).withColumn("run", F.lit("test"))
    ahead = expected(job.store.model_rows(FORECAST_MODEL), following).withColumn("departures", F.lit(None).cast("long")).withColumn("run", F.lit("next"))
    job.store.write_table(test.unionByName(ahead).select("run", "station_id", "day", "departures", "week_before", "forecast"), FORECAST_TABLE)
    return job.store.read_table(FORECAST_TABLE)
