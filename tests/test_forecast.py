"""Station forecasts on made-up trips and on the given ones."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tabula.plans import forecast
from tabula.plans.common import Job
from tests.conftest import dataset, duck


def job_on(spark, folder: str, trips: list[tuple]) -> list:
    schema = Job(spark, dataset("sf0.001")).table("bike_trips").schema
    rows = [{"trip_id": n, "start_station_id": station, "start_time": time} for n, (station, time) in enumerate(trips)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/bike_trips.parquet")
    return forecast.station_forecast_job(spark, folder).collect()


def test_a_week_that_repeats_is_forecast_exactly(spark, tmp_path):
    """Ten and a half weeks; station 2 rests on Mondays."""
    start = datetime(2020, 1, 1, 8, tzinfo=timezone.utc)
    counts = lambda station, day: day.weekday() + (1 if station == 1 else 0)
    days = [start + timedelta(days=k) for k in range(74)]
    trips = [(station, day) for day in days for station in (1, 2) for _ in range(counts(station, day))] + [(None, days[3])]
    rows = job_on(spark, f"{tmp_path}/data", trips)
    assert len(rows) == 2 * 2 * 28
    assert {r["day"] for r in rows if r["run"] == "next"} == {date(2020, 3, 15) + timedelta(days=k) for k in range(28)}
    for r in rows:
        true = counts(r["station_id"], r["day"])
        assert r["forecast"] == pytest.approx(true) and r["week_before"] == true and r["departures"] == (true if r["run"] == "test" else None)


def test_short_and_empty_histories(spark, tmp_path):
    rows = job_on(spark, f"{tmp_path}/short", [(7, datetime(2020, 1, 1, tzinfo=timezone.utc))])
    assert {r["run"] for r in rows} == {"next"} and [r["forecast"] for r in sorted(rows, key=lambda r: r["day"])][5:8] == [0, 1, 0]
    assert job_on(spark, f"{tmp_path}/empty", []) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_actual_counts_equal_sql_and_forecasts_beat_last_week(spark, folder):
    rows = [r for r in forecast.station_forecast_job(spark, dataset(folder)).collect() if r["run"] == "test"]
    exact = {(s, d): n for s, d, n in duck(dataset(folder)).execute(
        "SELECT start_station_id, CAST(start_time AS DATE), COUNT(DISTINCT trip_id) FROM bike_trips GROUP BY 1, 2").fetchall()}
    assert rows and all(r["departures"] == exact.get((r["station_id"], r["day"]), 0) for r in rows)
    if folder == "sf0.01":
        miss = lambda name: sum((r[name] - r["departures"]) ** 2 for r in rows)
        assert miss("forecast") < miss("week_before")
