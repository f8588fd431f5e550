"""Jobs over bike-share trips: trip-duration regressions, the busiest station,
mean predicted durations, a clean trip table, and model store round trips.

All models use trips started in 2019 (UTC), selected with a half-open
timestamp range that the Parquet reader receives as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.columns import DAY_NAMES_SHORT, utc_year_range, weekday_name
from tabula.operators import metrics as MET
from tabula.operators import model as M
from tabula.operators.prep import busiest_key
from tabula.plans.common import Job
from tabula.sources.store import Store, dataset_namespace

LOCATION_MODEL = "location_model"
SUBSCRIBER_MODEL = "subscriber_model"
YEAR = 2019
# The station the mean-duration report names by default.
DEFAULT_STATION = "21st & Speedway @PCL"
SINGLE_TRIP = "Single Trip"


def trips_of_year(job: Job, year: int = YEAR) -> DataFrame:
    return job.table("bike_trips").where(utc_year_range("start_time", year))


def location_rows(job: Job) -> DataFrame:
    """2019 trips joined to their start station (unknown stations drop out),
    with duration, station name, hour, weekday, year and the station's address."""
    trips = trips_of_year(job)
    stations = job.table("bike_stations").select("station_id", "address")
    joined = trips.join(stations, trips["start_station_id"] == stations["station_id"], "inner")
    return joined.select(
        F.col("duration_minutes").alias("durationMinutes"),
        F.col("start_station_name").alias("startStationName"),
        F.hour("start_time").cast("long").alias("startHour"),
        weekday_name("start_time", DAY_NAMES_SHORT).alias("dayOfWeek"),
        F.year("start_time").cast("long").alias("tripYear"),
        F.col("address").alias("location"),
    )


def subscriber_rows(job: Job) -> DataFrame:
    """Every 2019 trip with duration, station name, hour, rider type as stored and year."""
    return trips_of_year(job).select(
        F.col("duration_minutes").alias("durationMinutes"),
        F.col("start_station_name").alias("startStationName"),
        F.hour("start_time").cast("long").alias("startHour"),
        F.col("subscriber_type").alias("subscriberType"),
        F.year("start_time").cast("long").alias("tripYear"),
    )


def train_location_model(job: Job) -> M.Model:
    return M.fit(location_rows(job), "durationMinutes", M.LINEAR, LOCATION_MODEL)


def train_subscriber_model(job: Job) -> M.Model:
    return M.fit(subscriber_rows(job), "durationMinutes", M.LINEAR, SUBSCRIBER_MODEL)


def location_model(job: Job) -> M.Model:
    return job.model(LOCATION_MODEL, lambda: train_location_model(job))


def subscriber_model(job: Job) -> M.Model:
    return job.model(SUBSCRIBER_MODEL, lambda: train_subscriber_model(job))


def location_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the duration regression on station, hour, weekday, year and address."""
    job = Job(spark, base)
    return job.weights(job.save(train_location_model(job)))


def subscriber_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the duration regression on station, hour, rider type and year."""
    job = Job(spark, base)
    return job.weights(job.save(train_subscriber_model(job)))


def location_eval(spark: SparkSession, base: str) -> DataFrame:
    """The six regression metrics of the stored location model on its training rows."""
    job = Job(spark, base)
    values = MET.regression_summary(location_model(job), location_rows(job))
    return MET.metrics_frame(spark, values, MET.REGRESSION_COLUMNS)


def location_eval_approx(spark: SparkSession, base: str) -> DataFrame:
    """``location_eval`` with the median absolute error from an approximate
    percentile, for inputs too large for an exact order statistic."""
    job = Job(spark, base)
    values = MET.regression_summary(location_model(job), location_rows(job), median="approx")
    return MET.metrics_frame(spark, values, MET.REGRESSION_COLUMNS)


def subscriber_eval(spark: SparkSession, base: str) -> DataFrame:
    """The six regression metrics of the stored subscriber model on its training rows."""
    job = Job(spark, base)
    values = MET.regression_summary(subscriber_model(job), subscriber_rows(job))
    return MET.metrics_frame(spark, values, MET.REGRESSION_COLUMNS)


def busiest_station(spark: SparkSession, base: str) -> DataFrame:
    """The start station name with the most 2019 trip starts (all rider types)."""
    return busiest_key(trips_of_year(Job(spark, base)), "start_station_name")


def _single_trips_at(job: Job, station) -> DataFrame:
    rows = subscriber_rows(job)
    return rows.where((F.col("startStationName") == station) & (F.col("subscriberType") == SINGLE_TRIP))


def _mean_prediction(job: Job, station) -> DataFrame:
    model = subscriber_model(job)
    rows = M.prepare(model, _single_trips_at(job, station))
    return rows.agg(F.avg(M.margin(model, rows)).alias("avg_predicted_duration"))


def station_duration(spark: SparkSession, base: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Mean predicted duration of 2019 'Single Trip' riders starting at ``station``."""
    return _mean_prediction(Job(spark, base), F.lit(station))


def busiest_station_duration(spark: SparkSession, base: str) -> DataFrame:
    """Mean predicted duration of 2019 'Single Trip' riders at the busiest 2019 station."""
    job = Job(spark, base)
    name = busiest_key(trips_of_year(job), "start_station_name").first()
    return _mean_prediction(job, F.lit(name[0] if name else None).cast("string"))


def duration_model_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Train and store the subscriber model, evaluate it on its training rows,
    and report the mean predicted duration at the busiest station."""
    job = Job(spark, base, store)
    model = job.save(train_subscriber_model(job))
    mae = MET.regression_summary(model, subscriber_rows(job), median=None)["mean_absolute_error"]
    first = busiest_key(trips_of_year(job), "start_station_name").first()
    station = first[0] if first else None
    rows = M.prepare(model, _single_trips_at(job, F.lit(station).cast("string")))
    out = rows.agg(F.count(F.lit(1)).alias("trips_scored"), F.avg(M.margin(model, rows)).alias("avg"))
    return out.select(
        F.lit(station).cast("string").alias("busiest_station"),
        "trips_scored",
        F.lit(mae).cast("double").alias("mean_absolute_error"),
        F.col("avg").alias("avg_predicted_duration"),
    )


def model_store_reload(spark: SparkSession, base: str) -> DataFrame:
    """Store the subscriber model twice under one name in a namespace, reload it
    in a new session, and compare its predictions with the in-memory model's."""
    namespace = dataset_namespace(base) + "_models"
    store = Store(spark, namespace).create_namespace(if_not_exists=True)
    job = Job(spark, base, store)
    fitted = train_subscriber_model(job)
    M.save_model(store, fitted)
    M.save_model(store, fitted)
    fresh = spark.newSession()
    fresh_store = Store(fresh, namespace, root=store.root)
    reloaded = M.load_model(fresh_store, SUBSCRIBER_MODEL)
    rows = M.prepare(reloaded, M.prepare(fitted, subscriber_rows(job)))
    both = rows.select(M.margin(fitted, rows).alias("a"), M.margin(reloaded, rows).alias("b"))
    diff = both.agg(F.count(F.lit(1)).alias("rows_scored"),
                    F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("max_difference"))
    versions = M.stored_versions(fresh_store, SUBSCRIBER_MODEL)
    return diff.select(F.lit(versions).cast("long").alias("stored_models"), "rows_scored", "max_difference")


def trimmed_text(column) -> Column:
    """Text without outer white space of any kind, tabs and line ends included."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def normalised_rider_type(trips: DataFrame) -> DataFrame:
    """Map of trimmed rider type to its most frequent spelling among values
    equal ignoring case (ties: the smallest text)."""
    trimmed = trimmed_text("subscriber_type")
    spellings = (trips.where(F.col("subscriber_type").isNotNull())
                 .groupBy(trimmed.alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("key", F.lower("spelling")))
    best = Window.partitionBy("key").orderBy(F.col("n").desc(), F.col("spelling").asc())
    return (spellings.withColumn("r", F.row_number().over(best)).where(F.col("r") == 1)
            .select("key", F.col("spelling").alias("rider_type")))


def bike_trips_load(spark: SparkSession, base: str) -> DataFrame:
    """Load one row per trip id with trimmed station name, station address and
    normalised rider type; trips from unknown stations go to ``bike_trips_quarantine``."""
    job = Job(spark, base)
    trips = job.table("bike_trips").dropDuplicates(["trip_id"])
    stations = job.table("bike_stations").select("station_id", "address")
    known = trips.join(stations, trips["start_station_id"] == stations["station_id"], "left_semi")
    unknown = trips.join(stations, trips["start_station_id"] == stations["station_id"], "left_anti")
    types = normalised_rider_type(trips)
    clean = (known.join(stations, known["start_station_id"] == stations["station_id"], "left")
             .join(types, F.lower(trimmed_text(known["subscriber_type"])) == types["key"], "left"))
    clean = clean.select(
        "trip_id", "start_time", "start_station_id",
        trimmed_text("start_station_name").alias("start_station_name"),
        "address", "rider_type", "duration_minutes",
    )
    job.store.write_table(unknown.withColumn("reason", F.lit("unknown_start_station")), "bike_trips_quarantine")
    job.store.write_table(clean, "bike_trips_clean")
    return job.store.read_table("bike_trips_clean")


def station_stock(spark: SparkSession, base: str) -> DataFrame:
    """Bikes each station needs at the start of each day (UTC) so that every departure finds one.

    That is the most by which the day's departures are ever ahead of its
    arrivals. At equal times departures count first. ``short`` tells if the
    station has fewer docks; both are NULL where its docks are unknown.
    """
    job = Job(spark, base)
    trips = job.table("bike_trips").dropDuplicates(["trip_id"])
    arrival = F.timestamp_micros(F.unix_micros("start_time") + F.col("duration_minutes") * 60_000_000)
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_time").alias("time"), F.lit(0).alias("arrives")),
        F.struct(F.col("end_station_id").alias("station_id"), arrival.alias("time"), F.lit(1).alias("arrives")))
    moves = (
        trips.select(F.inline(sides)).where(F.col("station_id").isNotNull())
        .groupBy("station_id", F.to_date("time").alias("day"), "time", "arrives").agg(F.count(F.lit(1)).alias("bikes"))
    )
    so_far = Window.partitionBy("station_id", "day").orderBy("time", "arrives").rowsBetween(Window.unboundedPreceding, 0)
    gone = F.sum(F.when(F.col("arrives") == 0, F.col("bikes")).otherwise(-F.col("bikes"))).over(so_far)
    stock = moves.withColumn("gone", gone).groupBy("station_id", "day").agg(
        F.sum(F.when(F.col("arrives") == 0, F.col("bikes")).otherwise(0)).alias("departures"),
        F.sum(F.when(F.col("arrives") == 1, F.col("bikes")).otherwise(0)).alias("arrivals"),
        F.greatest(F.max("gone"), F.lit(0)).alias("bikes_needed"))
    docks = job.table("bike_stations").select("station_id", "number_of_docks")
    return stock.join(docks, "station_id", "left").withColumn("short", F.col("bikes_needed") > F.col("number_of_docks"))


def bike_relocations(spark: SparkSession, base: str) -> DataFrame:
    """Moves of bikes by staff: a bike's next trip starts at another station than its last one ended.

    Per pair of stations the moves, the bikes and the exact median hours between the two trips. A trip with an
    unknown station at the gap shows no move. The trips of one bike are sorted in one task: a bike can make only so many.
    """
    trips = Job(spark, base).table("bike_trips").select(
        "trip_id", "bike_id", "start_time", "start_station_id", "end_station_id", "duration_minutes").dropDuplicates(["trip_id"])
    following = Window.partitionBy("bike_id").orderBy("start_time", "trip_id")
    gaps = trips.select(
        "bike_id", F.col("end_station_id").alias("from_station_id"), F.lead("start_station_id").over(following).alias("to_station_id"),
        (F.unix_micros(F.lead("start_time").over(following)) - F.unix_micros("start_time") - F.col("duration_minutes") * 60_000_000).alias("micros"))
    return gaps.where(F.col("from_station_id") != F.col("to_station_id")).groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("bike_id").alias("bikes"), (F.median("micros") / 3_600_000_000).alias("median_hours"))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB, over views named after the tables) for the
# relational jobs above; the tests compare each job with its statement
# ---------------------------------------------------------------------------

BUSIEST_STATION_SQL = """
SELECT start_station_name
FROM bike_trips
WHERE start_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2020-01-01 00:00:00+00'
GROUP BY start_station_name
ORDER BY COUNT(*) DESC, start_station_name
LIMIT 1
"""

BIKE_TRIPS_LOAD_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
spelling AS (
  SELECT trim(subscriber_type) AS s, lower(trim(subscriber_type)) AS k, COUNT(*) AS n
  FROM t WHERE subscriber_type IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT k, s AS rider_type FROM (
    SELECT k, s, ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, s) AS r FROM spelling) WHERE r = 1)
SELECT t.trip_id, t.start_time, t.start_station_id, trim(t.start_station_name) AS start_station_name,
       st.address, b.rider_type, t.duration_minutes
FROM t JOIN bike_stations st ON t.start_station_id = st.station_id
LEFT JOIN best b ON lower(trim(t.subscriber_type)) = b.k
"""

STATION_STOCK_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
move AS (
  SELECT start_station_id AS s, start_time AS moved, 1 AS bikes FROM t WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, start_time + duration_minutes * INTERVAL 1 MINUTE, -1 FROM t WHERE end_station_id IS NOT NULL),
run AS (
  SELECT s, CAST(moved AS DATE) AS day, bikes,
         SUM(bikes) OVER (PARTITION BY s, CAST(moved AS DATE) ORDER BY moved, bikes DESC ROWS UNBOUNDED PRECEDING) AS gone
  FROM move)
SELECT s, day, COUNT(*) FILTER (WHERE bikes = 1), COUNT(*) FILTER (WHERE bikes = -1), GREATEST(MAX(gone), 0) AS needed,
       ANY_VALUE(number_of_docks), GREATEST(MAX(gone), 0) > ANY_VALUE(number_of_docks)
FROM run LEFT JOIN bike_stations ON s = station_id GROUP BY s, day
"""

BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
gap AS (
  SELECT bike_id, end_station_id AS a, LEAD(start_station_id) OVER w AS b,
         (epoch_us(LEAD(start_time) OVER w) - epoch_us(start_time)) / 3.6e9 - duration_minutes / 60 AS hours
  FROM t WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
SELECT a, b, COUNT(*), COUNT(DISTINCT bike_id), quantile_cont(hours, 0.5) FROM gap WHERE a <> b GROUP BY a, b
"""
