"""Jobs over yellow-cab rides: exploration, data quality, and fare regression.

Rides are split into 1,000 buckets by a hash of the pick-up time written
'yyyy-MM-dd HH:mm:ss' (UTC); bucket 1 trains and bucket 2 evaluates, so rides
sharing a pick-up time are always on the same side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.columns import DAY_NAMES_LONG, hash_bucket, round_half_away, utc_year_range
from tabula.operators import metrics as MET
from tabula.operators import model as M
from tabula.operators import normal_equations as NE
from tabula.operators.prep import (
    calendar_features,
    column_profile,
    distance_features,
    distinct_for_layout,
    first_failed_rule,
    split_valid,
    within_box,
)
from tabula.plans.common import Job
from tabula.sources.store import Store

FARE_MODEL = "fare_model"
FARE_DISTANCE_MODEL = "fare_distance_model"
BUCKETS = 1000
TRAIN_BUCKET = 1
EVAL_BUCKET = 2
CITY_LONGITUDE = (-75.0, -73.0)
CITY_LATITUDE = (40.0, 42.0)
FARE_RANGE = (6.0, 200.0)
LONGITUDES = ("pickup_longitude", "dropoff_longitude")
LATITUDES = ("pickup_latitude", "dropoff_latitude")

# Validity rules of a ride, checked in this order; a ride is counted under the
# first one it fails.
RULES = ["dropoff_not_after_pickup", "distance_not_positive", "fare_not_positive", "outside_box"]


def _rides(job: Job) -> DataFrame:
    return job.table("taxi_rides")


def pickup_bucket() -> Column:
    """Hash bucket of the pick-up time; equal times share a bucket."""
    return hash_bucket(F.date_format("pickup_datetime", "yyyy-MM-dd HH:mm:ss"), BUCKETS)


def whole_seconds(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end`` (the difference, truncated)."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def rides_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Rides per calendar month of pick-up (UTC), in month order."""
    rides = _rides(Job(spark, base))
    return (rides.groupBy(F.date_trunc("month", "pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")).orderBy("month"))


def speed_by_hour(spark: SparkSession, base: str, year: int = 2015) -> DataFrame:
    """Mean speed (mph, 1 place) by pick-up hour over plausible rides of ``year``.

    Plausible: distance > 0, fare per mile in [2, 10], drop-off a whole second
    or more after pick-up.  An hour without such rides has no row.
    """
    rides = _rides(Job(spark, base))
    seconds = whole_seconds("pickup_datetime", "dropoff_datetime")
    per_mile = F.try_divide(F.col("fare_amount"), F.col("trip_distance"))
    ok = (
        utc_year_range("pickup_datetime", year)
        & (F.col("trip_distance") > 0)
        & per_mile.between(2, 10)
        & (seconds > 0)
    )
    rows = rides.where(ok).select(
        F.hour("pickup_datetime").cast("long").alias("hour"),
        (F.col("trip_distance") / seconds).alias("pace"),
    )
    return (rows.groupBy("hour").agg(round_half_away(F.avg("pace") * 3600, 1).alias("speed")).orderBy("hour"))


def fare_rows(rides: DataFrame, bucket: int) -> DataFrame:
    """Training rows of the raw-coordinate fare model for one hash bucket."""
    cal = calendar_features("pickup_datetime", DAY_NAMES_LONG)
    rows = rides.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & (pickup_bucket() == bucket))
    return rows.select(
        (F.col("tolls_amount") + F.col("fare_amount")).alias("total_fare"),
        cal["dayofweek"].alias("dayofweek"),
        cal["hourofday"].alias("hourofday"),
        F.col("pickup_longitude").alias("pickuplon"),
        F.col("pickup_latitude").alias("pickuplat"),
        F.col("dropoff_longitude").alias("dropofflon"),
        F.col("dropoff_latitude").alias("dropofflat"),
        F.col("passenger_count").alias("passengers"),
    )


def fare_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Fare training rows: total fare, weekday name, hour, both ends' coordinates, passengers."""
    return fare_rows(_rides(Job(spark, base)), TRAIN_BUCKET)


def train_fare_model(job: Job) -> M.Model:
    return M.fit(fare_rows(_rides(job), TRAIN_BUCKET), "total_fare", M.LINEAR, FARE_MODEL)


def fare_model(job: Job) -> M.Model:
    return job.model(FARE_MODEL, lambda: train_fare_model(job))


def fare_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the raw-coordinate fare regression; return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_fare_model(job)))


def _rmse_frame(spark: SparkSession, value: float | None) -> DataFrame:
    return spark.createDataFrame([(value,)], "rmse double")


def fare_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Root mean squared error of the stored raw-coordinate model on the evaluation bucket."""
    job = Job(spark, base)
    values = MET.regression_summary(fare_model(job), fare_rows(_rides(job), EVAL_BUCKET), median=None)
    return _rmse_frame(spark, MET.rmse(values))


def fare_predict(spark: SparkSession, base: str) -> DataFrame:
    """The evaluation bucket scored by the stored raw-coordinate model."""
    job = Job(spark, base)
    return M.predict(fare_model(job), fare_rows(_rides(job), EVAL_BUCKET))


def in_fare_range() -> Column:
    return (F.col("trip_distance") > 0) & F.col("fare_amount").between(*FARE_RANGE)


def in_city_box() -> Column:
    return within_box(LONGITUDES, LATITUDES, CITY_LONGITUDE, CITY_LATITUDE)


def fare_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of fares in [6, 200] on rides with distance."""
    return column_profile(_rides(Job(spark, base)).where(in_fare_range()), "fare_amount")


def fare_profile_in_box(spark: SparkSession, base: str) -> DataFrame:
    """The fare profile over rides whose both ends lie strictly inside the city box."""
    return column_profile(_rides(Job(spark, base)).where(in_fare_range() & in_city_box()), "fare_amount")


def distance_rows(rides: DataFrame, bucket: int | None = None, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Rows of the distance fare model: in-range, in-box rides, of one bucket if given; ``keep`` columns pass through."""
    cal = calendar_features("pickup_datetime", DAY_NAMES_LONG)
    dist = distance_features("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    rows = rides.where(in_fare_range() & in_city_box())
    if bucket is not None:
        rows = rows.where(pickup_bucket() == bucket)
    return rows.select(
        *keep,
        (F.col("tolls_amount") + F.col("fare_amount")).alias("total_fare"),
        cal["dayofweek"].alias("dayofweek"),
        cal["hourofday"].alias("hourofday"),
        dist["dist"].alias("dist"),
        dist["longitude"].alias("longitude"),
        dist["latitude"].alias("latitude"),
        F.col("passenger_count").alias("passengers"),
    )


def train_distance_model(job: Job) -> M.Model:
    return M.fit(distance_rows(_rides(job), TRAIN_BUCKET), "total_fare", M.LINEAR, FARE_DISTANCE_MODEL)


def distance_model(job: Job) -> M.Model:
    return job.model(FARE_DISTANCE_MODEL, lambda: train_distance_model(job))


def fare_distance_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the distance fare regression on in-box rides; return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_distance_model(job)))


def _distance_rmse(job: Job) -> dict:
    return MET.regression_summary(distance_model(job), distance_rows(_rides(job), EVAL_BUCKET), median=None)


def fare_distance_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Root mean squared error of the stored distance model on in-box rides of the evaluation bucket."""
    return _rmse_frame(spark, MET.rmse(_distance_rmse(Job(spark, base))))


def fare_model_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Filter to the city box, split by hashed pick-up time, train and store the
    distance model, and report rows used and its error."""
    job = Job(spark, base, store)
    model = job.save(train_distance_model(job))
    values = MET.regression_summary(model, distance_rows(_rides(job), EVAL_BUCKET), median=None)
    return spark.createDataFrame(
        [(model.params["rows"], values["rows"], MET.rmse(values))], "train_rows long, eval_rows long, rmse double"
    )


def fare_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Error of the distance fare model in each month when fitted on all earlier rides, beside that of their mean fare.

    The rides are read once, for one small matrix of sums per month. Adding up
    the earlier months' matrices gives each fit, and the month's own one its error.
    """
    day = F.dayofweek("pickup_datetime")
    rides = _rides(Job(spark, base))
    rows = distance_rows(rides, keep=(F.trunc("pickup_datetime", "month").alias("month"), day.alias("day")))
    missing = F.col("passengers").isNull().cast("int")
    columns = [F.lit(1), *[(F.col("day") == d).cast("int") for d in range(1, 8)], F.col("hourofday"), F.col("dist"), F.col("longitude"),
               F.col("latitude"), F.coalesce("passengers", F.lit(0)), missing, F.col("total_fare")]
    passengers, unknown = len(columns) - 3, len(columns) - 2
    months = NE.product_sums(rows, "month", columns)
    found, earlier = [], None
    for month in sorted(months):
        own = months[month]
        if earlier is not None:
            known = earlier[0, 0] - earlier[0, unknown]
            fill = earlier[0, passengers] / known if known else 0.0
            train, test = (NE.filled(sums, passengers, unknown, fill) for sums in (earlier, own))
            error = (NE.squared_error(test, NE.fitted(train, M.LINEAR_REG)) / float(test[0, 0])) ** 0.5
            mean = np.zeros(len(train) - 1)
            mean[0] = train[0, -1] / train[0, 0]
            constant = (NE.squared_error(test, mean) / float(test[0, 0])) ** 0.5
            found.append((month, int(train[0, 0]), int(test[0, 0]), error, constant, 1 - error / constant if constant else None))
        earlier = own if earlier is None else earlier + own
    return spark.createDataFrame(
        found, "month date, train_rows long, test_rows long, rmse double, baseline_rmse double, gain double")


# ---------------------------------------------------------------------------
# data quality
# ---------------------------------------------------------------------------

def ride_rules() -> list[tuple[str, Column]]:
    """(rule name, test a valid ride passes), in checking order."""
    return [
        ("dropoff_not_after_pickup", F.col("dropoff_datetime") > F.col("pickup_datetime")),
        ("distance_not_positive", F.col("trip_distance") > 0),
        ("fare_not_positive", F.col("fare_amount") > 0),
        ("outside_box", in_city_box()),
    ]


def rides_quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rides counted under the first validity rule they fail, or 'valid', with shares."""
    job = Job(spark, base)
    # one scan, reduced map-side to one row per rule
    ruled = _rides(job).select(F.coalesce(first_failed_rule(ride_rules()), F.lit("valid")).alias("rule"))
    counts = ruled.groupBy("rule").agg(F.count(F.lit(1)).alias("rides"))
    names = spark.createDataFrame([(r, i) for i, r in enumerate(RULES + ["valid"])], "rule string, pos int")
    # the total runs over the five rule rows only
    every = Window.partitionBy()
    out = names.join(counts, "rule", "left").select(
        "rule", "pos", F.coalesce(F.col("rides"), F.lit(0)).alias("rides")
    )
    return out.select(
        "rule", "rides", F.try_divide(F.col("rides").cast("double"), F.sum("rides").over(every)).alias("share")
    ).orderBy("pos").drop("pos")


def rides_load(
    spark: SparkSession, base: str, files_per_month: int | None = None, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Load rides into a clean table partitioned by pick-up month.

    Invalid rides go to the ``rides_quarantine`` table with the first failed
    rule; exact repeats among valid rides are kept once; ``duration_seconds``
    is added.  A rerun replaces both tables.  A month is spread over one
    writing task per ``rows_per_file`` rides, or over ``files_per_month``.
    """
    job = Job(spark, base)
    rides = _rides(job)
    valid, bad = split_valid(rides, ride_rules(), "rule")
    timed = valid.select(
        "*",
        whole_seconds("pickup_datetime", "dropoff_datetime").alias("duration_seconds"),
        F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"),
    )
    clean = distinct_for_layout(timed, "pickup_month", ["pickup_datetime", "vendor_id"],
                                rows_per_file, files_per_month)
    job.store.write_table(bad, "rides_quarantine")
    job.store.write_table(clean, "rides", partition_by=["pickup_month"], inputs=job.inputs(["taxi_rides"]))
    return job.store.read_table("rides", clean.schema).select(*rides.columns, "duration_seconds")


def clean_rides(spark: SparkSession, base: str) -> DataFrame:
    """The clean ride table, loaded first unless it was made from the current files."""
    job = Job(spark, base)
    return job.store.read_table("rides") if job.is_fresh("rides") else rides_load(spark, base)


def route_fares(spark: SparkSession, base: str) -> DataFrame:
    """What a ride costs and how long it takes between two squares of a hundredth of a degree, in that direction.

    All shares are exact and interpolated. Fares are whole cents and times whole seconds, so a task
    holds the distinct values of a route, not its rides.
    """
    ends = {"pickup_lon": "pickup_longitude", "pickup_lat": "pickup_latitude", "dropoff_lon": "dropoff_longitude", "dropoff_lat": "dropoff_latitude"}
    rides = clean_rides(spark, base).select(
        *[F.floor(F.col(c) * 100).cast("long").alias(name) for name, c in ends.items()],
        (F.col("tolls_amount") + F.col("fare_amount")).alias("fare"), "duration_seconds")
    routes = rides.groupBy(*ends).agg(
        F.count(F.lit(1)).alias("rides"), F.percentile("fare", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("fares"),
        F.percentile("duration_seconds", 0.5).alias("seconds"))
    return routes.select(*ends, "rides", *[F.col("fares")[k].alias(f"{name}_fare") for k, name in enumerate(("low", "median", "high"))],
                         (F.col("seconds") / 60).alias("median_minutes"))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB, over views named after the tables) for the
# relational jobs above; the tests compare each job with its statement
# ---------------------------------------------------------------------------

RIDES_PER_MONTH_SQL = """
SELECT date_trunc('month', timezone('UTC', pickup_datetime)) AS month, COUNT(*) AS trips
FROM taxi_rides GROUP BY 1 ORDER BY 1
"""

SPEED_BY_HOUR_SQL = """
WITH r AS (
  SELECT timezone('UTC', pickup_datetime) AS pickup, trip_distance,
         FLOOR(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS seconds
  FROM taxi_rides
  WHERE trip_distance > 0 AND fare_amount / trip_distance BETWEEN 2 AND 10
    AND dropoff_datetime > pickup_datetime)
SELECT CAST(hour(pickup) AS BIGINT) AS hour, ROUND(AVG(trip_distance / seconds) * 3600, 1) AS speed
FROM r
WHERE year(pickup) = 2015 AND seconds > 0
GROUP BY 1 ORDER BY 1
"""

FARE_TRAINING_SET_SQL = """
SELECT tolls_amount + fare_amount AS total_fare,
       ['Sun', 'Mon', 'Tues', 'Wed', 'Thurs', 'Fri', 'Sat'][dayofweek(timezone('UTC', pickup_datetime)) + 1]
         AS dayofweek,
       CAST(hour(timezone('UTC', pickup_datetime)) AS BIGINT) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       passenger_count AS passengers
FROM taxi_rides
WHERE trip_distance > 0 AND fare_amount > 0
  AND CAST('0x' || substr(md5(strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S')), 1, 15) AS BIGINT)
      % 1000 = 1
"""

FARE_PROFILE_SQL = """
SELECT COUNT(fare_amount) AS num_fares, MIN(fare_amount) AS low_fare, MAX(fare_amount) AS high_fare,
       AVG(fare_amount) AS avg_fare, STDDEV_SAMP(fare_amount) AS stddev
FROM taxi_rides
WHERE trip_distance > 0 AND fare_amount BETWEEN 6 AND 200
"""

FARE_PROFILE_IN_BOX_SQL = """
SELECT COUNT(fare_amount) AS num_fares, MIN(fare_amount) AS low_fare, MAX(fare_amount) AS high_fare,
       AVG(fare_amount) AS avg_fare, STDDEV_SAMP(fare_amount) AS stddev
FROM taxi_rides
WHERE trip_distance > 0 AND fare_amount BETWEEN 6 AND 200
  AND pickup_longitude > -75 AND pickup_longitude < -73 AND dropoff_longitude > -75 AND dropoff_longitude < -73
  AND pickup_latitude > 40 AND pickup_latitude < 42 AND dropoff_latitude > 40 AND dropoff_latitude < 42
"""

RIDES_LOAD_SQL = """
SELECT DISTINCT *,
       CAST(FLOOR(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS BIGINT) AS duration_seconds
FROM taxi_rides
WHERE (dropoff_datetime > pickup_datetime) IS TRUE
  AND (trip_distance > 0) IS TRUE
  AND (fare_amount > 0) IS TRUE
  AND (pickup_longitude > -75 AND pickup_longitude < -73 AND dropoff_longitude > -75
       AND dropoff_longitude < -73 AND pickup_latitude > 40 AND pickup_latitude < 42
       AND dropoff_latitude > 40 AND dropoff_latitude < 42) IS TRUE
"""

RIDES_QUARANTINE_REPORT_SQL = """
WITH ruled AS (
  SELECT CASE
    WHEN NOT (dropoff_datetime > pickup_datetime) THEN 'dropoff_not_after_pickup'
    WHEN NOT (trip_distance > 0) THEN 'distance_not_positive'
    WHEN NOT (fare_amount > 0) THEN 'fare_not_positive'
    WHEN NOT (pickup_longitude > -75 AND pickup_longitude < -73 AND dropoff_longitude > -75
              AND dropoff_longitude < -73 AND pickup_latitude > 40 AND pickup_latitude < 42
              AND dropoff_latitude > 40 AND dropoff_latitude < 42) THEN 'outside_box'
    ELSE 'valid' END AS rule
  FROM taxi_rides),
names(rule, pos) AS (VALUES ('dropoff_not_after_pickup', 0), ('distance_not_positive', 1),
                            ('fare_not_positive', 2), ('outside_box', 3), ('valid', 4)),
counts AS (SELECT rule, COUNT(*) AS rides FROM ruled GROUP BY rule)
SELECT n.rule, COALESCE(c.rides, 0) AS rides,
       COALESCE(c.rides, 0) / (SELECT COUNT(*) FROM taxi_rides) AS share
FROM names n LEFT JOIN counts c USING (rule)
ORDER BY n.pos
"""

ROUTE_FARES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM taxi_rides
  WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0 AND fare_amount > 0
    AND pickup_longitude > -75 AND pickup_longitude < -73 AND dropoff_longitude > -75 AND dropoff_longitude < -73
    AND pickup_latitude > 40 AND pickup_latitude < 42 AND dropoff_latitude > 40 AND dropoff_latitude < 42)
SELECT floor(pickup_longitude * 100), floor(pickup_latitude * 100), floor(dropoff_longitude * 100), floor(dropoff_latitude * 100), COUNT(*),
       quantile_cont(tolls_amount + fare_amount, 0.1), quantile_cont(tolls_amount + fare_amount, 0.5),
       quantile_cont(tolls_amount + fare_amount, 0.9), quantile_cont(floor(epoch(dropoff_datetime) - epoch(pickup_datetime)), 0.5) / 60
FROM r GROUP BY 1, 2, 3, 4
"""
