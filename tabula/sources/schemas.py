"""Declared schemas of the input tables.

Reading with a declared schema skips inference, keeps ``table_suffix`` and
``date`` as text (shard names such as '20170631' are not dates), and fails
loudly if a file drifts from the expected layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT = _struct(
    ("productSKU", S), ("v2ProductName", S), ("v2ProductCategory", S),
    ("productQuantity", L), ("productPrice", L), ("productRevenue", L),
    ("localProductRevenue", L),
)

HIT = _struct(
    ("hitNumber", L), ("time", L), ("hour", L), ("type", S),
    ("page", _struct(("pagePath", S), ("pageTitle", S))),
    ("eCommerceAction", _struct(("action_type", S), ("step", L))),
    ("product", T.ArrayType(PRODUCT, True)),
)

WEB_SESSIONS = _struct(
    ("fullVisitorId", S), ("visitId", L), ("visitNumber", L), ("visitStartTime", L),
    ("date", S), ("table_suffix", S), ("channelGrouping", S),
    ("totals", _struct(
        ("visits", L), ("hits", L), ("pageviews", L), ("timeOnSite", L), ("bounces", L),
        ("transactions", L), ("transactionRevenue", L), ("newVisits", L),
        ("totalTransactionRevenue", L),
    )),
    ("trafficSource", _struct(("source", S), ("medium", S), ("campaign", S), ("keyword", S))),
    ("device", _struct(("browser", S), ("operatingSystem", S), ("isMobile", B), ("deviceCategory", S))),
    ("geoNetwork", _struct(("continent", S), ("country", S), ("city", S))),
    ("hits", T.ArrayType(HIT, True)),
)

TAXI_RIDES = _struct(
    ("vendor_id", S), ("pickup_datetime", TS), ("dropoff_datetime", TS), ("passenger_count", L),
    ("trip_distance", D), ("pickup_longitude", D), ("pickup_latitude", D), ("rate_code", L),
    ("store_and_fwd_flag", S), ("dropoff_longitude", D), ("dropoff_latitude", D),
    ("payment_type", S), ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
    ("tolls_amount", D), ("total_amount", D),
)

BIKE_TRIPS = _struct(
    ("trip_id", L), ("subscriber_type", S), ("bike_id", S), ("bike_type", S), ("start_time", TS),
    ("start_station_id", L), ("start_station_name", S), ("end_station_id", L),
    ("end_station_name", S), ("duration_minutes", L),
)

BIKE_STATIONS = _struct(
    ("station_id", L), ("name", S), ("status", S), ("address", S), ("alternate_name", S),
    ("number_of_docks", L), ("council_district", L), ("modified_date", TS),
)

_SIDE = [("seed", S), ("region", S), ("market", S), ("name", S), ("alias", S), ("team_id", S),
         ("school_ncaa", S), ("code_ncaa", S), ("pts", L)]

TOURNEY_GAMES = _struct(
    ("season", L), ("round", L), ("days_from_epoch", L), ("game_date", DATE), ("day", S),
    *[("win_" + n, t) for n, t in _SIDE],
    *[("lose_" + n, t) for n, t in _SIDE],
    ("num_ot", L),
)

TOURNEY_RESULTS = _struct(
    ("game_id", S), ("season", L), ("round", L), ("game_date", DATE), ("label", S), ("seed", S),
    ("school_ncaa", S), ("points", L), ("opponent_seed", S), ("opponent_school_ncaa", S),
    ("opponent_points", L),
)

TEAM_STATS = _struct(
    ("season", L), ("team_id", S), ("team", S), ("conf_name", S), ("poss_40min", D),
    ("pace_rank", L), ("pace_rating", D), ("pts_100poss", D), ("efficiency_rank", L),
    ("efficiency_rating", D),
)

TOURNEY_SEEDS = _struct(("school_ncaa", S), ("seed", L), ("region", S))

SCHEMAS: dict[str, T.StructType] = {
    "web_sessions": WEB_SESSIONS,
    "taxi_rides": TAXI_RIDES,
    "bike_trips": BIKE_TRIPS,
    "bike_stations": BIKE_STATIONS,
    "tourney_games": TOURNEY_GAMES,
    "tourney_results": TOURNEY_RESULTS,
    "team_stats": TEAM_STATS,
    "tourney_seeds": TOURNEY_SEEDS,
}
