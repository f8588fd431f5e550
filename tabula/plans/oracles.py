"""Reference SQL of the relational jobs, by job function name (DuckDB dialect).

Each statement reads views named after the input tables and states what its
job returns; the tests compare the Spark job with it.
"""

from tabula.plans import audience, bikes, relational, taxi, tournament, web

ORACLES: dict[str, str] = {
    "conversion_rate": web.CONVERSION_RATE_SQL,
    "top_products": web.TOP_PRODUCTS_SQL,
    "hits_flatten": web.HITS_FLATTEN_SQL,
    "sessions_per_shard": web.SESSIONS_PER_SHARD_SQL,
    "visitor_labels": web.VISITOR_LABELS_SQL,
    "return_buyers": web.RETURN_BUYERS_SQL,
    "first_visit_features": web.FIRST_VISIT_FEATURES_SQL,
    "ecommerce_progress": web.ECOMMERCE_PROGRESS_SQL,
    "rides_per_month": taxi.RIDES_PER_MONTH_SQL,
    "speed_by_hour": taxi.SPEED_BY_HOUR_SQL,
    "fare_training_set": taxi.FARE_TRAINING_SET_SQL,
    "fare_profile": taxi.FARE_PROFILE_SQL,
    "fare_profile_in_box": taxi.FARE_PROFILE_IN_BOX_SQL,
    "rides_quarantine_report": taxi.RIDES_QUARANTINE_REPORT_SQL,
    "rides_load": taxi.RIDES_LOAD_SQL,
    "games_per_season": tournament.GAMES_PER_SEASON_SQL,
    "team_game_rows": tournament.TEAM_GAME_ROWS_SQL,
    "matchup_training_set": tournament.MATCHUP_TRAINING_SET_SQL,
    "top_seeds": tournament.TOP_SEEDS_SQL,
    "all_matchups": tournament.ALL_MATCHUPS_SQL,
    "bracket_features": tournament.BRACKET_FEATURES_SQL,
    "team_stats_check": tournament.TEAM_STATS_CHECK_SQL,
    "busiest_station": bikes.BUSIEST_STATION_SQL,
    "bike_trips_load": bikes.BIKE_TRIPS_LOAD_SQL,
    "table_scan": relational.TABLE_SCAN_SQL,
    "trips_at_known_stations": relational.TRIPS_AT_KNOWN_STATIONS_SQL,
    "sharded_scan": relational.SHARDED_SCAN_SQL,
    "shard_range_scan": relational.SHARD_RANGE_SCAN_SQL,
    "products_bought_together": audience.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "cart_outcomes": audience.CART_OUTCOMES_SQL,
    "route_fares": taxi.ROUTE_FARES_SQL,
    "bike_relocations": bikes.BIKE_RELOCATIONS_SQL,
    "purchase_attribution": audience.PURCHASE_ATTRIBUTION_SQL,
    "visitor_retention": audience.VISITOR_RETENTION_SQL,
    "feature_drift": audience.FEATURE_DRIFT_SQL,
    "station_stock": bikes.STATION_STOCK_SQL,
}
