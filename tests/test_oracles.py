"""Every relational job equals its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from tabula.plans import audience, bikes, relational, taxi, tournament, web
from tabula.plans.oracles import ORACLES
from tests.conftest import dataset, duck, same_rows

JOBS = {
    "conversion_rate": web.conversion_rate,
    "top_products": web.top_products,
    "hits_flatten": web.hits_flatten,
    "sessions_per_shard": web.sessions_per_shard,
    "visitor_labels": web.visitor_labels,
    "return_buyers": web.return_buyers,
    "first_visit_features": web.first_visit_features,
    "ecommerce_progress": web.ecommerce_progress,
    "rides_per_month": taxi.rides_per_month,
    "speed_by_hour": taxi.speed_by_hour,
    "fare_training_set": taxi.fare_training_set,
    "fare_profile": taxi.fare_profile,
    "fare_profile_in_box": taxi.fare_profile_in_box,
    "rides_quarantine_report": taxi.rides_quarantine_report,
    "rides_load": taxi.rides_load,
    "games_per_season": tournament.games_per_season,
    "team_game_rows": tournament.team_game_rows,
    "matchup_training_set": tournament.matchup_training_set,
    "top_seeds": tournament.top_seeds,
    "all_matchups": tournament.all_matchups,
    "bracket_features": tournament.bracket_features,
    "team_stats_check": tournament.team_stats_check,
    "busiest_station": bikes.busiest_station,
    "bike_trips_load": bikes.bike_trips_load,
    "table_scan": relational.table_scan,
    "trips_at_known_stations": relational.trips_at_known_stations,
    "sharded_scan": relational.sharded_scan,
    "shard_range_scan": relational.shard_range_scan,
    "products_bought_together": audience.products_bought_together,
    "cart_outcomes": audience.cart_outcomes,
    "route_fares": taxi.route_fares,
    "bike_relocations": bikes.bike_relocations,
    "purchase_attribution": audience.purchase_attribution,
    "visitor_retention": audience.visitor_retention,
    "feature_drift": audience.feature_drift,
    "station_stock": bikes.station_stock,
}

ORDERED = {"rides_per_month", "speed_by_hour", "games_per_season", "sessions_per_shard", "top_products",
           "rides_quarantine_report", "return_buyers", "sharded_scan"}
DATASETS = ["sf0.01", "odd"]


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", DATASETS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    base = dataset(folder)
    if not os.path.exists(base):
        pytest.skip(f"no {folder} tables")
    if name == "bracket_features" and folder == "odd":
        # the odd tables hold an entrant with two 2018 records: the job must refuse
        with pytest.raises(ValueError, match="several statistics records"):
            JOBS[name](spark, base)
        return
    got = JOBS[name](spark, base)
    expected = duck(base).execute(ORACLES[name]).fetchall()
    actual = got.collect()
    assert same_rows(actual, expected, ordered=name in ORDERED), (
        f"{name}: {len(actual)} rows vs {len(expected)}; first {actual[:3]} vs {expected[:3]}"
    )
