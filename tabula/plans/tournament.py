"""Jobs over college tournament games: mirrored match-ups, seed and statistics
classifiers, back-tests of the latest season, and next-season bracket predictions.

Each game is seen from both sides ('win' and 'loss' rows).  Hold-outs and
splits keep both mirrored rows of a game together, keyed on the season and
the unordered pair of schools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.columns import hash_bucket
from tabula.operators import analysis as A
from tabula.operators import metrics as MET
from tabula.operators import model as M
from tabula.operators.prep import all_pairs, hash_split, mirror_outcomes, pair_features
from tabula.plans.common import Job
from tabula.sources.store import Store

SEED_MODEL = "seed_model"
STATS_MODEL = "stats_model"
LATEST_SEASON = 2018
NEXT_SEASON = 2019
HOLDOUT_SHARE = 0.2

SHARED = ["season", "round", "days_from_epoch", "game_date", "day"]
PAIRED = ["seed", "market", "name", "alias", "school_ncaa"]
MEASURES = ["pace_rank", "poss_40min", "pace_rating", "efficiency_rank", "pts_100poss", "efficiency_rating"]
# Differences are opponent minus team: (output name, measure).
DIFFERENCES = [
    ("pace_rank_diff", "pace_rank"),
    ("pace_stat_diff", "poss_40min"),
    ("pace_rating_diff", "pace_rating"),
    ("eff_rank_diff", "efficiency_rank"),
    ("eff_stat_diff", "pts_100poss"),
    ("eff_rating_diff", "efficiency_rating"),
]
MATCHUP_COLUMNS = (
    ["season", "label", "seed", "school_ncaa"] + MEASURES + ["opponent_seed", "opponent_school_ncaa"]
    + ["opp_" + m for m in MEASURES] + [d for d, _ in DIFFERENCES]
)
SEED_FEATURES = [
    M.Feature("season", M.NUMERIC), M.Feature("seed", M.CATEGORY), M.Feature("school_ncaa", M.CATEGORY),
    M.Feature("opponent_seed", M.CATEGORY), M.Feature("opponent_school_ncaa", M.CATEGORY),
]
STATS_FEATURES = [M.Feature(c, M.NUMERIC) for c in
                  ["season"] + MEASURES + ["opp_" + m for m in MEASURES] + [d for d, _ in DIFFERENCES]]


def games_per_season(spark: SparkSession, base: str) -> DataFrame:
    """Tournament games per season, in season order."""
    games = Job(spark, base).table("tourney_games")
    return games.groupBy("season").agg(F.count(F.lit(1)).alias("games_per_tournament")).orderBy("season")


def mirrored_games(games: DataFrame) -> DataFrame:
    """Each game as a 'win' row and a 'loss' row, seen from each team."""
    return mirror_outcomes(games, SHARED, PAIRED)


def team_game_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every game turned into a win row and a loss row, each against its opponent."""
    return mirrored_games(Job(spark, base).table("tourney_games"))


def game_key() -> Column:
    """Season and unordered pair of schools: equal for both mirrored rows of a game."""
    a, b = F.col("school_ncaa"), F.col("opponent_school_ncaa")
    return F.concat_ws("|", F.col("season").cast("string"), F.least(a, b), F.greatest(a, b))


def fit_with_holdout(rows: DataFrame, features: list[M.Feature], name: str) -> M.Model:
    """Fit a classifier of ``label`` on all games, with the metrics that the same fit on
    about 80% of them reaches on the other 20%.  Both rows of a game share a side."""
    holdout_buckets = list(range(int(HOLDOUT_SHARE * 10)))
    keyed = rows.withColumn("__game", game_key())
    held = hash_split(keyed, "__game", 10, holdout_buckets)
    train = keyed.where(~hash_bucket("__game", 10).isin(holdout_buckets))
    model = M.fit(train.drop("__game"), "label", M.LOGISTIC, name, features=features)
    values = MET.classifier_summary(model, held.drop("__game"))
    whole = M.fit(rows, "label", M.LOGISTIC, name, features=features)
    whole.metrics = {k: values[k] for k in MET.CLASSIFIER_COLUMNS}
    return whole


# ---------------------------------------------------------------------------
# seed model
# ---------------------------------------------------------------------------

def train_seed_model(job: Job) -> M.Model:
    rows = mirrored_games(job.table("tourney_games")).where(F.col("season") <= LATEST_SEASON - 1)
    return fit_with_holdout(rows, SEED_FEATURES, SEED_MODEL)


def seed_model(job: Job) -> M.Model:
    return job.model(SEED_MODEL, lambda: train_seed_model(job))


def seed_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit the win/loss classifier on season, seeds and school names of past
    tournaments, store it with hold-out metrics, and return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_seed_model(job)))


def _stored_metrics(spark: SparkSession, model: M.Model) -> DataFrame:
    return MET.metrics_frame(spark, model.metrics or {}, MET.CLASSIFIER_COLUMNS)


def seed_eval(spark: SparkSession, base: str) -> DataFrame:
    """The seed model's hold-out metrics, stored with it at fit time."""
    return _stored_metrics(spark, seed_model(Job(spark, base)))


def seed_predictions(job: Job, anew: bool = False) -> DataFrame:
    """The stored seed predictions, brought up to date if their inputs have changed."""
    model = seed_model(job)
    return job.scored("seed_predictions", SEED_MODEL, ["tourney_results"], lambda: M.predict(model, job.table("tourney_results")), anew)


def seed_predict(spark: SparkSession, base: str) -> DataFrame:
    """Score every team-game of the latest season with the seed model and
    store the predictions table."""
    return seed_predictions(Job(spark, base), anew=True)


def seed_misses(spark: SparkSession, base: str) -> DataFrame:
    """Stored seed predictions whose predicted label differs from the actual one."""
    return A.misclassified(seed_predictions(Job(spark, base)))


def seed_confident_misses(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Wrong seed-model calls whose probability entry exceeds ``threshold``."""
    entries = A.probability_entries(seed_predictions(Job(spark, base)))
    wrong = entries.where((F.col("predicted_label") != F.col("label")) & (F.col("entry_prob") > threshold))
    return wrong.select(
        F.col("entry_label").alias("predicted_label"),
        F.col("entry_prob").alias("confidence"),
        F.col("label").alias("correct_label"),
        "game_date", "round", "seed", "school_ncaa", "points",
        "opponent_seed", "opponent_school_ncaa", "opponent_points",
    )


# ---------------------------------------------------------------------------
# statistics model
# ---------------------------------------------------------------------------

def with_differences(df: DataFrame) -> DataFrame:
    return df.select("*", *[(F.col("opp_" + m) - F.col(m)).alias(d) for d, m in DIFFERENCES])


def matchup_rows(job: Job) -> DataFrame:
    """Mirrored games since 2014 and the latest results, both sides joined to
    their season statistics, with opponent-minus-team differences."""
    keys = ["season", "label", "seed", "school_ncaa", "opponent_seed", "opponent_school_ncaa"]
    games = mirrored_games(job.table("tourney_games")).where(F.col("season") >= 2014).select(*keys)
    results = job.table("tourney_results").select(*keys)
    pairs = games.unionByName(results)
    stats = job.table("team_stats")
    joined = pair_features(pairs, stats, "school_ncaa", "opponent_school_ncaa", "team", "season", MEASURES)
    return with_differences(joined).select(*MATCHUP_COLUMNS)


def matchup_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the match-up table."""
    job = Job(spark, base)
    job.store.write_table(matchup_rows(job), "matchup_features")
    return job.store.read_table("matchup_features")


def train_stats_model(job: Job) -> M.Model:
    rows = matchup_rows(job).where(F.col("season").between(2014, LATEST_SEASON - 1))
    return fit_with_holdout(rows, STATS_FEATURES, STATS_MODEL)


def stats_model(job: Job) -> M.Model:
    return job.model(STATS_MODEL, lambda: train_stats_model(job))


def stats_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit the win/loss classifier on pace and efficiency statistics of both
    sides and their differences (2014-2017), store it with its fill values
    and hold-out metrics, and return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_stats_model(job)))


def stats_eval(spark: SparkSession, base: str) -> DataFrame:
    """The statistics model's hold-out metrics, stored with it at fit time."""
    return _stored_metrics(spark, stats_model(Job(spark, base)))


def stats_weights(spark: SparkSession, base: str) -> DataFrame:
    """The statistics model's weights, largest magnitude first."""
    job = Job(spark, base)
    return job.weights(stats_model(job)).orderBy(F.abs("weight").desc(), "feature")


def stats_predictions(job: Job, anew: bool = False) -> DataFrame:
    """The stored statistics-model predictions, brought up to date if their inputs have changed."""
    model = stats_model(job)
    return job.scored("stats_predictions", STATS_MODEL, ["team_stats", "tourney_games", "tourney_results"],
                      lambda: M.predict(model, matchup_rows(job).where(F.col("season") == LATEST_SEASON)), anew)


def stats_predict(spark: SparkSession, base: str) -> DataFrame:
    """Score the latest season's match-up rows with the statistics model and store them."""
    return stats_predictions(Job(spark, base), anew=True)


def stats_misses(spark: SparkSession, base: str) -> DataFrame:
    """Stored statistics-model predictions whose predicted label differs from the actual one."""
    return A.misclassified(stats_predictions(Job(spark, base)))


NARRATIVE_COLUMNS = ["season", "seed", "school_ncaa", "pace_rank", "efficiency_rank", "opponent_seed",
                     "opponent_school_ncaa", "opp_pace_rank", "opp_efficiency_rank"]


def upset_narratives(spark: SparkSession, base: str, threshold: float = 0.75) -> DataFrame:
    """Wrong statistics-model calls made with more than ``threshold`` probability,
    each told as a sentence, most confident first."""
    entries = A.probability_entries(stats_predictions(Job(spark, base)))
    wrong = entries.where((F.col("predicted_label") != F.col("label")) & (F.col("entry_prob") > threshold))
    narrative = F.concat(
        F.col("school_ncaa"), F.lit(" was predicted to "),
        F.when(F.col("predicted_label") == "loss", "lose").otherwise("win"), F.lit(" "),
        A.whole_percent("entry_prob"), F.lit("% but "),
        F.when(F.col("label") == "loss", "lost").otherwise("won"),
    )
    return wrong.orderBy(F.col("entry_prob").desc(), "school_ncaa", "opponent_school_ncaa").select(
        narrative.alias("narrative"), "predicted_label", "label",
        F.round("entry_prob", 2).alias("probability"), *NARRATIVE_COLUMNS,
    )


def called_upsets(spark: SparkSession, base: str, threshold: float = 0.55, gap: int = 2) -> DataFrame:
    """Correctly predicted losses to an opponent seeded more than ``gap``
    places worse, with at least ``threshold`` probability, widest gap first."""
    entries = A.probability_entries(stats_predictions(Job(spark, base)))
    seed_diff = (F.col("opponent_seed").try_cast("long") - F.col("seed").try_cast("long"))
    right = entries.where(
        (F.col("predicted_label") == "loss") & (F.col("label") == "loss")
        & (F.col("entry_prob") >= threshold) & (seed_diff > gap)
    )
    narrative = F.concat(
        F.col("opponent_school_ncaa"), F.lit(" ("), F.col("opponent_seed"), F.lit(") was "),
        A.whole_percent("entry_prob"), F.lit("% predicted to upset "), F.col("school_ncaa"),
        F.lit(" ("), F.col("seed"), F.lit(") and did!"),
    )
    return right.orderBy(seed_diff.desc(), F.col("entry_prob").desc(), "school_ncaa").select(
        narrative.alias("narrative"), "predicted_label", "label",
        F.round("entry_prob", 2).alias("probability"), *NARRATIVE_COLUMNS, seed_diff.alias("seed_diff"),
    )


# ---------------------------------------------------------------------------
# next tournament
# ---------------------------------------------------------------------------

def top_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Entrants of the next tournament holding a number-one seed."""
    return Job(spark, base).table("tourney_seeds").where(F.col("seed") == 1)


def matchups_of(seeds: DataFrame) -> DataFrame:
    pairs = all_pairs(seeds, "school_ncaa", ["school_ncaa", "seed"], "team_", "opp_")
    return pairs.select(
        F.lit(None).cast("string").alias("label"),
        "team_school_ncaa", "team_seed", "opp_school_ncaa", "opp_seed",
    )


def all_matchups(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pairing of two different entrants, with an empty label."""
    return matchups_of(Job(spark, base).table("tourney_seeds"))


def bracket_rows(job: Job, stats_season: int = LATEST_SEASON, season: int = NEXT_SEASON) -> DataFrame:
    """Every next-tournament pairing with both sides' ``stats_season`` statistics,
    stamped ``season``.  Fails if an entrant has several records that season."""
    seeds = job.table("tourney_seeds")
    stats = job.table("team_stats").where(F.col("season") == stats_season)
    doubled = (stats.groupBy("team").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .join(seeds.select(F.col("school_ncaa").alias("team")), "team").select("team").take(1))
    if doubled:
        raise ValueError(f"team {doubled[0]['team']!r} has several statistics records in season {stats_season}")
    pairs = matchups_of(seeds).select(
        "label", F.lit(season).cast("long").alias("season"),
        F.col("team_seed").alias("seed"), F.col("team_school_ncaa").alias("school_ncaa"),
        F.col("opp_seed").alias("opponent_seed"), F.col("opp_school_ncaa").alias("opponent_school_ncaa"),
    )
    joined = pair_features(pairs, stats, "school_ncaa", "opponent_school_ncaa", "team", None, MEASURES)
    columns = ["label"] + [c for c in MATCHUP_COLUMNS if c != "label"]
    return with_differences(joined).select(*columns)


def bracket_features(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the match-up features of every next-tournament pairing."""
    job = Job(spark, base)
    job.store.write_table(bracket_rows(job), "bracket_features")
    return job.store.read_table("bracket_features")


def bracket_predictions(job: Job, anew: bool = False) -> DataFrame:
    """The stored predictions of all next-tournament pairings, brought up to date if their inputs have changed."""
    model = stats_model(job)

    def score() -> DataFrame:
        job.store.write_table(bracket_rows(job), "bracket_features")
        return M.predict(model, job.store.read_table("bracket_features")).select(
            "predicted_label", "predicted_label_probs", "school_ncaa", "seed", "opponent_school_ncaa", "opponent_seed", "season")

    return job.scored("bracket_predictions", STATS_MODEL, ["team_stats", "tourney_seeds"], score, anew)


def bracket_predict(spark: SparkSession, base: str) -> DataFrame:
    """Score every next-tournament pairing with the statistics model and store the predictions."""
    return bracket_predictions(Job(spark, base), anew=True)


def team_outlook(spark: SparkSession, base: str, school: str | None = None) -> DataFrame:
    """One entrant's likelier result against each possible opponent, with its
    probability; by default the first-named number-one seed."""
    job = Job(spark, base)
    if school is None:
        first = job.table("tourney_seeds").where(F.col("seed") == 1).orderBy("school_ncaa").limit(1).collect()
        school = first[0]["school_ncaa"] if first else None
    entries = A.probability_entries(bracket_predictions(job).where(F.col("school_ncaa") == F.lit(school)))
    return entries.where(F.col("entry_prob") >= 0.5).select(
        F.col("entry_label").alias("prediction"),
        F.round("entry_prob", 3).alias("confidence"),
        "school_ncaa", "seed", "opponent_school_ncaa", "opponent_seed",
    ).orderBy("seed", "opponent_seed", "opponent_school_ncaa", "prediction")


def bracket_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Build the match-up table, train the statistics model with a hold-out,
    and write bracket features and predictions for every next-tournament pairing."""
    job = Job(spark, base, store)
    job.store.write_table(matchup_rows(job), "matchup_features")
    job.save(train_stats_model(job))
    predictions = bracket_predictions(job, anew=True)
    return predictions.select(
        "school_ncaa", "opponent_school_ncaa", "season", "predicted_label",
        F.col("predicted_label_probs")[0]["prob"].alias("win_probability"),
    )


#: Seeds of a region in the order of their places; neighbours meet first.
REGION_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
ROUNDS = ("last_64", "last_32", "last_16", "last_8", "last_4", "last_2", "title")


def bracket_chances(pairs: DataFrame, rounds: tuple[str, ...] = ROUNDS) -> DataFrame:
    """Per ``team`` the chance of getting through each round of a bracket.

    ``pairs`` has every ordered pair of entrants once: ``team`` and ``opponent``, their ``place`` and
    ``opponent_place`` in the bracket, numbered from 0, and the chance ``beats``. Teams that share a place play for it in
    the first round; winners of places 2k and 2k + 1 meet next, and so on, so the places tell in which
    round a pair can meet. Each round multiplies a team's chance with that of beating whoever may come from the
    other side; a team without a possible opponent goes through.
    """
    apart = F.col("place").bitwiseXOR(F.col("opponent_place"))
    state = pairs.withColumns({
        "meets": F.when(apart == 0, 0).otherwise(F.length(F.bin(apart))), "here": F.lit(1.0), "there": F.lit(1.0)})
    by_team, by_opponent = Window.partitionBy("team"), Window.partitionBy("opponent")
    for number, name in enumerate(rounds):
        now = F.col("meets") == number
        lost = F.sum(F.when(now, F.col("there") * (1 - F.col("beats"))).otherwise(0.0)).over(by_team)
        lost_there = F.sum(F.when(now, F.col("here") * F.col("beats")).otherwise(0.0)).over(by_opponent)
        state = state.withColumns({name: F.col("here") * (1 - lost), "there": F.col("there") * (1 - lost_there)}).withColumn("here", F.col(name))
    return state.groupBy("team").agg(*[F.max(name).alias(name) for name in rounds])


def title_odds(spark: SparkSession, base: str) -> DataFrame:
    """Each entrant's chance of getting through every round of the next tournament, likeliest champion first.

    Both orders of a pair are scored, and their win chances weighed against each other. Regions meet in text order.
    """
    job = Job(spark, base)
    scored = bracket_predictions(job)
    chance = scored.select("school_ncaa", "opponent_school_ncaa", F.col("predicted_label_probs")[0]["prob"].alias("p"))
    back = chance.select(F.col("opponent_school_ncaa").alias("school_ncaa"), F.col("school_ncaa").alias("opponent_school_ncaa"), F.col("p").alias("q"))
    seeds = job.table("tourney_seeds")
    regions = Window.orderBy("region")  # one row per region
    order = seeds.select("region").distinct().withColumn("row", F.row_number().over(regions) - 1)
    place = F.col("row") * len(REGION_ORDER) + F.array_position(F.array(*map(F.lit, REGION_ORDER)), F.col("seed").cast("int")) - 1
    placed = seeds.join(order, "region").select("school_ncaa", place.cast("long").alias("place"))
    pairs = (
        chance.join(back, ["school_ncaa", "opponent_school_ncaa"]).join(placed, "school_ncaa")
        .join(placed.select(F.col("school_ncaa").alias("opponent_school_ncaa"), F.col("place").alias("opponent_place")), "opponent_school_ncaa")
        .select(F.col("school_ncaa").alias("team"), F.col("opponent_school_ncaa").alias("opponent"), "place", "opponent_place",
                F.coalesce(F.try_divide(F.col("p"), F.col("p") + F.col("q")), F.lit(0.5)).alias("beats"))
    )
    odds = bracket_chances(pairs).withColumnRenamed("team", "school_ncaa")
    return seeds.join(odds, "school_ncaa").select("school_ncaa", "seed", "region", *ROUNDS).orderBy(F.col("title").desc(), "school_ncaa")


def team_stats_check(spark: SparkSession, base: str) -> DataFrame:
    """Publish one statistics record per team and season; team-seasons with
    several records go whole to the ``team_stats_quarantine`` table."""
    job = Job(spark, base)
    stats = job.table("team_stats")
    counts = stats.groupBy("season", "team_id").agg(F.count(F.lit(1)).alias("__n"))
    tagged = stats.join(counts, ["season", "team_id"])
    job.store.write_table(tagged.where(F.col("__n") > 1).drop("__n"), "team_stats_quarantine")
    job.store.write_table(tagged.where(F.col("__n") == 1).drop("__n"), "team_stats_checked")
    return job.store.read_table("team_stats_checked").select(*stats.columns)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB, over views named after the tables) for the
# relational jobs above; the tests compare each job with its statement
# ---------------------------------------------------------------------------

GAMES_PER_SEASON_SQL = """
SELECT season, COUNT(*) AS games_per_tournament FROM tourney_games GROUP BY season ORDER BY season
"""

TEAM_GAME_ROWS_SQL = """
SELECT season, round, days_from_epoch, game_date, day, 'win' AS label,
       win_seed AS seed, win_market AS market, win_name AS name, win_alias AS alias,
       win_school_ncaa AS school_ncaa, lose_seed AS opponent_seed, lose_market AS opponent_market,
       lose_name AS opponent_name, lose_alias AS opponent_alias, lose_school_ncaa AS opponent_school_ncaa
FROM tourney_games
UNION ALL
SELECT season, round, days_from_epoch, game_date, day, 'loss' AS label,
       lose_seed, lose_market, lose_name, lose_alias, lose_school_ncaa,
       win_seed, win_market, win_name, win_alias, win_school_ncaa
FROM tourney_games
"""

MATCHUP_TRAINING_SET_SQL = f"""
WITH pairs AS (
  SELECT season, label, seed, school_ncaa, opponent_seed, opponent_school_ncaa
  FROM ({TEAM_GAME_ROWS_SQL}) WHERE season >= 2014
  UNION ALL
  SELECT season, label, seed, school_ncaa, opponent_seed, opponent_school_ncaa FROM tourney_results)
SELECT p.season, p.label, p.seed, p.school_ncaa,
       t.pace_rank, t.poss_40min, t.pace_rating, t.efficiency_rank, t.pts_100poss, t.efficiency_rating,
       p.opponent_seed, p.opponent_school_ncaa,
       o.pace_rank AS opp_pace_rank, o.poss_40min AS opp_poss_40min, o.pace_rating AS opp_pace_rating,
       o.efficiency_rank AS opp_efficiency_rank, o.pts_100poss AS opp_pts_100poss,
       o.efficiency_rating AS opp_efficiency_rating,
       o.pace_rank - t.pace_rank AS pace_rank_diff, o.poss_40min - t.poss_40min AS pace_stat_diff,
       o.pace_rating - t.pace_rating AS pace_rating_diff, o.efficiency_rank - t.efficiency_rank AS eff_rank_diff,
       o.pts_100poss - t.pts_100poss AS eff_stat_diff, o.efficiency_rating - t.efficiency_rating AS eff_rating_diff
FROM pairs p
LEFT JOIN team_stats t ON p.school_ncaa = t.team AND p.season = t.season
LEFT JOIN team_stats o ON p.opponent_school_ncaa = o.team AND p.season = o.season
"""

TOP_SEEDS_SQL = """
SELECT school_ncaa, seed, region FROM tourney_seeds WHERE seed = 1
"""

ALL_MATCHUPS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS label, a.school_ncaa AS team_school_ncaa, a.seed AS team_seed,
       b.school_ncaa AS opp_school_ncaa, b.seed AS opp_seed
FROM tourney_seeds a JOIN tourney_seeds b ON a.school_ncaa <> b.school_ncaa
"""

BRACKET_FEATURES_SQL = f"""
WITH s AS (SELECT * FROM team_stats WHERE season = 2018)
SELECT m.label, CAST(2019 AS BIGINT) AS season, m.team_seed AS seed, m.team_school_ncaa AS school_ncaa,
       t.pace_rank, t.poss_40min, t.pace_rating, t.efficiency_rank, t.pts_100poss, t.efficiency_rating,
       m.opp_seed AS opponent_seed, m.opp_school_ncaa AS opponent_school_ncaa,
       o.pace_rank AS opp_pace_rank, o.poss_40min AS opp_poss_40min, o.pace_rating AS opp_pace_rating,
       o.efficiency_rank AS opp_efficiency_rank, o.pts_100poss AS opp_pts_100poss,
       o.efficiency_rating AS opp_efficiency_rating,
       o.pace_rank - t.pace_rank AS pace_rank_diff, o.poss_40min - t.poss_40min AS pace_stat_diff,
       o.pace_rating - t.pace_rating AS pace_rating_diff, o.efficiency_rank - t.efficiency_rank AS eff_rank_diff,
       o.pts_100poss - t.pts_100poss AS eff_stat_diff, o.efficiency_rating - t.efficiency_rating AS eff_rating_diff
FROM ({ALL_MATCHUPS_SQL}) m
LEFT JOIN s t ON m.team_school_ncaa = t.team
LEFT JOIN s o ON m.opp_school_ncaa = o.team
"""

TEAM_STATS_CHECK_SQL = """
SELECT season, team_id, team, conf_name, poss_40min, pace_rank, pace_rating, pts_100poss, efficiency_rank,
       efficiency_rating
FROM (SELECT *, COUNT(*) OVER (PARTITION BY season, team_id) AS n FROM team_stats)
WHERE n = 1
"""
