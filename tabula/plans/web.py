"""Jobs over store web sessions: session purchase propensity and returning buyers.

Sessions are nested rows (session -> hits -> products) exported as daily
shards named by ``table_suffix``.  Shard and date bounds are compared as text:
'20170631' is a valid upper bound although it is not a date.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.columns import auc_grade, hash_bucket
from tabula.operators import analysis as A
from tabula.operators import metrics as MET
from tabula.operators import model as M
from tabula.operators.prep import entity_conversion, entity_label, funnel_progress, non_empty
from tabula.plans.common import Job
from tabula.sources.store import Store
from tabula.sources.tables import in_text_range, shard_range

PURCHASE_MODEL = "purchase_model"
RETURN_MODEL = "return_model"
RETURN_RICH_MODEL = "return_rich_model"
RETURN_TUNED_MODEL = "return_tuned_model"

PURCHASE_TRAIN_SHARDS = ("20160801", "20170631")
PURCHASE_EVAL_SHARDS = ("20170701", "20170801")
RETURN_TRAIN_DATES = ("20160801", "20170430")
RETURN_EVAL_DATES = ("20170501", "20170630")
RETURN_SCORE_DATES = ("20170701", "20170801")
PURCHASE_MAX_ROWS = 100_000

LABEL = "will_buy_on_return_visit"
RICH_CATEGORIES = ["source", "medium", "channelGrouping", "deviceCategory", "country"]
RICH_FEATURES = [
    M.Feature("latest_ecommerce_progress", M.NUMERIC),
    M.Feature("bounces", M.NUMERIC),
    M.Feature("time_on_site", M.NUMERIC),
    M.Feature("pageviews", M.NUMERIC),
] + [M.Feature(c, M.CATEGORY) for c in RICH_CATEGORIES]


def _sessions(job: Job) -> DataFrame:
    return job.table("web_sessions")


def country() -> Column:
    """Session country, with a NULL country or NULL geoNetwork as ''."""
    return F.coalesce(F.col("geoNetwork.country"), F.lit(""))


# ---------------------------------------------------------------------------
# session purchase
# ---------------------------------------------------------------------------

def purchase_rows(sessions: DataFrame, lo: str, hi: str, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Label and the four purchase features of the sessions in shards ``[lo, hi]``.

    Label 1 if the session has transactions.  NULL text becomes '' and NULL
    page views 0; ``keep`` columns pass through (not features).
    """
    rows = shard_range(sessions, lo, hi)
    return rows.select(
        *[F.col(k) if isinstance(k, str) else k for k in keep],
        F.col("totals.transactions").isNotNull().cast("long").alias("label"),
        F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        country().alias("country"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).alias("pageviews"),
    )


PURCHASE_FEATURES = [
    M.Feature("os", M.CATEGORY), M.Feature("is_mobile", M.CATEGORY),
    M.Feature("country", M.CATEGORY), M.Feature("pageviews", M.NUMERIC),
]


def capped(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """At most ``max_rows`` rows, chosen repeatably by a hash of ``key``.

    Below the cap every row is kept.  Above it, a hash threshold keeps about
    the right share and a final limit makes the bound exact.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(HASH_RANGE)) < cap_threshold(max_rows, df.count())).limit(max_rows)


HASH_RANGE = 1 << 53


def cap_threshold(max_rows: int, total: int) -> int:
    """Hashes below this keep slightly over ``max_rows`` of ``total`` rows, however large the total."""
    return min(HASH_RANGE, HASH_RANGE * (max_rows + max_rows // 20) // total)


def train_purchase_model(job: Job, max_rows: int = PURCHASE_MAX_ROWS) -> M.Model:
    sessions = _sessions(job)
    rows = purchase_rows(sessions, *PURCHASE_TRAIN_SHARDS, keep=("fullVisitorId", "visitId", "table_suffix"))
    rows = capped(rows, max_rows, F.struct("fullVisitorId", "visitId", "table_suffix"))
    return M.fit(rows, "label", M.LOGISTIC, PURCHASE_MODEL, features=PURCHASE_FEATURES)


def purchase_model(job: Job) -> M.Model:
    return job.model(PURCHASE_MODEL, lambda: train_purchase_model(job))


def purchase_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit the session purchase classifier on the training shards, store it
    (replacing an earlier one) and return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_purchase_model(job)))


def _purchase_eval_values(job: Job) -> dict:
    model = purchase_model(job)
    rows = purchase_rows(_sessions(job), *PURCHASE_EVAL_SHARDS)
    return MET.classifier_summary(model, rows)


def purchase_eval(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC AUC of the stored
    purchase model on the later shards."""
    job = Job(spark, base)
    return MET.metrics_frame(spark, _purchase_eval_values(job), MET.CLASSIFIER_COLUMNS)


def purchase_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of the stored purchase model on the later shards, with
    the metrics they imply."""
    job = Job(spark, base)
    v = _purchase_eval_values(job)
    schema = ("tp long, fp long, fn long, tn long, precision double, recall double, "
              "accuracy double, f1_score double")
    return spark.createDataFrame(
        [(v["tp"], v["fp"], v["fn"], v["tn"], v["precision"], v["recall"], v["accuracy"], v["f1_score"])],
        schema,
    )


def _top_predicted(job: Job, key: str, key_col: Column, k: int = 10) -> DataFrame:
    model = purchase_model(job)
    rows = purchase_rows(_sessions(job), *PURCHASE_EVAL_SHARDS, keep=(key_col.alias("__key"),))
    scored = M.predict(model, rows.drop("label"))
    return (
        scored.groupBy(F.col("__key").alias(key))
        .agg(F.sum("predicted_label").cast("long").alias("total_predicted_purchases"))
        .orderBy(F.col("total_predicted_purchases").desc(), F.col(key).asc())
        .limit(k)
    )


def purchases_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 countries by sessions the stored purchase model predicts will buy, on the later shards."""
    return _top_predicted(Job(spark, base), "country", country())


def purchases_by_visitor(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 visitors by predicted purchasing sessions; the visitor id passes
    through scoring and is not a feature."""
    return _top_predicted(Job(spark, base), "fullVisitorId", F.col("fullVisitorId"))


def purchase_model_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Train and store the purchase model, evaluate it, and write the metrics
    and the two top-10 tables; returns each table's row count."""
    job = Job(spark, base, store)
    job.save(train_purchase_model(job))
    outputs = {
        "purchase_eval": MET.metrics_frame(spark, _purchase_eval_values(job), MET.CLASSIFIER_COLUMNS),
        "purchases_by_country": _top_predicted(job, "country", country()),
        "purchases_by_visitor": _top_predicted(job, "fullVisitorId", F.col("fullVisitorId")),
    }
    counts = []
    for name, df in outputs.items():
        job.store.write_table(df, name)
        counts.append((name, job.store.read_table(name).count()))
    return spark.createDataFrame(counts, "table string, rows long")


# ---------------------------------------------------------------------------
# exploration
# ---------------------------------------------------------------------------

def conversion_rate(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, visitors with at least one purchase, and their ratio."""
    sessions = _sessions(Job(spark, base))
    return entity_conversion(sessions, "fullVisitorId", F.col("totals.transactions").isNotNull())


def hits_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One row per product entry of each hit, with the session and hit fields
    product analysis needs.  Empty or NULL hit and product lists give no row."""
    sessions = _sessions(Job(spark, base))
    hits = sessions.select("fullVisitorId", "visitId", "date", F.explode("hits").alias("h"))
    return hits.select(
        "fullVisitorId", "visitId", "date",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.eCommerceAction.action_type").try_cast("long").alias("action_type"),
        F.explode("h.product").alias("p"),
    ).select(
        "fullVisitorId", "visitId", "date", "hitNumber", "action_type",
        F.col("p.v2ProductName").alias("v2ProductName"),
        F.col("p.v2ProductCategory").alias("v2ProductCategory"),
        F.col("p.productQuantity").alias("productQuantity"),
        F.col("p.localProductRevenue").alias("localProductRevenue"),
    )


def top_products(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top products by revenue (currency units, 2 places) with units sold, over all hits."""
    products = hits_flatten(spark, base)
    revenue = F.sum("localProductRevenue").cast("decimal(38,0)") / F.lit(1_000_000)
    return (
        products.groupBy("v2ProductName", "v2ProductCategory")
        .agg(F.sum("productQuantity").alias("units_sold"), F.round(revenue, 2).cast("double").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("v2ProductName").asc(),
                 F.col("v2ProductCategory").asc())
        .limit(k)
    )


def sessions_per_shard(spark: SparkSession, base: str, lo: str = "20160801", hi: str = "20170631") -> DataFrame:
    """Sessions and distinct visitors per daily shard in the inclusive text range ``[lo, hi]``."""
    sessions = shard_range(_sessions(Job(spark, base)), lo, hi)
    return sessions.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors")
    ).orderBy("table_suffix")


# ---------------------------------------------------------------------------
# returning buyers
# ---------------------------------------------------------------------------

def bought_on_return() -> Column:
    return (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()


def labels_of(sessions: DataFrame) -> DataFrame:
    """Per visitor, 1 if any session bought on a return visit, over all dates."""
    return entity_label(sessions, "fullVisitorId", bought_on_return(), LABEL)


def visitor_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor with 1 if any of its sessions bought on a return visit, else 0."""
    return labels_of(_sessions(Job(spark, base)))


def return_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Visitors counted by whether they bought on a return visit."""
    labels = labels_of(_sessions(Job(spark, base)))
    return labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("total_visitors")).orderBy(LABEL)


def first_visits(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("totals.newVisits") == 1)


def first_visit_features(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The first visits with the longest time on site, with bounce flag and
    the visitor's return-purchase label (visitor id dropped)."""
    sessions = _sessions(Job(spark, base))
    rows = first_visits(sessions).join(labels_of(sessions), "fullVisitorId")
    return rows.select(
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
        F.col(LABEL),
    ).orderBy(F.col("time_on_site").desc(), F.col(LABEL).desc(), F.col("bounces").asc()).limit(k)


def session_id(separator: str = "") -> Column:
    return F.concat(F.col("fullVisitorId"), F.lit(separator), F.col("visitId").cast("string"))


def ecommerce_progress(spark: SparkSession, base: str) -> DataFrame:
    """Furthest shopping-funnel step of each first-visit session with hits."""
    sessions = first_visits(_sessions(Job(spark, base))).where(non_empty("hits.eCommerceAction.action_type"))
    return sessions.groupBy(session_id().alias("unique_session_id")).agg(
        F.max(funnel_progress("hits")).alias("latest_ecommerce_progress")
    )


def return_rows(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    """First visits dated in ``[lo, hi]`` with bounces, time on site (NULL as 0) and the visitor label."""
    rows = first_visits(sessions).where(in_text_range("date", lo, hi))
    return rows.join(labels_of(sessions), "fullVisitorId").select(
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
        F.col(LABEL),
    )


def train_return_model(job: Job) -> M.Model:
    rows = return_rows(_sessions(job), *RETURN_TRAIN_DATES)
    return M.fit(rows, LABEL, M.LOGISTIC, RETURN_MODEL)


def return_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit the two-feature returning-buyer classifier, store it, return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_return_model(job)))


def _graded(spark: SparkSession, auc: float | None) -> DataFrame:
    df = spark.createDataFrame([(auc,)], "roc_auc double")
    return df.select("roc_auc", auc_grade("roc_auc").alias("model_quality"))


def return_eval(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC and verbal grade of the stored two-feature model on the evaluation months."""
    job = Job(spark, base)
    model = job.model(RETURN_MODEL, lambda: train_return_model(job))
    values = MET.classifier_summary(model, return_rows(_sessions(job), *RETURN_EVAL_DATES))
    return _graded(spark, values["roc_auc"])


def rich_rows(sessions: DataFrame, lo: str, hi: str, separator: str = "", fill_pageviews: bool = True,
              counted: bool = False, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Distinct first-visit rows dated in ``[lo, hi]`` with hits, their funnel
    progress, engagement, traffic source, device and country, and the label.

    The progress is reduced per row from the hit array, then rows are
    regrouped on all other fields, so equal sessions collapse into one.
    Page views stay raw in the grouping; ``fill_pageviews`` turns NULL into 0.
    ``counted`` adds how many sessions each row stands for, as ``repeats``;
    ``keep`` columns, which depend on the visitor alone, pass through.
    """
    rows = first_visits(sessions).where(in_text_range("date", lo, hi) & non_empty("hits.eCommerceAction.action_type"))
    keyed = rows.select(
        "fullVisitorId",
        session_id(separator).alias("unique_session_id"),
        F.coalesce(F.col("totals.bounces"), F.lit(0)).alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).alias("time_on_site"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        F.col("channelGrouping"),
        F.col("device.deviceCategory").alias("deviceCategory"),
        country().alias("country"),
        funnel_progress("hits").alias("__progress"),
        *keep,
    ).join(labels_of(sessions), "fullVisitorId")
    keys = [c for c in keyed.columns if c not in ("__progress", "fullVisitorId")]
    grouped = keyed.groupBy(*keys).agg(
        F.max("__progress").alias("latest_ecommerce_progress"), F.count(F.lit(1)).alias("repeats"))
    pageviews = F.coalesce(F.col("pageviews"), F.lit(0)) if fill_pageviews else F.col("pageviews")
    return grouped.select(
        "unique_session_id", LABEL, "latest_ecommerce_progress", "bounces", "time_on_site",
        pageviews.alias("pageviews"), *RICH_CATEGORIES, *(["repeats"] if counted else []),
        *keyed.columns[keyed.columns.index("__progress") + 1:len(keyed.columns) - 1],
    )


def train_rich_model(job: Job) -> M.Model:
    rows = rich_rows(_sessions(job), *RETURN_TRAIN_DATES)
    return M.fit(rows, LABEL, M.LOGISTIC, RETURN_RICH_MODEL, features=RICH_FEATURES)


def rich_model(job: Job) -> M.Model:
    return job.model(RETURN_RICH_MODEL, lambda: train_rich_model(job))


def return_rich_train(spark: SparkSession, base: str) -> DataFrame:
    """Fit the returning-buyer classifier with funnel, engagement, source,
    device and country features; store it; return its weights."""
    job = Job(spark, base)
    return job.weights(job.save(train_rich_model(job)))


def _rich_eval_auc(job: Job) -> float | None:
    rows = rich_rows(_sessions(job), *RETURN_EVAL_DATES, fill_pageviews=False)
    return MET.classifier_summary(rich_model(job), rows)["roc_auc"]


def return_rich_eval(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC and grade of the stored rich model on the evaluation months;
    NULL page views take the model's fill value."""
    return _graded(spark, _rich_eval_auc(Job(spark, base)))


def scored_first_visits(job: Job, counted: bool = False) -> DataFrame:
    """Last-month first visits scored by the rich model (unordered)."""
    rows = rich_rows(_sessions(job), *RETURN_SCORE_DATES, separator="-", fill_pageviews=False, counted=counted)
    model = rich_model(job)
    scored = M.predict(model, rows)
    return scored.select(
        F.col(f"predicted_{LABEL}"),
        F.col(f"predicted_{LABEL}_probs")[0]["prob"].alias("probability_of_buy"),
        *rows.columns,
    )


def return_predict(spark: SparkSession, base: str) -> DataFrame:
    """Last-month first visits scored by the rich model, predicted buyers first."""
    scored = scored_first_visits(Job(spark, base))
    return scored.orderBy(F.col(f"predicted_{LABEL}").desc(), F.col("probability_of_buy").desc(),
                          F.col("unique_session_id").asc())


def lift_at_fraction(spark: SparkSession, base: str, fraction: float = 0.06) -> DataFrame:
    """Buyer rate, reach, base rate and lift in the top share of scored first visits."""
    scored = scored_first_visits(Job(spark, base))
    return A.lift_at_fraction(spark, scored, "probability_of_buy", LABEL, "unique_session_id", fraction)


def tuning_rows(sessions: DataFrame, folds: int) -> DataFrame:
    """The rich model's training rows with a ``fold`` that all rows of a visitor share."""
    return rich_rows(sessions, *RETURN_TRAIN_DATES, keep=(hash_bucket("fullVisitorId", folds).alias("fold"),))


def return_model_tuning(spark: SparkSession, base: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0), folds: int = 5) -> DataFrame:
    """Cross-validated ROC AUC of the rich returning-buyer model per penalty.

    Visitors are dealt to folds by a hash of their id.  The penalty with the
    highest mean is chosen (of equal ones the larger, which keeps weights smaller), and the model fitted with it on all rows is stored.
    """
    job = Job(spark, base)
    rows = tuning_rows(_sessions(job), folds).drop("unique_session_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = M.cross_validate(rows, LABEL, RICH_FEATURES, list(penalties), "fold")
        mean = {p: sum(aucs) / len(aucs) if aucs else None for p, aucs in found.items()}
        chosen = max(penalties, key=lambda p: (mean[p] if mean[p] is not None else -1.0, p))
        model = job.save(M.fit(rows, LABEL, M.LOGISTIC, RETURN_TUNED_MODEL, features=RICH_FEATURES, reg=chosen))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(float(p), model.params["rows"], mean[p], min(found[p], default=None), p == chosen) for p in penalties],
        "penalty double, rows_scored long, mean_roc_auc double, lowest_roc_auc double, chosen boolean")


def return_buyer_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Label visitors, train and store the rich model, grade it, and write the
    scored last-month first visits as a table, one row per session."""
    job = Job(spark, base, store)
    job.save(train_rich_model(job))
    quality = _graded(spark, _rich_eval_auc(job)).first()["model_quality"]
    scored = scored_first_visits(job, counted=True)
    each = F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int"))).alias("one")
    job.store.write_table(scored.select("*", each).drop("one", "repeats"), "return_predict")
    written = job.store.read_table("return_predict")
    return written.select(
        "unique_session_id", LABEL, f"predicted_{LABEL}", F.lit(quality).alias("model_quality")
    )


def model_warm_start(spark: SparkSession, base: str) -> DataFrame:
    """Continue fitting the stored rich model on the evaluation months' rows
    from its stored weights, replace it, and return the new weights.  Jobs that
    grade or score with the rich model use the continued one from then on."""
    job = Job(spark, base)
    stored = rich_model(job)
    rows = rich_rows(_sessions(job), *RETURN_EVAL_DATES)
    continued = M.warm_start(stored, rows, features=RICH_FEATURES)
    job.save(continued)
    return job.weights(M.load_model(job.store, RETURN_RICH_MODEL))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB, over views named after the tables) for the
# relational jobs above; the tests compare each job with its statement
# ---------------------------------------------------------------------------

CONVERSION_RATE_SQL = """
SELECT COUNT(DISTINCT fullVisitorId) AS total_visitors,
       COUNT(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS total_purchasers,
       COUNT(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END)
         / COUNT(DISTINCT fullVisitorId) AS conversion_rate
FROM web_sessions
"""

TOP_PRODUCTS_SQL = """
WITH hit AS (SELECT unnest(hits) AS h FROM web_sessions),
     product AS (SELECT unnest(h.product) AS p FROM hit)
SELECT p.v2ProductName AS v2ProductName, p.v2ProductCategory AS v2ProductCategory,
       SUM(p.productQuantity) AS units_sold,
       CAST((SUM(p.localProductRevenue) + 5000) // 10000 AS DOUBLE) / 100 AS revenue
FROM product
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, 1, 2
LIMIT 5
"""

HITS_FLATTEN_SQL = """
WITH hit AS (SELECT fullVisitorId, visitId, date, unnest(hits) AS h FROM web_sessions),
     product AS (SELECT fullVisitorId, visitId, date, h.hitNumber AS hitNumber,
                        TRY_CAST(h.eCommerceAction.action_type AS BIGINT) AS action_type,
                        unnest(h.product) AS p FROM hit)
SELECT fullVisitorId, visitId, date, hitNumber, action_type,
       p.v2ProductName AS v2ProductName, p.v2ProductCategory AS v2ProductCategory,
       p.productQuantity AS productQuantity, p.localProductRevenue AS localProductRevenue
FROM product
"""

SESSIONS_PER_SHARD_SQL = """
SELECT table_suffix, COUNT(*) AS sessions, COUNT(DISTINCT fullVisitorId) AS visitors
FROM web_sessions
WHERE table_suffix BETWEEN '20160801' AND '20170631'
GROUP BY table_suffix
ORDER BY table_suffix
"""

VISITOR_LABELS_SQL = """
SELECT fullVisitorId,
       CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS will_buy_on_return_visit
FROM web_sessions
GROUP BY fullVisitorId
"""

RETURN_BUYERS_SQL = f"""
SELECT will_buy_on_return_visit, COUNT(*) AS total_visitors
FROM ({VISITOR_LABELS_SQL})
GROUP BY 1
ORDER BY 1
"""

FIRST_VISIT_FEATURES_SQL = f"""
SELECT COALESCE(s.totals.bounces, 0) AS bounces, COALESCE(s.totals.timeOnSite, 0) AS time_on_site,
       l.will_buy_on_return_visit
FROM web_sessions s JOIN ({VISITOR_LABELS_SQL}) l USING (fullVisitorId)
WHERE s.totals.newVisits = 1
ORDER BY time_on_site DESC, will_buy_on_return_visit DESC, bounces
LIMIT 10
"""

ECOMMERCE_PROGRESS_SQL = """
WITH hit AS (
  SELECT fullVisitorId || CAST(visitId AS VARCHAR) AS unique_session_id, unnest(hits) AS h
  FROM web_sessions WHERE totals.newVisits = 1)
SELECT unique_session_id, MAX(TRY_CAST(h.eCommerceAction.action_type AS BIGINT)) AS latest_ecommerce_progress
FROM hit
GROUP BY unique_session_id
"""


# ---------------------------------------------------------------------------
# loading
# ---------------------------------------------------------------------------

def is_day(column: str) -> Column:
    """Eight digits that name a real calendar day ('20170631' does not)."""
    parsed = F.try_to_timestamp(F.col(column), F.lit("yyyyMMdd"))
    return F.col(column).rlike("^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == F.col(column))


def session_rules() -> list[tuple[str, Column]]:
    """(reason, test a valid session passes), in checking order."""
    return [
        ("date_not_a_day", is_day("date")),
        ("shard_not_a_day", is_day("table_suffix")),
        ("shard_before_date", F.col("table_suffix") >= F.col("date")),
    ]


# Dropping repeats and sorting for the write hold a task's nested rows three times, about 8 KB a session.
SESSIONS_PER_FILE = 50_000


def sessions_load(
    spark: SparkSession,
    base: str,
    shards: list[str] | None = None,
    files_per_shard: int | None = None,
    rows_per_file: int = SESSIONS_PER_FILE,
) -> DataFrame:
    """Load the daily export shards into one clean session table.

    Rows whose date or shard is not a real day, or whose shard precedes its
    date, go to the ``sessions_quarantine`` table with a reason.  Exact repeats
    (nested values included) are kept once.  Both tables are partitioned by
    ``table_suffix`` and each load replaces only the shards it carries, so a
    load of all shards, a load shard by shard in any order, and a rerun after
    a stop all leave the same table.  Late rows stay under their own shard.
    A load of all shards replaces both tables whole, so rows of a shard that
    has left the export go too.
    A shard is spread over one writing task per ``rows_per_file`` sessions
    (nested rows are large), or over ``files_per_shard``.
    """
    job = Job(spark, base)
    sessions = _sessions(job)
    if shards is not None:
        sessions = sessions.where(F.col("table_suffix").isin(list(shards)))
    from tabula.operators.prep import distinct_for_layout, split_valid

    valid, bad = split_valid(sessions, session_rules(), "reason")
    clean = distinct_for_layout(valid, "table_suffix", ["fullVisitorId", "visitId"],
                                rows_per_file, files_per_shard)
    inputs = job.inputs(["web_sessions"]) if shards is None else {}
    for rows, name in ((bad, "sessions_quarantine"), (clean, "sessions")):
        job.store.write_table(rows, name, ["table_suffix"], replace_partitions=shards is not None, inputs=inputs, drop=shards)
    return job.store.read_table("sessions", sessions.schema).select(*sessions.columns)
