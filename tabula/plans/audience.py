"""Reports over the clean session table: baskets, channels, cohorts, and drift of the purchase features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.plans.common import Job
from tabula.plans.relational import session_shards
from tabula.plans.web import PURCHASE_EVAL_SHARDS, PURCHASE_TRAIN_SHARDS, purchase_rows

DIRECT = "Direct"
MONEY_UNIT = 1_000_000
DAY_SECONDS = 86_400


def basket() -> Column:
    """Sorted distinct SKUs of a session's purchase hits; reads only those parts of ``hits``."""
    bought = F.zip_with("hits.eCommerceAction.action_type", "hits.product",
                        lambda action, products: F.when(action == "6", products["productSKU"]))
    return F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array_compact(bought)))))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of products that share a basket, with how much more often than by chance (lift).

    A basket never leaves its row, so pairs are counted before anything is shuffled.
    """
    baskets = session_shards(spark, base).select(basket().alias("basket")).where(F.size("basket") > 0)
    total = baskets.count()
    items = baskets.select(F.posexplode("basket").alias("i", "sku_a"), "basket")
    pairs = (
        items.select("sku_a", F.explode(F.slice("basket", F.col("i") + 2, F.size("basket"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets_together"))
    )
    held = items.groupBy("sku_a").agg(F.count("*").alias("baskets_a"))
    return (
        pairs.join(held, "sku_a").join(held.toDF("sku_b", "baskets_b"), "sku_b")
        .select("sku_a", "sku_b", "baskets_together", "baskets_a", "baskets_b",
                (F.col("baskets_together") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
    )


def cart_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per product: how often it was put in a cart, and what became of it: bought, bought on a later visit, taken out or left behind.

    A session settles most outcomes by itself. Only entries it left open meet the visitor's last purchase of the product.
    """
    changes = F.flatten(F.transform(
        F.coalesce("hits", F.array()), lambda h: F.transform(
            F.coalesce(h["product"], F.array()), lambda p: F.struct(p["productSKU"].alias("sku"), h["eCommerceAction"]["action_type"].alias("action")))))
    changes = F.filter(changes, lambda c: c["sku"].isNotNull() & c["action"].isin("3", "4", "6"))
    sessions = session_shards(spark, base).select("fullVisitorId", "visitStartTime", changes.alias("changes")).where(F.size("changes") > 0)

    def skus(action: str) -> Column:
        return F.array_distinct(F.filter("changes", lambda c: c["action"] == action)["sku"])

    entries = sessions.select("*", skus("6").alias("paid"), F.explode(skus("3")).alias("productSKU"))
    last = F.element_at(F.filter("changes", lambda c: (c["sku"] == F.col("productSKU")) & (c["action"] != "6")), -1)["action"]
    entries = entries.groupBy("productSKU", "fullVisitorId", "visitStartTime", F.when(
        F.array_contains("paid", F.col("productSKU")), "bought").when(last == "4", "removed").otherwise("left_behind").alias("outcome")
    ).agg(F.count(F.lit(1)).alias("entries"))
    purchases = sessions.select("fullVisitorId", "visitStartTime", F.explode(skus("6")).alias("productSKU")).groupBy(
        "fullVisitorId", "productSKU").agg(F.max("visitStartTime").alias("last_paid"))
    later = entries.where("outcome != 'bought'").join(purchases, ["fullVisitorId", "productSKU"], "left").withColumn(
        "outcome", F.when(F.col("last_paid") > F.col("visitStartTime"), "bought_later").otherwise(F.col("outcome")))
    columns = ["productSKU", "outcome", "entries"]
    found = entries.where("outcome = 'bought'").select(columns).unionByName(later.select(columns))
    return found.groupBy("productSKU").agg(F.sum("entries").alias("entries"), *[
        F.sum(F.when(F.col("outcome") == name, F.col("entries")).otherwise(0)).alias(name) for name in ("bought", "bought_later", "removed", "left_behind")])


def purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and revenue per channel, credited to the visitor's first touch and to the last one that wasn't direct.

    Touches are searched within a visitor's day, and whole days carry their last
    one forward, so a visitor with a large share of all sessions isn't left to one task.
    """
    sessions = session_shards(spark, base)
    bought = F.col("totals.transactions") > 0
    day = ["fullVisitorId", "day"]
    moments = (
        sessions.groupBy("fullVisitorId", F.floor(F.col("visitStartTime") / DAY_SECONDS).alias("day"), "visitStartTime").agg(
            F.min(F.struct("visitNumber", "channelGrouping"))["channelGrouping"].alias("earliest"),
            F.min(F.when(F.col("channelGrouping") != DIRECT, F.struct(-F.col("visitNumber"), "channelGrouping")))["channelGrouping"].alias("latest"),
            F.count_if(bought).alias("purchases"),
            F.sum(F.when(bought, F.coalesce("totals.totalTransactionRevenue", F.lit(0)))).alias("revenue"))
    )
    so_far = Window.partitionBy(*day).orderBy("visitStartTime").rowsBetween(Window.unboundedPreceding, 0)
    purchases = moments.withColumn("last_today", F.last("latest", ignorenulls=True).over(so_far)).where("purchases > 0")
    by_day = Window.partitionBy("fullVisitorId").orderBy("day")
    days = (
        moments.groupBy(*day).agg(
            F.min_by("earliest", "visitStartTime").alias("earliest"),
            F.max(F.when(F.col("latest").isNotNull(), F.struct("visitStartTime", "latest")))["latest"].alias("latest"))
        .select(*day, F.first("earliest").over(by_day).alias("first_touch"),
                F.last("latest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before"))
    )
    credited = purchases.join(days, day).withColumn("last_touch", F.coalesce("last_today", "last_before", F.lit(DIRECT)))
    channels = sessions.groupBy("channelGrouping").agg(F.count("*").alias("sessions"))
    for touch in ("first", "last"):
        credit = credited.groupBy(F.col(f"{touch}_touch").alias("channelGrouping")).agg(
            F.sum("purchases").alias(f"{touch}_purchases"), (F.sum("revenue") / MONEY_UNIT).alias(f"{touch}_revenue"))
        channels = channels.join(credit, "channelGrouping", "left")
    return channels.na.fill(0)


def month_number(month: str) -> Column:
    """Months since year 0 of a ``yyyyMM`` text."""
    return F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 5, 2).cast("long")


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """For visitors first seen in each month: how many return and buy in every month since, and their revenue.

    Months in which nobody of a cohort came back have a row of zeros.
    """
    monthly = (
        session_shards(spark, base).groupBy("fullVisitorId", F.substring("date", 1, 6).alias("month")).agg(
            F.max(F.coalesce(F.col("totals.transactions") > 0, F.lit(False))).alias("bought"),
            F.sum(F.coalesce("totals.totalTransactionRevenue", F.lit(0))).alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("fullVisitorId")))
    )
    active = (
        monthly.groupBy("cohort_month", "month")
        .agg(F.count("*").alias("visitors"), F.count_if("bought").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn("months_later", month_number("month") - month_number("cohort_month"))
    )
    latest = F.max(month_number("month")).over(Window.partitionBy())  # a row per cohort and month by now
    grid = (
        active.withColumn("latest", latest).where("months_later = 0")
        .select("cohort_month", F.col("visitors").alias("cohort_size"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("latest") - month_number("cohort_month"))).alias("months_later"))
    )
    return grid.join(active, ["cohort_month", "months_later"], "left").na.fill(0, ["visitors", "buyers", "revenue"]).select(
        "cohort_month", "months_later", "visitors", "buyers", (F.col("visitors") / F.col("cohort_size")).alias("retention"),
        (F.col("revenue") / MONEY_UNIT).alias("revenue"))


def feature_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per ``keys``, purchase feature and value (as text, NULL a value of its own)."""
    features = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in ("os", "is_mobile", "country", "pageviews")]
    return rows.select(*keys, F.inline(F.array(*features))).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each later shard's purchase features lie from those of the training shards.

    ``distance`` is the total variation distance: the shares by which the
    shard's values exceed their reference shares, added up.
    """
    sessions = Job(spark, base).table("web_sessions")
    known = feature_counts(purchase_rows(sessions, *PURCHASE_TRAIN_SHARDS)).toDF("known_feature", "known_value", "known")
    totals = known.groupBy(F.col("known_feature").alias("feature")).agg(F.sum("known").alias("reference_rows"))
    shards = feature_counts(purchase_rows(sessions, *PURCHASE_EVAL_SHARDS, keep=("table_suffix",)), "table_suffix")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("table_suffix", "feature"))
    excess = F.greatest(F.col("share") - F.coalesce(F.col("known") / F.col("reference_rows"), F.lit(0.0)), F.lit(0.0))
    return (
        shards.withColumn("share", share)
        .join(known, (F.col("feature") == F.col("known_feature")) & F.col("value").eqNullSafe(F.col("known_value")), "left")
        .join(totals, "feature", "left")
        .groupBy("table_suffix", "feature").agg(
            F.sum("n").alias("sessions"), F.max("reference_rows").alias("reference_rows"),
            F.least(F.sum(excess), F.lit(1.0)).alias("distance"),
            F.least(F.sum(F.when(F.col("known").isNull(), F.col("share")).otherwise(0.0)), F.lit(1.0)).alias("unseen_share"))
        .select("table_suffix", "feature", "sessions",
                *[F.when(F.col("reference_rows").isNotNull(), F.col(c)).alias(c) for c in ("distance", "unseen_share")])
    )


# Reference SQL (DuckDB). CLEAN_SESSIONS states the clean session table that most of these reports read.

CLEAN_SESSIONS = """
WITH clean AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT * FROM web_sessions
    WHERE try_strptime(date, '%Y%m%d') IS NOT NULL AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL AND table_suffix >= date))
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = CLEAN_SESSIONS + """,
hit AS (SELECT id, unnest(hits) AS h FROM clean),
product AS (SELECT id, unnest(h.product) AS p FROM hit WHERE h.eCommerceAction.action_type = '6'),
item AS (SELECT DISTINCT id, p.productSKU AS sku FROM product WHERE p.productSKU IS NOT NULL),
held AS (SELECT sku, COUNT(*) AS n FROM item GROUP BY sku),
pair AS (SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS n FROM item a JOIN item b ON a.id = b.id AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, pair.n, a.n, b.n, pair.n * (SELECT COUNT(DISTINCT id) FROM item) / (a.n * b.n)
FROM pair JOIN held a ON a.sku = sku_a JOIN held b ON b.sku = sku_b
"""

PURCHASE_ATTRIBUTION_SQL = CLEAN_SESSIONS + """,
touch AS (
  SELECT p.id, COALESCE(p.totals.totalTransactionRevenue, 0) AS revenue, t.channelGrouping AS channel,
         row_number() OVER (PARTITION BY p.id ORDER BY t.visitStartTime, t.visitNumber, t.channelGrouping) AS from_first,
         row_number() OVER (PARTITION BY p.id ORDER BY t.channelGrouping = 'Direct', t.visitStartTime DESC, t.visitNumber DESC, t.channelGrouping) AS from_last
  FROM clean p JOIN clean t ON t.fullVisitorId = p.fullVisitorId AND t.visitStartTime <= p.visitStartTime
  WHERE p.totals.transactions > 0)
SELECT channelGrouping, COUNT(*),
       (SELECT COUNT(*) FROM touch WHERE from_first = 1 AND channel = channelGrouping),
       (SELECT COALESCE(SUM(revenue), 0) / 1e6 FROM touch WHERE from_first = 1 AND channel = channelGrouping),
       (SELECT COUNT(*) FROM touch WHERE from_last = 1 AND channel = channelGrouping),
       (SELECT COALESCE(SUM(revenue), 0) / 1e6 FROM touch WHERE from_last = 1 AND channel = channelGrouping)
FROM clean GROUP BY channelGrouping
"""

VISITOR_RETENTION_SQL = CLEAN_SESSIONS + """,
visit AS (
  SELECT fullVisitorId AS visitor, strptime(date[1:6] || '01', '%Y%m%d') AS month, totals.transactions > 0 AS bought,
         COALESCE(totals.totalTransactionRevenue, 0) AS revenue, MIN(strptime(date[1:6] || '01', '%Y%m%d')) OVER (PARTITION BY fullVisitorId) AS cohort
  FROM clean),
size AS (SELECT cohort, COUNT(DISTINCT visitor) AS n FROM visit GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(generate_series(cohort, (SELECT MAX(month) FROM visit), INTERVAL 1 MONTH)) AS month FROM size)
SELECT strftime(g.cohort, '%Y%m'), datediff('month', g.cohort, g.month), COUNT(DISTINCT visitor),
       COUNT(DISTINCT visitor) FILTER (WHERE bought), COUNT(DISTINCT visitor) / ANY_VALUE(n), COALESCE(SUM(revenue), 0) / 1e6
FROM grid g LEFT JOIN visit v ON v.cohort = g.cohort AND v.month = g.month GROUP BY g.cohort, g.month
"""

FEATURE_DRIFT_SQL = """
WITH feature AS (
  SELECT table_suffix, table_suffix <= '20170631' AS old, unnest([
    {'f': 'os', 'v': COALESCE(device.operatingSystem, '')}, {'f': 'is_mobile', 'v': COALESCE(CAST(device.isMobile AS VARCHAR), 'none')},
    {'f': 'country', 'v': COALESCE(geoNetwork.country, '')}, {'f': 'pageviews', 'v': CAST(COALESCE(totals.pageviews, 0) AS VARCHAR)}], recursive := true)
  FROM web_sessions WHERE table_suffix BETWEEN '20160801' AND '20170631' OR table_suffix BETWEEN '20170701' AND '20170801'),
reference AS (SELECT f, v, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY f) AS q FROM feature WHERE old GROUP BY f, v),
shard AS (SELECT table_suffix, f, COUNT(*) AS n FROM feature WHERE NOT old GROUP BY 1, 2),
own AS (SELECT table_suffix, f, v, COUNT(*) AS k FROM feature WHERE NOT old GROUP BY 1, 2, 3),
either AS (SELECT table_suffix, f, v FROM own UNION SELECT table_suffix, f, v FROM shard JOIN reference USING (f))
SELECT table_suffix, f, ANY_VALUE(n), SUM(ABS(COALESCE(k, 0) / n - COALESCE(q, 0))) / 2, COALESCE(SUM(k / n) FILTER (WHERE q IS NULL), 0)
FROM either JOIN shard USING (table_suffix, f) LEFT JOIN own USING (table_suffix, f, v) LEFT JOIN reference USING (f, v) GROUP BY 1, 2
"""

CART_OUTCOMES_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM web_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(table_suffix, '[0-9]{8}') AND table_suffix >= date
    AND try_strptime(date, '%Y%m%d') IS NOT NULL AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL)),
hit AS (SELECT id, fullVisitorId AS visitor, visitStartTime AS started, unnest(hits) AS h, generate_subscripts(hits, 1) AS place FROM s),
item AS (SELECT id, visitor, started, place, h.eCommerceAction.action_type AS action, unnest(h.product).productSKU AS sku FROM hit),
entry AS (
  SELECT id, visitor, started, sku, bool_or(action = '6') AS bought,
         arg_max(action, place) FILTER (WHERE action IN ('3', '4')) = '4' AS removed
  FROM item WHERE sku IS NOT NULL GROUP BY ALL HAVING bool_or(action = '3')),
outcome AS (
  SELECT sku, bought, removed, EXISTS (
    SELECT 1 FROM item i WHERE i.visitor = e.visitor AND i.sku = e.sku AND i.action = '6' AND i.started > e.started) AS later
  FROM entry e)
SELECT sku, COUNT(*), COUNT(*) FILTER (WHERE bought), COUNT(*) FILTER (WHERE NOT bought AND later),
       COUNT(*) FILTER (WHERE NOT bought AND NOT later AND removed), COUNT(*) FILTER (WHERE NOT bought AND NOT later AND NOT removed)
FROM outcome GROUP BY sku
"""
