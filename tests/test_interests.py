"""Classifiers on hashed values, and the report on first-visit interests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabula.operators import hashing
from tabula.operators.metrics import roc_auc
from tabula.plans import interests, web
from tests.conftest import dataset, duck


def test_many_values_fit_into_few_weights(spark):
    """Half of 50,000 rare values come with buyers more often; a model of 4,096 weights still ranks them above others."""
    draw = random.Random(1)
    rows = []
    for k in range(3000):
        bought = k % 3 == 0
        rows.append((float(bought), [f"v{draw.randrange(25_000) * 2 + draw.randrange(2)}" for _ in range(4)] + (["cart"] if bought and k % 2 else [])))
    df = spark.createDataFrame(rows, "label double, seen array<string>")
    model = hashing.fit(df, "seen", "label", width=4096)
    assert model.numFeatures == 4096 and roc_auc(hashing.predict(model, df, "seen"), "label", "rawPrediction") > 0.7


def test_interest_report_counts_what_visitors_saw(spark):
    base = dataset("sf0.01")
    found = {r["period"]: r for r in interests.first_visit_interest_job(spark, base).collect()}
    con = duck(base)
    clean = "(SELECT DISTINCT * FROM web_sessions WHERE totals.newVisits = 1 AND table_suffix >= date AND try_strptime(date, '%Y%m%d') IS NOT NULL)"
    seen = {}
    for name, (low, high) in interests.PERIODS.items():
        inside = f"FROM {clean} WHERE date BETWEEN '{low}' AND '{high}'"
        hits = f"(SELECT unnest(hits) AS h {inside})"
        pages = {r[0] for r in con.execute(f"SELECT DISTINCT split_part(h.page.pagePath, '?', 1) FROM {hits} WHERE h.page.pagePath IS NOT NULL").fetchall()}
        products = {r[0] for r in con.execute(f"SELECT DISTINCT p.productSKU FROM (SELECT unnest(h.product) AS p FROM {hits}) WHERE p.productSKU IS NOT NULL").fetchall()}
        seen[name] = {("p", x) for x in pages} | {("s", x) for x in products}
        row = found[name]
        assert (row["sessions"], row["pages"], row["products"]) == (con.execute(f"SELECT COUNT(*) {inside}").fetchone()[0], len(pages), len(products))
        assert row["unseen"] == len(seen[name] - seen["train"]) and 0 < row["buyers"] < row["sessions"]
    assert found["train"]["roc_auc"] > 0.5


def test_a_visit_without_hits_saw_nothing(spark):
    """The page and product names are made up."""
    hit = "struct<page:struct<pagePath:string>,product:array<struct<productSKU:string>>>"
    rows = [(None,), ([],), ([(("/a?x=1",), [("1",), (None,)]), (("/a",), None), ((None,), [("1",)])],)]
    df = spark.createDataFrame(rows, f"hits array<{hit}>").select(F.array_sort(interests.seen_on_visit()).alias("seen"))
    assert [r["seen"] for r in df.collect()] == [[], [], ["p/a", "s1"]]
