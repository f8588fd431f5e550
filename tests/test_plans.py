"""Physical plans: filters reach the scan, columns are pruned, scoring stays in the JVM."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tabula.operators import model as M
from tabula.plans import bikes, relational, web
from tabula.plans.common import Job
from tabula.sources.tables import read_table, shard_range
from tests.conftest import dataset


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_shard_range_is_pushed_to_the_scan(spark):
    sessions = read_table(spark, dataset("sf0.01"), "web_sessions")
    text = plan(shard_range(sessions, "20170701", "20170801").select("fullVisitorId"))
    assert "PushedFilters" in text and "table_suffix" in text.split("PushedFilters")[1].split("\n")[0]


def test_nested_columns_are_pruned(spark):
    sessions = read_table(spark, dataset("sf0.01"), "web_sessions")
    rows = web.purchase_rows(sessions, *web.PURCHASE_EVAL_SHARDS)
    schema_line = next(line for line in plan(rows).splitlines() if "ReadSchema" in line)
    assert "hits" not in schema_line and "trafficSource" not in schema_line
    assert "operatingSystem" in schema_line and "browser" not in schema_line


def test_year_filter_is_a_pushed_timestamp_range(spark):
    text = plan(bikes.subscriber_rows(Job(spark, dataset("sf0.01"))))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(start_time" in pushed and "LessThan(start_time" in pushed


def test_scoring_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 0), ("a", 3.0, 1), ("b", 0.5, 0)],
                               "g string, x double, label long")
    model = M.fit(df, "label", M.LOGISTIC, "m")
    text = plan(M.predict(model, df))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "[codegen id" in text


def test_partitioned_session_table_prunes_shards(spark):
    base = dataset("sf0.01")
    text = plan(relational.shard_range_scan(spark, base))
    assert "PartitionFilters" in text
    partition_line = next(line for line in text.splitlines() if "PartitionFilters" in line)
    assert "table_suffix" in partition_line


def test_per_visitor_label_uses_partial_aggregation(spark):
    sessions = read_table(spark, dataset("sf0.01"), "web_sessions")
    text = plan(web.labels_of(sessions))
    assert text.count("HashAggregate") >= 2 and "hashpartitioning(fullVisitorId" in text
