"""Active visitors from stored sketches, against exact counts."""

from __future__ import annotations

import pytest

from tabula.plans import visitors
from tabula.plans.common import Job
from tests.conftest import dataset, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_visitors_are_close_to_exact_counts(spark, folder):
    found = visitors.active_visitors(spark, dataset(folder)).collect()
    exact = duck(dataset(folder)).execute(visitors.ACTIVE_VISITORS_SQL).fetchall()
    assert len(found) == len(exact)
    for row, wanted in zip(sorted(found), exact):
        assert row["day"] == wanted[0]
        for value, true in zip(row[1:], wanted[1:]):
            assert abs(value - true) <= 0.05 * true, row["day"]


def test_a_new_shard_is_added_alone(spark, tmp_path):
    """Made-up sessions: the first shard has left the export when the second one is added."""
    schema = Job(spark, dataset("sf0.001")).table("web_sessions").schema

    def write(shard: str, day: str, ids: list[str]) -> None:
        rows = [{"fullVisitorId": i, "date": day, "table_suffix": shard} for i in ids]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/data/web_sessions.parquet")

    base = f"{tmp_path}/data"
    write("20170101", "20170101", ["01", "1", "2"])
    assert [r[1:] for r in visitors.active_visitors(spark, base).collect()] == [(3.0, 3.0, 3.0)]
    write("20170110", "20170109", ["1", "3"])  # a late row counts on its date
    rows = sorted(visitors.active_visitors(spark, base, shards=["20170110"]).collect())
    assert [r[1:] for r in rows] == [(3, 3, 3), *[(0, 3, 3)] * 6, (0, 0, 3), (2, 2, 4)]
