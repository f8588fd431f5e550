"""Refreshing the session table from exports made up for the tests."""

from __future__ import annotations

import uuid

from tabula.plans.refresh import refresh_sessions
from tabula.sources.schemas import WEB_SESSIONS
from tabula.sources.store import Store
from tests.test_streaming import ROWS, session


def test_only_changed_shards_are_rewritten(spark):
    store = Store(spark, f"t_{uuid.uuid4().hex[:8]}").create_namespace()
    export = lambda rows: spark.createDataFrame(rows, WEB_SESSIONS)
    days = sorted({r["table_suffix"] for r in ROWS})
    first = {r["table_suffix"]: tuple(r)[1:] for r in refresh_sessions(store, export(ROWS)).collect()}
    assert {x[0] for x in first.values()} == {"new"} and sorted(first) == days
    folders = lambda: {f.split("=")[-1]: f for f in store.commit_of("sessions")["folders"]}
    before = folders()

    more = session("made up", 77, days[1], days[1], "Spain", "Linux", 1)
    rows = [*[r for r in ROWS if r["table_suffix"] != days[2]], ROWS[0], more, session("x", 1, "20170231", "20170231", "Spain", "Linux", 1)]
    found = {r["table_suffix"]: r["state"] for r in refresh_sessions(store, export(rows)).collect()}
    assert found == {days[0]: "unchanged", days[1]: "changed", days[2]: "removed"}
    after = folders()
    assert sorted(after) == days[:2] and after[days[0]] == before[days[0]] and after[days[1]] != before[days[1]]
    assert store.read_table("sessions", WEB_SESSIONS).count() == first[days[0]][2] + first[days[1]][2] + 1
    assert [r["reason"] for r in store.read_table("sessions_quarantine").collect()] == ["date_not_a_day"]
    assert {r["state"] for r in refresh_sessions(store, export(rows)).collect()} == {"unchanged"}
    assert refresh_sessions(store, export([])).count() == 2 and store.read_table("sessions", WEB_SESSIONS).count() == 0
