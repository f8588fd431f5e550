"""Keep the clean session table in step with an export, rewriting only the shards that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.operators.prep import distinct_for_layout, split_valid
from tabula.plans.web import SESSIONS_PER_FILE, session_rules
from tabula.sources.store import Store
from tabula.streaming.sessions import row_fingerprint

STATES = "session_shard_states"


def shard_states(sessions: DataFrame) -> DataFrame:
    """Per shard its distinct ``rows`` and a ``digest`` of them that no order or repeat changes."""
    prints = sessions.select("table_suffix", row_fingerprint(sessions.columns).alias("print")).distinct()
    half = lambda start: F.sum(F.conv(F.substring("print", start, 15), 16, 10).cast("decimal(20,0)")).cast("string")
    return prints.groupBy("table_suffix").agg(F.count(F.lit(1)).alias("rows"), F.concat_ws("-", half(1), half(17)).alias("digest"))


def refresh_sessions(store: Store, export: DataFrame, rows_per_file: int = SESSIONS_PER_FILE) -> DataFrame:
    """Bring table ``sessions`` of ``store`` to the valid rows of ``export``, each once.

    New and changed shards are written, shards without a valid row are dropped and the others keep their files. Readers see
    the table before or after, never between. Invalid rows go to ``sessions_quarantine`` with a reason.
    Returns per shard what happened: ``rows_before``, ``rows_after`` and ``state``. A refresh that was cut short is made up for by the next one.
    """
    spark = store.spark
    valid, bad = split_valid(export, session_rules(), "reason")
    now = {r["table_suffix"]: (r["rows"], r["digest"]) for r in shard_states(valid).collect()}  # one row per shard
    before = {r["table_suffix"]: (r["rows"], r["digest"]) for r in store.read_table(STATES).collect()} if store.has_table(STATES) else {}
    changed = [s for s in now if now[s] != before.get(s)]
    gone = [s for s in before if s not in now]
    if changed or gone:
        rows = distinct_for_layout(valid.where(F.col("table_suffix").isin(changed)), "table_suffix", ["fullVisitorId", "visitId"], rows_per_file)
        store.write_table(rows, "sessions", ["table_suffix"], replace_partitions=True, drop=gone)
        store.write_table(spark.createDataFrame([(s, *state) for s, state in now.items()], "table_suffix string, rows long, digest string"), STATES)
    store.write_table(bad, "sessions_quarantine")
    found = []
    for shard in sorted({*before, *now}):
        state = "new" if shard not in before else "removed" if shard not in now else "changed" if now[shard] != before[shard] else "unchanged"
        found.append((shard, state, before.get(shard, (0,))[0], now.get(shard, (0,))[0]))
    return spark.createDataFrame(found, "table_suffix string, state string, rows_before long, rows_after long")
