"""Dataset preparation: splits, labels, funnel progress, calendar and distance
features, bounds, profiles, mirrored outcomes, pair features and validation.

Every operator takes and returns DataFrames and is written with built-in
functions, so Catalyst can push filters through it and keep it in code
generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.columns import hash_bucket, weekday_name

# Entrant lists above this size are not a tournament field; all-pairs output
# grows with the square of it.
MAX_PAIR_ENTRANTS = 4096
# Output folders whose row counts are gathered to size their salts.
MAX_LAYOUT_VALUES = 100_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- splits -----------------------------------------------------------------

def hash_split(df: DataFrame, key: str | Column, modulus: int, buckets: Sequence[int]) -> DataFrame:
    """Rows whose key hashes into one of ``buckets`` of ``modulus``.

    Repeatable and disjoint across bucket sets; equal keys always land together.
    """
    return df.where(hash_bucket(key, modulus).isin(list(buckets)))


def range_split(df: DataFrame, column: str | Column, lo, hi) -> DataFrame:
    """Rows with ``column`` in the inclusive range ``[lo, hi]``."""
    return df.where(_col(column).between(F.lit(lo), F.lit(hi)))


# -- labels -----------------------------------------------------------------

def entity_label(df: DataFrame, key: str, condition: Column, name: str) -> DataFrame:
    """One row per ``key`` with ``name`` = 1 if any of its rows meets
    ``condition`` (NULL counts as not met), else 0.

    Partial aggregation combines each key map-side, so a key that holds a large
    share of the rows costs one row per map task in the shuffle.
    """
    return df.groupBy(key).agg(F.max(F.coalesce(condition, F.lit(False)).cast("long")).alias(name))


def entity_conversion(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Distinct entities, those meeting ``condition`` at least once, and their ratio.

    Entities are first reduced per key (one shuffle), then counted globally.
    """
    per = entity_label(df, key, condition, "__hit")
    return per.agg(
        F.count(F.lit(1)).alias("total_visitors"),
        F.sum("__hit").alias("total_purchasers"),
    ).select(
        "total_visitors",
        F.coalesce(F.col("total_purchasers"), F.lit(0)).cast("long").alias("total_purchasers"),
        F.try_divide(F.col("total_purchasers").cast("double"), F.col("total_visitors")).alias("conversion_rate"),
    )


def funnel_progress(steps: str | Column) -> Column:
    """Furthest funnel step in an array of hit structs, per row; only the steps are read.

    Steps are digits held as text, compared as integers ('10' beats '9'); a
    step that is NULL or not a number is ignored.  The array is reduced in
    place, without unnesting and regrouping.
    """
    return F.array_max(F.transform(_col(steps)["eCommerceAction"]["action_type"], lambda step: step.try_cast("long")))


def non_empty(array: str | Column) -> Column:
    """The array is neither NULL nor empty."""
    a = _col(array)
    return a.isNotNull() & (F.size(a) > 0)


# -- calendar, distance and bounds --------------------------------------------

def calendar_features(ts: str | Column, day_names: list[str]) -> dict[str, Column]:
    """Weekday name, hour and year of a timestamp (UTC session)."""
    t = _col(ts)
    return {
        "dayofweek": weekday_name(t, day_names),
        "hourofday": F.hour(t).cast("long"),
        "year": F.year(t).cast("long"),
    }


def distance_features(x1: str, y1: str, x2: str, y2: str) -> dict[str, Column]:
    """Straight-line distance between two points in coordinate units, and the absolute gap per axis."""
    dx = F.col(x1) - F.col(x2)
    dy = F.col(y1) - F.col(y2)
    return {
        "dist": F.sqrt(F.pow(dx, 2) + F.pow(dy, 2)),
        "longitude": F.abs(dx),
        "latitude": F.abs(dy),
    }


def within_box(lon_cols: Sequence[str], lat_cols: Sequence[str], lon: tuple[float, float],
               lat: tuple[float, float]) -> Column:
    """All longitudes strictly inside ``lon`` and all latitudes strictly inside ``lat``."""
    cond = F.lit(True)
    for c in lon_cols:
        cond = cond & (F.col(c) > lon[0]) & (F.col(c) < lon[1])
    for c in lat_cols:
        cond = cond & (F.col(c) > lat[0]) & (F.col(c) < lat[1])
    return cond


def column_profile(df: DataFrame, column: str) -> DataFrame:
    """Count, minimum, maximum, mean and sample standard deviation of one column, in one pass."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("num_fares"),
        F.min(c).alias("low_fare"),
        F.max(c).alias("high_fare"),
        F.avg(c).alias("avg_fare"),
        F.stddev_samp(c).alias("stddev"),
    )


# -- outcomes and pairs --------------------------------------------------------

def mirror_outcomes(
    df: DataFrame,
    shared: Sequence[str],
    paired: Sequence[str],
    first: str = "win_",
    second: str = "lose_",
    labels: tuple[str, str] = ("win", "loss"),
    opponent: str = "opponent_",
) -> DataFrame:
    """Turn each winner/loser row into two rows seen from each side.

    The first row takes ``labels[0]`` with ``paired`` fields from ``first``
    and opponent fields from ``second``; the second row swaps them.  One scan,
    no union: ``inline`` over a two-element array.
    """
    def side(label: str, own: str, other: str) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            *[F.col(own + p).alias(p) for p in paired],
            *[F.col(other + p).alias(opponent + p) for p in paired],
        )

    both = F.array(side(labels[0], first, second), side(labels[1], second, first))
    return df.select(*shared, F.inline(both))


def pair_features(
    pairs: DataFrame,
    stats: DataFrame,
    team: str,
    opponent: str,
    stats_key: str,
    season: str | None,
    measures: Sequence[str],
    opp_prefix: str = "opp_",
) -> DataFrame:
    """Left-join both sides of each pair to their statistics.

    ``stats`` is joined on ``stats_key`` = the side's name (and ``season`` if
    given) once for the team and once for the opponent, whose measures are
    prefixed with ``opp_``.  A side without statistics keeps the row with
    NULL measures; a side with two records fans out.
    """
    keys = [stats_key] + ([season] if season else [])
    own = stats.select(*[F.col(k).alias(f"__t_{k}") for k in keys], *[F.col(m) for m in measures])
    opp = stats.select(*[F.col(k).alias(f"__o_{k}") for k in keys],
                       *[F.col(m).alias(opp_prefix + m) for m in measures])
    cond_t = F.col(team) == F.col(f"__t_{stats_key}")
    cond_o = F.col(opponent) == F.col(f"__o_{stats_key}")
    if season:
        cond_t = cond_t & (F.col(season) == F.col(f"__t_{season}"))
        cond_o = cond_o & (F.col(season) == F.col(f"__o_{season}"))
    joined = pairs.join(own, cond_t, "left").join(opp, cond_o, "left")
    return joined.drop(*[f"__t_{k}" for k in keys], *[f"__o_{k}" for k in keys])


def all_pairs(df: DataFrame, key: str, columns: Sequence[str], left: str, right: str) -> DataFrame:
    """Every ordered pair of two rows with different ``key``; the output has
    n(n-1) rows (fewer with repeated keys) by definition.

    Up to ``MAX_PAIR_ENTRANTS`` rows the right side is broadcast.  Beyond that
    the rows are split into g hash groups of about that size and every group
    meets every group through an equi-join on (left group, right group), each
    side copied g times: all pairs still come out, and each join task holds
    the rows of one group pair.
    """
    n = df.count()
    a = df.select(*[F.col(c).alias(left + c) for c in columns])
    b = df.select(*[F.col(c).alias(right + c) for c in columns])
    different = F.col(left + key) != F.col(right + key)
    if n <= MAX_PAIR_ENTRANTS:
        return a.join(F.broadcast(b), different, "inner")
    g = -(-n // MAX_PAIR_ENTRANTS)
    every = F.explode(F.sequence(F.lit(0), F.lit(g - 1)))
    a = a.select("*", F.pmod(F.xxhash64(left + key), F.lit(g)).alias("__gl"), every.alias("__gr"))
    b = b.select("*", every.alias("__gl"), F.pmod(F.xxhash64(right + key), F.lit(g)).alias("__gr"))
    return a.join(b, ["__gl", "__gr"], "inner").where(different).drop("__gl", "__gr")


def busiest_key(df: DataFrame, key: str) -> DataFrame:
    """The value of ``key`` with the most rows, ties broken by the smaller value (one row)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.orderBy(F.col("__n").desc(), F.col(key).asc()).limit(1).select(key)


# -- validation ---------------------------------------------------------------

def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule (in order) a row fails, NULL if it passes all.

    Each rule is (name, test of validity); a NULL test counts as failed.
    """
    out = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason"):
    """(valid rows, quarantined rows with the first failed rule in ``reason``)."""
    tagged = df.withColumn(reason, first_failed_rule(rules))
    return tagged.where(F.col(reason).isNull()).drop(reason), tagged.where(F.col(reason).isNotNull())


def spread_for_layout(
    df: DataFrame,
    layout: str,
    spread: Sequence[str],
    rows_per_file: int = 1_000_000,
    files_per_value: int | None = None,
) -> DataFrame:
    """Lay rows out for a write partitioned by ``layout``, in one shuffle; equal rows share a task.

    Each value gets as many salts, taken from the ``spread`` columns of the row
    itself, as it has ``rows_per_file`` rows, from a count per value taken first
    (a scan of the columns the rules and ``layout`` need, reduced map-side).  A
    value holding a third of all rows is spread over many tasks while a small
    value stays one file.  Small values share a task up to ``rows_per_file``
    rows, so the number of tasks grows with the table and none outgrows memory.
    The count table has one row per output folder; it is broadcast after a size
    check, and past ``MAX_LAYOUT_VALUES`` every value takes the session's shuffle
    partition count of salts instead.  ``files_per_value`` fixes the salt
    count for every value and skips the count.  Adds the column ``__part``.
    """
    hashed = F.xxhash64(*[F.col(c) for c in spread])
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if files_per_value is None:
        counts = df.groupBy(layout).agg(F.count(F.lit(1)).alias("__rows"))
        found = counts.limit(MAX_LAYOUT_VALUES + 1).collect()
        if len(found) > MAX_LAYOUT_VALUES:
            files_per_value = partitions
        else:
            total = sum(r["__rows"] for r in found)
            most = min(rows_per_file, max(rows_per_file // 20, -(-total // partitions)))
            places, task, held = [], 0, 0
            for value, rows in sorted(found, key=lambda r: (r[0] is not None, r[0])):
                salts = max(1, -(-rows // rows_per_file))
                if held and held + rows // salts > most:
                    task, held = task + 1, 0
                places.append((value, task, salts))
                task, held = task + salts - 1, rows // salts + (held if salts == 1 else 0)
            places = df.sparkSession.createDataFrame(
                places, counts.select(layout).schema.add("__first", "long", False).add("__salts", "long", False))
            part = F.coalesce(F.col("__first") + F.pmod(hashed, F.col("__salts")), F.lit(0)).cast("int")
            keyed = df.join(F.broadcast(places), layout, "left").withColumn("__part", part).drop("__first", "__salts")
            return keyed.repartitionById(task + 1, "__part")
    return df.withColumn("__part", F.pmod(hashed, F.lit(files_per_value))).repartition(layout, "__part")


def distinct_for_layout(
    df: DataFrame,
    layout: str,
    spread: Sequence[str],
    rows_per_file: int = 1_000_000,
    files_per_value: int | None = None,
) -> DataFrame:
    """Drop exact repeats with the one shuffle that also lays rows out for a
    write partitioned by ``layout``, as in :func:`spread_for_layout`.

    That partitioning already clusters equal rows, so the de-duplication needs
    no second exchange, and each task then writes one file per ``layout`` value it holds.
    """
    return spread_for_layout(df, layout, spread, rows_per_file, files_per_value).dropDuplicates().drop("__part")
