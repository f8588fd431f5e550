"""Scalar column helpers.

All of them compose built-in functions, so they stay inside whole-stage code
generation and Catalyst can still push filters around them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names indexed by Spark's dayofweek (1 = Sunday), as the taxi fare
# features spell them.
DAY_NAMES_LONG = ["Sun", "Mon", "Tues", "Wed", "Thurs", "Fri", "Sat"]
# Weekday names as the bike-trip features spell them.
DAY_NAMES_SHORT = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fingerprint(c: str | Column) -> Column:
    """Stable 60-bit integer hash of a text value.

    The first 15 hex digits of its MD5, read as a non-negative long.  The
    same value is computed by any engine with ``md5``, so splits built on it
    can be reproduced outside Spark.
    """
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 15), 16, 10).cast("long")


def hash_bucket(c: str | Column, buckets: int) -> Column:
    """Bucket in ``[0, buckets)`` of a value's fingerprint; equal values share a bucket."""
    return F.pmod(fingerprint(c), F.lit(buckets))


def weekday_name(ts: str | Column, names: list[str]) -> Column:
    """Name of the weekday of a timestamp (session time zone), ``names[0]`` for Sunday."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(_col(ts)))


def utc_year_range(ts: str | Column, year: int) -> Column:
    """``ts`` falls in calendar year ``year`` (UTC), written as a half-open
    timestamp range so the Parquet reader can use it as a pushed filter."""
    lo = datetime(year, 1, 1, tzinfo=timezone.utc)
    hi = datetime(year + 1, 1, 1, tzinfo=timezone.utc)
    col = _col(ts)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double."""
    return F.round(_col(c), places).cast("double")


def auc_grade(auc: str | Column) -> Column:
    """Verbal grade of a ROC AUC; every threshold is strict."""
    a = _col(auc)
    return (
        F.when(a > 0.9, "good")
        .when(a > 0.8, "fair")
        .when(a > 0.7, "decent")
        .when(a > 0.6, "not great")
        .otherwise("poor")
    )


model_quality = auc_grade
