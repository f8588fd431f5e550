"""Table scans: one table, a family of daily shards, or an inclusive shard range."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.sources.schemas import SCHEMAS
from tabula.session import use_utc


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base`` (one Parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table of ``base`` with its declared schema.

    The scan stays lazy; Catalyst pushes filters and prunes (nested) columns
    into the Parquet reader.
    """
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def table_fingerprint(spark: SparkSession, base: str, name: str) -> str:
    """Digest of the files that make up table ``name`` right now.

    Built from the file listing Spark already holds for the scan (no data is
    read).  Spark writers give every rewrite new file names, so a reload,
    an appended shard or a removed file changes the digest.
    """
    files = sorted(read_table(spark, base, name).inputFiles())
    digest = hashlib.md5()
    for f in files:
        digest.update(f.encode())
        digest.update(b"\n")
    return f"{len(files)}:{digest.hexdigest()}"


def shard_range(df: DataFrame, lo: str, hi: str, column: str = "table_suffix") -> DataFrame:
    """Rows whose shard name lies in ``[lo, hi]``, compared as text.

    Shard names are ``yyyyMMdd`` text and the bounds need not be real dates
    ('20170631' is a valid upper bound), so the comparison never parses them.
    On a table partitioned by the shard column this is a partition filter.
    """
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def in_text_range(column: str | Column, lo: str, hi: str) -> Column:
    """Inclusive text range test, for dates held as ``yyyyMMdd`` text."""
    col = F.col(column) if isinstance(column, str) else column
    return col.between(F.lit(lo), F.lit(hi))
