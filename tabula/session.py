"""Session helpers: time zone, store location and checkpoint location."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.tabula.store"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every calendar field the library derives (hour, weekday, year, month start)
    is defined in UTC, so the session must render timestamps in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def store_root(spark: SparkSession) -> str:
    """Root folder of tables and models written by the library.

    ``spark.tabula.store`` if set, else the session's warehouse folder, which on
    a cluster is shared storage.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    ``spark.checkpoint.dir`` names it on a cluster; without it the store root is
    used, never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = store_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def local_session(app: str = "tabula", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
