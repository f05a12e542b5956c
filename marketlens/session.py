"""Session settings the jobs are designed for.

Adaptive execution re-plans joins at run time (broadcasting a side it has measured as small),
splits skewed join partitions, and coalesces small shuffle partitions. Times are UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Deduplication remembers every message, more than fits in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build(master: str | None = None, app_name: str = "marketlens",
          extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings plus `extra`.

    The web UI is off unless `extra` turns it on: batch jobs open no port of their own.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
