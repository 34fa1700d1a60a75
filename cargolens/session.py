"""Building a Spark session with the settings the analytics assume.

The session time zone is UTC (dates, minute buckets and hour labels are UTC),
stream state is kept in RocksDB, and adaptive execution is on, so Spark coalesces small shuffles, splits
skewed partitions and switches joins to broadcast when a side turns out
small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keyed stream state (one row per shipment) lives off-heap in RocksDB, so
    # it can grow with the number of shipments without pressuring the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cargolens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Get or create a session with the analytics' defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
