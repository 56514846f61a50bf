"""SparkSession factory with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins have no broadcast hints. AQE picks broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Listing a few hundred snapshot folders on the driver is faster than launching a job with one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan about four times as slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One star schema build exceeds the default codegen cache of 100 classes, so a stream would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit; `settings` override the defaults."""
    builder = SparkSession.builder.appName("flightstar").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
