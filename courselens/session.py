"""SparkSession factories with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile methods above this bytecode size, which codegen for wide CSV records can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs run many small plans; these settings cut the per-plan overhead of building, compiling and explaining.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

# Streaming state exceeds the heap at cluster scale, so keep it in RocksDB on the executors' disks.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a cluster session, leaving the master, memory and partition settings to ``spark-submit``."""
    return _build_session({**_CLUSTER_SETTINGS, **(settings or {})})


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session, tuned for a low file open cost and one task per core in each stage."""
    return _build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.buffer.pageSize": "1m",
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def _build_session(settings: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("courselens")
        .config(map={**_COMMON_SETTINGS, **settings})
        .getOrCreate()
    )
