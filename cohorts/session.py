"""Spark session configuration tuned for these jobs. None of the settings affect results."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from cohorts.workspace import is_local

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The Spark 4.1 planner can assume a union preserves its inputs' partitioning, then fail when it does not.
    "spark.sql.unionOutputPartitioning": "false",
    # Recommendations rank the top 1,020 songs; by default only window limits up to 1,000 apply before a shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    # Recording the Python call site of every column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # End-to-end runs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For cluster deployments, where streaming state does not fit in executor heap memory.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For local mode, where tasks are small: zeroing the default 64 MB pages would dominate their runtime.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    deployment_settings = (
        LOCAL_SETTINGS if master and is_local(master) else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("cohorts").config(
        map={**SETTINGS, **deployment_settings, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
