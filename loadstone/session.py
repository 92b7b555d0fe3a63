"""A Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from loadstone.common.gateway import enable_jvm_lookup_cache

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small shuffles often feed expensive stages, such as matching a whole workload, so they should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Each Arrow batch sent to Python has several off-heap copies, so batches of long texts must be small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
    # Listing this many directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # These reduce the time to build, explain and compile the wide plans that most jobs have.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("loadstone").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    enable_jvm_lookup_cache(spark)
    return spark
