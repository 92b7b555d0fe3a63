"""Size thresholds at which operators switch strategy. They affect speed and memory use, never results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.loadstone.broadcastBytes"
ROWS_PER_TASK = "spark.loadstone.rowsPerTask"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes when serialized as JSON."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest per-group limit that Spark pushes down before a window's shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
