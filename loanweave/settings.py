"""Size limits at which operators switch from their simple plan to their large-data plan."""

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.loanweave.rowsPerTask"
BROADCAST_ROWS_KEY = "spark.loanweave.broadcastRows"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key or group that one task should sort or join, assuming narrow rows."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "2000000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table, assuming narrow rows."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))
