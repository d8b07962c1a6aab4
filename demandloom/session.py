"""SparkSession setup for the CLI, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each series explodes into dozens of rows after the shuffle, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "demandloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | dict(overrides or {}))
        .getOrCreate()
    )


def run_concurrently[Key, Result](
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]], max_workers: int = 8
) -> dict[Key, Result]:
    """Run functions that submit Spark jobs in a thread pool, so that short stages share the cluster.

    The jobs inherit the caller's job group and scheduler pool. The first failure in submission order is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
