"""Spark session builders for cluster and local execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Applied unless the deployment has set the key itself.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above this many sketches per task, Spark uses sort-based aggregation. A month has 150; the default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Streaming queries keep state for every contract, which would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_session(app_name: str = "viewmart") -> SparkSession:
    """Return the session for a submitted job. Master, resources, paths and credentials come from the deployment."""
    return _apply_defaults(SparkSession.builder.appName(app_name).getOrCreate())


def local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every expression dominates planning time for short jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single job generates more classes than fit in the default 100-entry codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Listing a month of partitions on local disk is faster than launching a Spark job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
    builder = SparkSession.builder.appName("viewmart").master(f"local[{cores}]")
    return _apply_defaults(
        builder.config(map=local_conf | (settings or {})).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, at_once: int
) -> None:
    """Call ``job`` for each item on up to ``at_once`` threads, for Spark jobs too small to saturate the cluster.

    Jobs inherit the caller's job group and scheduler pool. All jobs run before the first failure is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    for future in futures:
        future.result()


def _apply_defaults(spark: SparkSession) -> SparkSession:
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
