"""Spark session tuned for these jobs. Results do not depend on these settings, so any other session also works."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single poll or refresh compiles more than the default 100 classes, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are partitioned by day, and listing a few months of partitions on the driver is faster than running a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # With isolation enabled, every streaming query recompiles its classes in its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetgauge").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in one JVM and therefore share local files and embedded databases."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
