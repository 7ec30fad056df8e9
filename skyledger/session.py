"""SparkSession configuration tuned for the library's jobs.

Results do not depend on these settings, so any other session also works.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Splitting partitions skewed by a hot city or brand key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has min/max statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each micro-batch runs dozens of small plans; keep their generated code cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Inputs are small in local mode, so use small tasks and memory pages. Listing a directory on the driver
# is also cheaper than launching a parallel listing job.
LOCAL_SPARK_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    conf = dict(SPARK_CONF)
    if master:
        conf["spark.master"] = master
        if master.startswith("local"):
            conf.update(LOCAL_SPARK_CONF)
    conf.update(overrides or {})
    return SparkSession.builder.appName("skyledger").config(map=conf).getOrCreate()
