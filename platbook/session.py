"""SparkSession builder with defaults tuned for these jobs. Any other Spark 4 session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that cannot change after the session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Jobs in a run share much of their generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the caller nor the cluster sets a value.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spatial joins are expensive per row, so split skewed partitions at a lower threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Snapshots compress very well. Based on file size alone, Spark would broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "8",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("platbook").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
