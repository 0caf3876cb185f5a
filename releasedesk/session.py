"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Parsing 1 MB of compressed pages takes seconds, so allow much smaller partitions to keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A run generates far more classes than the default cache size of 100, and streams reuse theirs in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every new streaming query would recompile all its classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}
_LOCAL_SETTINGS = {
    # All tasks share one JVM, where throughput matters more than short GC pauses.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Local files are cheap to open, so even small ones are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; the master is left to ``spark-submit`` unless ``local_cores`` is given.

    Job results do not depend on these settings, so any other session also works.
    """
    builder = SparkSession.builder.appName("releasedesk").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=settings or {}).getOrCreate()
