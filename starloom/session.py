"""SparkSession builder with the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs give the same results without these settings; they only affect performance and cleanup.
RECOMMENDED_SETTINGS = {
    # Split skewed join keys across tasks even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates several hundred classes, and streaming reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mappings are available immediately; ICU's take a second or two to initialize per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
