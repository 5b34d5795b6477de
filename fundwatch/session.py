"""SparkSession builder with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Scoring is expensive per shuffled byte, so even a small daily batch is worth parallelizing across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles several hundred classes, and streaming queries reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fundwatch").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
