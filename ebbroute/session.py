"""Spark session setup for the command-line entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Limit Python worker memory usage when rows contain long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Loops and micro-batches reuse more plan fragments than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression dominates short jobs' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )
