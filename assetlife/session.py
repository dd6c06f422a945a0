"""SparkSession builder with recommended defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per asset and may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The library ships no JVM classes, so executors do not need per-session class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("assetlife")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_CONFIG, **(config or {})}).getOrCreate()
