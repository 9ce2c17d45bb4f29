"""SparkSession builders with defaults tuned for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark builds a description of every plan, and again after each stage, even with the UI off.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative fits repeat the same few plans, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles plan building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The library also works with any externally created session."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starsift").config(map=config).getOrCreate()


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return get_or_create_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            # By default every small task would allocate and clear pages of up to 64 MB.
            "spark.buffer.pageSize": "2m",
            **(settings or {}),
        }
    )
