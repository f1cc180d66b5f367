"""SparkSession configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Artifact isolation is unnecessary with a single session and slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let AQE resize the partitions of cached plans, which also determines output file sizes.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Most shuffled rows are just a few numeric columns, so the 1 MB default is a lot per task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def start_session(
    app_name: str, master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing comes from cluster config or ``options``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
