"""Spark session setup for the CLI and concurrent execution of independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str = "lendmart", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. The master and resources come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression dominates planning time for wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A build or a micro-batch needs more generated classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # A row can hold a 1 MB document, and each column batch must stay below 2 GB.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone a session with the given SQL settings overridden, leaving the original session unchanged."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. All finish before the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
