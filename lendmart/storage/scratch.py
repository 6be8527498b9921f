"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Without this, a small cached batch keeps every shuffle partition, and each write produces hundreds of files.
_CACHED_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTING_LOCK = threading.Lock()


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="lendmart-")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return _get_local_scratch_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to the scratch directory and read them back to truncate lineage and get accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, *aggregates: Column, keep: Column | None = None
) -> tuple[DataFrame, Mapping[str, Any]]:
    """Materialize the rows matching ``keep`` and compute named aggregates over all rows in the same pass.

    Any aggregate may be None if the input is empty.
    """
    observation = Observation()
    observed = rows.observe(observation, *aggregates)
    materialized = materialize(
        observed if keep is None else observed.filter(keep), prefix
    )
    return materialized, defaultdict(lambda: None, observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed from their lineage."""
    conf = rows.sparkSession.conf
    with _SETTING_LOCK:
        original_value = conf.get(_CACHED_PARTITIONING_SETTING)
        conf.set(_CACHED_PARTITIONING_SETTING, "true")
        try:
            rows.persist()
        finally:
            conf.set(_CACHED_PARTITIONING_SETTING, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()
