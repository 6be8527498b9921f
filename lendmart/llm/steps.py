"""Shared helpers for building the operators' Spark plans."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, lit, pmod, transform, xxhash64

from lendmart.storage.scratch import materialize_with_metrics

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of running steps, and the setting's value before the first one started.
_RUNNING_STEPS: dict[SparkSession, tuple[int, str]] = {}
_STEPS_LOCK = threading.Lock()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared scratch directory and reading it back."""
    return store_with_metrics(df, label)[0]


def store_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame like ``store``, and count its rows in the same pass."""
    stored_df, metrics = store_with_metrics(df, label)
    return stored_df, metrics["rows"] or 0


def store_with_metrics(
    df: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, Mapping[str, Any]]:
    """Materialize a DataFrame, and compute its row count (``rows``) and named aggregates in the same pass.

    The step's shuffle files are never needed afterwards, so Spark is told to clean them up immediately. Otherwise
    shuffle files from every pass of an iterative operator would accumulate on disk.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(
            df, label, F.count("*").alias("rows"), *aggregates
        )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash. Rows are filtered first, so that few need sorting."""
    sample_key = uniform(*df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * max_rows)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the keys, so it is stable across task retries."""
    return pmod(xxhash64(*keys), lit(1 << 53)) / float(1 << 53)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_working_{suffix}") not in existing_names
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build one literal from a list or dict of any size and depth. ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    def update_ref_count(delta: int) -> None:
        with _STEPS_LOCK:
            ref_count, original_value = _RUNNING_STEPS.pop(spark, None) or (
                0,
                spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
            )
            if ref_count := ref_count + delta:
                _RUNNING_STEPS[spark] = ref_count, original_value
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, "true" if ref_count else original_value
            )

    update_ref_count(1)
    try:
        yield
    finally:
        update_ref_count(-1)
