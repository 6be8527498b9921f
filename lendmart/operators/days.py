"""Collect a table's dates for use as literals, which avoids joins and enables file skipping."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendmart.storage.scratch import materialize_with_metrics


def distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the sorted distinct non-null dates. Safe to collect, as the calendar bounds the result size."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect() if day)


def with_date_bounds(
    df: DataFrame, date_col: str, keep: Column | None = None
) -> DataFrame:
    """Filter by ``keep`` and add the ``earliest`` and ``latest`` dates of the unfiltered input, evaluating it once."""
    bounds = {"earliest": F.min(date_col), "latest": F.max(date_col)}
    filtered, metrics = materialize_with_metrics(
        df, "span", *(bound.alias(name) for name, bound in bounds.items()), keep=keep
    )
    return filtered.withColumns(
        {name: lit(metrics[name]).cast("date") for name in bounds}
    )
