"""Exact ranks and percentiles within groups of any size.

A window over the group, or Spark's ``percentile``, sends all of a group's values to one task. Instead, each
group is split into narrow value buckets. Each bucket is sorted independently, and a running total over the
small set of buckets gives each bucket's rank offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    ln,
    signum,
    struct,
    when,
    zeroifnull,
)

# Buckets per factor of e, giving each bucket a relative width of about 3%.
_RESOLUTION = 32
# Large enough to keep the shifted logarithm positive, even for the smallest double.
_LOG_OFFSET = 750


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank within the group.

    ``ties`` counts rows with that value, ``below`` rows with a smaller one, and ``group_size`` all non-null rows.
    """
    bucket = zeroifnull(
        floor(signum(value_col) * (ln(F.abs(value_col)) + _LOG_OFFSET) * _RESOLUTION)
    )
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
        .withColumn(
            "_cell", struct(struct(*group_cols).alias("group"), bucket.alias("range"))
        )
    )
    group_window = Window.partitionBy("_cell.group")
    offsets = (
        counts.groupBy("_cell")
        .agg(F.sum("ties").alias("_size"))
        .select(
            "_cell",
            (
                F.sum("_size").over(group_window.orderBy("_cell.range")) - col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return (
        counts.withColumn(
            "below",
            F.sum("ties").over(Window.partitionBy("_cell").orderBy(value_col))
            - col("ties"),
        )
        .join(offsets, "_cell")
        .withColumn("below", col("below") + col("_offset"))
        .drop("_cell", "_offset")
    )


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate ``value_ranks`` output to the linearly interpolated value at position ``fraction * (n - 1)``."""
    position = (col("group_size") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col(value_col))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
