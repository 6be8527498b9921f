"""Range partitioning that shuffles wide rows once, into partitions small enough to sort in memory."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    lag,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from lendmart.operators.joins import union_all

# Sorting this many statement records takes about 150 MB.
ROWS_PER_RANGE = 250_000
# The per-row group lookup is a linear scan, which is still fast for 100 years of monthly groups.
MOST_GROUPS = 1200

RANGE_COLUMN = "_range"


def group_sizes(df: DataFrame, group_col: Column | str) -> Counter[int]:
    """Count rows per value of a low-cardinality column, such as a month, keyed by the value's hash."""
    return Counter(dict(df.groupBy(xxhash64(group_col)).count().collect()))


def partition_into_ranges(
    df: DataFrame, count: int, key: Sequence[str], sizes: Counter[int] | None = None
) -> DataFrame:
    """Repartition about ``count`` rows evenly by ``key``. More rows produce more partitions, not larger ones.

    Spark recomputes the input to sample range boundaries. Passing the ``group_sizes`` of the first key column
    avoids that pass. Either way, a window over the key and the added ``RANGE_COLUMN`` needs no further shuffle.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_RANGE)
    )
    if not sizes or len(sizes) > MOST_GROUPS:
        return df.repartitionByRange(num_partitions, *key).withColumn(
            RANGE_COLUMN, lit(0)
        )
    partition_id = (
        _estimate_row_position(key, sizes) / sizes.total() * num_partitions
    ).cast("int")
    return df.withColumn(RANGE_COLUMN, partition_id).repartitionById(
        num_partitions, RANGE_COLUMN
    )


def select_rows_by_key(
    df: DataFrame, markers: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Select one row of ``df`` per marker, matching null-safely on ``key``, and add the marker's other columns.

    Markers must be unique by key. They can be computed from a narrow projection, so wide rows are shuffled only here.
    Unlike a join, this leaves the result range-partitioned by key, ready to write partitioned by the first key column.
    Like any partition column, that column must have low cardinality.
    """
    extra_cols = [name for name in markers.columns if name not in key]
    sizes = group_sizes(df, key[0])
    combined = partition_into_ranges(
        union_all([df, markers.withColumn("_is_marked", lit(True))]),
        sizes.total(),
        key,
        sizes,
    )
    window = Window.partitionBy(*key, RANGE_COLUMN).orderBy(
        asc_nulls_last("_is_marked")
    )
    marked = combined.withColumns(
        {name: lag(name).over(window) for name in ("_is_marked", *extra_cols)}
    )
    return marked.filter("_is_marked").select(*df.columns, *extra_cols)


def _estimate_row_position(key: Sequence[str], sizes: Counter[int]) -> Column:
    """Estimate a row's global position as its group's cumulative offset plus its key hash modulo the group size."""

    def lookup_by_group(values: Iterable[int]) -> Column:
        entries = ", ".join(
            f"{group_hash}L, {value}L" for group_hash, value in zip(sizes, values)
        )
        return try_element_at(expr(f"map({entries})"), xxhash64(key[0]))

    return lookup_by_group(accumulate(sizes.values(), initial=0)) + pmod(
        xxhash64(*key), lookup_by_group(sizes.values())
    )
