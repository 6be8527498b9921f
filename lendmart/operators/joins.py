"""Join and union helpers that the DataFrame API doesn't provide."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

# Maximum number of narrow rows to broadcast (about 100 MB in memory).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow DataFrame to avoid a join shuffle, unless its row ``count`` exceeds ``BROADCAST_ROWS``."""
    return broadcast(df) if count <= BROADCAST_ROWS else df


def screened(df: DataFrame, key: Column, filter_keys: DataFrame) -> DataFrame:
    """Prefilter ``df``, without shuffling it, to rows whose ``key`` may be in the single-column ``filter_keys``.

    Rows with equal keys (including null) are kept or dropped together. The filter keys must have the type of ``key``
    and are broadcast as a bounded-size Bloom filter: any number is allowed, more only raise the false positive rate.
    """
    word_index = pmod("_digest", BROADCAST_ROWS).alias("_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    digests = filter_keys.select(xxhash64(*filter_keys.columns).alias("_digest"))
    bloom_filter = digests.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = (
        df.withColumn("_digest", xxhash64(key))
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word")
    )
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"`{column}` <=> `{alias}`" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
