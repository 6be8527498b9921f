"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by ``order_cols`` descending with nulls last. Null keys compare equal.

    Spark plans this pattern with a window group limit on both sides of the shuffle, so each input partition
    shuffles only one row per key, no matter how many duplicates or corrections it contains.
    """
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_cols)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
