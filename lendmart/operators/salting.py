"""Salted many-to-one joins for skewed keys.

The many side is salted by hashing another column. Each lookup row is replicated only for the salts that occur
with its key, so non-skewed keys add no overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, pmod

_SALT_BUCKETS = 1024


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add aggregates per non-null key, like a window function but without sending a whole key to one task."""
    salted = _with_salt(df, salt_by)
    totals = salted.groupBy(key).agg(*aggregates, collect_set("_salt").alias("_salt"))
    return salted.join(
        totals.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to a lookup table that has one row per key and may be too large to broadcast."""
    salted = _with_salt(df, salt_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def salt(salt_by: str) -> Column:
    """Return the row's salt bucket, derived from the hash of the ``salt_by`` column."""
    return pmod(F.hash(salt_by), _SALT_BUCKETS)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", salt(salt_by))
