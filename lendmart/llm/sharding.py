"""Range partitioning with sampled splitters: each shard is a key range, and shards are nearly equal in bytes.

A size-weighted sample of the keys gives quantile boundaries for many more ranges than shards. The ranges are
measured exactly, oversized ones are resampled and split, and consecutive ranges are merged into shards. Records
are only ever sorted within one range. All per-record processing uses built-in Spark functions.
"""

from collections import Counter
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from lendmart.llm.steps import nested_literal, store_with_metrics, uniform

_RANGES_PER_SHARD = 256
_RANGE_BYTES = 1 << 30
# Together with the samples per range, this bounds the data collected to the driver, regardless of input size.
_MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 8
# Rows with the same key stay together unless they exceed this fraction of a shard.
_MAX_KEY_SHARE = 0.03
# Tie-breaker for a splitter that sorts before all records with its key.
_MIN_TIE_BREAKER = -(1 << 63)

Splitter = tuple[int, int]


def text_size(column: str = "text") -> Column:
    """Return the text's UTF-8 length in bytes (0 if null), plus one for a trailing newline."""
    return coalesce(octet_length(column), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, tie_breaker: Column
) -> DataFrame:
    """Add or replace ``shard`` (0-based) and ``slot``, the row's index in its shard by ``key`` and ``tie_breaker``.

    All three expressions must be integers; hash any other key. A shard's total ``size`` differs from the mean by at
    most one range: 3% of the mean (for up to 490 shards), or one record if that is larger. Rows with the same key
    stay together unless they exceed that size; then they are split by tie-breaker, so hot keys don't cause skew.

    A null key or tie-breaker is treated as 0, and a size that is null or below 1 as 1. Slots have no gaps. Rows with
    the same key and tie-breaker, such as duplicates, get consecutive slots in one shard. Small or empty inputs leave
    shards empty.
    """
    if not 1 <= num_shards <= _MAX_RANGES // 4:
        raise ValueError(
            f"The number of shards must lie between 1 and {_MAX_RANGES // 4}."
        )
    position = struct(
        _to_long_or_zero(key).alias("key"), _to_long_or_zero(tie_breaker).alias("tie")
    )
    keys_df = df.select(
        position.alias("position"),
        greatest(_to_long_or_zero(size), lit(1)).alias("size"),
    )
    stored_keys_df, metrics = store_with_metrics(
        keys_df, "shard-keys", F.sum("size").alias("size")
    )
    total_size = metrics["size"] or 1
    num_ranges = min(
        max(num_shards * _RANGES_PER_SHARD, total_size // _RANGE_BYTES), _MAX_RANGES
    )
    splitters, range_stats = _find_splitters(
        stored_keys_df,
        total_size / num_ranges,
        max(2 / num_ranges, _MAX_KEY_SHARE / num_shards) * total_size,
    )

    assignment = nested_literal(
        _assign_ranges_to_shards(range_stats, len(splitters) + 1, num_shards),
        "array<array<long>>",
    )[col("range")]
    # Spark evaluates plain projections of local relations during planning, before the splitters are constant-folded.
    # Adding a generator (explode) defers that evaluation to the tasks.
    ranked_df = (
        df.select(struct("*").alias("row"), explode(array(position)).alias("position"))
        .withColumn("range", _find_range_index(splitters))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("range").orderBy("position")) - 1,
        )
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.select(
        *passthrough_columns,
        assignment[0].cast("int").alias("shard"),
        (assignment[1] + col("rank")).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard, with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _to_long_or_zero(value: Column) -> Column:
    return coalesce(value.cast("long"), lit(0).cast("long"))


def _find_splitters(
    keys_df: DataFrame, target_size: float, max_key_size: float
) -> tuple[list[Splitter], list[Row]]:
    """Return splitters that leave no range oversized, and the statistics of each range.

    A range is oversized if it has multiple keys and exceeds twice ``target_size``, or if it has a single key, exceeds
    ``max_key_size`` and can be split by tie-breaker.
    """
    splitters = sorted(
        _sample_splitters(
            keys_df.withColumn("range", lit(0)), target_size, seed=0, hot_keys=set()
        )
    )
    while True:
        ranged_df = keys_df.withColumn("range", _find_range_index(splitters))
        bounds = F.min("position").alias("first"), F.max("position").alias("last")
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("size").alias("size"), count("*").alias("rows"), *bounds
        )
        range_stats = sorted(stats_df.collect())
        oversized = [
            stats
            for stats in range_stats
            if stats.first != stats.last
            and stats.size
            > (max_key_size if stats.first.key == stats.last.key else 2 * target_size)
        ]
        if not oversized:
            return splitters, range_stats

        oversized_ids_df = keys_df.sparkSession.range(1).select(
            explode(nested_literal([s.range for s in oversized], "array<int>"))
        )
        oversized_df = ranged_df.join(
            broadcast(oversized_ids_df.toDF("range")), "range", "left_semi"
        )
        hot_keys = {
            stats.last.key for stats in oversized if stats.first.key == stats.last.key
        }
        # Also split off the last key or position, to guarantee progress regardless of the sample.
        end_splitters = {
            (
                stats.last.key,
                (
                    stats.last.tie
                    if stats.first.key == stats.last.key
                    else _MIN_TIE_BREAKER
                ),
            )
            for stats in oversized
        }
        splitters = sorted(
            {
                *splitters,
                *end_splitters,
                *_sample_splitters(oversized_df, target_size, len(splitters), hot_keys),
            }
        )


def _sample_splitters(
    ranged_df: DataFrame, target_size: float, seed: int, hot_keys: set[int]
) -> set[Splitter]:
    """Estimate the quantiles that split each range into subranges of about ``target_size`` bytes.

    Only hot keys are split by tie-breaker. Records are sampled with probability proportional to size, and weighted
    by size divided by that probability.
    """
    stride = target_size / _SAMPLES_PER_RANGE
    sample_df = (
        ranged_df.filter(uniform("position", lit(seed)) * stride < col("size"))
        .groupBy("range", "position.key", "position.tie")
        .agg(F.sum(greatest(col("size").cast("double"), lit(stride))))
    )
    splitters, key_weights = set(), Counter()
    for _, samples in groupby(
        sorted(map(tuple, sample_df.collect())), key=lambda row: row[0]
    ):
        current_size = 0.0
        for _, key, tie, weight in samples:
            if current_size and current_size + weight > target_size:
                splitters.add((key, tie if key in hot_keys else _MIN_TIE_BREAKER))
                current_size = 0.0
            current_size += weight
            key_weights[key] += weight
    # Give a key that fills a range its own range, excluding small neighboring records that the sample missed.
    heavy_keys = [key for key, weight in key_weights.items() if weight > target_size]
    return splitters | {
        (bound, _MIN_TIE_BREAKER)
        for key in heavy_keys
        for bound in (key, key + 1)
        if bound < 1 << 63
    }


def _find_range_index(splitters: list[Splitter]) -> Column:
    """Count the splitters at or before ``position`` using binary search."""
    bounds = nested_literal(
        [{"key": key, "tie": tie} for key, tie in splitters],
        "array<struct<key: long, tie: long>>",
    )
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step - 1) <= col("position"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _assign_ranges_to_shards(
    range_stats: list[Row], num_ranges: int, num_shards: int
) -> list[tuple[int, int]]:
    """Return each range's shard and starting slot. A range goes to the shard that contains its middle byte."""
    total_size = sum(stats.size for stats in range_stats)
    offset = 0
    next_slots = Counter()
    assignments = [(0, 0)] * num_ranges
    for stats in range_stats:
        shard = (2 * offset + stats.size) * num_shards // (2 * total_size)
        assignments[stats.range] = (shard, next_slots[shard])
        next_slots[shard] += stats.rows
        offset += stats.size
    return assignments
