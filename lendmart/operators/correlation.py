"""Pairwise correlation of time series with missing observations."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, pmod, sequence

from lendmart.storage.scratch import materialize

# Approximate number of series per block. Each task holds two blocks in memory.
BLOCK_SIZE = 64


def series_correlations(
    df: DataFrame,
    series_col: str,
    time_cols: Sequence[str],
    value_col: str,
    min_periods: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series with at least ``min_periods`` overlapping observations.

    Returns ``series_a``, ``series_b`` (the greater name), ``shared`` (the overlap count) and ``correlation``,
    which is null if either series is constant over the overlap. A self-join on time would produce one row per
    series pair and time. Instead, the matrix is split into tiles of bounded size, and each tile is computed
    in one task from its two blocks of series.
    """
    df = materialize(
        df.select(col(series_col).alias("_series"), *time_cols, value_col), "series"
    )
    num_blocks = df.select("_series").distinct().count() // block_size + 1
    replicated = df.select(
        "*",
        pmod(F.hash("_series"), num_blocks).alias("_block"),
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("_partner"),
    )

    def correlate_tile(key: tuple[int, int], tile: pd.DataFrame) -> pd.DataFrame:
        pivoted = tile.pivot(
            index=list(time_cols), columns=["_series", "_block"], values=value_col
        ).sort_index(axis="columns")
        names, block_ids = (
            pivoted.columns.get_level_values(level).to_numpy() for level in (0, 1)
        )
        not_null_mask = pivoted.notna().to_numpy(float)
        overlap_counts = not_null_mask.T @ not_null_mask
        pair_mask = (overlap_counts >= min_periods) & (
            (block_ids[:, None] != block_ids) | (key[0] == key[1])
        )
        a, b = np.nonzero(np.triu(pair_mask, 1))
        return pd.DataFrame(
            {
                "series_a": names[a],
                "series_b": names[b],
                "shared": overlap_counts[a, b].astype(np.int64),
                "correlation": pivoted.corr().to_numpy()[a, b],
            }
        )

    schema = "series_a string, series_b string, shared bigint, correlation double"
    tiles = replicated.groupBy(
        least("_block", "_partner"), greatest("_block", "_partner")
    )
    return tiles.applyInPandas(correlate_tile, schema)
