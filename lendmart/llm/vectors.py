"""Vector tables and helpers shared by both vector search implementations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from lendmart.llm import arrays
from lendmart.llm.steps import store_with_metrics

HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Vectors:
    """Materialized ``rows`` of ``vec_id`` and ``vector``, with their ``count`` and maximum ``dimensions``."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, embeddings_df: DataFrame, keep_zero: bool) -> "Vectors":
        """Materialize the rows with an integer ``vec_id`` and an ``embedding`` of finite numbers.

        Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        vectors_df = embeddings_df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        is_valid = isnotnull("vec_id") & forall("vector", is_finite)
        if not keep_zero:
            is_valid &= exists("vector", lambda value: value != 0)
        deduplicated_df = (
            vectors_df.filter(is_valid)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        stored_df, metrics = store_with_metrics(
            deduplicated_df, "vectors", F.max(size("vector")).alias("dimensions")
        )
        return cls(stored_df, metrics["rows"] or 0, metrics["dimensions"] or 1)

    def blocks(self, rows_per_block: int) -> int:
        return max(-(-self.count // rows_per_block), 1)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def assign_blocks(df: DataFrame, num_blocks: int, *keys: str) -> DataFrame:
    """Add a ``block`` column by hashing the key columns."""
    return df.withColumn("block", pmod(xxhash64(*keys), lit(num_blocks)))


def get_block_ids(node_ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return each node's block id, which tasks use to route messages to the node."""
    return (arrays.mix64(node_ids) % np.uint64(num_blocks)).astype(np.int64)


def as_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one vector per row, truncated or zero-padded to ``dimensions``."""
    values, offsets = arrays.from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def build_hits_table(
    query_ids: ArrayLike, vec_ids: ArrayLike, scores: ArrayLike
) -> pa.Table:
    id_columns = {
        "query_id": pa.array(query_ids, pa.int64()),
        "vec_id": pa.array(vec_ids, pa.int64()),
    }
    return pa.table(id_columns | {"score": pa.array(scores, pa.float64())})


def select_top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits by score, with a 1-based ``rank``. Ties go to the smaller ``vec_id``."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    other_columns = [name for name in hits_df.columns if name != "query_id"]
    return hits_df.select("query_id", rank.alias("rank"), *other_columns).filter(
        col("rank") <= k
    )
