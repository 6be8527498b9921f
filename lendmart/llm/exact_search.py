"""Exact top-k inner product search using cover trees over both the queries and the data.

Queries and data are partitioned into blocks by id, so frequent vectors don't cause skew, and one tree is built per
block. Each task searches one query tree against a shard (``lane``) of data trees, carrying its running top-k from
tree to tree. Spark then merges the results across shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendmart.llm.cover_tree import CoverTree, DualTreeSearch
from lendmart.llm.vectors import (
    HITS_SCHEMA,
    Vectors,
    as_matrix,
    select_top_k_hits,
    build_hits_table,
    assign_blocks,
)
from lendmart.llm.workers import ship_library

_TREES_PER_GROUP = 16


def search_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_bytes: int = 2 << 20,
    leaf_size: int = 192,
) -> DataFrame:
    """Return up to ``k`` top hits per query by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    ties go to the smaller id. Scores are doubles, so they are exact for integer vectors while they stay below 2^53.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the minimum vector. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = data.sparkSession
    ship_library(spark)
    query_vectors = Vectors.of(queries, keep_zero=True)
    data_vectors = Vectors.of(data, keep_zero=True)
    dimensions = data_vectors.dimensions
    num_query_blocks, num_data_blocks = (
        vectors.blocks(max(block_bytes // (8 * dimensions), 1))
        for vectors in (query_vectors, data_vectors)
    )
    shards_for_parallelism = min(
        -(-spark.sparkContext.defaultParallelism // num_query_blocks), num_data_blocks
    )
    num_shards = max(-(-num_data_blocks // _TREES_PER_GROUP), shards_for_parallelism)

    def build_tree(block: pa.Table) -> pa.Table:
        tree = CoverTree.build(
            block["vec_id"].to_numpy(),
            as_matrix(block["vector"], dimensions),
            leaf_size,
        )
        return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})

    def build_block_trees(vectors: Vectors, num_blocks: int) -> DataFrame:
        return (
            assign_blocks(vectors.rows, num_blocks, "vec_id")
            .groupBy("block")
            .applyInArrow(build_tree, "block long, tree binary")
        )

    def search_shard(query_trees: pa.Table, data_trees: pa.Table) -> pa.Table:
        if not len(query_trees):
            return build_hits_table([], [], [])
        query_tree = CoverTree.from_bytes(query_trees["tree"][0].as_py())
        search = DualTreeSearch(query_tree, k)
        for serialized in data_trees["tree"]:
            search.visit(CoverTree.from_bytes(serialized.as_py()))
        hit_indices = np.nonzero(search.scores > -np.inf)
        return build_hits_table(
            query_tree.ids[hit_indices[0]],
            search.ids[hit_indices],
            search.scores[hit_indices],
        )

    query_trees_df = build_block_trees(query_vectors, num_query_blocks).selectExpr(
        "block AS asker", f"explode(sequence(0L, {num_shards - 1})) AS lane", "tree"
    )
    data_trees_df = build_block_trees(data_vectors, num_data_blocks).selectExpr(
        f"explode(sequence(0L, {num_query_blocks - 1})) AS asker",
        f"block % {num_shards} AS lane",
        "tree",
    )
    cogrouped = query_trees_df.groupBy("asker", "lane").cogroup(
        data_trees_df.groupBy("asker", "lane")
    )
    return select_top_k_hits(cogrouped.applyInArrow(search_shard, HITS_SCHEMA), k)
