"""Approximate top-k search using beam search on a neighbour graph, advancing all queries one hop at a time.

Each query keeps a beam of its best nodes so far. In each hop, nodes newly added to a beam are joined with their
neighbours, which are scored in the blocks that hold their vectors. A query has converged when a hop leaves its beam
unchanged. The graph stays distributed throughout.

The beam width needed for a given recall grows with the table size. Recall is therefore measured against exact
results for a sample of the queries, and the search resumes with double the width until it meets the target.
"""

import logging
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)

from lendmart.llm import arrays
from lendmart.llm.exact_search import search_top_k
from lendmart.llm.steps import bounded_sample, store, store_with_metrics
from lendmart.llm.vectors import (
    HITS_SCHEMA,
    Vectors,
    as_matrix,
    select_top_k_hits,
    get_block_ids,
    build_hits_table,
    assign_blocks,
)
from lendmart.llm.workers import ship_library
from lendmart.operators.joins import union_all

_REQUESTS_SCHEMA = (
    "block long, query_id long, vector array<double>, to_beat double, candidates binary"
)
_RESPONSES_SCHEMA = "query_id long, hits binary"
_HIT_DTYPE = np.dtype([("vec_id", np.int64), ("score", np.float64)])
# A query's vector is shuffled to every block in which it has candidates, so blocks are as large as a task allows.
_NODES_PER_BLOCK = 16_384
_QUERIES_PER_BLOCK = 128
_NUM_ENTRY_POINTS = 4
# The sizes above assume this width. Wider beams use more entry points, and smaller blocks to bound task memory.
_DEFAULT_BEAM_WIDTH = 256
_MIN_NODES_PER_BLOCK = 64
_NUM_PROBE_QUERIES = 500
# Relative tolerance for comparing scores, since the exact search sums in a different order.
_SCORE_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


def search_graph(
    queries: DataFrame,
    graph: Vectors,
    k: int,
    beam: int = _DEFAULT_BEAM_WIDTH,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return up to ``k`` approximate top hits per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``graph`` comes from ``build_graph``, and ``queries`` are preprocessed like its input. Each search starts from a
    few pseudo-random entry points and from the node with the query's id, if any, which is never returned. Scores are
    exact double-precision inner products, and ties go to the smaller id. The result is empty if either input is empty.

    The ``beam`` width is doubled until recall on a pseudo-random sample of up to 500 queries reaches ``min_recall``.
    If recall is still too low with a beam wide enough for every node, the missing nodes are unreachable, and all
    queries fall back to exact search.
    """
    ship_library(queries.sparkSession)
    query_vectors = Vectors.of(queries, keep_zero=False)
    width = max(beam, k + 1)
    valid_queries, data = (
        vectors.rows.selectExpr("vec_id", "vector AS embedding")
        for vectors in (query_vectors, graph)
    )
    exact_hits = store(
        search_top_k(bounded_sample(valid_queries, _NUM_PROBE_QUERIES), data, k),
        "probe-hits",
    )
    approx_hits = None
    while True:
        approx_hits = store(
            _run_beam_search(query_vectors, graph, k, width, approx_hits), "graph-hits"
        )
        recall = _compute_recall_with_ties(approx_hits, exact_hits)
        _log.info(
            "A beam of %d has a recall of %.3f among %d nodes.",
            width,
            recall,
            graph.count,
        )
        if recall >= min_recall:
            return approx_hits
        if width >= graph.count:
            _log.warning(
                "The graph's paths allow a recall of only %.3f; searching exactly instead.",
                recall,
            )
            return search_top_k(valid_queries, data, k)
        width *= 2


def compute_recall(approx_hits: DataFrame, exact_hits: DataFrame) -> float:
    """Return the fraction of ``exact_hits`` present in ``approx_hits``, or 1 if there are no exact hits."""
    join_keys = ["query_id", "vec_id"]
    joined = exact_hits.select(*join_keys).join(
        approx_hits.select(*join_keys, lit(1).alias("is_found")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("is_found")), lit(1.0))).first()[0]


def _compute_recall_with_ties(approx_hits: DataFrame, exact_hits: DataFrame) -> float:
    """Like ``compute_recall``, but also count hits that tie with the query's lowest exact score."""
    thresholds = exact_hits.groupBy("query_id").agg(
        F.min("score").alias("bar"), F.count("*").alias("wanted")
    )
    meets_threshold = col("score") >= col("bar") - _SCORE_TOLERANCE * F.abs("bar")
    hit_counts = (
        thresholds.join(approx_hits, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(count_if(meets_threshold).alias("good"))
    )
    return hit_counts.agg(coalesce(F.sum("good") / F.sum("wanted"), lit(1.0))).first()[
        0
    ]


def _run_beam_search(
    query_vectors: Vectors,
    graph: Vectors,
    k: int,
    width: int,
    previous_hits: DataFrame | None,
) -> DataFrame:
    """Find each query's top ``k`` hits with a beam of ``width``, warm-starting from ``previous_hits`` if given."""
    width_factor = -(-width // _DEFAULT_BEAM_WIDTH)
    parallel_block_size = -(
        -graph.count // (2 * graph.rows.sparkSession.sparkContext.defaultParallelism)
    )
    num_blocks = graph.blocks(
        max(
            min(_NODES_PER_BLOCK // width_factor, parallel_block_size),
            _MIN_NODES_PER_BLOCK,
        )
    )
    num_query_blocks = query_vectors.blocks(max(_QUERIES_PER_BLOCK // width_factor, 1))
    dimensions = graph.dimensions

    @arrow_udf("long")
    def block_id_udf(ids: pa.Array) -> pa.Array:
        return pa.array(get_block_ids(ids.to_numpy(), num_blocks))

    def seed_beams(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        return _score_entry_points(
            nodes, queries, _NUM_ENTRY_POINTS * width_factor, dimensions
        )

    def build_requests(queries: pa.Table, frontier: pa.Table) -> pa.Table:
        return _route_requests(queries, frontier, num_blocks)

    def score_requests(nodes: pa.Table, requests: pa.Table) -> pa.Table:
        candidates = (
            np.frombuffer(packed.as_buffer(), np.int64)
            for packed in requests["candidates"]
        )
        return _score_candidates(
            nodes, requests, candidates, requests["to_beat"].to_numpy(), dimensions
        )

    def merge_responses(responses: pa.Table) -> pa.Table:
        return _select_top_hits(responses, width)

    nodes = store(
        graph.rows.select(block_id_udf("vec_id").alias("block"), "vec_id", "vector"),
        "node-blocks",
    ).groupBy("block")
    queries = query_vectors.rows.withColumnRenamed("vec_id", "query_id")
    queries_by_entry_block = queries.withColumn(
        "block", block_id_udf("query_id")
    ).groupBy("block")
    scored = (
        nodes.cogroup(queries_by_entry_block)
        .applyInArrow(seed_beams, HITS_SCHEMA)
        .withColumn("is_new", lit(True))
    )
    converged = []
    if previous_hits is not None:
        scored = scored.unionByName(
            previous_hits.selectExpr("query_id", "vec_id", "score", "true AS is_new")
        )
    while True:
        beams, metrics = store_with_metrics(
            _prune_beam(scored, width), "beams", bool_or("is_new").alias("is_moving")
        )
        converged.append(beams.filter((col("rank") <= k + 1) & ~col("is_moving")))
        if not metrics["is_moving"]:
            return select_top_k_hits(
                union_all(converged)
                .filter("vec_id != query_id")
                .select("query_id", "vec_id", "score"),
                k,
            )
        frontier = (
            beams.filter("is_new")
            .join(graph.rows, "vec_id")
            .select("query_id", "to_beat", "neighbours")
        )
        grouped_queries, frontier = (
            assign_blocks(df, num_query_blocks, "query_id").groupBy("block")
            for df in (queries, frontier)
        )
        requests = grouped_queries.cogroup(frontier).applyInArrow(
            build_requests, _REQUESTS_SCHEMA
        )
        responses = nodes.cogroup(requests.groupBy("block")).applyInArrow(
            score_requests, _RESPONSES_SCHEMA
        )
        grouped_responses = assign_blocks(
            responses, num_query_blocks, "query_id"
        ).groupBy("block")
        hits = grouped_responses.applyInArrow(merge_responses, HITS_SCHEMA).withColumn(
            "is_new", lit(True)
        )
        scored = hits.unionByName(
            beams.filter("is_moving").selectExpr(
                "query_id", "vec_id", "score", "false AS is_new"
            )
        )


def _prune_beam(scored: DataFrame, width: int) -> DataFrame:
    """Keep each query's top ``width`` distinct nodes, adding ``to_beat`` (cutoff score) and ``is_moving`` (any new)."""
    deduplicated = (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), bool_and("is_new").alias("is_new"))
    )
    query_window = Window.partitionBy("query_id")
    threshold = F.max(when(col("rank") == width, col("score")).otherwise(-np.inf)).over(
        query_window
    )
    return select_top_k_hits(deduplicated, width).withColumns(
        {"to_beat": threshold, "is_moving": F.max("is_new").over(query_window)}
    )


def _score_entry_points(
    nodes: pa.Table, queries: pa.Table, num_entry_points: int, dimensions: int
) -> pa.Table:
    """Score each query against evenly spaced nodes in its block, starting at the sorted position of its own id."""
    ids = np.sort(nodes["vec_id"].to_numpy())
    count = min(num_entry_points, len(ids))
    indices = np.searchsorted(ids, queries["query_id"].to_numpy())[:, None] + np.arange(
        count
    ) * len(ids) // max(count, 1)
    responses = _score_candidates(
        nodes,
        queries,
        ids.take(indices, mode="wrap"),
        np.full(len(queries), -np.inf),
        dimensions,
    )
    return _select_top_hits(responses, num_entry_points)


def _route_requests(queries: pa.Table, frontier: pa.Table, num_blocks: int) -> pa.Table:
    """Build one scoring request per query and node block, listing the frontier's distinct neighbours in that block."""
    queries = queries.sort_by("query_id")
    frontier = frontier.sort_by("query_id")
    neighbours, offsets = arrays.from_lists(frontier["neighbours"])
    query_ids = frontier["query_id"].to_numpy()
    requests = []
    for start, stop in pairwise(arrays.run_offsets(query_ids).tolist()):
        candidates = arrays.distinct(neighbours[offsets[start] : offsets[stop]])
        block_ids = get_block_ids(candidates, num_blocks)
        block_order = np.argsort(block_ids, kind="stable")
        candidates = candidates[block_order]
        block_ids = block_ids[block_order]
        for block_start, block_stop in pairwise(arrays.run_offsets(block_ids).tolist()):
            requests.append(
                (
                    start,
                    block_ids[block_start],
                    candidates[block_start:block_stop].tobytes(),
                )
            )

    rows, block_ids, candidates = zip(*requests) if requests else ((), (), ())
    rows = np.array(rows, np.int64)
    vectors = queries["vector"].take(
        np.searchsorted(queries["query_id"].to_numpy(), query_ids[rows])
    )
    block_ids = pa.array(block_ids, pa.int64())
    candidates = pa.array(candidates, pa.binary())
    columns = (
        block_ids,
        query_ids[rows],
        vectors,
        frontier["to_beat"].take(rows),
        candidates,
    )
    return pa.table(
        list(columns), names=["block", "query_id", "vector", "to_beat", "candidates"]
    )


def _score_candidates(
    nodes: pa.Table,
    queries: pa.Table,
    candidates: Iterable[np.ndarray],
    thresholds: np.ndarray,
    dimensions: int,
) -> pa.Table:
    """Score each query's candidate node ids and pack those meeting its threshold, if any, into one ``hits`` row."""
    nodes = nodes.sort_by("vec_id")
    ids = nodes["vec_id"].to_numpy()
    matrix = as_matrix(nodes["vector"], dimensions)
    vectors = as_matrix(queries["vector"], dimensions)
    matched_query_ids = []
    packed_hits = []
    for query_id, vector, candidate_ids, threshold in zip(
        queries["query_id"].to_pylist(), vectors, candidates, thresholds, strict=True
    ):
        # Unlike matmul, einsum rounds the same way regardless of row position, so identical vectors tie exactly.
        scores = np.einsum(
            "ij,j->i", matrix.take(ids.searchsorted(candidate_ids), axis=0), vector
        )
        if len(hit_indices := np.flatnonzero(scores >= threshold)):
            hits = np.empty(len(hit_indices), _HIT_DTYPE)
            hits["vec_id"], hits["score"] = (
                candidate_ids[hit_indices],
                scores[hit_indices],
            )
            matched_query_ids.append(query_id)
            packed_hits.append(hits.tobytes())
    return pa.table(
        {
            "query_id": pa.array(matched_query_ids, pa.int64()),
            "hits": pa.array(packed_hits, pa.binary()),
        }
    )


def _select_top_hits(responses: pa.Table, width: int) -> pa.Table:
    """Unpack each query's top ``width`` hits into rows. Early hops yield thousands, but no others can enter the beam."""
    responses = responses.sort_by("query_id")
    query_ids, (hits, offsets) = responses["query_id"].to_numpy(), arrays.unpack(
        responses["hits"].combine_chunks(), _HIT_DTYPE
    )
    query_offsets = arrays.run_offsets(query_ids)
    hits_per_query = []
    for start, stop in pairwise(offsets[query_offsets].tolist()):
        query_hits = hits[start:stop]
        if len(query_hits) > width:
            query_hits = query_hits[
                query_hits["score"] >= np.partition(query_hits["score"], -width)[-width]
            ]
            query_hits = query_hits[
                np.lexsort((query_hits["vec_id"], -query_hits["score"]))[:width]
            ]
        hits_per_query.append(query_hits)
    top_hits = np.concatenate([hits[:0], *hits_per_query])
    return build_hits_table(
        query_ids[query_offsets[:-1]].repeat(
            [len(query_hits) for query_hits in hits_per_query]
        ),
        top_hits["vec_id"],
        top_hits["score"],
    )
