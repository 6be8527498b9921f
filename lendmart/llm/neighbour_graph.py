"""Approximate k-nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration joins the forward and reverse edges to their
vectors, compares each node's neighbours pairwise (a local join), and merges the resulting candidates into the
neighbour lists. The graph is a single table over all rows, and no task or broadcast holds more than one block.

With random initialization, the number of iterations grows with the table. The neighbour lists are therefore
warm-started by comparing nodes whose vectors point in a similar direction.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    row_number,
    size,
    sort_array,
)

from lendmart.llm import arrays
from lendmart.llm.steps import (
    bounded_sample,
    store,
    store_with_count,
    store_with_metrics,
)
from lendmart.llm.vectors import Vectors, as_matrix, get_block_ids, assign_blocks
from lendmart.llm.workers import ship_library
from lendmart.operators.joins import broadcast_if_small

_GRAPH_SCHEMA = """block long, vec_id long, code binary, scale double,
    neighbours array<long>, scores array<double>, is_new array<boolean>"""
_CANDIDATE_DTYPE = np.dtype(
    [("vec_id", np.int64), ("neighbour", np.int64), ("score", np.float64)]
)
_NODES_PER_BLOCK = 1024
_NUM_RANDOM_GROUPINGS = 2
# A landmark is a sampled unit vector. Each node goes to the groups of its nearest landmarks, about 2,000 nodes each.
_NODES_PER_LANDMARK, _MOST_LANDMARKS = 64, 16_384
_LANDMARK_MEETINGS = 32
_LARGEST_LANDMARK_MEETING = 4096
_OFFERS_PER_LANDMARK = 8
# Number of nodes scored against a group, or against the landmarks, in one matrix multiplication.
_ROWS_PER_MATMUL = 128
# Maximum number of candidates a node keeps from one local join.
_CANDIDATES_PER_GROUP = 4


def build_graph(
    embeddings: DataFrame, degree: int = 32, convergence_threshold: float = 0.95
) -> Vectors:
    """Index every valid ``vec_id`` and ``embedding`` row, and return the vectors with a ``neighbours`` column.

    Each node gets the top ``degree`` neighbours found, plus up to ``degree`` reverse neighbours. The descent stops
    once an iteration leaves at least the fraction ``convergence_threshold`` of edges unchanged. Only the landmarks
    (at most 16,384) are sampled.

    Rows are dropped if the id is null, or if the vector is null, zero, or has a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Shorter vectors are zero-padded. Other columns are ignored, and
    empty input produces an empty graph.
    """
    ship_library(embeddings.sparkSession)
    vectors = Vectors.of(embeddings, keep_zero=False)
    blocks = vectors.blocks(_NODES_PER_BLOCK)
    dimensions = vectors.dimensions
    graph = vectors.rows.mapInArrow(
        lambda batches: (_init_nodes(batch, dimensions, blocks) for batch in batches),
        _GRAPH_SCHEMA,
    )

    # Random groups fill every neighbour list; the landmark groups then find most of the true neighbours.
    num_groups = max(vectors.count // (2 * degree), 1)
    members = vectors.rows.selectExpr(
        "vec_id", f"explode(sequence(1, {_NUM_RANDOM_GROUPINGS})) AS draw"
    ).selectExpr(
        f"xxhash64(draw, pmod(xxhash64(vec_id, draw), {num_groups})) AS meeting",
        "vec_id",
        "true AS is_new",
    )
    graph = store(
        _improve(graph, members, blocks, degree, offers=degree), "neighbour-lists"
    )
    if num_groups > 1:
        improved = _improve(
            graph, _group_by_landmark(vectors), blocks, degree, _OFFERS_PER_LANDMARK
        )
        graph = store(
            improved.withColumn("is_new", expr("array_repeat(true, size(is_new))")),
            "neighbour-lists",
        )

    metrics = F.sum(size(array_remove("is_new", False))).alias("new"), F.sum(
        size("is_new")
    ).alias("all")
    for iteration in count():
        members = _group_by_neighbourhood(graph, largest=4 * degree, seed=iteration)
        improved = _improve(graph, members, blocks, degree, _CANDIDATES_PER_GROUP)
        graph, edge_counts = store_with_metrics(improved, "neighbour-lists", *metrics)
        if (edge_counts["new"] or 0) <= (1 - convergence_threshold) * (
            edge_counts["all"] or 0
        ):
            nodes = store(_add_reverse_edges(graph, vectors.rows, degree), "graph")
            return Vectors(nodes, vectors.count, dimensions)


def _group_by_landmark(vectors: Vectors) -> DataFrame:
    """Assign each node to a join group (``meeting``) for each of its nearest landmarks, splitting oversized groups."""
    sc = vectors.rows.sparkSession.sparkContext
    dimensions = vectors.dimensions
    num_landmarks = min(
        max(vectors.count // _NODES_PER_LANDMARK, _LANDMARK_MEETINGS), _MOST_LANDMARKS
    )
    landmarks = sc.broadcast(
        _normalize_vectors(
            bounded_sample(vectors.rows, num_landmarks).toArrow()["vector"], dimensions
        )
    )

    def assign_landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = min(_LANDMARK_MEETINGS, len(landmarks.value))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_MATMUL):
                chunk = batch.slice(start, _ROWS_PER_MATMUL)
                products = (
                    _normalize_vectors(chunk["vector"], dimensions) @ landmarks.value.T
                )
                nearest = np.argpartition(products, -top_k, axis=1)[:, -top_k:]
                yield pa.record_batch(
                    {
                        "centre": nearest.ravel(),
                        "vec_id": chunk["vec_id"].to_numpy().repeat(top_k),
                    }
                )

    num_partitions = max(sc.defaultParallelism, vectors.blocks(32 * _NODES_PER_BLOCK))
    assignments = store(
        vectors.rows.repartition(num_partitions).mapInArrow(
            assign_landmarks, "centre long, vec_id long"
        ),
        "landmarks",
    )
    return _assign_join_groups(
        assignments.withColumn("is_new", lit(True)),
        assignments,
        _LARGEST_LANDMARK_MEETING,
        seed=0,
    )


def _normalize_vectors(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return L2-normalized float32 vectors. They are scaled first so that squaring cannot overflow."""
    matrix = as_matrix(vectors, dimensions)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _explode_edges(graph: DataFrame) -> DataFrame:
    return graph.selectExpr(
        "vec_id",
        "inline(arrays_zip(neighbours, scores, is_new)) AS (neighbour, score, is_new)",
    )


def _group_by_neighbourhood(graph: DataFrame, largest: int, seed: int) -> DataFrame:
    """Build a join group (``meeting``) from each node's forward and reverse neighbours, splitting those of hubs."""
    members = _explode_edges(graph).selectExpr(
        "stack(2, vec_id, neighbour, neighbour, vec_id) AS (centre, vec_id)", "is_new"
    )
    return _assign_join_groups(
        members, _explode_edges(graph).selectExpr("neighbour AS centre"), largest, seed
    )


def _assign_join_groups(
    members: DataFrame, in_edges: DataFrame, largest: int, seed: int
) -> DataFrame:
    """Assign group keys (``meeting``), salting a skewed ``centre`` into one group per ``largest`` incoming edges."""
    hubs = (
        in_edges.groupBy("centre")
        .agg(ceil(F.count("*") / largest).alias("parts"))
        .filter("parts > 1")
    )
    return members.join(
        broadcast_if_small(*store_with_count(hubs, "hubs")), "centre", "left"
    ).selectExpr(
        f"xxhash64(centre, pmod(xxhash64(vec_id, centre, {seed}), parts)) AS meeting",
        "vec_id",
        "is_new",
    )


def _improve(
    graph: DataFrame, members: DataFrame, blocks: int, degree: int, offers: int
) -> DataFrame:
    """Run a local join in each group and merge up to ``offers`` candidates per member into the graph."""
    min_score = coalesce(get("scores", degree - 1), lit(-np.inf)).alias("to_beat")
    member_vectors = members.join(
        graph.select("vec_id", "code", "scale", min_score), "vec_id"
    )

    def join_block(block: pa.Table) -> pa.Table:
        return _run_local_joins(block, offers, blocks)

    def merge_block(nodes: pa.Table, candidates: pa.Table) -> pa.Table:
        return _merge_candidates(nodes, candidates, degree)

    candidates = (
        assign_blocks(member_vectors, blocks, "meeting")
        .groupBy("block")
        .applyInArrow(join_block, "block long, offers binary")
    )
    return (
        graph.groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(merge_block, _GRAPH_SCHEMA)
    )


def _add_reverse_edges(graph: DataFrame, vectors: DataFrame, degree: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("neighbour").orderBy(desc("score"), "vec_id")
    )
    reverse_neighbours = (
        _explode_edges(graph)
        .withColumn("rank", rank)
        .filter(col("rank") <= degree)
        .groupBy("neighbour")
        .agg(sort_array(collect_list("vec_id")))
        .toDF("vec_id", "listed_by")
    )
    joined = vectors.join(graph.select("vec_id", "neighbours"), "vec_id").join(
        reverse_neighbours, "vec_id", "left"
    )
    return joined.selectExpr(
        "vec_id",
        "vector",
        "array_union(neighbours, coalesce(listed_by, array())) AS neighbours",
    )


def _init_nodes(batch: pa.RecordBatch, dimensions: int, blocks: int) -> pa.RecordBatch:
    """Create nodes with empty neighbour lists. Vectors are scaled to [-1, 1] and stored as float16 for the shuffle."""
    matrix = as_matrix(batch["vector"], dimensions)
    scales = np.abs(matrix).max(axis=1)
    codes = arrays.pack(
        (matrix / scales[:, None]).astype(np.float16).ravel(),
        np.arange(len(batch) + 1) * dimensions,
    )
    list_dtypes = {"neighbours": np.int64, "scores": np.float64, "is_new": bool}
    empty = {
        name: arrays.to_lists(np.zeros(0, dtype), np.zeros(len(batch) + 1, int))
        for name, dtype in list_dtypes.items()
    }
    ids = batch["vec_id"].to_numpy()
    return pa.record_batch(
        {
            "block": get_block_ids(ids, blocks),
            "vec_id": ids,
            "code": codes,
            "scale": scales,
        }
        | empty
    )


def _run_local_joins(block: pa.Table, offers: int, blocks: int) -> pa.Table:
    """Return each node's top candidates from a block of join groups, packed into one row per target node block.

    Pairs that were already compared through the same node are not proposed again.
    """
    block = block.sort_by(
        [("meeting", "ascending"), ("vec_id", "ascending"), ("is_new", "ascending")]
    )
    group_ids = block["meeting"].to_numpy()
    ids = block["vec_id"].to_numpy()
    block = block.filter(
        np.append(True, (group_ids[1:] != group_ids[:-1]) | (ids[1:] != ids[:-1]))
    )
    ids, scales, min_scores, is_new = (
        block[name].to_numpy() for name in ("vec_id", "scale", "to_beat", "is_new")
    )
    codes = arrays.unpack(block["code"].combine_chunks(), np.float16)[0].reshape(
        len(ids), -1
    )

    candidate_rows = np.zeros((len(ids), offers), np.int64)
    scores = np.full((len(ids), offers), -np.inf)
    for start, stop in pairwise(
        arrays.run_offsets(block["meeting"].to_numpy()).tolist()
    ):
        members = slice(start, stop)
        best, products = _find_top_candidates(
            codes[members].astype(np.float32), scales[members], ~is_new[members], offers
        )
        candidate_rows[members], scores[members] = start + best, products

    scores *= scales[:, None]
    block_ids = get_block_ids(ids, blocks)
    block_order = np.argsort(block_ids, kind="stable")
    rows, ranks = np.nonzero(
        ((scores > -np.inf) & (scores >= min_scores[:, None]))[block_order]
    )
    rows = block_order[rows]
    candidates = np.rec.fromarrays(
        [ids[rows], ids[candidate_rows[rows, ranks]], scores[rows, ranks]],
        dtype=_CANDIDATE_DTYPE,
    )
    offsets = arrays.run_offsets(block_ids[rows])
    return pa.table(
        {
            "block": block_ids[rows][offsets[:-1]],
            "offers": arrays.pack(candidates, offsets),
        }
    )


def _find_top_candidates(
    codes: np.ndarray, scales: np.ndarray, is_old: np.ndarray, offers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each member's top candidates in one group, and their inner products with its code."""
    # Dividing by a power of two brings the scales into float32 range and keeps a pair's rounding equal across groups.
    scale_factor = np.ldexp(0.5, np.frexp(scales.max())[1])
    scaled_codes = (codes * (scales / scale_factor).astype(np.float32)[:, None]).T
    candidate_rows = np.zeros((len(codes), offers), np.int64)
    scores = np.full((len(codes), offers), -np.inf)
    for start in range(0, len(codes), _ROWS_PER_MATMUL):
        chunk = slice(start, start + _ROWS_PER_MATMUL)
        products = codes[chunk] @ scaled_codes
        rows = np.arange(len(products))
        products[rows, start + rows] = -np.inf
        if is_old.any():
            products[is_old[chunk, None] & is_old] = -np.inf
        for rank in range(min(offers, len(codes) - 1)):
            best = products.argmax(axis=1)
            candidate_rows[chunk, rank], scores[chunk, rank] = (
                best,
                products[rows, best],
            )
            products[rows, best] = -np.inf
    return candidate_rows, scores * scale_factor


def _merge_candidates(
    nodes: pa.Table, packed_candidates: pa.Table, degree: int
) -> pa.Table:
    """Keep each node's top ``degree`` neighbours and candidates by descending score, breaking ties by smaller id."""
    nodes = nodes.sort_by("vec_id")
    existing, offsets = arrays.from_lists(nodes["neighbours"])
    candidates, _ = arrays.unpack(
        packed_candidates["offers"].combine_chunks(), _CANDIDATE_DTYPE
    )
    rows = np.append(
        arrays.offsets_to_row_indices(offsets),
        np.searchsorted(nodes["vec_id"].to_numpy(), candidates["vec_id"]),
    )
    neighbours = np.append(existing, candidates["neighbour"])
    scores = np.append(arrays.from_lists(nodes["scores"])[0], candidates["score"])
    is_new = np.arange(len(rows)) >= len(existing)

    pair_order = np.lexsort((neighbours, rows))
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (np.diff(rows[pair_order]) != 0) | (
        np.diff(neighbours[pair_order]) != 0
    )
    distinct = pair_order[is_first]
    ranked = distinct[np.lexsort((-scores[distinct], rows[distinct]))]
    top_indices = ranked[arrays.positions_in_runs(rows[ranked]) < degree]

    offsets = np.searchsorted(rows[top_indices], np.arange(len(nodes) + 1))
    list_cols = {"neighbours": neighbours, "scores": scores, "is_new": is_new}
    node_cols = {name: nodes[name] for name in ("block", "vec_id", "code", "scale")}
    return pa.table(
        node_cols
        | {
            name: arrays.to_lists(values[top_indices], offsets)
            for name, values in list_cols.items()
        }
    )
