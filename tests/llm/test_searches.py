import math
from unittest.mock import Mock

import numpy as np
import pytest

from lendmart.llm import neighbour_graph
from lendmart.llm.cover_tree import CoverTree, DualTreeSearch
from lendmart.llm.exact_search import search_top_k
from lendmart.llm.graph_search import compute_recall, search_graph
from lendmart.llm.neighbour_graph import build_graph
from lendmart.llm.vectors import Vectors
from tests.llm.corpora import brute_force_top_k, embeddings, with_conflicting_columns

EDGE_CASE_VECTORS = [
    (0, [1, 2]),
    (0, [1, 2]),
    (1, [3]),
    (2, [1, 1]),
    (3, [-1, 0]),
    (4, [0, 0]),
    (5, None),
    (6, [1, None]),
    (7, [math.nan, 1]),
    (8, [math.inf, 1]),
    (None, [9, 9]),
]


def make_clustered_vectors(num_vectors: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(20, dimensions))
    centres *= 200 / np.linalg.norm(centres, axis=1, keepdims=True)
    return np.floor(
        centres[rng.integers(20, size=num_vectors)]
        + rng.normal(size=(num_vectors, dimensions))
    )


def collect_sorted_hits(hits_df) -> list[tuple]:
    return sorted(map(tuple, hits_df.collect()))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(500), make_clustered_vectors(500, 3), leaf_size=2)
    assert sorted(tree.ids) == list(range(500))
    for node, (start, size, radius) in enumerate(
        zip(tree.starts, tree.sizes, tree.radii)
    ):
        assert (
            np.linalg.norm(
                tree.points[start : start + size] - tree.points[start], axis=1
            ).max()
            == radius
        )
        if len(children := tree.children(np.array([node]))):
            centres = tree.points[tree.starts[children]]
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                tree.starts[children[0]] == start and tree.sizes[children].sum() == size
            )
            assert tree.radii[children].max() < min(pairwise_distances.min(), radius)


def test_dual_tree_search_prunes_most_pairs_on_clustered_data_and_stays_exact():
    points = make_clustered_vectors(20_000, 8)
    query_tree = CoverTree.build(np.arange(0, 20_000, 200), points[::200], leaf_size=4)
    search = DualTreeSearch(query_tree, k=10)
    search.visit(
        CoverTree.from_bytes(
            CoverTree.build(np.arange(20_000), points, leaf_size=32).to_bytes()
        )
    )
    assert search.ids.ravel().tolist() == [
        hit[2] for hit in brute_force_top_k(points, query_tree.ids, 10)
    ]
    assert search.products_computed < 0.15 * 100 * 20_000


@pytest.mark.parametrize("dimensions", [2, 16])
def test_exact_search_matches_brute_force_across_blocks_and_ties(spark, dimensions):
    points = make_clustered_vectors(600, dimensions)
    points[::3] = points[0]
    vectors_df = embeddings(spark, enumerate(points))
    hits_df = search_top_k(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        k=7,
        block_bytes=30 * 8 * dimensions,
        leaf_size=3,
    )
    assert collect_sorted_hits(hits_df) == brute_force_top_k(
        points, range(0, 600, 4), 7
    )


def test_exact_search_handles_edge_case_rows(spark):
    vectors_df = with_conflicting_columns(
        embeddings(spark, EDGE_CASE_VECTORS), "score", "vector", "block"
    )
    empty_df = embeddings(spark, [])
    queries_df = vectors_df.filter("vec_id IN (0, 5, 6, 7, 8)")
    assert collect_sorted_hits(search_top_k(queries_df, vectors_df, 20)) == [
        (0, 1, 1, 3),
        (0, 2, 2, 3),
        (0, 3, 4, 0),
        (0, 4, 3, -1),
    ]
    assert (
        search_top_k(empty_df, vectors_df, 20).collect()
        == search_top_k(vectors_df, empty_df, 20).collect()
        == []
    )


def test_graph_search_meets_recall_target_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 12)) * rng.uniform(0.8, 1.2, (3000, 1))
    points[::3] = points[0]
    vectors_df = embeddings(spark, enumerate(points))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    graph = build_graph(vectors_df, degree=16)
    hits_df = search_graph(queries_df, graph, k=10, beam=40)
    assert graph.rows.filter("size(neighbours) BETWEEN 16 AND 32").count() == 3000
    assert compute_recall(hits_df, search_top_k(queries_df, vectors_df, 10)) >= 0.9
    hits = collect_sorted_hits(hits_df)
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert [score for *_, score in hits] == pytest.approx(
        [points[hit[0]] @ points[hit[2]] for hit in hits], rel=1e-12
    )


def test_graph_build_converges_in_three_iterations_on_unclustered_vectors(
    spark, monkeypatch
):
    points = np.random.default_rng(3).normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    monkeypatch.setattr(
        neighbour_graph, "_improve", improve_spy := Mock(wraps=neighbour_graph._improve)
    )
    graph = build_graph(embeddings(spark, enumerate(points)), degree=8)
    neighbours_by_id = dict(graph.rows.select("vec_id", "neighbours").collect())
    exact_hits = brute_force_top_k(points, range(0, 4000, 40), 8)
    assert improve_spy.call_count == 3
    assert (
        np.mean(
            [
                vec_id in neighbours_by_id[query_id]
                for query_id, _, vec_id, _ in exact_hits
            ]
        )
        >= 0.95
    )


def test_graph_search_widens_beam_when_too_narrow(spark, caplog):
    points = np.random.default_rng(2).normal(size=(1000, 32))
    vectors_df = embeddings(
        spark, enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    hits_df = search_graph(queries_df, build_graph(vectors_df, degree=8), k=20, beam=21)
    assert compute_recall(hits_df, search_top_k(queries_df, vectors_df, 20)) >= 0.95
    assert "searching exactly" not in caplog.text


def test_graph_search_finds_neighbours_in_disconnected_graph(spark):
    points = make_clustered_vectors(60, 4)
    vectors_df = embeddings(spark, enumerate(points))
    disconnected_graph = Vectors(
        vectors_df.selectExpr(
            "vec_id", "embedding AS vector", "array(vec_id) AS neighbours"
        ),
        60,
        4,
    )
    assert collect_sorted_hits(
        search_graph(vectors_df.filter("vec_id < 3"), disconnected_graph, 5)
    ) == brute_force_top_k(points, range(3), 5)


def test_graph_search_handles_edge_case_rows(spark):
    vectors_df = with_conflicting_columns(
        embeddings(spark, EDGE_CASE_VECTORS), "score", "neighbours", "block"
    )
    queries_df = embeddings(
        spark,
        [
            *(row for row in EDGE_CASE_VECTORS if row[0] not in (1, 2, 3)),
            (99, [0, -1, 5]),
        ],
    )
    assert collect_sorted_hits(
        search_graph(queries_df, build_graph(vectors_df), 20)
    ) == [
        *[(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 3, -1)],
        *[(99, 1, 1, 0), (99, 2, 3, 0), (99, 3, 2, -1), (99, 4, 0, -2)],
    ]


@pytest.mark.parametrize(("indexed", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_graph_search_returns_no_rows_without_candidates_or_queries(
    spark, indexed, asking
):
    graph = build_graph(embeddings(spark, EDGE_CASE_VECTORS[:indexed]))
    assert (
        search_graph(embeddings(spark, EDGE_CASE_VECTORS[:asking]), graph, 5).collect()
        == []
    )
