from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import jaccard, prefix_filters
from lendmart.llm.shingles import compute_shingle_sets
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def get_shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def brute_force_components(sets: list[set], percent: int) -> list[int]:
    pairs = combinations([index for index, tokens in enumerate(sets) if tokens], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return label_connected_components(len(sets), edges)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2), "el"
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "percent", "tile_tokens"), [(5, 75, 2000), (1, 50, 100)]
)
def test_components_match_brute_force(spark, width, percent, tile_tokens):
    rng = Random(width)
    hot_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[hot_text] * 40,
        hot_text.upper().replace(" ", "\t\n"),
        *(apply_random_edits(rng, hot_text, rng.randint(1, 7)) for _ in range(150)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 30), 'zg')}"
            for _ in range(60)
        ),
        *(
            " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 7)))
            for _ in range(150)
        ),
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    shingle_sets = [get_shingles(text, width) for text in texts]
    components_df = jaccard.find_jaccard_components(
        make_documents_df(spark, texts), width, percent, tile_tokens=tile_tokens
    )
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            brute_force_components(shingle_sets, percent),
        )
    )
    assert sorted(map(tuple, components_df.drop("text_hash").collect())) == expected


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (7, "a b c d e f g h"),
        (9, "a b c d e f g"),
        (8, "b c d e f g h i"),
        (None, "A B C D E F G H"),
        *[(1, "said twice")] * 2,
        (1, "another text under the same id"),
        (None, "nameless"),
        (3, "É"),
        (4, "é"),
        (5, ""),
        (6, ""),
        (2, None),
    ]
    conflicting_columns = ["row", "node", "text_hash", "component_id", "is_first"]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        ),
        *conflicting_columns,
    )
    expected = set(rows) - {rows[1], rows[3]}
    assert collect_sorted_rows(jaccard.drop_near_duplicates(docs_df)) == sorted(
        ((*row, *conflicting_columns) for row in expected), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \n\x0b\x1c ", max_size=30), min_size=1, max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(tokens.tolist()) for tokens in compute_shingle_sets(pa.array(texts), 3)
    ]
    unhashed = [get_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1),
    st.integers(1, 100),
    st.integers(0, 4),
)
def test_prefix_filters_have_no_false_negatives(sets, percent, num_orderings):
    columns = {
        "node": list(range(len(sets))),
        "size": list(map(len, sets)),
        "tokens": list(map(sorted, sets)),
    }
    candidate_group = {name: values * 2 for name, values in columns.items()}
    candidate_group["is_resident"] = np.repeat([True, False], len(sets))
    edges = prefix_filters.find_spanning_edges(
        pa.table(candidate_group), percent, num_orderings
    ).to_pydict()
    assert label_connected_components(
        len(sets), zip(*edges.values())
    ) == brute_force_components(sets, percent)
