import os
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmart.llm import packing, tokens
from lendmart.llm.segments import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def vocabulary_path(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_packing_layout(
    doc_lengths: list[int], tolerated_room: int
) -> list[list[tuple[int, int]]]:
    """Pack into 10-token sequences with two open windows and return each sequence's (doc_id, length) chunks."""
    windows = packing.OpenWindows(10, 2, tolerated_room)
    sequences = defaultdict(list)
    for doc_id, length in enumerate(doc_lengths):
        windows.place(doc_id, bytes(4 * length))
    windows.finish()
    for doc_id, _, _, ids, sequence_id, _, _ in windows.emitted:
        sequences[sequence_id].append((doc_id, len(ids) // 4))
    return list(sequences.values())


def test_assigns_document_to_best_fit_window():
    assert get_packing_layout([6, 7, 3, 4], tolerated_room=0) == [
        [(1, 7), (2, 3)],
        [(0, 6), (3, 4)],
    ]


def test_emits_fullest_window_when_document_does_not_fit():
    assert get_packing_layout([6, 8, 5], tolerated_room=2) == [
        [(1, 8)],
        [(2, 5)],
        [(0, 6)],
    ]


def test_splits_document_to_fill_window_when_padding_exceeds_tolerance():
    assert get_packing_layout([6, 8, 5], tolerated_room=1) == [
        [(1, 8), (2, 2)],
        [(0, 6), (2, 3)],
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_tokenization_matches_reference_tokenizer(spark, name):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenize = tokens.make_tokenizer(spark, 2, vocabulary_path(name))
    fragments = st.sampled_from([*"aZΣ'st1 \n\t.,́ ", "<|endoftext|>"])

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.text() | st.lists(fragments).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        actual = [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            for ids in tokenize(pa.array(texts))
        ]
        assert actual == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]

    assert_matches_reference()


def test_packs_every_token_exactly_once_with_minimal_padding(spark):
    rng = Random(3)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 150)) for _ in range(400)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "offset", "length"
    ).repartition(5)
    chunks_df = packing.pack_documents(
        docs_df, tokens.make_tokenizer(spark, 2), capacity=250, open_windows=4
    )
    chunks_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks_df.collect():
        chunks_by_doc[chunk.doc_id].append(
            (chunk.start, chunk.length, chunk.ids, chunk.doc_tokens)
        )
        chunks_by_sequence[chunk.sequence_id].append(
            (chunk.offset, chunk.length, chunk.ids)
        )

    for doc_id, text in enumerate(texts):
        expected_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        starts, lengths, buffers, doc_token_counts = zip(*sorted(chunks_by_doc[doc_id]))
        assert np.frombuffer(
            b"".join(buffers), TOKEN_ID_DTYPE
        ).tolist() == expected_ids and set(doc_token_counts) == {len(expected_ids)}
        assert [*starts, len(expected_ids)] == [0, *accumulate(lengths)] and min(
            lengths
        ) > 0
    sequence_lengths = []
    for sequence in packing.assemble_sequences(
        chunks_df, capacity=250, pad_id=7
    ).collect():
        offsets, lengths, buffers = zip(
            *sorted(chunks_by_sequence[sequence.sequence_id])
        )
        sequence_lengths.append(sum(lengths))
        padding = (
            0 if sequence_lengths[-1].bit_count() == 1 else 250 - sequence_lengths[-1]
        )
        assert [*offsets, sequence_lengths[-1]] == [
            0,
            *accumulate(lengths),
        ] and sequence.lengths == list(lengths)
        assert (
            sequence.ids
            == b"".join(buffers) + np.full(padding, 7, TOKEN_ID_DTYPE).tobytes()
        )
    assert 248 <= sorted(sequence_lengths)[1] <= max(sequence_lengths) == 250


def test_packs_duplicate_and_null_ids_and_skips_padding_for_power_of_two_length(spark):
    tokenize = tokens.make_tokenizer(spark, 2)
    chunks_df = packing.pack_documents(
        make_documents_df(spark, [None] * 4, ids=[1, 1, None, None]), tokenize
    )
    assert [row.ids for row in packing.assemble_sequences(chunks_df).collect()] == [
        np.full(4, 2, TOKEN_ID_DTYPE).tobytes()
    ]
    assert (
        packing.pack_documents(make_documents_df(spark, []), tokenize).collect() == []
    )
