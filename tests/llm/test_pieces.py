from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lendmart.llm import pieces, segments
from lendmart.llm.segments import TOKEN_ID_DTYPE, read_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_tokenizer_file(None, pieces.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model) -> pieces.PieceCodec:
    return pieces.PieceCodec(model)


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.merge_symbols("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert pieces.merge_symbols("abcd", {"ab": 3, "bc": 2, "bcd": 9, "abc": 1}) == [
        "abc",
        "d",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("the▁ \n\r\t.,01é<s>"), min_size=1, max_size=5))
def test_encode_matches_sentencepiece(codec, library, texts):
    encoded = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(codec, library, sequences):
    decoded = codec.decode(
        pa.array([np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in sequences])
    )
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in sequences]


def test_encode_raises_on_sentencepiece_mismatch(model, monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda segment, _: list(segment))
    with pytest.raises(ValueError, match="differs from the sentencepiece library"):
        pieces.PieceCodec(model).encode(pa.array(["", "the second text"]))


def test_full_cache_does_not_change_results(model, monkeypatch):
    monkeypatch.setattr(segments, "_SLOT_BITS", 4)
    small_cache_codec = pieces.PieceCodec(model, check_every_text=True)
    rng = Random(1)
    for _ in range(5):
        texts = pa.array([generate_text(rng, 40), generate_text(rng, 40)])
        assert small_cache_codec.decode(small_cache_codec.encode(texts)) == texts


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(2), 400_000, "zg")]
    encoded_df = pieces.encode(
        with_conflicting_columns(make_documents_df(spark, texts), "ids", "_working_0")
    )
    for text, row in zip(
        texts, collect_sorted_by_id(pieces.decode(encoded_df)), strict=True
    ):
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == library.encode(
            text or "", add_bos=True, add_eos=True
        )
        assert (row.text, row.decoded, row["_working_0"]) == (
            text,
            text or "",
            "_working_0",
        )


def test_handles_null_ids_and_empty_input(spark):
    assert pieces.decode(spark.sql("SELECT binary(NULL) AS ids")).first().decoded == ""
    assert pieces.round_trip(make_documents_df(spark, [])).collect() == []
