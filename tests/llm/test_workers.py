"""Test that Python workers receive text in small batches and that results do not depend on batch boundaries."""

import threading
import weakref

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer, models

from lendmart.llm import tokens
from lendmart.llm.jaccard import find_jaccard_components
from lendmart.llm.workers import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_text_workers


@pytest.fixture
def session(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield spark
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_limits_batch_size_without_splitting_oversized_text(session):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    prepare_text_workers(session)
    texts_df = session.range(0, 500, 1, 1).selectExpr(
        f"repeat('a', if(id = 250, {3 * BATCH_BYTES}, 10000)) AS text"
    )
    lengths_by_batch = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<long>"
        ).collect()
    ]

    assert max(sum(lengths[:-1]) for lengths in lengths_by_batch) <= BATCH_BYTES
    assert sorted(length for lengths in lengths_by_batch for length in lengths) == [
        10000
    ] * 499 + [3 * BATCH_BYTES]


def test_preserves_explicitly_configured_batch_size(session):
    session.conf.set(BATCH_BYTES_SETTING, "8m")
    prepare_text_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "8m"


def test_links_near_duplicates_across_batches(session):
    session.conf.set(BATCH_BYTES_SETTING, 1)
    base_texts = [
        " ".join(f"{letter}{number}" for number in range(60)) for letter in "ab"
    ]
    rows = [(doc_id, f"{base_texts[doc_id % 2]} end{doc_id}") for doc_id in range(6)]
    components = find_jaccard_components(
        session.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert {row.doc_id: row.component_id for row in components} == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
        4: 0,
        5: 1,
    }


def test_worker_caches_tokenizer_and_evicts_it_when_idle():
    tokenizer_json = Tokenizer(models.WordLevel({"a": 0}, "a")).to_str().encode()
    freed_event = threading.Event()
    encoder = tokens._get_encoder(tokenizer_json)
    weakref.finalize(encoder, freed_event.set)
    is_reused = tokens._get_encoder(tokenizer_json) is encoder
    del encoder
    assert is_reused and freed_event.wait(30)
