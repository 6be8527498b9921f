from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendmart.llm.segments import TOKEN_ID_DTYPE
from lendmart.llm.steps import store
from tests.builders import make_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import vocabulary_path
from tests.llm.test_pii import brute_force_sanitise
from tests.llm.test_toxicity import make_post, make_labelled_posts

TRAINING_DOC_COUNT = 300


@pytest.fixture(scope="module")
def planted() -> dict[str, str | None]:
    rng = Random(14)
    clean_text = generate_text(rng, 200, "el")
    return {
        "clean": clean_text,
        "copy": clean_text,
        "near copy": f"{clean_text} {generate_text(rng, 5, 'el')}",
        "toxic": make_post(rng, "zg", True),
        "null": None,
        "letterless": "12 + 34",
        "foreign": "совсем другие буквы " * 20,
        # The email address is synthetic.
        "private": f"{generate_text(rng, 50)} kim@example.org {generate_text(rng, 50)}",
        "long": generate_text(rng, 30_000, "zg"),
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, planted) -> str:
    data_dir, (texts, languages, labels) = tmp_path_factory.mktemp(
        "corpus"
    ), make_labelled_posts(15, TRAINING_DOC_COUNT)
    docs_df = make_documents_df(
        spark, [*texts, *planted.values()], lang=languages + [None] * len(planted)
    )
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "score",
        "row",
        "spans",
    )
    docs_df.union(docs_df.filter(f"doc_id = {TRAINING_DOC_COUNT}")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, "doc_id bigint, toxic int", list(enumerate(labels))).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, planted, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda *args: stage_outputs.append(store(*args)) or stage_outputs[-1],
    )
    chunks_df = corpus_pipeline.run(spark, corpus_dir)

    case_names = list(planted)
    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    assert [df.dtypes for df in stage_outputs[:-1]] == [input_dtypes] * 4
    rows_by_stage = [
        collect_sorted_by_id(df.filter(f"doc_id >= {TRAINING_DOC_COUNT}"))
        for df in stage_outputs[:-1]
    ]
    assert [
        [case_names[row.doc_id - TRAINING_DOC_COUNT] for row in rows]
        for rows in rows_by_stage
    ] == [
        [
            "clean",
            "clean",
            "copy",
            "near copy",
            "null",
            "letterless",
            "foreign",
            "private",
            "long",
        ],
        ["clean", "clean", "copy", "near copy", "private", "long"],
        ["clean", "private", "long"],
        ["clean", "private", "long"],
    ]
    sanitised_text = brute_force_sanitise(
        [row.text for row in stage_outputs[2].collect()]
    )[planted["private"]]
    assert "[EMAIL]" in sanitised_text and "kim@example.org" not in sanitised_text
    expected_texts = [planted["clean"], sanitised_text, planted["long"]]
    assert [row[1:] for row in rows_by_stage[-1]] == [
        (text, None, len(text), "score", "row", "spans") for text in expected_texts
    ]

    reference_tokenizer = Tokenizer.from_file(vocabulary_path())
    packed_bytes = b"".join(
        row.ids
        for row in chunks_df.filter(f"doc_id >= {TRAINING_DOC_COUNT}")
        .orderBy("doc_id", "start")
        .collect()
    )
    expected_ids = [
        token
        for text in expected_texts
        for token in [*reference_tokenizer.encode(text).ids, 2]
    ]
    assert np.frombuffer(packed_bytes, TOKEN_ID_DTYPE).tolist() == expected_ids


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_corpus(spark, tmp_path, stage):
    empty_df = make_documents_df(spark, [], lang=[])
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert stage(spark, empty_df, str(tmp_path)).collect() == []
