"""Validate the jobs and pipeline on the sample corpus against SQL, reference libraries and held-out labels."""

import hashlib
import zlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from lendmart.definitions import build_definition_query
from lendmart.llm import jobs, pieces
from lendmart.llm.segments import TOKEN_ID_DTYPE, read_tokenizer_file
from tests.llm.corpora import brute_force_top_k
from tests.llm.test_pii import entities_of


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> Iterator[dict[object, Future]]:
    """Yield a result future per job. Jobs run concurrently because query planning dominates on small tables."""

    def run_job(job) -> pd.DataFrame:
        result_pdf = job(spark, sample_dir).toPandas()
        return result_pdf.sort_values(list(result_pdf.columns[:2]), ignore_index=True)

    with ThreadPoolExecutor(max_workers=3) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs.JOBS.values()}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


def assign_folds(docs: pd.DataFrame, num_folds: int) -> pd.Series:
    return docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("job", [jobs.near_duplicate_components, jobs.exact_neighbours])
def test_exact_jobs_match_reference_sql(results, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            f"{build_definition_query(job.__name__)} ORDER BY 1, 2"
        ).df()
    pd.testing.assert_frame_equal(results[job].result(), expected)


def test_round_trip_digests_match_sentencepiece(results, docs):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, pieces.DEFAULT_MODEL)
    )
    expected = [
        [
            doc_id,
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE).tobytes()),
            sha256(reference_tokenizer.decode(ids).encode()),
        ]
        for doc_id, ids in zip(
            docs.doc_id,
            reference_tokenizer.encode(list(docs.text), add_bos=True, add_eos=True),
        )
    ]
    assert results[jobs.sentencepiece_round_trip].result().values.tolist() == expected


def test_detected_licences_match_known_phrases(results, docs):
    licences_pdf = results[jobs.document_licences].result()
    phrases = dict(
        MIT="MIT License",
        Apache="the Apache License",
        GPL="General Public",
        proprietary="rights reserved",
    )
    for family, phrase in (phrases | {"CC-BY-NC": "CC BY-NC"}).items():
        assert docs.text.str.contains(phrase).any()
        assert (
            licences_pdf.licences.str.split(",")
            .map(lambda families: family in families)
            .equals(docs.text.str.contains(phrase))
        )


def test_toxicity_accuracy_on_held_out_documents(results, docs, sample_dir):
    scores_pdf = results[jobs.toxicity_scores].result()
    assert (
        scores_pdf.held_out.equals(assign_folds(docs, 5) == 0)
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.97


def test_language_accuracy_on_held_out_documents(results, docs):
    predictions_pdf = results[jobs.document_languages].result()
    assert predictions_pdf.held_out.equals(assign_folds(docs, 4) == 2)
    assert (predictions_pdf.lang_pred == docs.lang)[
        predictions_pdf.held_out
    ].mean() >= 0.98


def test_shards_are_balanced(results, docs):
    sharded_pdf = results[jobs.balanced_shards].result()
    assert sharded_pdf["size"].tolist() == [
        len(text.encode()) + 1 for text in docs.text
    ]
    assert sharded_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() <= 1.05 * shard_sizes.mean()
    )


def test_approximate_neighbours_meet_recall_target(results, sample_dir):
    points = np.stack(
        pd.read_parquet(f"{sample_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            points, range(0, len(points), 20), 20
        )
    }
    hits_pdf = results[jobs.approximate_neighbours].result()
    assert len(hits_pdf) == len(exact_pairs) and len(
        exact_pairs & set(zip(hits_pdf.query_id, hits_pdf.vec_id))
    ) >= 0.9 * len(exact_pairs)


def test_packing_meets_fill_ratio_target(results, docs):
    packed_pdf = results[jobs.packed_sequences].result()
    by_document = packed_pdf.groupby("doc_id")
    sequence_lengths = packed_pdf.groupby("sequence_id").length.sum()
    assert len(by_document) == len(docs) and by_document.length.sum().equals(
        by_document.doc_tokens.max()
    )
    assert sequence_lengths.max() == 4096 and sequence_lengths.mean() >= 0.99 * 4096


def test_pii_span_digests_match_reference_patterns(results, docs):
    spans_pdf = results[jobs.personal_data_spans].result()
    entity_spans = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in entities_of(text))
        for text in docs.text
    ]
    assert spans_pdf.base_sha256.tolist() == [
        sha256(spans.encode()) for spans in entity_spans
    ]
    assert spans_pdf.n_email.tolist() == [
        spans.count("email") for spans in entity_spans
    ]
    assert (
        all(map(str.startswith, spans_pdf.spans, entity_spans))
        and spans_pdf.spans.tolist() != entity_spans
    )
