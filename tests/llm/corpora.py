"""Helpers for building small test corpora. All words, languages, toxic terms and PII in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "tu", "mo", "ra", "nu", "shi"],
    "el": ["el", "ëv", "ion", "ath", "we", "ly", "or"],
    "zg": ["zg", "brz", "ów", "dy", "cz", "ją", "pe"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34",
    "😀\x00 ",
    "a",
    "a",
    "  two  spaces ",
    "x" * 50_000,
]


def generate_text(rng: Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: list | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` (sequential from 0 by default), ``text`` and any extra string columns."""
    texts = list(texts)
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in dict(text=texts, **extra_columns).items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids} | string_columns))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test for column name collisions."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, Iterable | None]]
) -> DataFrame:
    rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_top_k(
    points: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's top k by inner product. IDs are row indices."""
    hits = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return hits


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
