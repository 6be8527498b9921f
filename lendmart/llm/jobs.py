"""Jobs that run each operator on a full table in a corpus directory, using production parameters.

Outputs that would be as large as the corpus, such as token ids, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    map_keys,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmart.llm import (
    jaccard,
    language,
    licences,
    packing,
    pieces,
    pii,
    sharding,
    tokens,
    toxicity,
)
from lendmart.llm.corpus import is_in_fold, read_documents, read_embeddings, read_labels
from lendmart.llm.exact_search import search_top_k
from lendmart.llm.graph_search import search_graph
from lendmart.llm.neighbour_graph import build_graph
from lendmart.llm.vectors import is_finite

EOS_TOKEN_ID = 2

_QUERY_FILTER = "vec_id % 20 = 0"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, using Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.find_jaccard_components(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def exact_neighbours(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Run exact top-k inner product search for every 20th embedding, with values quantized in steps of 1/64."""
    quantized = transform(
        "embedding",
        lambda value: when(is_finite(value), floor(64 * value.cast("double"))),
    )
    vectors = read_embeddings(spark, data_dir).withColumn("embedding", quantized)
    return search_top_k(vectors.filter(_QUERY_FILTER), vectors, k).withColumn(
        "score", col("score").cast("long")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and the decoded text."""
    return pieces.round_trip(read_documents(spark, data_dir), model_path).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its top-ranked notice, if any, which may be unconfirmed."""
    docs = read_documents(spark, data_dir)
    ranked = transform(
        "notices",
        lambda notice: struct(
            notice.is_confirmed, notice.probability, notice.alias("notice")
        ),
    )
    scanned = licences.scan_licences(docs, licences.fit_licence_model(docs)).withColumn(
        "best", array_max(ranked).notice
    )
    return scanned.selectExpr(
        "doc_id",
        "if(best.is_confirmed, best.family, 'unknown') AS licence",
        "array_join(licences, ',') AS licences",
        "size(filter(notices, notice -> notice.is_confirmed)) AS n_notices",
        "best.family AS predicted_family",
        "best.probability",
        "best.similarity AS template_similarity",
        "best.paragraph",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of 80% of the documents, then score every document."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, then predict the languages of every document."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    language_list = array_join(map_keys("proportions"), ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", language_list
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Partition documents into shards of near-equal byte size, in pseudo-random order with identical texts adjacent."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("key"),
    )
    return sharding.assign_shards(
        records, shards, col("key"), col("size"), col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Build a neighbour graph over all embeddings and run approximate top-k inner product search for every 20th."""
    embeddings = read_embeddings(spark, data_dir)
    return search_graph(embeddings.filter(_QUERY_FILTER), build_graph(embeddings), k)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize the documents, pack them into 4,096-token sequences, and return the position of each chunk."""
    tokenize = tokens.make_tokenizer(spark, EOS_TOKEN_ID, vocabulary_path)
    return packing.pack_documents(read_documents(spark, data_dir), tokenize).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII entities, and list the spans of those entities and of the terms that disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.sanitise(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_components,
        exact_neighbours,
        sentencepiece_round_trip,
        document_licences,
        toxicity_scores,
        document_languages,
        balanced_shards,
        approximate_neighbours,
        packed_sequences,
        personal_data_spans,
    )
}
