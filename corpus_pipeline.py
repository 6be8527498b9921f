"""Corpus pipeline: filter documents by toxicity and language, deduplicate, mask PII and pack into training sequences.

Each stage takes the session, the previous stage's output and the corpus directory, which holds the training tables for
the two classifiers. All stages but the last preserve their input columns, and intermediate columns never collide with
them, whatever their names. Every stage processes the full text, requires only ``doc_id`` and ``text`` (both nullable),
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from lendmart.llm import jaccard, language, packing, pii, tokens, toxicity
from lendmart.llm.corpus import read_documents, read_labels
from lendmart.llm.jobs import EOS_TOKEN_ID
from lendmart.llm.steps import store

MIN_LANGUAGE_SHARE = 0.6


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null or empty texts and duplicates are kept."""
    model = toxicity.fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return (
        toxicity.score_toxicity(_wrap_rows_in_struct(docs), model)
        .filter(col("score") < toxicity.THRESHOLD)
        .select("row.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no dominant known language: null, without letters, evenly mixed or in an unknown script.

    Duplicate rows are kept. If the corpus has no language labels to train on, the input is returned unchanged.
    """
    model = language.fit_language_model(read_documents(spark, sf_dir))
    if model.languages == [language.UNDETERMINED]:
        return docs
    scored_df = language.identify_languages(_wrap_rows_in_struct(docs), model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SHARE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per group. Texts without words are kept."""
    return jaccard.drop_near_duplicates(docs)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. All rows are kept, and ``n_chars`` is updated for modified texts."""
    masked_row = col("row").withField("text", col("sanitised"))
    if length_type := dict(docs.dtypes).get("n_chars"):
        masked_row = masked_row.withField(
            "n_chars", length("sanitised").cast(length_type)
        )
    row = when(size("spans") > 0, masked_row).otherwise(col("row"))
    return (
        pii.sanitise(_wrap_rows_in_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document into 4,096-token sequences and return the segments with their token IDs.

    A null or empty text contributes only the EOS token.
    """
    return packing.pack_documents(docs, tokens.make_tokenizer(spark, EOS_TOKEN_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("pii", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus. Each stage's output is written to the shared directory and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), "text")
