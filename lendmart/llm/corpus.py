"""Corpus table readers. Each table is a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lendmart.sources.extracts import repartition_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    path = f"{data_dir}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` (0 or 1) for the labelled subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` from the embeddings table."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
