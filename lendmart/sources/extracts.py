"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from lendmart.portfolios import PORTFOLIOS, Portfolio
from lendmart.storage import files

DOCUMENT_SCHEMA = "object_key string, landed_at timestamp_ntz, jsontext string"

# Process a backlog in restartable 64 GB micro-batches, and never skip a file because of its age.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 << 30, "maxFileAge": "36500d"}

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 << 20


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def _records_schema(portfolio: Portfolio) -> str:
    fields = ", ".join(f"{field.key} {field.type}" for field in portfolio.published)
    return f"record_id bigint, snapshot_date date, uploaded_at date, {fields}"


SCHEMAS = {
    **{portfolio.extract: _records_schema(portfolio) for portfolio in PORTFOLIOS},
    "loan_documents": DOCUMENT_SCHEMA,
    "fx_documents": DOCUMENT_SCHEMA,
    "loan_files": _string_columns_ddl("file_name", "body"),
    "fx_responses": "request_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "countries": _string_columns_ddl(
        "country",
        "country_code",
        "iso2_code",
        "region",
        "income_group",
        "lending_type",
        "currency",
    ),
    "economies": _string_columns_ddl(
        "economy", "code", "region", "income_group", "lending_category"
    ),
    "country_pages": _string_columns_ddl("file_name", "body"),
    "iso_countries": _string_columns_ddl(
        "alpha_2", "alpha_3", "numeric_code", "country_name"
    ),
    "iso_currencies": _string_columns_ddl("numeric_code", "alpha_3", "currency_name"),
    "currency_overrides": _string_columns_ddl("iso2_code", "currency"),
}


def has_extract(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of raw JSON documents, repartitioning a small table for parallel parsing."""
    return repartition_if_small(
        read_extract(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def stream_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table of raw JSON documents, processing each Parquet file once."""
    if not has_extract(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet.")
    # A streaming source path must be a directory or a glob; a glob also matches a single-file table.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
    return repartition_if_small(
        reader.parquet(f"{escaped_dir}/{{{name}.parquet}}"),
        f"{data_dir}/{name}.parquet",
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition to the default parallelism if the table is too small to yield one file split per core.

    JSON compresses so well that a small file can take minutes to parse. Large tables aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = files.size_in_bytes(df.sparkSession, path) < parallelism * _SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df
