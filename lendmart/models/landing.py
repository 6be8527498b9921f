"""Validate downloads for the landing zone, assign their object keys and wrap them in JSON envelopes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    substring,
    translate,
    when,
)

from lendmart.functions.dates import format_timestamp
from lendmart.functions.json_values import parse_outline, parse_value_sql
from lendmart.models.quotes import RATES_FOLDER
from lendmart.portfolios import IBRD, IDA

LANDED = "landed"

# A file whose name matches both portfolios is routed to the first one listed here.
_ROUTING_PRECEDENCE = (IDA, IBRD)


def _portfolio_attribute_from_filename(attribute: str) -> Column:
    file_name = lower("file_name")
    return coalesce(
        *(
            when(file_name.contains(p.slug), getattr(p, attribute))
            for p in _ROUTING_PRECEDENCE
        )
    )


def _date_from_filename() -> Column:
    """Parse the ``MM-DD-YYYY`` date between the file name's last underscore and the next dot."""
    raw_date = r"regexp_extract(substring_index(file_name, '_', -1), r'^(\d\d-\d\d-\d{4})(?:\.|\z)')"
    return expr(
        parse_value_sql(
            f"concat(right({raw_date}, 4), '-', left({raw_date}, 5))", "date"
        )
    )


def parse_loan_filenames(loan_files: DataFrame) -> DataFrame:
    """Derive the portfolio, snapshot date, ``folder`` and object key from each file name; null where parsing fails."""
    folder = concat(
        _portfolio_attribute_from_filename("folder"),
        col("snapshot_date").cast("string"),
    )
    return (
        loan_files.withColumns(
            {
                "source_system": _portfolio_attribute_from_filename("name"),
                "snapshot_date": _date_from_filename(),
            }
        )
        .withColumn("folder", folder)
        .withColumn("object_key", concat("folder", lit("/"), "file_name"))
    )


def find_existing_keys(parsed_files: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Return the files' object keys that already exist in ``stored_objects``, without reading file contents."""
    return (
        parsed_files.select("object_key")
        .join(stored_objects, "object_key", "left_semi")
        .distinct()
        .toDF("taken_key")
    )


def classify_loan_files(parsed_files: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Add a landing ``status`` to each file. ``existing_keys`` is the output of ``find_existing_keys``."""
    # Fall back to the file name to avoid skew on null join keys.
    join_condition = coalesce("object_key", "file_name") == col("taken_key")
    status = (
        when(isnull("object_key"), "bad_name")
        .when(~col("is_json"), "bad_body")
        .when(isnotnull("taken_key"), "exists")
        .otherwise(LANDED)
    )
    return (
        parsed_files.select("*", parse_outline("body", "array<string>"))
        .withColumn("record_count", array_size("json"))
        .join(existing_keys, join_condition, "left")
        .withColumn("status", status)
        .withColumn("record_count", when(col("status") == LANDED, col("record_count")))
        .drop("is_json", "json", "taken_key")
    )


def build_loan_documents(classified_files: DataFrame, run_date: date) -> DataFrame:
    """Wrap each landed file in a JSON envelope. The body is concatenated as text to preserve number formatting."""
    envelope = (
        f'{{"snapshot_date": "%s", "uploaded_at": "{run_date.isoformat()}", "loans": '
    )
    prefix = format_string(envelope, col("snapshot_date").cast("string"))
    return classified_files.filter(col("status") == LANDED).select(
        "object_key", concat(prefix, "body", lit("}")).alias("jsontext")
    )


def with_response_metadata(responses: DataFrame) -> DataFrame:
    """Add a ``failure`` reason to failed responses, and an upload time and object key to successful ones."""
    failure = when(~col("http_status").eqNullSafe(200), "http_error").when(
        ~col("is_json"), "bad_body"
    )
    timestamp = when(isnull("failure"), format_timestamp("fetched_at"))
    object_key = concat(
        lit(RATES_FOLDER),
        substring(timestamp, 1, 10),
        lit("/fx_rates_"),
        translate(timestamp, " :", "_-"),
        lit(".json"),
    )
    return (
        responses.select("*", parse_outline("body", "string"))
        .withColumn("failure", failure)
        .withColumns(
            {"uploaded_at": timestamp.cast("timestamp_ntz"), "object_key": object_key}
        )
        .drop("is_json", "json")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a landing ``status`` to ``with_response_metadata`` output. Only the latest fetch per object key lands."""
    latest_requests = (
        responses.filter(isnull("failure"))
        .groupBy("object_key")
        .agg(F.max(struct("fetched_at", "request_id")).alias("last"))
        .select("last.request_id", lit(LANDED).alias("outcome"))
    )
    return (
        responses.join(latest_requests, "request_id", "left")
        .withColumn("status", coalesce("failure", "outcome", lit("overwritten")))
        .drop("failure", "outcome")
    )


def build_response_documents(classified_responses: DataFrame) -> DataFrame:
    """Wrap each landed response in a JSON envelope."""
    prefix = format_string(
        '{"uploaded_at": "%s", "data": ', format_timestamp("uploaded_at")
    )
    return classified_responses.filter(col("status") == LANDED).select(
        "object_key", concat(prefix, "body", lit("}")).alias("jsontext")
    )
