"""Surrogate keys for the star schema."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Null placeholder and separator for key parts. Changing either invalidates stored keys.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Hash the columns' string values with MD5, so facts and dimensions can be keyed independently without a lookup."""
    parts = ", ".join(
        f"coalesce(CAST(`{column}` AS string), '{NULL_TOKEN}')" for column in columns
    )
    return expr(f"md5(concat_ws('{SEPARATOR}', {parts}))")


def loan_snapshot_id() -> Column:
    return surrogate_key("loan_number", "snapshot_date").alias("loan_snapshot_id")


def loan_id() -> Column:
    return surrogate_key("loan_number").alias("loan_id")


def borrower_id() -> Column:
    return surrogate_key("borrower", "country_code").alias("borrower_id")


def country_id(code_column: str = "country_code") -> Column:
    return surrogate_key(code_column).alias("country_id")


def fx_rate_id() -> Column:
    return surrogate_key("base_currency", "quote_currency", "reported_date").alias(
        "fx_rate_id"
    )
