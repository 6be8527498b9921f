"""Parse FX rate documents: ``{"uploaded_at": ..., "data": {"timestamp": ..., "base": ..., "rates": {...}}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lendmart.functions.dates import from_epoch_seconds
from lendmart.functions.json_values import (
    parse_values,
    parse_value_sql,
    reject_sql,
    parse_error_reason_sql,
)
from lendmart.functions.keys import fx_rate_id
from lendmart.operators.latest import keep_latest

RATES_FOLDER = "fx-rates/"
RATE = "decimal(16,8)"
BASE_CURRENCY = "USD"

# The date comes first because Spark sorts fastest when the leading column has high cardinality.
QUOTE_KEY = ("reported_date", "quote_currency", "base_currency")
# Deduplication keeps the quote with the highest values in these columns.
PRECEDENCE_COLUMNS = ("uploaded_at", "object_key")


def is_rate_file() -> Column:
    return col("object_key").startswith(RATES_FOLDER)


def parse_rate_documents(
    documents: DataFrame, rates_type: str = "map<string, string>"
) -> DataFrame:
    """Replace ``jsontext`` with the envelope fields and ``rates``, parsed as a map to support any currency.

    ``defect`` holds the validation error, or null for a valid document. Invalid documents have null ``rates``.
    """
    data_schema = f"struct<timestamp: variant, base: string, rates: {rates_type}>"
    seconds = "IF(schema_of_variant(json.data.timestamp) = 'BIGINT', try_cast(json.data.timestamp AS bigint), NULL)"
    # Reparse the base to check its JSON type only if it looks like a number, boolean, array or object.
    base_type = (
        "schema_of_variant(from_json(jsontext, 'data struct<base: variant>').data.base)"
    )
    base = rf"IF(json.data.base NOT RLIKE r'^(?:[-\d\[{{]|true|false)' OR {base_type} = 'STRING', json.data.base, NULL)"
    defect_sql = f"""
        CASE WHEN NOT startswith(object_key, '{RATES_FOLDER}') THEN 'unrouted'
             WHEN NOT is_json THEN 'invalid_json'
             WHEN uploaded_at IS NULL OR reported_at IS NULL OR json.data.rates IS NULL
                  OR base_currency IS NULL OR length(base_currency) > 3 THEN 'bad_envelope'
        END AS defect"""
    return (
        documents.select(
            "*",
            parse_values(
                "jsontext", f"struct<uploaded_at: string, data: {data_schema}>"
            ),
        )
        .withColumns(
            {
                "uploaded_at": expr(
                    parse_value_sql("json.uploaded_at", "timestamp_ntz")
                ),
                "base_currency": expr(base),
                "reported_at": from_epoch_seconds(expr(seconds)),
            }
        )
        .selectExpr("*", "CAST(reported_at AS date) AS reported_date", defect_sql)
        .selectExpr(
            "* EXCEPT (jsontext, is_json, json)",
            "IF(defect IS NULL, json.data.rates, NULL) AS rates",
        )
    )


def parse_rate_envelopes(documents: DataFrame) -> DataFrame:
    """Parse only the envelopes, like ``parse_rate_documents`` but without the cost of parsing the rates."""
    return parse_rate_documents(documents, "struct<>").drop("rates")


def read_quotes(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per rate. A document without rates yields one row with a null currency.

    ``rejects`` lists the errors (field, reason and raw value) that exclude a row from staging; null for valid rows.
    """
    parse_error_sql = reject_sql(
        parse_error_reason_sql("written", RATE), "quote_currency", "written"
    )
    rejects_sql = f"""
        CASE WHEN defect IS NOT NULL THEN array({reject_sql("defect")})
             WHEN fx_rate IS NULL AND written IS NOT NULL THEN array({parse_error_sql})
        END AS rejects"""
    return (
        parse_rate_documents(documents.select("object_key", "jsontext"))
        .selectExpr(
            "* EXCEPT (rates)", "explode_outer(rates) AS (quote_currency, written)"
        )
        .selectExpr("*", f"{parse_value_sql('written', RATE)} AS fx_rate")
        .selectExpr("* EXCEPT (written)", rejects_sql)
    )


def filter_parseable_quotes(entries: DataFrame) -> DataFrame:
    """Filter ``read_quotes`` output to quotes whose raw rate is parseable or null."""
    return entries.filter("quote_currency IS NOT NULL AND rejects IS NULL").drop(
        "defect", "rejects"
    )


def standing_quotes(entries: DataFrame) -> DataFrame:
    """Return the latest parseable ``read_quotes`` row per currency pair and day, with its surrogate key."""
    return keep_latest(
        filter_parseable_quotes(entries), QUOTE_KEY, PRECEDENCE_COLUMNS
    ).select(fx_rate_id(), "*")


def get_valid_rates(latest_quotes: DataFrame) -> DataFrame:
    """Return ``currency``, ``reported_date`` and ``fx_rate`` for quotes with a USD base and a positive rate."""
    return latest_quotes.filter(
        f"base_currency = '{BASE_CURRENCY}' AND fx_rate > 0"
    ).selectExpr("quote_currency AS currency", "reported_date", "fx_rate")
