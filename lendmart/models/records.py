"""Map statement records between source, staging and warehouse column names, and apply late corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from lendmart.functions.keys import loan_snapshot_id
from lendmart.operators.latest import keep_latest
from lendmart.operators.ranges import select_rows_by_key
from lendmart.portfolios import Portfolio

# Natural key, with the highest-cardinality column first for faster sorting. Null loan numbers are treated as equal.
RECORD_KEY = ("loan_number", "snapshot_date", "source_system")
# Deduplication of typed deliveries keeps the row with the highest values in these columns.
DELIVERY_ORDER = ("uploaded_at", "record_id")


def from_source_columns(records: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Map typed records from source to warehouse column names and add the derived fields."""
    return records.selectExpr(
        f"'{portfolio.name}' AS source_system",
        "record_id",
        "snapshot_date",
        "uploaded_at",
        *(f"{field.key} AS {field.name}" for field in portfolio.published),
    ).selectExpr(
        "*", *(f"{field.formula} AS {field.name}" for field in portfolio.derived)
    )


def from_staging_columns(staged_records: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Rename a portfolio's staging columns to their warehouse names and add ``source_system``."""
    column_mapping = {
        field.staged: field.name
        for field in portfolio.fields
        if field.staged != field.name
    }
    return staged_records.withColumnsRenamed(column_mapping).selectExpr(
        f"'{portfolio.name}' AS source_system", "*"
    )


def to_staging_columns(records: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Add the surrogate key and rename columns to match the portfolio's staging table."""
    column_mapping = {
        field.name: field.staged
        for field in portfolio.fields
        if field.staged != field.name
    }
    return records.select(loan_snapshot_id(), "*").withColumnsRenamed(column_mapping)


def resolve_corrections(deliveries: DataFrame) -> DataFrame:
    """Deduplicate typed deliveries, keeping the latest upload and breaking ties by highest ``record_id``.

    This also protects per-loan windows from skew. A loan can have any number of deliveries, but they are
    reduced before the shuffle, and the result has at most one row per loan, portfolio and calendar day.
    """
    return keep_latest(deliveries, RECORD_KEY, DELIVERY_ORDER)


def resolve_corrections_by_month(deliveries: DataFrame) -> DataFrame:
    """Return the ``resolve_corrections`` rows, clustered by snapshot month. Full records are shuffled only once."""
    with_month = deliveries.withColumn("_month", trunc("snapshot_date", "month"))
    join_keys = ["_month", *RECORD_KEY, *DELIVERY_ORDER]
    return select_rows_by_key(
        with_month, resolve_corrections(with_month).select(*join_keys), join_keys
    ).drop("_month")
