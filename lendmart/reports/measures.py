"""Balance aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lendmart.functions.money import total


def loan_count() -> Column:
    return count("*").alias("loan_count")


def obligation() -> Column:
    return total("borrowers_obligation_usd").alias("obligation_usd")


def undisbursed() -> Column:
    return total("undisbursed_amount_usd").alias("undisbursed_usd")


def sum_measures(*measures: str) -> list[Column]:
    """Sum measures from a finer grain, preserving column names and the data type of monetary columns."""
    return [
        (total(name) if name.endswith("_usd") else F.sum(name)).alias(name)
        for name in measures
    ]
