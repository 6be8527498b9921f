"""Convert USD amounts using point-in-time exchange rates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, last_day, lead, max_by

from lendmart.functions.dates import valid_until
from lendmart.functions.money import to_local_currency
from lendmart.models.countries import with_country_attributes
from lendmart.operators.asof import AsOfIndex


def rate_window() -> WindowSpec:
    """Return a per-currency window ordered by date. A currency has at most one rate per day, even if refetched."""
    return Window.partitionBy("currency").orderBy("reported_date")


def repartition_by_currency(rates: DataFrame) -> DataFrame:
    """Repartition by currency across all cores before a sliding window, which is CPU-heavy despite its small input."""
    return rates.repartition(
        rates.sparkSession.sparkContext.defaultParallelism, "currency"
    )


def with_previous_rate(rates: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_rate``, regardless of date gaps; null for a currency's first rate."""
    return rates.select(
        "*",
        lag("reported_date").over(rate_window()).alias("previous_date"),
        lag("fx_rate").over(rate_window()).alias("previous_rate"),
    )


def local_currency_balances(
    balances: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each balance's debt to its country's currency at the latest rate on or before its period end."""
    return convert_debts_to_local_currency(
        debts_by_currency(balances, countries),
        AsOfIndex(rates, "currency", "reported_date"),
    )


def debts_by_currency(balances: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each balance's debt in USD, along with its country's currency."""
    debts = balances.selectExpr(
        "loan_number",
        "month",
        "end_of_period",
        "country_code",
        "borrowers_obligation_usd AS obligation_usd",
    )
    return with_country_attributes(debts, countries, "currency").drop("country_code")


def convert_debts_to_local_currency(debts: DataFrame, rates: AsOfIndex) -> DataFrame:
    """Convert ``debts_by_currency`` output to local currency using the rate as of each period end."""
    with_rates = rates.look_up(
        debts,
        "currency",
        col("end_of_period"),
        rate_date="reported_date",
        fx_rate="fx_rate",
    )
    return with_rates.select(
        "loan_number",
        "month",
        "end_of_period",
        "currency",
        "rate_date",
        "fx_rate",
        "obligation_usd",
        to_local_currency("obligation_usd", "fx_rate").alias("obligation_local"),
    )


def with_closing_rate(
    totals: DataFrame,
    rates: DataFrame,
    currency_col: str,
    month: Column,
    output_col: str,
) -> DataFrame:
    """Add the currency's latest rate on or before ``month`` (a month-end date), or null if there is none.

    Intended for aggregates, which have few rows per currency. Use ``AsOfIndex`` for loan-level rows.
    """
    next_month = lead("_from").over(Window.partitionBy("_currency").orderBy("_from"))
    closing_rates = (
        rates.groupBy(
            col("currency").alias("_currency"), last_day("reported_date").alias("_from")
        )
        .agg(max_by("fx_rate", "reported_date").alias(output_col))
        .withColumn("_until", valid_until(next_month))
    )
    join_condition = (col(currency_col) == col("_currency")) & month.between(
        col("_from"), col("_until")
    )
    return totals.join(closing_rates, join_condition, "left").drop(
        "_currency", "_from", "_until"
    )
