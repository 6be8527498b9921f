"""Dimension and fact tables of the star schema."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, max_by

from lendmart.functions.keys import borrower_id, country_id, loan_id
from lendmart.models.history import LOAN_ORDER
from lendmart.operators.latest import keep_latest

# Default range of the date dimension.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2036, 12, 31)

# Statement fields used as loan attributes and as periodic measures, in output column order.
LOAN_ATTRIBUTES = (
    "loan_number",
    "agreement_signing_date",
    "board_approval_date",
    "original_principal_amount_usd",
    "cancelled_amount_usd",
    "closed_date_most_recent",
    "currency_of_commitment",
    "effective_date_most_recent",
    "exchange_adjustment_usd",
    "first_repayment_date",
    "guarantor",
    "guarantor_country_code",
    "interest_rate",
    "last_disbursement_date",
    "last_repayment_date",
    "loan_status",
    "loan_type",
    "project_id",
    "project_name",
)
BALANCE_MEASURES = (
    "borrowers_obligation_usd",
    "interest_rate",
    "cancelled_amount_usd",
    "disbursed_amount_usd",
    "undisbursed_amount_usd",
    "loans_held_usd",
    "due_3rd_party_usd",
    "due_to_bank_usd",
    "exchange_adjustment_usd",
    "loan_status",
    "repaid_3rd_party_usd",
    "repaid_to_bank_usd",
)


class StarSchema(NamedTuple):
    """The six tables of the star schema."""

    dim_borrowers: DataFrame
    dim_countries: DataFrame
    dim_date: DataFrame
    dim_loans: DataFrame
    fact_fx_rates: DataFrame
    fact_loan_balances: DataFrame


def dim_borrowers(loan_rows: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """Build the borrower dimension: one row per name and country, or one per loan row if ``per_snapshot`` is set."""
    borrowers = loan_rows.select("borrower", "country_code")
    return (borrowers if per_snapshot else borrowers.distinct()).select(
        borrower_id(), "*"
    )


def dim_loans(loan_rows: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """Build the loan dimension from each loan's latest terms, or every reported version if ``per_snapshot`` is set."""
    loans = (
        loan_rows
        if per_snapshot
        else keep_latest(loan_rows, ["loan_number"], LOAN_ORDER)
    )
    return loans.select(loan_id(), borrower_id(), *LOAN_ATTRIBUTES)


def dim_countries(countries: DataFrame) -> DataFrame:
    """Build the country dimension, keyed by the two-letter code that statements use as ``country_code``."""
    return countries.select(
        country_id("iso2_code"),
        "country",
        col("country_code").alias("country_code_alpha_3"),
        col("iso2_code").alias("country_code"),
        "region",
        "income_group",
        "lending_type",
        "currency",
    )


def dim_date(
    spark: SparkSession, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension, one row per day. Uses ISO weeks (Monday to Sunday); ``day_of_week`` is 0 on Sunday."""
    days = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(first_day), col("id").cast("int")).alias("calendar_date")
    ).selectExpr(
        "calendar_date",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "month(calendar_date) AS month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "weekofyear(calendar_date) AS week_of_year",
        "dayofweek(calendar_date) - 1 AS day_of_week",
        "date_format(calendar_date, 'EEEE') AS day_name",
        "weekday(calendar_date) >= 5 AS is_weekend",
        "trunc(calendar_date, 'week') AS week_start_date",
        "trunc(calendar_date, 'week') + 6 AS week_end_date",
        "trunc(calendar_date, 'month') AS month_start_date",
        "last_day(calendar_date) AS month_end_date",
        "trunc(calendar_date, 'quarter') AS quarter_start_date",
        "add_months(trunc(calendar_date, 'quarter'), 3) - 1 AS quarter_end_date",
    )


def fact_loan_balances(history: DataFrame) -> DataFrame:
    """Build the balance fact table: one row per loan history row, with loan, borrower and country foreign keys."""
    return history.select(
        col("loan_snapshot_id").alias("loan_date_id"),
        loan_id(),
        borrower_id(),
        country_id(),
        col("end_of_period").alias("balance_date"),
        *BALANCE_MEASURES,
        "source_system",
        "is_current",
    )


def fact_fx_rates(latest_quotes: DataFrame) -> DataFrame:
    """Build the FX rate fact table: one row per base currency, quote currency and day."""
    return latest_quotes.select(
        "fx_rate_id", "reported_date", "base_currency", "quote_currency", "fx_rate"
    )


def monthly_fx_by_country(rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each country's average and closing FX rate for every month in which its currency was quoted."""
    monthly_rates = rates.groupBy(
        "currency", F.last_day("reported_date").alias("month")
    ).agg(
        count("*").alias("day_count"),
        (F.sum("fx_rate").cast("double") / count("*")).alias("lcu_per_usd"),
        max_by("fx_rate", "reported_date").alias("month_end_rate"),
    )
    return monthly_rates.join(dim_countries(countries), "currency").select(
        "country_id",
        "country_code",
        "month",
        "currency",
        "day_count",
        "lcu_per_usd",
        "month_end_rate",
    )
