"""Modelling jobs that run as of a given ``month`` on ``data_dir``, a directory of extracts or a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmart.book import open_book
from lendmart.defaults import FORECAST_MONTH, REPORTING_MONTH
from lendmart.forecasts import country_risk, open_loans, pricing, segments
from lendmart.portfolios import IBRD


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, *, month: date = FORECAST_MONTH
) -> DataFrame:
    """Predict which loans will have part of their undisbursed balance cancelled within a year."""
    return open_loans.cancellation_risk(open_book(spark, data_dir).balances, month)


def disbursement_forecast(
    spark: SparkSession, data_dir: str, *, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast each open loan's disbursements over the next twelve months."""
    return open_loans.disbursement_forecast(open_book(spark, data_dir).balances, month)


def hidden_rate_estimates(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Impute missing IBRD interest rates from the loans that report one."""
    balances_df = open_book(spark, data_dir).balances_of(month)
    return pricing.estimate_rates(balances_df.filter(col("source_system") == IBRD.name))


def loan_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = REPORTING_MONTH,
    clusters: int = segments.DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Segment loans by the shares of their principal that are disbursed, cancelled and repaid."""
    return segments.cluster_loans(
        open_book(spark, data_dir).balances_of(month), clusters
    )


def country_credit_risk_scores(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Grade each borrowing country by its repayment history, debt growth, income group and currency depreciation."""
    book = open_book(spark, data_dir)
    return country_risk.compute_country_risk_scores(
        book.balances, book.countries, book.rates, month
    )
