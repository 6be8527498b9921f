"""Data quality jobs that run against ``data_dir``, either a directory of extracts or a warehouse.

The three checks on typed records require extracts, which retain every delivered version. Jobs that accept a
``warehouse_dir`` write their results there.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendmart import defaults
from lendmart.book import LoanBook, open_book
from lendmart.functions.dates import utc_now
from lendmart.models.marts import StarSchema
from lendmart.models.statements import read_records
from lendmart.operators.joins import union_all
from lendmart.plans.feeds import build_quarantine_rows
from lendmart.portfolios import PORTFOLIOS
from lendmart.quality import (
    anomalies,
    balances,
    countries,
    documents,
    expectations,
    keys,
    rates,
    records,
)
from lendmart.sources.extracts import read_extract
from lendmart.sources.lists import COUNTRIES, ECONOMIES, load_reference_list
from lendmart.warehouse import Warehouse


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    check_time: datetime | None = None,
    max_silence_days: float = documents.FRESHNESS_THRESHOLD.days,
) -> DataFrame:
    """Flag portfolios with no recent file as of ``check_time`` (default: now in UTC). This check only warns."""
    loan_documents = open_book(spark, data_dir).loan_documents
    return documents.source_freshness(
        loan_documents, check_time or utc_now(), timedelta(days=max_silence_days)
    )


def raw_loan_expectations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check per statement that no raw record disbursed more than its principal; if ``strict``, fail if one did."""
    loan_documents = open_book(spark, data_dir).loan_documents
    return _get_expectation_report(
        expectations.expect_disbursed_within_principal(
            Warehouse(spark, warehouse_dir), loan_documents
        ),
        strict,
    )


def raw_fx_bounds_check(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List raw quotes that are outliers against their currency's recent rates. If ``strict``, raise if any exist."""
    fx_documents = open_book(spark, data_dir).fx_documents
    return _get_expectation_report(
        expectations.expect_plausible_quotes(
            Warehouse(spark, warehouse_dir), fx_documents
        ),
        strict,
    )


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing the raw records' keys and values with the declared schema."""
    return documents.schema_drift(open_book(spark, data_dir).loan_documents)


def loan_quarantine_report(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List every statement document and value that staging rejects, with its location and rejection reason."""
    rejected_df = build_quarantine_rows(
        read_records(open_book(spark, data_dir).loan_documents)
    )
    return Warehouse(spark, warehouse_dir).publish(
        "quarantine.loan_documents", rejected_df
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts from the raw documents through to the balance facts."""
    return documents.load_reconciliation(open_book(spark, data_dir).loan_documents)


def lookback_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that an incremental build skips because they were uploaded before its lookback window."""
    book = open_book(spark, data_dir)
    return documents.lookback_misses(book.loan_documents, book.deliveries)


def record_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values in every column of both portfolios' records."""
    return union_all(
        records.column_profile(
            read_extract(spark, data_dir, table_name), "record_id"
        ).select(lit(table_name).alias("table_name"), "*")
        for table_name in (portfolio.extract for portfolio in PORTFOLIOS)
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loan snapshots were restated after their first delivery, and by how much."""
    return records.restatements(LoanBook(spark, data_dir).deliveries)


def upload_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between snapshot and upload, to help determine when a month's data is complete."""
    return records.upload_delays(LoanBook(spark, data_dir).deliveries)


def mart_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored marts for unique, non-null primary keys and referential integrity."""
    return keys.summarize_key_checks(
        keys.check_key_constraints(
            StarSchema(*open_book(spark, data_dir).stored_marts(*StarSchema._fields))
        )
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily counts of balance and rate facts."""
    return keys.calendar_coverage(open_book(spark, data_dir).star)


def balance_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the balances whose amounts violate the statement's accounting identities."""
    return balances.rule_violations(open_book(spark, data_dir).balances)


def missing_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive months in which a loan is missing from the statements."""
    return balances.missing_months(open_book(spark, data_dir).balances)


def balance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each balance against its loan's history and peer group, to catch anomalies that fixed rules miss."""
    return anomalies.anomaly_scores(open_book(spark, data_dir).balances)


def unmatched_country_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the facts' country codes that are missing from the country dimension, and suggest corrections."""
    book = open_book(spark, data_dir)
    return countries.unmatched_country_keys(book.loan_rows, book.countries)


def country_list_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    countries_csv: str | None = None,
    economies_csv: str | None = None,
) -> DataFrame:
    """Reconcile the country and economy reference lists, reading each from CSV if a path is given."""
    return countries.reconcile_lists(
        load_reference_list(spark, COUNTRIES, data_dir, countries_csv),
        load_reference_list(spark, ECONOMIES, data_dir, economies_csv),
    )


def fx_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.START_DATE,
    last_day: date = defaults.LAST_RATE_DATE,
) -> DataFrame:
    """Find the date ranges in which a currency in the country list has no usable exchange rate."""
    book = open_book(spark, data_dir)
    return rates.coverage_gaps(book.rates, book.countries, first_day, last_day)


def _get_expectation_report(
    result: expectations.ExpectationResult, strict: bool
) -> DataFrame:
    if strict:
        result.enforce()
    return result.report
