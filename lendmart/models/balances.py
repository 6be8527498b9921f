"""Balances: one row per loan and month, the grain of nearly every report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag, last, last_day, lead, zeroifnull

from lendmart.functions.dates import in_months, month_number
from lendmart.models.history import LOAN_ORDER, loan_timeline_window
from lendmart.operators.days import distinct_days
from lendmart.operators.latest import keep_latest

# A balance requires both a loan number and a period end date.
IS_DATED = "loan_number IS NOT NULL AND end_of_period IS NOT NULL"


def get_monthly_balances(loan_rows: DataFrame) -> DataFrame:
    """Return the latest row per loan and month, adding ``month`` (the month-end date) and ``month_number``.

    Rows with a null loan number or period end are dropped. The result is partitioned and sorted by
    ``loan_timeline_window``, so the window functions below need no additional shuffle.
    """
    return (
        loan_rows.filter(IS_DATED)
        .withColumn("month", last_day("end_of_period"))
        .withColumn("_next_month", next_value("month"))
        .filter("_next_month IS DISTINCT FROM month")
        .drop("_next_month")
        .withColumn("month_number", month_number("month"))
    )


def get_latest_balances(loan_rows: DataFrame) -> DataFrame:
    """Return the latest row per loan, ignoring rows with a null loan number or period end."""
    return keep_latest(loan_rows.filter(IS_DATED), ["loan_number"], LOAN_ORDER)


def get_balances_for_months(
    loan_rows: DataFrame, deliveries: DataFrame, months: Collection[date]
) -> DataFrame:
    """Return the balances for ``months``, given the ``deliveries`` that ``loan_rows`` was resolved from.

    A correction can move a record to another month, so the month filter must run after corrections are resolved.
    The snapshot filter can be pushed down, so only snapshots containing those months are read and shuffled.
    """
    month_filter = in_months("end_of_period", months)
    snapshot_dates = distinct_days(deliveries.filter(month_filter), "snapshot_date")
    return get_monthly_balances(
        loan_rows.filter(col("snapshot_date").isin(snapshot_dates) & month_filter)
    )


def previous_value(column: Column | str) -> Column:
    """Return the value from the loan's previous balance, regardless of gaps between months."""
    return lag(column).over(loan_timeline_window())


def next_value(column: Column | str) -> Column:
    """Return the value from the loan's next balance, regardless of gaps between months."""
    return lead(column).over(loan_timeline_window())


def full_timeline_window() -> WindowSpec:
    """Return an ordered, unbounded window over a loan's balances."""
    return loan_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def month_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-loan window between two calendar month offsets; negative offsets precede the current row."""
    return (
        Window.partitionBy("loan_number")
        .orderBy("month_number")
        .rangeBetween(start_offset, end_offset)
    )


def latest_value(column: Column | str) -> Column:
    """Return the value from the loan's latest balance."""
    return last(column).over(full_timeline_window())


def balance_change(amount_col: str) -> Column:
    """Return the change since the loan's previous balance, or null if there is none or either value is null."""
    return col(amount_col) - previous_value(amount_col)


def repayment() -> Column:
    """Return principal repaid to the lender and third parties since the previous balance; null changes count as 0."""
    return zeroifnull(balance_change("repaid_to_bank_usd")) + zeroifnull(
        balance_change("repaid_3rd_party_usd")
    )


def is_consecutive_month() -> Column:
    """Check whether the loan's previous balance is from the preceding calendar month; null for its first balance."""
    return previous_value("month") == expr("last_day(add_months(month, -1))")
