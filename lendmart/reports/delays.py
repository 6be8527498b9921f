"""Loan delay reports: effectiveness lags, closing date extensions, stalled disbursements and overdue repayments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    expr,
    first,
    percentile,
    row_number,
    struct,
    when,
    year,
)

from lendmart.functions.dates import month_end, month_number
from lendmart.functions.money import safe_divide
from lendmart.models.balances import (
    next_value,
    is_consecutive_month,
    get_latest_balances,
    month_range_window,
    previous_value,
)
from lendmart.models.history import loan_timeline_window
from lendmart.operators.days import with_date_bounds
from lendmart.operators.joins import null_safe_join
from lendmart.portfolios import MONEY
from lendmart.reports.measures import loan_count
from lendmart.storage.scratch import materialize

# Minimum consecutive months without a disbursement for a loan to count as stalled.
STALLED_MONTHS = 6


def approval_lags(loan_rows: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from approval to effectiveness, by region and approval year.

    Lags are whole days, so the per-value counts that ``percentile`` buffers stay small for any number of loans.
    """
    lag_days = date_diff("effective_date_most_recent", "board_approval_date")
    return (
        get_latest_balances(loan_rows)
        .filter(
            "effective_date_most_recent BETWEEN board_approval_date AND end_of_period"
        )
        .groupBy("region", year("board_approval_date").alias("approval_year"))
        .agg(
            loan_count(),
            percentile(lag_days, 0.5).alias("median_days"),
            percentile(lag_days, 0.9).alias("p90_days"),
            F.max(lag_days).alias("max_days"),
        )
    )


def closing_extensions(balances: DataFrame) -> DataFrame:
    """Return each extension of a loan's closing date past its previous maximum, with the undisbursed amount."""
    preceding_window = loan_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        balances.withColumn(
            "old_closing_date", F.max("closed_date_most_recent").over(preceding_window)
        )
        .filter("closed_date_most_recent > old_closing_date")
        .select(
            "loan_number",
            "month",
            row_number().over(loan_timeline_window()).alias("extension"),
            "old_closing_date",
            col("closed_date_most_recent").alias("new_closing_date"),
            date_diff("closed_date_most_recent", "old_closing_date").alias(
                "added_days"
            ),
            col("undisbursed_amount_usd").alias("undisbursed_usd"),
            "country_code",
        )
    )


def stalled_disbursements(
    balances: DataFrame, min_months: int = STALLED_MONTHS
) -> DataFrame:
    """Find runs of at least ``min_months`` months with no disbursement on an effective loan with undisbursed funds."""
    is_idle = (
        expr(
            "effective_date_most_recent <= end_of_period AND undisbursed_amount_usd > 0"
        )
        & is_consecutive_month()
        & (col("disbursed_amount_usd") == previous_value("disbursed_amount_usd"))
    )
    # An idle row always has a balance in the previous month, so its run starts a month after the last non-idle row.
    last_active_month = F.max(when(~col("is_idle"), col("month"))).over(
        loan_timeline_window()
    )
    run_length = when(
        ~next_value("is_idle").eqNullSafe(True),
        month_number("month") - month_number(last_active_month),
    )
    with_run_length = balances.withColumn("is_idle", is_idle.eqNullSafe(True)).select(
        "loan_number",
        "month",
        "undisbursed_amount_usd",
        "country_code",
        run_length.alias("month_count"),
    )
    return with_date_bounds(
        with_run_length, "month", keep=col("month_count") >= min_months
    ).select(
        "loan_number",
        month_end("month", 1 - col("month_count")).alias("first_month"),
        col("month").alias("last_month"),
        "month_count",
        col("undisbursed_amount_usd").alias("undisbursed_usd"),
        "country_code",
        expr("month = latest AS is_ongoing"),
    )


def with_repayment_status(balances: DataFrame) -> DataFrame:
    """Add ``is_due`` (in repayment for the past 12 months) and ``is_overdue`` (due, with nothing repaid in that time)."""
    prior_year_balance = first(
        struct("month", "due_to_bank_usd", "repaid_to_bank_usd")
    ).over(month_range_window(-12, -12))
    is_due = "first_repayment_date <= earlier.month AND due_to_bank_usd > 0 AND earlier.due_to_bank_usd > 0"
    return balances.withColumn("earlier", prior_year_balance).selectExpr(
        "* EXCEPT (earlier)",
        f"{is_due} AS is_due",
        f"{is_due} AND repaid_to_bank_usd <= earlier.repaid_to_bank_usd AS is_overdue",
    )


def repayment_watchlist(balances: DataFrame) -> DataFrame:
    """Return each overdue balance with its share of the country's total due to the lender that month."""
    overdue_loan = when(col("is_overdue"), struct("loan_number", "borrower")).alias(
        "loan"
    )
    # In a single pass, keep overdue balances at loan grain and aggregate the rest by month and country.
    amounts_due = materialize(
        with_repayment_status(balances)
        .filter("due_to_bank_usd > 0")
        .groupBy("month", "country_code", overdue_loan)
        .agg(F.sum("due_to_bank_usd").alias("due")),
        "watchlist",
    )
    country_totals = amounts_due.groupBy("month", "country_code").agg(
        F.sum("due").alias("country_due")
    )
    return null_safe_join(
        amounts_due.filter("loan IS NOT NULL"),
        country_totals,
        ["month", "country_code"],
    ).select(
        "loan.loan_number",
        "month",
        "country_code",
        "loan.borrower",
        col("due").cast(MONEY).alias("due_to_bank_usd"),
        safe_divide("due", "country_due").alias("country_share"),
    )
