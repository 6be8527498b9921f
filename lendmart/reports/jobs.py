"""Report jobs over ``data_dir``, an extracts directory or a built warehouse. They return DataFrames without saving.

A ``month`` option accepts any day of the month.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.book import LoanBook, open_book
from lendmart.defaults import AS_OF_DATE, START_DATE, KNOWLEDGE_DATE, REPORTING_MONTH
from lendmart.functions.dates import month_end_of
from lendmart.models import valuation
from lendmart.reports import (
    changes,
    currencies,
    currency_risk,
    delays,
    estimates,
    exposure,
    flows,
    guarantees,
    point_in_time,
    positions,
    statuses,
)


def star_join_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarter-end exposure by region, income group and instrument."""
    book = open_book(spark, data_dir)
    return exposure.quarterly_exposure(book.balances, book.countries)


def borrower_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borrower's current debt, commitments, guarantee coverage and remaining term from the stored marts."""
    table_names = ("fact_loan_balances", "dim_loans", "dim_borrowers", "dim_countries")
    return positions.borrower_positions(
        *open_book(spark, data_dir).stored_marts(*table_names)
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly exposure with subtotals by region, country and portfolio."""
    return exposure.exposure_rollup(open_book(spark, data_dir).balances)


def top_borrowers_by_region(
    spark: SparkSession, data_dir: str, *, top: int = exposure.TOP_BORROWERS
) -> DataFrame:
    """Rank each region's largest borrowers by month."""
    return exposure.top_borrowers(open_book(spark, data_dir).balances, top)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track borrower concentration in each portfolio."""
    return exposure.concentration(open_book(spark, data_dir).balances)


def weighted_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the debt-weighted interest rate per instrument and month."""
    return exposure.weighted_interest_rates(open_book(spark, data_dir).balances)


def project_financing(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Aggregate loans by project and identify projects financed by both portfolios."""
    return exposure.project_financing(open_book(spark, data_dir).balances_of(month))


def guarantees_and_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals by month and type for instruments excluded from the loan history and all other reports."""
    return exposure.excluded_instruments(open_book(spark, data_dir).records)


def guarantor_exposure(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Reallocate debt with a cross-border guarantee to the guarantor's country."""
    return guarantees.guarantor_exposure(open_book(spark, data_dir).balances_of(month))


def guarantee_chains(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Find each borrowing country's direct and transitive guarantor countries."""
    return guarantees.guarantee_chains(open_book(spark, data_dir).balances_of(month))


def debt_service_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each income group's monthly repayments relative to its debt."""
    book = open_book(spark, data_dir)
    return flows.debt_service_burden(book.balances, book.countries)


def disbursement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two portfolios' monthly disbursements."""
    return flows.disbursement_trend(open_book(spark, data_dir).balances)


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's monthly debt change into new loans, disbursements, repayments and FX movements."""
    return flows.rollforward(open_book(spark, data_dir).balances)


def fiscal_year_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disbursements net of repayments by fiscal year, region and portfolio."""
    return flows.fiscal_year_flows(open_book(spark, data_dir).balances)


def vintage_disbursement_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disbursement curves by loan approval year."""
    return flows.vintage_curves(open_book(spark, data_dir).balances)


def repayment_ladder(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Allocate each country's debt to the years in which it falls due."""
    return flows.repayment_ladder(
        open_book(spark, data_dir).balances_of(month), month_end_of(month, 1).year
    )


def portfolio_as_of_date(
    spark: SparkSession, data_dir: str, *, day: date = AS_OF_DATE
) -> DataFrame:
    """Report the portfolio by country as of the given date."""
    return point_in_time.portfolio_as_of(open_book(spark, data_dir).loan_rows, day)


def portfolio_as_known(
    spark: SparkSession, data_dir: str, *, day: date = KNOWLEDGE_DATE
) -> DataFrame:
    """Compare monthly totals known on a past date with current ones. Requires extracts, which retain every delivery."""
    return point_in_time.portfolio_as_known(LoanBook(spark, data_dir).deliveries, day)


def daily_outstanding_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = START_DATE,
    last_day: date = REPORTING_MONTH
) -> DataFrame:
    """Compute daily outstanding debt by country."""
    return point_in_time.daily_outstanding(
        open_book(spark, data_dir).loan_rows, first_day, last_day
    )


def loan_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the monthly statements into a version history of each loan's terms."""
    return changes.terms_history(open_book(spark, data_dir).balances)


def statement_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans added, removed or changed in each monthly statement."""
    return changes.change_feed(open_book(spark, data_dir).balances)


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month loan status transitions."""
    return statuses.status_transitions(open_book(spark, data_dir).balances)


def status_mix_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = REPORTING_MONTH,
    horizon: int = statuses.HORIZON_MONTHS
) -> DataFrame:
    """Project the number of loans in each status using historical monthly transition probabilities."""
    return statuses.status_projection(
        open_book(spark, data_dir).balances, month_end_of(month), horizon
    )


def approval_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between loan approval and effectiveness."""
    return delays.approval_lags(open_book(spark, data_dir).loan_rows)


def closing_date_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every extension of a loan's closing date, an early indicator of an at-risk project."""
    return delays.closing_extensions(open_book(spark, data_dir).balances)


def stalled_disbursements(
    spark: SparkSession, data_dir: str, *, min_months: int = delays.STALLED_MONTHS
) -> DataFrame:
    """Find long periods without disbursements on effective loans that have an undisbursed balance."""
    return delays.stalled_disbursements(open_book(spark, data_dir).balances, min_months)


def repayment_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans in their repayment period with no repayments for a year."""
    return delays.repayment_watchlist(open_book(spark, data_dir).balances)


def approx_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct borrowers and projects with debt, by month, by year and overall."""
    return estimates.active_borrowers(open_book(spark, data_dir).balances)


def approx_obligation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of outstanding loan size per portfolio and month."""
    return estimates.obligation_quantiles(open_book(spark, data_dir).balances)


def local_currency_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each balance to its country's currency at the exchange rate in effect at the time."""
    book = open_book(spark, data_dir)
    return valuation.local_currency_balances(book.balances, book.countries, book.rates)


def currency_depreciation_exposure(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Report how much a year's depreciation added to each country's USD debt in local currency."""
    book = open_book(spark, data_dir)
    return currency_risk.depreciation_exposure(
        book.balances_of(month), book.countries, book.rates, month
    )


def commitment_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate debt in its currency of commitment, with the cross rate to the borrower's currency."""
    book = open_book(spark, data_dir)
    return currency_risk.commitment_cross_rates(
        book.balances, book.countries, book.rates
    )


def fx_value_at_risk(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Estimate the one-month historical FX value at risk of each income group's debt in local currency terms."""
    book = open_book(spark, data_dir)
    return currency_risk.value_at_risk(
        book.balances_of(month), book.countries, book.rates, month
    )


def implied_depreciation_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the annual factor by which FX movements have increased each loan's cost."""
    book = open_book(spark, data_dir)
    return currency_risk.implied_depreciation_cost(
        book.balances, book.countries, book.rates
    )


def fx_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily rate series for each currency, forward-filling missing days."""
    return currencies.daily_calendar(open_book(spark, data_dir).rates)


def fx_rolling_volatility(
    spark: SparkSession, data_dir: str, *, days: int = currencies.VOLATILITY_DAYS
) -> DataFrame:
    """Compute each currency's rolling volatility and drawdown from its peak."""
    return currencies.rolling_volatility(open_book(spark, data_dir).rates, days)


def fx_move_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_moves: int = currencies.MIN_SHARED_RETURNS
) -> DataFrame:
    """Compute pairwise correlations of currency log returns against USD."""
    return currencies.log_return_correlations(
        open_book(spark, data_dir).rates, min_moves
    )
