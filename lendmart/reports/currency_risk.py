"""FX risk reports for USD debt. Rates are currency units per USD, so a rising rate means depreciation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    expr,
    lit,
    sort_array,
)

from lendmart.functions.dates import month_end, month_end_of
from lendmart.functions.growth import solve_growth_factor
from lendmart.functions.money import safe_divide
from lendmart.models.balances import next_value
from lendmart.models.countries import with_country_attributes
from lendmart.models.valuation import with_closing_rate
from lendmart.operators.asof import AsOfIndex
from lendmart.reports.measures import sum_measures, obligation

# Number of historical monthly scenarios for value at risk, and how many of the worst form the loss tail.
SCENARIOS, WORST_SCENARIOS = 48, 3


def depreciation_exposure(
    balances: DataFrame, countries: DataFrame, rates: DataFrame, month: date
) -> DataFrame:
    """Compute each country's exposure to depreciation over the year ending in ``month``, given that month's balances."""
    debts = with_country_attributes(
        balances.groupBy("country_code").agg(obligation()), countries, "currency"
    )
    for rate_col, month_offset in (("start_rate", -12), ("end_rate", 0)):
        debts = with_closing_rate(
            debts, rates, "currency", lit(month_end_of(month, month_offset)), rate_col
        )
    depreciation = safe_divide("end_rate", "start_rate") - 1
    return debts.select(
        "country_code",
        "currency",
        "obligation_usd",
        "start_rate",
        "end_rate",
        depreciation.alias("depreciation"),
        (depreciation * col("obligation_usd")).alias("exposure_usd"),
    )


def commitment_cross_rates(
    balances: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert monthly debt to its commitment currency and add the cross rate to the borrower's local currency."""
    debts = (
        with_country_attributes(balances, countries, "currency")
        .groupBy(
            "month", "currency_of_commitment", col("currency").alias("local_currency")
        )
        .agg(obligation())
    )
    for rate_col, currency_col in (
        ("committed_rate", "currency_of_commitment"),
        ("local_rate", "local_currency"),
    ):
        debts = with_closing_rate(debts, rates, currency_col, col("month"), rate_col)
    return debts.select(
        "month",
        "currency_of_commitment",
        "local_currency",
        "obligation_usd",
        (col("obligation_usd").cast("double") * col("committed_rate")).alias(
            "obligation_committed"
        ),
        safe_divide("local_rate", "committed_rate").alias("cross_rate"),
    )


def value_at_risk(
    balances: DataFrame, countries: DataFrame, rates: DataFrame, month: date
) -> DataFrame:
    """Compute historical-simulation VaR per income group by applying past monthly FX returns to one month's balances.

    ``var_usd`` is the smallest tail loss, and ``shortfall_usd`` is the mean tail loss (expected shortfall).
    """
    scenarios = (
        with_country_attributes(
            balances, countries, "iso2_code", "income_group", "currency"
        )
        .filter("iso2_code IS NOT NULL")
        .groupBy("income_group", "currency")
        .agg(obligation())
        .withColumn(
            "scenario",
            explode(
                lit(
                    [
                        month_end_of(month, -months_ago)
                        for months_ago in range(SCENARIOS)
                    ]
                )
            ),
        )
    )
    for rate_col, month_offset in (("before", -1), ("after", 0)):
        scenarios = with_closing_rate(
            scenarios, rates, "currency", month_end("scenario", month_offset), rate_col
        )
    shock = coalesce(safe_divide("after", "before") - 1, lit(0.0))
    tail_losses = F.slice(
        sort_array(collect_list("loss"), asc=False), 1, WORST_SCENARIOS
    )
    return (
        scenarios.groupBy("income_group", "scenario")
        .agg(
            F.sum(shock * col("obligation_usd")).alias("loss"),
            *sum_measures("obligation_usd"),
        )
        .groupBy("income_group", "obligation_usd")
        .agg(
            array_min(tail_losses).alias("var_usd"),
            (
                sum(tail_losses[index] for index in range(WORST_SCENARIOS))
                / WORST_SCENARIOS
            ).alias("shortfall_usd"),
        )
    )


def implied_depreciation_cost(
    balances: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Solve for the constant annual growth factor that matches the actual FX effect on each loan's local-currency debt.

    The as-of lookups preserve partitioning by loan, so aggregating a loan's periods needs no extra shuffle.
    """
    periods = balances.select(
        "loan_number",
        "country_code",
        col("borrowers_obligation_usd").alias("debt"),
        col("end_of_period").alias("start"),
        next_value("end_of_period").alias("end"),
    ).filter("debt > 0 AND end IS NOT NULL")
    periods = with_country_attributes(periods, countries, "currency")
    rate_index = AsOfIndex(rates, "currency", "reported_date")
    periods = rate_index.look_up(
        periods, "currency", col("start"), start_rate="fx_rate"
    ).filter("start_rate IS NOT NULL")
    periods = rate_index.look_up(periods, "currency", col("end"), end_rate="fx_rate")
    totals_by_duration = periods.groupBy(
        "loan_number", date_diff("end", "start").alias("days")
    ).agg(
        count("*").alias("period_count"),
        expr("sum(debt * start_rate) AS opening"),
        expr("sum(debt * end_rate) AS closing"),
    )
    return (
        totals_by_duration.groupBy("loan_number")
        .agg(
            *sum_measures("period_count"),
            expr(
                "collect_list(struct(double(opening) AS amount, days / 365 AS years)) AS stakes"
            ),
            expr("double(sum(closing)) AS outcome"),
        )
        .select(
            "loan_number",
            "period_count",
            solve_growth_factor("stakes", "outcome").alias("annual_factor"),
        )
    )
