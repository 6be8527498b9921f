"""Credit risk scorecard for borrowing countries.

Sovereign defaults are too rare to fit weights on, so the weights are fixed and every factor is reported
alongside the resulting score.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    median,
    trim,
    when,
)

from lendmart.functions.dates import month_end_of
from lendmart.functions.money import safe_divide, total
from lendmart.functions.text import clean_code
from lendmart.models.balances import next_value
from lendmart.models.countries import with_country_attributes
from lendmart.reports.delays import with_repayment_status


@dataclass(frozen=True)
class RiskFactor:
    """A scorecard factor that scores 0 for values at or below 0, and half its ``points`` at ``serious`` or when null.

    The score approaches but never reaches ``points``, so extreme values still score worse than high ones.
    """

    name: str
    points: int
    serious: float

    def earned(self) -> Column:
        value = greatest(coalesce(self.name, lit(self.serious)), lit(0.0))
        return self.points * value / (value + self.serious)


SCORECARD = (
    RiskFactor("overdue_share", points=40, serious=0.05),
    RiskFactor("debt_growth", points=15, serious=0.20),
    RiskFactor("poverty", points=20, serious=0.50),
    RiskFactor("depreciation", points=25, serious=0.15),
)
# Exclusive upper bound of the score for each grade.
GRADES = {"A": 20, "B": 30, "C": 45, "D": 60, "E": float("inf")}

# Score per income group, from 0 (richest) to 1 (poorest), under both naming schemes used in country lists.
POVERTY_SCORES = {
    group: rank / (len(groups) - 1)
    for groups in (
        ("High income", "Upper middle income", "Lower middle income", "Low income"),
        ("Band D (richest)", "Band C", "Band B", "Band A (poorest)"),
    )
    for rank, group in enumerate(groups)
}

# Smooth the overdue share with this many on-time loan-months so that a very short history can't give an extreme score.
_GRACE_MONTHS = 12


def compute_country_risk_scores(
    balances_df: DataFrame,
    countries_df: DataFrame,
    rates_df: DataFrame,
    month: date,
    poverty_scores: Mapping[str, float] = POVERTY_SCORES,
) -> DataFrame:
    """Score each country with a loan in ``month`` from 0 (safest) to 100, using only data known by then.

    ``overdue_share``: share of the last two years' loan-months with instalments due that had no repayment for a year.
    ``debt_growth``: year-over-year change in debt relative to opening debt, including loans added or removed.
    ``poverty``: score of the country's income group; null if the group is missing or not in ``poverty_scores``.
    ``depreciation``: year-over-year increase in the local currency price of the dollar.
    """
    poverty_map = map_from_arrays(
        lit(list(poverty_scores)),
        lit([float(value) for value in poverty_scores.values()]),
    )
    score = sum(factor.earned() for factor in SCORECARD)
    return (
        with_country_attributes(
            _aggregate_credit_history(balances_df, month),
            countries_df,
            "country",
            "income_group",
            "currency",
        )
        .join(_compute_depreciation(rates_df, month), "currency", "left")
        .withColumns(
            {
                "overdue_share": col("overdue") / (col("due") + _GRACE_MONTHS),
                "debt_growth": safe_divide(
                    "obligation_usd", greatest("opening_usd", lit(0))
                )
                - 1,
                "poverty": poverty_map[trim("income_group")],
            }
        )
        .select(
            "country_code",
            "country",
            "income_group",
            "loan_count",
            "obligation_usd",
            *(factor.name for factor in SCORECARD),
            score.alias("risk_score"),
        )
        .withColumn(
            "grade",
            coalesce(
                *(
                    when(col("risk_score") < limit, grade)
                    for grade, limit in GRADES.items()
                )
            ),
        )
    )


def _aggregate_credit_history(balances_df: DataFrame, month: date) -> DataFrame:
    """Aggregate debt and repayment history per country, normalizing case and whitespace in country codes.

    If a loan is missing from a statement, its last balance is forward-filled for one month, or across a longer gap
    if the loan reappears by ``month``.
    """

    def is_valid_at(month_end: date) -> Column:
        is_recent_last_balance = isnull("next_month") & (
            col("month") >= month_end_of(month_end, -1)
        )
        return (col("month") <= month_end) & (
            (col("next_month") > month_end) | is_recent_last_balance
        )

    is_current = is_valid_at(month_end_of(month))
    is_opening = is_valid_at(month_end_of(month, -12))
    history_df = balances_df.filter(col("month") <= month_end_of(month)).withColumn(
        "next_month", next_value("month")
    )
    is_recent = col("month") > month_end_of(month, -24)
    return (
        with_repayment_status(history_df)
        .groupBy(clean_code("country_code").alias("country_code"))
        .agg(
            count_if(is_current).alias("loan_count"),
            total("borrowers_obligation_usd", is_current).alias("obligation_usd"),
            total("borrowers_obligation_usd", is_opening).alias("opening_usd"),
            count_if(is_recent & col("is_due")).alias("due"),
            count_if(is_recent & col("is_overdue")).alias("overdue"),
        )
        .filter("country_code != '' AND loan_count > 0")
    )


def _compute_depreciation(rates_df: DataFrame, month: date) -> DataFrame:
    """Compute year-over-year depreciation from three-month medians, so that a mistyped quote can't decide a grade."""

    def quarter_median(month_offset: int) -> Column:
        day = col("reported_date")
        in_quarter = (day > month_end_of(month, month_offset - 3)) & (
            day <= month_end_of(month, month_offset)
        )
        return median(when(in_quarter, col("fx_rate")))

    return rates_df.groupBy("currency").agg(
        (safe_divide(quarter_median(0), quarter_median(-12)) - 1).alias("depreciation")
    )
