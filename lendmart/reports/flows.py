"""Cash flow reports: disbursements and repayments derived from changes in the statements' cumulative totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
    year,
)

from lendmart.functions.dates import month_number
from lendmart.functions.money import TOTAL_TYPE, safe_divide, total
from lendmart.models.balances import balance_change, previous_value, repayment
from lendmart.models.countries import with_country_attributes
from lendmart.operators.ranks import percentile, value_ranks
from lendmart.reports.measures import sum_measures, loan_count, obligation

# The lender's fiscal year ends with this month, and is named after the calendar year in which it ends.
FISCAL_YEAR_END = 6


def debt_service_burden(balances: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each income group's monthly repayments as a share of its debt."""
    return (
        with_country_attributes(
            balances.withColumn("repaid", repayment()), countries, "income_group"
        )
        .groupBy("income_group", "month")
        .agg(loan_count(), total("repaid").alias("repaid_usd"), obligation())
        .withColumn("burden", safe_divide("repaid_usd", "obligation_usd"))
    )


def disbursement_trend(balances: DataFrame) -> DataFrame:
    """Aggregate disbursements by portfolio and month.

    ``change_usd`` includes loans entering or leaving the statement; ``new_disbursed_usd`` counts only new disbursements.
    """
    month_window = Window.partitionBy("source_system").orderBy(month_number("month"))
    prior_month_disbursed = F.max("disbursed_usd").over(
        month_window.rangeBetween(-1, -1)
    )
    return (
        balances.withColumn("drawn", balance_change("disbursed_amount_usd"))
        .groupBy("source_system", "month")
        .agg(
            loan_count(),
            total("disbursed_amount_usd").alias("disbursed_usd"),
            total("drawn").alias("drawn"),
        )
        .select(
            "source_system",
            "month",
            "loan_count",
            "disbursed_usd",
            (col("disbursed_usd") - prior_month_disbursed)
            .cast(TOTAL_TYPE)
            .alias("change_usd"),
            col("drawn").alias("new_disbursed_usd"),
            F.sum("drawn")
            .over(month_window.rangeBetween(-11, 0))
            .cast(TOTAL_TYPE)
            .alias("trailing_year_usd"),
        )
    )


def rollforward(balances: DataFrame) -> DataFrame:
    """Reconcile opening to closing debt per country and month, reporting any unexplained residual."""
    debt = col("borrowers_obligation_usd")
    movements = {
        "opening_usd": previous_value(debt),
        "entered_usd": when(previous_value("month").isNull(), debt),
        "disbursed_usd": balance_change("disbursed_amount_usd"),
        "repaid_usd": repayment(),
        "exchange_usd": balance_change("exchange_adjustment_usd"),
    }
    residual = expr(
        "closing_usd - (opening_usd + entered_usd + disbursed_usd - repaid_usd + exchange_usd)"
    )
    return (
        balances.withColumns(movements)
        .groupBy("country_code", "month")
        .agg(
            *(total(name).alias(name) for name in movements),
            total(debt).alias("closing_usd")
        )
        .select(
            "country_code",
            "month",
            *movements,
            residual.cast(TOTAL_TYPE).alias("unexplained_usd"),
            "closing_usd"
        )
    )


def fiscal_year_flows(balances: DataFrame) -> DataFrame:
    """Compute disbursements, repayments and net flow by fiscal year, portfolio and region.

    A year with a ``month_count`` below twelve is incomplete.
    """
    fiscal_year = year(add_months("month", 12 - FISCAL_YEAR_END))
    return (
        balances.withColumns(
            {"drawn": balance_change("disbursed_amount_usd"), "repaid": repayment()}
        )
        .groupBy(fiscal_year.alias("fiscal_year"), "source_system", "region")
        .agg(
            count_distinct("month").alias("month_count"),
            total("drawn").alias("disbursed_usd"),
            total("repaid").alias("repaid_usd"),
        )
        .withColumn("net_flow_usd", expr("disbursed_usd - repaid_usd").cast(TOTAL_TYPE))
    )


def vintage_curves(balances: DataFrame) -> DataFrame:
    """Compute the overall and median share of principal disbursed by portfolio, approval year and loan age."""
    group_cols = ["source_system", "approval_year", "age_months"]
    vintages = balances.withColumns(
        {
            "approval_year": year("board_approval_date"),
            "age_months": month_number("month") - month_number("board_approval_date"),
            "share": safe_divide(
                "disbursed_amount_usd", "original_principal_amount_usd"
            ),
        }
    ).filter(
        "age_months >= 0 AND share IS NOT NULL AND original_principal_amount_usd > 0"
    )
    overall_share = safe_divide(
        F.sum("disbursed_amount_usd"), F.sum("original_principal_amount_usd")
    )
    medians = (
        value_ranks(vintages, group_cols, "share")
        .groupBy(*group_cols)
        .agg(percentile("share", 0.5).alias("median_share"))
    )
    return (
        vintages.groupBy(*group_cols)
        .agg(loan_count(), overall_share.alias("disbursed_share"))
        .join(medians, group_cols)
    )


def repayment_ladder(balances: DataFrame, first_year: int) -> DataFrame:
    """Amortize one month's debts evenly over their repayment years from ``first_year`` onward, per country.

    Debt without a last repayment date has a null ``due_year``. Loans with the same year range are aggregated first.
    """
    start_year = greatest(year("first_repayment_date"), lit(first_year))
    end_year = when(
        isnotnull("last_repayment_date"),
        greatest(year("last_repayment_date"), start_year),
    )
    return (
        balances.filter("borrowers_obligation_usd > 0")
        .groupBy("country_code", start_year.alias("start"), end_year.alias("end"))
        .agg(loan_count(), obligation())
        .withColumn(
            "share", expr("double(obligation_usd) / coalesce(end - start + 1, 1)")
        )
        .withColumn("due_year", explode_outer(sequence("start", "end")))
        .groupBy("country_code", "due_year")
        .agg(*sum_measures("loan_count"), F.sum("share").alias("due_usd"))
    )
