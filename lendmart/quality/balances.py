"""Checks on monthly balances for accounting rule violations and missing months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from lendmart.functions.dates import month_end, month_number
from lendmart.models.balances import balance_change, next_value
from lendmart.operators.days import with_date_bounds


def rule_violations(balances: DataFrame) -> DataFrame:
    """Return one row per balance and violated rule, with the discrepancy. Rules with a null amount are skipped."""
    obligation_diff = expr(
        "borrowers_obligation_usd - (due_to_bank_usd + due_3rd_party_usd + exchange_adjustment_usd)"
    )
    loans_held_diff = expr(
        "loans_held_usd - (due_to_bank_usd + undisbursed_amount_usd)"
    )
    excess = expr("disbursed_amount_usd - original_principal_amount_usd")
    disbursed_change = col("drawn")
    rules = {
        "obligation": (obligation_diff, obligation_diff != 0),
        "held": (loans_held_diff, loans_held_diff != 0),
        "over_disbursed": (excess, excess > 0),
        "disbursed_fell": (disbursed_change, disbursed_change < 0),
    }
    rule_results = [
        struct(
            lit(rule).alias("rule"),
            gap.cast("decimal(15,2)").alias("gap_usd"),
            is_violated.alias("is_broken"),
        )
        for rule, (gap, is_violated) in rules.items()
    ]
    return (
        balances.withColumn("drawn", balance_change("disbursed_amount_usd"))
        .select("loan_number", "month", inline(array(*rule_results)))
        .filter("is_broken")
        .drop("is_broken")
    )


def missing_months(balances: DataFrame) -> DataFrame:
    """Return each loan's ranges of missing months, from its first balance to the latest month across all loans."""
    with_next_month_df = balances.select(
        "loan_number",
        "month",
        month_end("month", 1).alias("first_missing"),
        next_value("month").alias("next_month"),
        col("borrowers_obligation_usd").alias("last_obligation_usd"),
    )
    last_missing = coalesce(month_end("next_month", -1), "latest")
    return (
        with_date_bounds(
            with_next_month_df,
            "month",
            keep=expr("next_month IS DISTINCT FROM first_missing"),
        )
        .filter("month < latest")
        .select(
            "loan_number",
            "first_missing",
            last_missing.alias("last_missing"),
            (month_number(last_missing) - month_number("month")).alias("month_count"),
            isnull("next_month").alias("is_open"),
            "last_obligation_usd",
        )
    )
