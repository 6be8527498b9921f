"""Current borrower positions, computed from the star schema by joining only on its keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, greatest, isnotnull, lit, when

from lendmart.functions.money import safe_divide, total


def borrower_positions(
    facts: DataFrame, loans: DataFrame, borrowers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate by borrower the current facts that have a balance date and a loan number, regardless of age.

    ``remaining_days`` is the debt-weighted time from balance date to last repayment date, floored at 0 per loan.
    Facts are aggregated before joining the borrower and country dimensions to avoid skewed join keys.
    """
    debt = col("borrowers_obligation_usd")
    loan_terms = loans.filter("loan_number IS NOT NULL").select(
        "loan_id", "guarantor", "original_principal_amount_usd", "last_repayment_date"
    )
    weight = when((debt > 0) & isnotnull("last_repayment_date"), debt)
    days_to_maturity = greatest(
        date_diff("last_repayment_date", "balance_date"), lit(0)
    )
    measures = {
        "loan_count": count("*"),
        "oldest_balance_date": F.min("balance_date"),
        "obligation_usd": total(debt),
        "guaranteed_usd": total(debt, isnotnull("guarantor")),
        "principal_usd": total("original_principal_amount_usd"),
        "remaining_days": safe_divide(F.sum(weight * days_to_maturity), F.sum(weight)),
    }
    return (
        facts.filter("is_current AND balance_date IS NOT NULL")
        .join(loan_terms, "loan_id")
        .groupBy("borrower_id", "country_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(borrowers, "borrower_id", "left")
        .join(countries.select("country_id", "income_group"), "country_id", "left")
        .select("borrower_id", "borrower", "country_code", "income_group", *measures)
    )
