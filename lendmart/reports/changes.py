"""Change history and change feed derived from the full monthly snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    nullif,
    row_number,
    struct,
    when,
)

from lendmart.functions.dates import month_end, valid_until
from lendmart.models.balances import (
    next_value,
    is_consecutive_month,
    previous_value,
    full_timeline_window,
)
from lendmart.models.history import loan_timeline_window
from lendmart.operators.days import with_date_bounds

# TERMS defines a version of a loan's terms; TRACKED_FIELDS lists the columns compared by the change feed.
TERMS = ("borrower", "loan_status", "interest_rate", "closed_date_most_recent")
TRACKED_FIELDS = (
    "borrower",
    "borrowers_obligation_usd",
    "cancelled_amount_usd",
    "disbursed_amount_usd",
    "interest_rate",
    "loan_status",
)


def terms_history(balances: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per loan and run of consecutive balances with the same terms."""
    terms = struct(*TERMS)
    version_starts = balances.withColumns(
        {
            "is_start": ~terms.eqNullSafe(previous_value(terms)),
            "position": row_number().over(loan_timeline_window()),
            "after_last": count("*").over(full_timeline_window()) + 1,
        }
    ).filter("is_start")
    return version_starts.select(
        "loan_number",
        row_number().over(loan_timeline_window()).alias("version"),
        *TERMS,
        col("end_of_period").alias("valid_from"),
        valid_until(next_value("end_of_period")).alias("valid_to"),
        next_value("end_of_period").isNull().alias("is_current"),
        (coalesce(next_value("position"), "after_last") - col("position")).alias(
            "balance_count"
        ),
    )


def change_feed(balances: DataFrame) -> DataFrame:
    """Return the loans ``added``, ``removed`` or ``changed`` in each month relative to the previous calendar month.

    To avoid a self-join across months, each balance emits its own change event and any removal in the next month.
    """
    changed_fields = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(previous_value(name)), name)
            for name in TRACKED_FIELDS
        ),
    )
    diffs = balances.select(
        "loan_number",
        "month",
        col("borrowers_obligation_usd").alias("debt"),
        when(is_consecutive_month(), changed_fields).alias("changed"),
        when(is_consecutive_month(), previous_value("borrowers_obligation_usd")).alias(
            "earlier_debt"
        ),
        nullif(month_end("month", 1), next_value("month")).alias("removed_in"),
    )
    return (
        with_date_bounds(
            diffs,
            "month",
            keep=expr("changed IS DISTINCT FROM '' OR removed_in IS NOT NULL"),
        )
        .selectExpr(
            "loan_number",
            "earliest",
            "latest",
            """stack(2,
                   month, nvl2(changed, 'changed', 'added'), changed, earlier_debt, debt,
                   removed_in, 'removed', NULL, debt, NULL
               ) AS (month, change_type, changed_fields, old_obligation_usd, new_obligation_usd)""",
        )
        .filter(
            "month > earliest AND month <= latest AND changed_fields IS DISTINCT FROM ''"
        )
        .drop("earliest", "latest")
    )
