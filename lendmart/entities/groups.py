"""Groups of connected borrowers that share credit risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, last_day, when

from lendmart.functions.keys import borrower_id
from lendmart.functions.money import total
from lendmart.models.balances import next_value
from lendmart.operators.graph import build_group_edges, with_component
from lendmart.operators.salting import with_group_totals
from lendmart.storage.scratch import materialize


def find_connected_groups(loans_df: DataFrame, month: date) -> DataFrame:
    """Return each borrower with its connected component over shared loans and projects, and that group's total debt.

    Debt comes from the balances for ``month``, which must be a month-end date.
    """
    is_closing_balance = (
        isnotnull("loan_number")
        & (last_day("end_of_period") == month)
        & ~last_day(next_value("end_of_period")).eqNullSafe(month)
    )
    holdings_df = materialize(
        loans_df.withColumn(
            "debt", when(is_closing_balance, col("borrowers_obligation_usd"))
        )
        .dropna(subset=["borrower", "country_code"])
        .groupBy("loan_number", "project_id", "borrower", "country_code")
        .agg(F.sum("debt").alias("debt"))
        .select(borrower_id(), "*"),
        "holdings",
    )
    links_df = holdings_df.selectExpr(
        "borrower_id",
        "explode(array('loan ' || loan_number, 'project ' || project_id)) AS tie",
    )
    borrowers_df = holdings_df.groupBy("borrower_id", "borrower", "country_code").agg(
        F.sum("debt").alias("debt")
    )
    return with_group_totals(
        with_component(
            borrowers_df,
            "borrower_id",
            build_group_edges(links_df, "tie", "borrower_id"),
        ),
        "component",
        "borrower_id",
        F.min("borrower_id").alias("group_id"),
        count("*").alias("group_size"),
        total("debt").alias("group_obligation_usd"),
    ).drop("component", "debt")
