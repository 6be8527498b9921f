"""Bitemporal portfolio reports, by valid time (as-of date) and system time (knowledge date)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lendmart.functions.money import TOTAL_TYPE, total
from lendmart.models.history import LOAN_ORDER, is_loan, loan_history
from lendmart.models.records import DELIVERY_ORDER, RECORD_KEY
from lendmart.operators.latest import keep_latest
from lendmart.reports.measures import loan_count, obligation, undisbursed


def portfolio_as_of(loan_rows: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate each loan's latest row as of the date, regardless of its age, by portfolio and country."""
    latest_rows = keep_latest(
        loan_rows.filter(col("end_of_period") <= as_of_date),
        ["loan_number"],
        LOAN_ORDER,
    )
    return latest_rows.groupBy("source_system", "region", "country_code").agg(
        loan_count(),
        obligation(),
        undisbursed(),
        F.min("end_of_period").alias("oldest_period"),
    )


def portfolio_as_known(deliveries: DataFrame, knowledge_date: date) -> DataFrame:
    """Compare monthly totals as uploaded by ``knowledge_date`` with totals that include all later corrections.

    Only months before that of ``knowledge_date`` are included. Both views are computed in one pass, which keeps
    each record's latest delivery on or before that date and its latest delivery after it.
    """
    flagged = deliveries.filter("loan_number IS NOT NULL").withColumn(
        "is_known", col("uploaded_at") <= knowledge_date
    )
    is_final = col("is_known") == F.min("is_known").over(
        Window.partitionBy(*RECORD_KEY)
    )
    balance = struct(*LOAN_ORDER, col("borrowers_obligation_usd").alias("debt"))
    known_and_final = (
        keep_latest(flagged, [*RECORD_KEY, "is_known"], DELIVERY_ORDER)
        .repartition("loan_number")
        .withColumn("is_final", is_final)
        .filter(is_loan() & (col("end_of_period") < knowledge_date.replace(day=1)))
        .groupBy("loan_number", last_day("end_of_period").alias("month"))
        .agg(
            *(
                F.max(when(col(f"is_{view}"), balance)).alias(view)
                for view in ("known", "final")
            )
        )
    )
    # A loan's known and final balances can belong to different portfolios; count each in its own portfolio.
    in_known, in_final = (
        col(f"{view}.source_system") == col("source_system")
        for view in ("known", "final")
    )
    portfolios = array_distinct(array("known.source_system", "final.source_system"))
    return (
        known_and_final.withColumn("source_system", explode(portfolios))
        .filter("source_system IS NOT NULL")
        .groupBy("source_system", "month")
        .agg(
            count_if(in_known).alias("known_count"),
            count_if(in_final).alias("final_count"),
            total("known.debt", in_known).alias("known_usd"),
            total("final.debt", in_final).alias("final_usd"),
            count_if(
                in_known & in_final & expr("known.debt IS DISTINCT FROM final.debt")
            ).alias("restated_count"),
        )
    )


def daily_outstanding(
    loan_rows: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each country's daily loan count and debt from ``start_date`` to ``end_date``, inclusive.

    To avoid exploding every validity interval into days, each emits a positive delta at its start and a negative
    delta the day after its end. Only the running totals of those deltas are exploded into daily rows.
    """
    intervals = (
        loan_history(loan_rows)
        .filter("valid_from IS NOT NULL")
        .select(
            "country_code",
            greatest("valid_from", lit(start_date)).alias("start"),
            least("valid_to", lit(end_date)).alias("end"),
            col("borrowers_obligation_usd").alias("debt"),
        )
        .filter("start <= end")
    )
    deltas = (
        intervals.selectExpr(
            "country_code",
            "stack(2, start, 1, debt, end + 1, -1, -debt) AS (day, loans, debt)",
        )
        .groupBy("country_code", "day")
        .agg(F.sum("loans").alias("loans"), total("debt").alias("debt"))
    )
    country_window = Window.partitionBy("country_code").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "loan_count": F.sum("loans").over(country_window),
            "obligation_usd": F.sum("debt").over(country_window).cast(TOTAL_TYPE),
            "until": date_sub(lead("day").over(country_window), 1),
        }
    )
    return running_totals.filter("loan_count > 0").select(
        explode(sequence("day", "until")).alias("calendar_date"),
        "country_code",
        "loan_count",
        "obligation_usd",
    )
