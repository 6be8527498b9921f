"""Loan status transitions and Markov chain projections of the status distribution."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from lendmart.functions.money import total
from lendmart.functions.text import clean_code
from lendmart.models.balances import is_consecutive_month, previous_value

# Default projection horizon.
HORIZON_MONTHS = 36


def status_transitions(balances: DataFrame) -> DataFrame:
    """Return the count, probability and prior-month debt of each status transition between consecutive months."""
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("source_system", "from_status")
    )
    return (
        _with_statuses(balances)
        .withColumn("earlier_debt", previous_value("borrowers_obligation_usd"))
        .dropna(subset=["from_status", "to_status"])
        .groupBy("source_system", "from_status", "to_status")
        .agg(
            count("*").alias("transition_count"),
            total("earlier_debt").alias("obligation_usd"),
        )
        .withColumn("probability", col("transition_count") / outgoing_total)
    )


def status_projection(
    balances: DataFrame, month: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Project expected loan counts by status for each month after ``month`` with a Markov chain of past transitions.

    Spark counts the transitions per status pair. Each portfolio's chain is then iterated in pandas from those counts.
    """
    transition_counts = (
        _with_statuses(balances)
        .where("to_status IS NOT NULL")
        .groupBy("source_system", "from_status", "to_status")
        .agg(
            count("*").alias("moves"), count_if(col("month") == month).alias("starters")
        )
    )

    def project_portfolio(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        transitions = counts_pdf.dropna()
        statuses = pd.Index(
            sorted({*counts_pdf["to_status"], *transitions["from_status"]})
        )

        def sum_by_status(labels: pd.Series, weights: np.ndarray) -> np.ndarray:
            return np.bincount(
                statuses.get_indexer(labels), weights, minlength=len(statuses)
            ).astype(float)

        from_idx = statuses.get_indexer(transitions["from_status"])
        outgoing_totals = sum_by_status(
            transitions["from_status"], transitions["moves"]
        )
        probabilities = transitions["moves"].to_numpy() / outgoing_totals[from_idx]
        expected = [sum_by_status(counts_pdf["to_status"], counts_pdf["starters"])]
        for _ in range(horizon):
            absorbed = expected[-1] * (outgoing_totals == 0)
            expected.append(
                absorbed
                + sum_by_status(
                    transitions["to_status"], expected[-1][from_idx] * probabilities
                )
            )
        return pd.DataFrame(
            {
                "source_system": counts_pdf["source_system"].iloc[0],
                "horizon": np.repeat(np.arange(1, horizon + 1), len(statuses)),
                "status": np.tile(statuses, horizon),
                "expected_loans": np.concatenate(expected[1:]),
            }
        )

    schema = "source_system string, horizon int, status string, expected_loans double"
    return transition_counts.groupBy("source_system").applyInPandas(
        project_portfolio, schema
    )


def _with_statuses(balances: DataFrame) -> DataFrame:
    """Add ``to_status`` (the row's status) and ``from_status`` (the previous calendar month's status, or null)."""
    status = clean_code("loan_status")
    return balances.withColumns(
        {
            "from_status": when(is_consecutive_month(), previous_value(status)),
            "to_status": status,
        }
    )
