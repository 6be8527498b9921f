"""Twelve-month disbursement and cancellation forecasts for open loans (those with an undisbursed balance).

Both models train on all earlier balances whose twelve-month outcome was already known in the forecast month.
Later balances only supply the actual outcomes for evaluating the forecasts.
"""

import math
from collections.abc import Callable
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    months_between,
)

from lendmart.functions.dates import month_end_of
from lendmart.functions.money import clamp, safe_divide
from lendmart.models.balances import month_range_window
from lendmart.storage.scratch import materialize

HORIZON_MONTHS = 12

# Bin edges for each feature. Nulls get their own bin.
# A pace is an annualized disbursement rate, as a share of the undisbursed balance.
_PACE_BIN_EDGES = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1.0, 1.5, 2.5)
_BIN_EDGES = {
    "months_to_close": (3, 6, 9, 12, 18, 24, 36, 48, 60),
    "months_effective": (0, 6, 24),
    "months_idle": (3, 6, 12, 18),
    "past_pace": _PACE_BIN_EDGES,
    "planned_pace": _PACE_BIN_EDGES,
}
_REG_PARAM = 1e-3


def cancellation_risk(balances: DataFrame, month: date) -> DataFrame:
    """Predict the probability of any cancellation within a year for each loan that is open in ``month``."""
    was_cancelled = col("cancelled_next") > 0
    return _forecast(balances, month, was_cancelled.cast("double")).select(
        "loan_number",
        col("prediction").alias("probability"),
        was_cancelled.alias("was_cancelled"),
    )


def disbursement_forecast(balances: DataFrame, month: date) -> DataFrame:
    """Forecast the amount disbursed within a year for each loan that is open in ``month``."""
    return _forecast(
        balances, month, clamp(safe_divide("drawn_next", "undisbursed_usd"))
    ).select(
        "loan_number",
        "undisbursed_usd",
        (col("prediction") * col("undisbursed_usd")).alias("forecast_usd"),
        col("drawn_next").alias("actual_usd"),
    )


def _forecast(balances: DataFrame, month: date, label: Column) -> DataFrame:
    """Return the month's open loans with a ``prediction`` of ``label``, which must be between 0 and 1."""
    is_training = col("month") <= month_end_of(month, -HORIZON_MONTHS)
    is_current = col("month") == month_end_of(month)
    features_df = materialize(
        _build_open_loan_features(balances).filter(is_training | is_current),
        "open-loans",
    )
    predict = _fit_logistic_regression(features_df.filter(is_training), label)
    return predict(features_df.filter(is_current))


def _build_open_loan_features(balances: DataFrame) -> DataFrame:
    """Return binned features and the next year's disbursements and cancellations for each open loan balance."""

    def change_over_horizon(amount_col: str) -> Column:
        return first(amount_col).over(
            month_range_window(HORIZON_MONTHS, HORIZON_MONTHS)
        ) - col(amount_col)

    def annualized_pace(amount_col: str, until: str) -> Column:
        months = clamp(
            months_between(until, "effective_date_most_recent"), low=1, high=math.inf
        )
        return (
            safe_divide(amount_col, "undisbursed_amount_usd") * HORIZON_MONTHS / months
        )

    features = {
        "months_to_close": months_between("closed_date_most_recent", "month"),
        "months_effective": months_between("month", "effective_date_most_recent"),
        "months_idle": months_between(
            "month", coalesce("last_disbursement_date", "board_approval_date")
        ),
        "past_pace": annualized_pace("disbursed_amount_usd", until="month"),
        "planned_pace": annualized_pace(
            "original_principal_amount_usd", until="closed_date_most_recent"
        ),
    }
    bin_exprs = {
        name: " + ".join(f"int({name} > {edge})" for edge in edges)
        for name, edges in _BIN_EDGES.items()
    }
    return (
        balances.withColumns(
            {
                "drawn_next": change_over_horizon("disbursed_amount_usd"),
                "cancelled_next": change_over_horizon("cancelled_amount_usd"),
            }
        )
        .filter("undisbursed_amount_usd > 0")
        .withColumns(features)
        .selectExpr(
            "loan_number",
            "month",
            "undisbursed_amount_usd AS undisbursed_usd",
            "drawn_next",
            "cancelled_next",
            *(
                f"coalesce({bin_expr}, -1) AS {name}"
                for name, bin_expr in bin_exprs.items()
            ),
        )
    )


def _fit_logistic_regression(
    train_df: DataFrame, label: Column
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on the binned features and return a function that adds a ``prediction`` column.

    Rows with the same bins are first aggregated into one weighted row. The cost of each solver iteration is therefore
    independent of the number of loans, and exact decimal sums keep the result independent of row order.
    """
    weighted_df = materialize(
        train_df.filter(label.isNotNull())
        .groupBy(*_BIN_EDGES)
        .agg(
            count("*").alias("weight"),
            avg(label.cast("decimal(7,6)")).cast("double").alias("label"),
        ),
        "bands",
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lambda df: df.withColumn("prediction", lit(min_label or 0.0))

    # Use one indicator per bin edge exceeded, so that regularization shrinks a sparse bin towards its neighbours.
    indicators = [
        f"double({condition})"
        for name, edges in _BIN_EDGES.items()
        for condition in (
            f"{name} < 0",
            *(f"{name} > {bin_index}" for bin_index in range(len(edges))),
        )
    ]
    features = array_to_vector(expr(f"array({', '.join(indicators)})"))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_REG_PARAM
    )
    model = regression.fit(weighted_df.withColumn("features", features))
    return lambda df: model.transform(df.withColumn("features", features))
