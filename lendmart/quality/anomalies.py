"""Anomaly scoring for balances, to catch data errors that still satisfy the accounting identities.

A real change persists, while an error reverts in the next statement. Each value is therefore scored by how far it
falls outside the range of the loan's previous and next values. This deviation is normalized by the baseline change
of both the loan and its peer group, and the lower score is used. A loan's first and last balances have only one
adjacent value, so a real change there scores the same as an error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    median,
    percentile,
    percentile_approx,
    struct,
    when,
)

from lendmart.functions.text import clean_code
from lendmart.models.balances import next_value, previous_value
from lendmart.operators.joins import null_safe_join
from lendmart.storage.scratch import materialize

# Balances scoring at or above this threshold are flagged for review.
ANOMALY_THRESHOLD = 10.0

# Minimum baseline change per monitored field, as a fraction of the loan's size or in percentage points.
_MIN_STEP_BY_FIELD = {
    "borrowers_obligation_usd": 0.005,
    "disbursed_amount_usd": 0.005,
    "undisbursed_amount_usd": 0.005,
    "repaid_to_bank_usd": 0.005,
    "original_principal_amount_usd": 0.005,
    "interest_rate": 0.25,
}
# Quantile of the absolute changes used as the baseline.
_BASELINE_QUANTILE = 0.9
_PEER_GROUP = ["source_system", "status", "month"]


def anomaly_scores(balances: DataFrame) -> DataFrame:
    """Return each balance's most anomalous field and its scores. A loan with a single balance scores 0.

    Peers are balances with the same portfolio, status and month.
    """
    changes = materialize(
        _compute_field_changes(
            balances.withColumn("status", clean_code("loan_status"))
        ),
        "movements",
    )
    baseline_aggs = [
        percentile_approx(f"{field}.step", _BASELINE_QUANTILE, 1000).alias(
            f"peer_{field}"
        )
        for field in _MIN_STEP_BY_FIELD
    ]
    peer_baselines = materialize(
        changes.groupBy(*_PEER_GROUP).agg(*baseline_aggs), "peers"
    )
    return (
        null_safe_join(changes, peer_baselines, _PEER_GROUP)
        .select(
            "loan_number",
            "month",
            inline(array(greatest(*map(_score_field, _MIN_STEP_BY_FIELD)))),
        )
        .select(
            "loan_number",
            "month",
            when(col("anomaly_score") > 0, col("field")).alias("field"),
            "loan_score",
            "peer_score",
            "anomaly_score",
            (col("anomaly_score") >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        )
    )


def _compute_field_changes(balances: DataFrame) -> DataFrame:
    """Compute each field's absolute change (``step``), loan baseline (``usual_step``) and deviation (``departure``)."""
    loan_window = Window.partitionBy("loan_number")
    change_exprs = {
        field: f"abs(now.{field} - before.{field})" for field in _MIN_STEP_BY_FIELD
    }

    def build_metrics_sql(field: str) -> str:
        current = f"now.{field}"
        neighbours = f"before.{field}, after.{field}"
        scale = (
            "coalesce(nullif(principal, 0), nullif(peak_debt, 0))"
            if field.endswith("_usd")
            else "1"
        )
        return f"""struct(
            float({change_exprs[field]} / {scale}) AS step,
            float(usual_{field} / {scale}) AS usual_step,
            float(greatest(greatest({current} - greatest({neighbours}), least({neighbours}) - {current}) / {scale}, 0))
                AS departure
        ) AS {field}"""

    return (
        balances.withColumn(
            "now",
            struct(
                *(expr(f"double({field}) AS {field}") for field in _MIN_STEP_BY_FIELD)
            ),
        )
        .withColumns({"before": previous_value("now"), "after": next_value("now")})
        .withColumns(
            {
                "principal": median(F.abs("now.original_principal_amount_usd")).over(
                    loan_window
                ),
                "peak_debt": F.max(F.abs("now.borrowers_obligation_usd")).over(
                    loan_window
                ),
                **{
                    f"usual_{field}": percentile(expr(change), _BASELINE_QUANTILE).over(
                        loan_window
                    )
                    for field, change in change_exprs.items()
                },
            }
        )
        .selectExpr(
            "loan_number", *_PEER_GROUP, *map(build_metrics_sql, _MIN_STEP_BY_FIELD)
        )
    )


def _score_field(field: str) -> Column:
    loan_score, peer_score = (
        col(f"{field}.departure")
        / greatest(baseline_col, lit(_MIN_STEP_BY_FIELD[field]))
        for baseline_col in (f"{field}.usual_step", f"peer_{field}")
    )
    return struct(
        least(loan_score, peer_score).alias("anomaly_score"),
        lit(field).alias("field"),
        loan_score.alias("loan_score"),
        peer_score.alias("peer_score"),
    )
