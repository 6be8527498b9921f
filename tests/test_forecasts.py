"""Evaluate the models on held-out outcomes and check for target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from lendmart.book import LoanBook
from lendmart.defaults import FORECAST_MONTH, REPORTING_MONTH
from lendmart.definitions import build_definition_query
from lendmart.forecasts import country_risk, jobs, open_loans, pricing, segments
from lendmart.sources.extracts import SCHEMAS
from tests.builders import balances, make_df, month, collect_sorted_rows
from tests.comparing import assert_matches_sql, assert_same_rows


def test_cancellation_risk_model_meets_auc_threshold(spark, large_sample_dir):
    predictions = jobs.cancellation_risk_model(spark, large_sample_dir).collect()
    assert all(0 <= row.probability <= 1 for row in predictions)
    positive_scores, negative_scores = (
        np.array([row.probability for row in predictions if row.was_cancelled is label])
        for label in (True, False)
    )
    assert (
        len(positive_scores) >= 50
        and (positive_scores[:, None] > negative_scores).mean() >= 0.8
    )


def test_disbursement_forecast_halves_mae_of_zero_baseline(spark, large_sample_dir):
    forecasts = jobs.disbursement_forecast(spark, large_sample_dir).collect()
    assert all(0 <= row.forecast_usd <= row.undisbursed_usd for row in forecasts)
    predicted, actual = np.array(
        [row[2:] for row in forecasts if row.actual_usd is not None], float
    ).T
    assert (
        len(actual) >= 500
        and np.abs(predicted - actual).sum() <= 0.5 * np.abs(actual).sum()
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (open_loans.cancellation_risk, "probability"),
        (open_loans.disbursement_forecast, "forecast_usd"),
    ],
)
def test_forecasts_every_open_loan_without_future_data_leakage(
    spark, awkward_dir, model, prediction
):
    balances_df = LoanBook(spark, awkward_dir).balances
    historical_df = balances_df.where(col("month") <= FORECAST_MONTH)
    expected = collect_sorted_rows(
        model(historical_df, FORECAST_MONTH), "loan_number", prediction
    )
    assert_same_rows(
        collect_sorted_rows(
            model(balances_df, FORECAST_MONTH), "loan_number", prediction
        ),
        expected,
    )
    assert (
        len(expected)
        == historical_df.where(
            f"month = '{FORECAST_MONTH}' AND undisbursed_amount_usd > 0"
        ).count()
        > 0
    )


def test_outcomes_match_balances_one_year_later(spark, awkward_dir):
    from_clause = f"""
        FROM ({build_definition_query("balances")}) AS opening
        LEFT JOIN ({build_definition_query("closing_balances")}) AS closing USING (loan_number)
        WHERE opening.month = '{FORECAST_MONTH}' AND opening.undisbursed_amount_usd > 0"""
    assert_matches_sql(
        jobs.cancellation_risk_model(spark, awkward_dir).select(
            "loan_number", "was_cancelled"
        ),
        f"SELECT loan_number, closing.cancelled_amount_usd > opening.cancelled_amount_usd AS was_cancelled {from_clause}",
        awkward_dir,
    )
    assert_matches_sql(
        jobs.disbursement_forecast(spark, awkward_dir).select(
            "loan_number", "actual_usd"
        ),
        f"SELECT loan_number, closing.disbursed_amount_usd - opening.disbursed_amount_usd AS actual_usd {from_clause}",
        awkward_dir,
    )


def test_rate_estimates_beat_mean_baseline_on_held_out_loans(spark, large_sample_dir):
    loans = jobs.hidden_rate_estimates(spark, large_sample_dir).collect()
    train, test = (
        np.array([row[2:] for row in loans if row.role == split], float)
        for split in ("train", "test")
    )
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((test[:, 0] - predicted) ** 2))
        for predicted in (test[:, 1], train[:, 0].mean())
    )
    assert len(test) >= 100 and model_rmse <= 0.6 * baseline_rmse


def test_held_out_rates_do_not_leak_into_estimates(spark, awkward_dir):
    loans_df = LoanBook(spark, awkward_dir).balances_of(REPORTING_MONTH)
    is_held_out = expr("md5(loan_number) < '3' AND interest_rate != 0")
    perturbed_df = loans_df.withColumn(
        "interest_rate", when(is_held_out, 55).otherwise(col("interest_rate"))
    )
    before, after = (
        collect_sorted_rows(pricing.estimate_rates(df).drop("reported_rate"))
        for df in (loans_df, perturbed_df)
    )
    assert_same_rows(before, after)
    assert {split for _, split, estimate in before if estimate is not None} == {
        "train",
        "test",
        "hidden",
    }


def test_single_training_rate_is_predicted_for_all_loans(spark):
    rows = [
        dict(loan_number=loan_number, end_of_period=month(0), interest_rate=rate)
        for loan_number, rate in [("A", 3), ("B", 0)]
    ]
    estimates_df = pricing.estimate_rates(balances(spark, rows))
    assert collect_sorted_rows(estimates_df, "role", "estimated_rate") == [
        ("hidden", 3),
        ("train", 3),
    ]


def test_loan_profiles_form_five_low_variance_clusters(spark, sample_dir):
    features = (
        jobs.loan_profile_clusters(spark, sample_dir)
        .drop("loan_number")
        .toPandas()
        .set_index("cluster")
    )
    within_cluster_sse = (
        ((features - features.groupby("cluster").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(features.index) == set(range(5)) and features.stack().between(0, 1).all()
    assert (
        within_cluster_sse
        <= 0.25 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_groups_identical_profiles_and_excludes_incomplete_ones(spark):
    rows = [
        dict(
            loan_number=loan_number,
            end_of_period=month(0),
            original_principal_amount_usd=principal,
            disbursed_amount_usd=disbursed,
            cancelled_amount_usd=-1,
            repaid_to_bank_usd=0,
        )
        for loan_number, principal, disbursed in [
            ("A", 10, 10),
            ("B", 20, 99),
            ("C", 10, 1),
            ("D", 0, 1),
            ("E", 10, None),
        ]
    ]
    cluster_by_loan = dict(
        collect_sorted_rows(
            segments.cluster_loans(balances(spark, rows)), "loan_number", "cluster"
        )
    )
    assert (
        cluster_by_loan.keys() == {"A", "B", "C"}
        and cluster_by_loan["A"] == cluster_by_loan["B"] != cluster_by_loan["C"]
    )


def test_each_risk_factor_increases_country_risk_score(spark):
    country_codes = ["SOUND", "ARREARS", "BORROWING", "POOR", "SLIDING", "TYPO"]
    rows = [
        dict(
            loan_number=f"{code} {loan_index}",
            source_system="IDA" if code == "POOR" else "IBRD",
            country_code=code.lower() if month_index == 47 else code,
            end_of_period=month(month_index),
            first_repayment_date=month(0),
            due_to_bank_usd=500,
            borrowers_obligation_usd=500
            + month_index * (20 if code == "BORROWING" else -1),
            repaid_to_bank_usd=0 if code == "ARREARS" else month_index,
        )
        for code in country_codes
        for loan_index in range(3)
        for month_index in range(12, 50)
    ]
    countries = [
        dict(
            iso2_code=code,
            income_group="Low income" if code == "POOR" else "High income",
            currency=code,
        )
        for code in country_codes
    ]
    fx_rates = [
        (
            code,
            month(month_index),
            (
                100
                if (code, month_index) == ("TYPO", 47)
                else 1 + month_index * (code == "SLIDING")
            ),
        )
        for code in country_codes
        for month_index in range(50)
    ]
    scores_df = country_risk.compute_country_risk_scores(
        balances(spark, rows),
        make_df(spark, SCHEMAS["countries"], countries),
        make_df(
            spark,
            "currency string, reported_date date, fx_rate decimal(16,8)",
            fx_rates,
        ),
        month(47),
    )
    scores = dict(collect_sorted_rows(scores_df, "country_code", "risk_score"))
    baseline_score = scores.pop("SOUND")
    assert scores.pop("TYPO") == baseline_score >= 0
    assert len(scores) == 4 and all(
        baseline_score + 5 < score <= 100 for score in scores.values()
    )


def compute_risk_scores(
    spark, loans: list[tuple], income_groups: dict[str, str | None], column: str
) -> dict:
    """Score countries at month 24 and return `column` by country code. Each loan is (country code, debt, reported month indexes)."""
    rows = [
        dict(
            loan_number=str(loan_index),
            country_code=code,
            end_of_period=month(month_index),
            borrowers_obligation_usd=debt,
        )
        for loan_index, (code, debt, month_indexes) in enumerate(loans)
        for month_index in month_indexes
    ]
    countries_df = make_df(
        spark,
        SCHEMAS["countries"],
        [
            dict(iso2_code=code, income_group=income_groups[code])
            for code in income_groups
        ],
    )
    fx_rates_df = make_df(
        spark, "currency string, reported_date date, fx_rate decimal(16,8)", []
    )
    scores_df = country_risk.compute_country_risk_scores(
        balances(spark, rows), countries_df, fx_rates_df, month(23)
    )
    return dict(collect_sorted_rows(scores_df, "country_code", column))


def test_debt_growth_includes_new_and_closed_loans_but_ignores_reporting_gaps(spark):
    loans = [
        *((code, 100, range(24)) for code in ("NEW", "GONE", "GAP", "LATE")),
        ("NEW", 900, range(18, 24)),
        ("GONE", 300, range(15)),
        ("GAP", 300, [*range(9), *range(13, 24)]),
        ("LATE", 300, range(23)),
        ("FIRST", 50, range(20, 24)),
    ]
    assert compute_risk_scores(spark, loans, {}, "debt_growth") == dict(
        NEW=9.0, GONE=-0.75, GAP=0.0, LATE=0.0, FIRST=None
    )


def test_risk_decreases_with_income_and_unknown_income_group_scores_mid_range(spark):
    income_groups = dict(
        D="Band D (richest)", C="Band C", N=None, B="Band B", A="Band A (poorest)"
    )
    scores = compute_risk_scores(
        spark,
        [(code, 100, range(24)) for code in [*income_groups, "UNLISTED"]],
        income_groups,
        "risk_score",
    )
    assert (
        scores["D"]
        < scores["C"]
        < scores["N"]
        == scores["UNLISTED"]
        < scores["B"]
        < scores["A"]
    )
