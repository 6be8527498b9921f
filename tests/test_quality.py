from datetime import datetime
from random import Random

import pytest

from lendmart.portfolios import IBRD, IDA
from lendmart.quality import expectations, jobs
from lendmart.quality.anomalies import anomaly_scores
from lendmart.quality.documents import source_freshness
from lendmart.streaming.jobs import ingest_raw_documents
from tests.builders import (
    DEFINED_OPTIONS,
    balances,
    make_documents_df,
    month,
    make_rate_document,
    collect_sorted_rows,
    make_statement,
)
from tests.comparing import assert_matches_definition


def make_disbursement_statement(amount) -> dict:
    loan = dict(
        loan_number="A",
        disbursed_amount_usd=amount,
        original_principal_amount_usd=100,
        interest_rate="n/a",
    )
    return make_statement(IDA, "2025-01-10", "2025-01-11", loan, name=str(amount))


@pytest.mark.parametrize(("second", "status"), [(0, "pass"), (1, "warn")])
def test_source_is_fresh_for_exactly_30_days(spark, second, status):
    documents_df = make_documents_df(
        spark, make_statement(IBRD, "2025-02-20", "2025-02-20")
    )
    freshness_df = source_freshness(documents_df, datetime(2025, 3, 22, 12, 0, second))
    assert collect_sorted_rows(
        freshness_df, "source_system", "file_count", "status"
    ) == [("IBRD", 1, status), ("IDA", 0, "warn")]


def test_disbursement_expectation_returns_result_and_audits_failed_records(
    spark, warehouse
):
    assert expectations.expect_disbursed_within_principal(
        warehouse, make_documents_df(spark, make_disbursement_statement(100.004))
    ).passed
    documents_df = make_documents_df(
        spark, make_disbursement_statement(100), make_disbursement_statement(100.005)
    )
    result = expectations.expect_disbursed_within_principal(warehouse, documents_df)
    assert not result.passed
    assert collect_sorted_rows(
        warehouse.read("audit.over_disbursed_records"), "object_key"
    ) == [(make_disbursement_statement(100.005)["object_key"],)]


def test_quote_bounds_are_inclusive(spark, warehouse):
    history = [
        make_rate_document(f"2025-01-0{day}", AAD=10, BBD=10) for day in (1, 2, 3)
    ]
    on_bounds = make_rate_document("2025-01-04", AAD=5, BBD=20)
    out_of_bounds = make_rate_document("2025-01-04", AAD=4.99, BBD=20.01)
    assert expectations.expect_plausible_quotes(
        warehouse, make_documents_df(spark, *history, on_bounds)
    ).passed
    result = expectations.expect_plausible_quotes(
        warehouse, make_documents_df(spark, *history, out_of_bounds)
    )
    assert collect_sorted_rows(result.failures, "quote_currency", "reason") == [
        ("AAD", "too_low"),
        ("BBD", "too_high"),
    ]


def test_failed_expectation_raises_in_strict_mode(spark, awkward_dir):
    with pytest.raises(expectations.ExpectationFailed, match="more than its principal"):
        jobs.raw_loan_expectations(spark, awkward_dir, strict=True)


def test_checks_run_on_warehouse_raw_tables(spark, sample_dir, warehouse):
    with pytest.raises(FileNotFoundError, match="No documents have been loaded"):
        jobs.source_freshness(spark, warehouse.root)
    ingest_raw_documents(spark, sample_dir, warehouse_dir=warehouse.root)
    for job in (
        jobs.source_freshness,
        jobs.raw_loan_expectations,
        jobs.raw_fx_bounds_check,
    ):
        result_df = job(spark, warehouse.root, **DEFINED_OPTIONS.get(job.__name__, {}))
        assert_matches_definition(result_df, job.__name__, sample_dir)


def test_anomaly_scores_flag_data_entry_errors_but_not_level_shifts(spark):
    rng = Random(6)
    rows = {}
    for loan_index in range(30):
        principal, disbursed = 10 ** rng.randint(4, 8), 0
        for month_index in range(30):
            disbursed += (
                principal // 3
                if (loan_index, month_index) == (4, 9)
                else rng.choice([0, 1, 2]) * principal // 100
            )
            rows[loan_index, month_index] = dict(
                loan_number=f"L{loan_index}",
                end_of_period=month(month_index),
                original_principal_amount_usd=principal,
                disbursed_amount_usd=disbursed,
                borrowers_obligation_usd=disbursed,
                interest_rate=7 if loan_index == 5 and month_index > 20 else 2,
            )
    rows[1, 20]["borrowers_obligation_usd"] *= 10
    rows[2, 29]["original_principal_amount_usd"] //= 100
    rows[3, 5]["interest_rate"] = 20
    rows[6, 5]["disbursed_amount_usd"] = None
    rows["bare"] = dict(loan_number="only once", end_of_period=month(3))

    scores_df = anomaly_scores(balances(spark, list(rows.values())))
    assert scores_df.filter("anomaly_score >= 0").count() == len(rows)
    assert collect_sorted_rows(
        scores_df.filter("is_anomaly"), "loan_number", "month", "field"
    ) == [
        ("L1", str(month(20)), "borrowers_obligation_usd"),
        ("L2", str(month(29)), "original_principal_amount_usd"),
        ("L3", str(month(5)), "interest_rate"),
    ]
