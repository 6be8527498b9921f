"""Check query plans for optimizations that affect cluster performance but are not visible in job output."""

import re

import pytest

from lendmart.book import LoanBook
from lendmart.quality import jobs as quality
from lendmart.reports import changes
from lendmart.reports import jobs as reports
from lendmart.warehouse.catalog import save_bucketed_by_loan
from tests.comparing import assert_matches_definition


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_partial_deduplication_runs_before_first_shuffle(spark, sample_dir, plan_of):
    book = LoanBook(spark, sample_dir)
    for df in (book.balances, book.rates):
        pre_shuffle_plan = plan_of(df).rpartition("Exchange hashpartitioning")[2]
        assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (quality.balance_rule_violations, 2),
        (reports.loan_terms_history, 2),
        (reports.local_currency_balances, 2),
        (reports.implied_depreciation_cost, 2),
        (reports.debt_service_burden, 3),
        (reports.balance_rollforward, 3),
        (reports.portfolio_as_known, 3),
    ],
)
def test_per_loan_transformations_reuse_partitioning(
    spark, sample_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.top_borrowers_by_region,
        reports.exposure_concentration,
        reports.vintage_disbursement_curves,
        reports.commitment_cross_rates,
        reports.currency_depreciation_exposure,
        reports.fx_value_at_risk,
    ],
)
def test_report_scans_reused_inputs_once(spark, sample_dir, plan_of, job):
    result_df = job(spark, sample_dir)
    result_df.collect()
    executed_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan parquet [record_id") == 2
    assert executed_plan.count("FileScan parquet [object_key") <= 1


def test_report_prunes_columns_and_pushes_down_snapshot_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.guarantor_exposure(spark, sample_dir), "formatted")
    assert len(re.findall(r"PushedFilters: .*In\(snapshot_date", plan)) == 2
    assert "project_name" not in plan


def test_freshness_check_does_not_read_document_bodies(spark, sample_dir, plan_of):
    assert "jsontext" not in plan_of(
        quality.source_freshness(spark, sample_dir), "formatted"
    )


def test_documents_are_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(quality.load_reconciliation(spark, sample_dir)).count(
            "StructField(loans,"
        )
        == 1
    )
    assert plan_of(LoanBook(spark, sample_dir).rates).count("StructField(rates,") == 1


def test_bucketing_balances_by_loan_avoids_shuffle(spark, awkward_dir, plan_of):
    history_df = changes.terms_history(
        save_bucketed_by_loan(
            LoanBook(spark, awkward_dir).balances, "balances_by_loan", 3
        )
    )
    assert "Exchange" not in plan_of(history_df)
    assert_matches_definition(history_df, "loan_terms_history", awkward_dir)
