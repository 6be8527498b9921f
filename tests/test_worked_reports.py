"""Test reports and data quality checks on small datasets against manually calculated results."""

import pytest

from lendmart.jobs import JOBS
from lendmart.portfolios import IBRD
from tests.builders import (
    month,
    make_rate_document,
    collect_sorted_rows,
    make_statement,
    make_typed_record,
    write_extracts,
)

DECEMBER_MONTH_INDEX = 47


def make_loan_record(
    loan_number: str | None, index: int, uploaded_at: str | None = None, **fields
) -> dict:
    period = month(index)
    return make_typed_record(
        IBRD,
        period,
        uploaded_at,
        loan_number=loan_number,
        loan_type="FSL",
        end_of_period=period,
        **fields
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, records, **tables: JOBS[job_name](
        spark, write_extracts(tmp_path, ibrd_records=records, **tables)
    )


def test_rollup_distinguishes_null_region_from_subtotal(run):
    records = [
        make_loan_record(
            "A",
            0,
            region="North",
            country_code="AA",
            project_id="P",
            borrowers_obligation_usd=10,
        ),
        make_loan_record("B", 0, project_id="P", undisbursed_amount_usd=5),
    ]
    assert collect_sorted_rows(run("exposure_rollup", records).drop("month")) == [
        (0, None, None, None, 2, 1, 10, 5),
        (1, "North", None, None, 1, 1, 10, 0),
        (1, None, None, None, 1, 1, 0, 5),
        (2, "North", "AA", None, 1, 1, 10, 0),
        (2, None, None, None, 1, 1, 0, 5),
        (3, "North", "AA", "IBRD", 1, 1, 10, 0),
        (3, None, None, "IBRD", 1, 1, 0, 5),
    ]


def test_repayment_ladder_amortizes_debt_and_assigns_overdue_debt_to_next_year(run):
    def make_debt_record(
        loan_number: str,
        debt: int,
        first_due_date: str | None,
        last_due_date: str | None,
    ) -> dict:
        terms = dict(
            first_repayment_date=first_due_date, last_repayment_date=last_due_date
        )
        return make_loan_record(
            loan_number, DECEMBER_MONTH_INDEX, borrowers_obligation_usd=debt, **terms
        )

    records = [
        make_debt_record("spread", 90, "2020-01-01", "2027-01-01"),
        make_debt_record("overdue", 7, None, "2019-01-01"),
        make_debt_record("reversed", 5, "2027-12-31", "2026-01-01"),
        make_debt_record("undated", 3, "2026-01-01", None),
        make_debt_record("repaid", 0, None, "2030-01-01"),
    ]
    ladder_rows = collect_sorted_rows(
        run("repayment_ladder", records), "due_year", "loan_count", "due_usd"
    )
    assert ladder_rows == [(2025, 2, 37), (2026, 1, 30), (2027, 2, 35), (None, 1, 3)]


def test_stalled_disbursement_requires_six_consecutive_inactive_months(run):
    inactive_fields = dict(
        effective_date_most_recent="2021-02-28",
        undisbursed_amount_usd=4,
        disbursed_amount_usd=1,
    )
    months_by_loan = {
        "six": range(7),
        "five": range(6),
        "gap": [0, 1, 2, 3, 5, 6, 7, 8],
        "ongoing": range(2, 10),
    }
    records = [
        make_loan_record(loan_number, index, **inactive_fields)
        for loan_number, indexes in months_by_loan.items()
        for index in indexes
    ]
    assert collect_sorted_rows(run("stalled_disbursements", records)) == [
        ("ongoing", "2021-04-30", "2021-10-31", 7, 4, None, True),
        ("six", "2021-02-28", "2021-07-31", 6, 4, None, False),
    ]


def test_watchlist_uses_exact_one_year_lookback(run):
    def make_loan_history(
        loan_number: str,
        first_due_date: str,
        start_index: int,
        latest_repaid: int | None,
    ) -> list[dict]:
        terms = dict(first_repayment_date=first_due_date, due_to_bank_usd=20)
        return [
            make_loan_record(loan_number, index, repaid_to_bank_usd=total, **terms)
            for index, total in [(start_index, 5), (12, latest_repaid)]
        ]

    records = [
        *make_loan_history("flagged", "2021-01-31", 0, 5),
        *make_loan_history("in grace", "2021-02-01", 0, 5),
        *make_loan_history("too young", "2020-01-01", 1, 5),
        *make_loan_history("paying", "2020-01-01", 0, 6),
        *make_loan_history("unknown", "2020-01-01", 0, None),
    ]
    assert collect_sorted_rows(run("repayment_watchlist", records)) == [
        ("flagged", "2022-01-31", None, None, 20, 0.2)
    ]


def test_change_feed_treats_gap_as_removal_and_uses_null_safe_comparison(run):
    records = [
        *(
            make_loan_record("A", index, borrowers_obligation_usd=10)
            for index in (0, 1, 3)
        ),
        make_loan_record("A", 4, borrower="Port", loan_status=""),
    ]
    assert collect_sorted_rows(
        run("statement_change_feed", records).drop("loan_number")
    ) == [
        ("2021-03-31", "removed", None, 10, None),
        ("2021-04-30", "added", None, None, 10),
        (
            "2021-05-31",
            "changed",
            "borrower,borrowers_obligation_usd,loan_status",
            10,
            None,
        ),
    ]


def test_projection_treats_status_without_outgoing_transitions_as_absorbing(run):
    statuses_by_loan = {
        "A": ("Drawing", " drawing"),
        "B": ("DRAWING", "Repaid"),
        "C": ("Drawing", None),
    }
    records = [
        make_loan_record(loan_number, index, loan_status=status)
        for loan_number, statuses in statuses_by_loan.items()
        for index, status in enumerate(statuses, start=DECEMBER_MONTH_INDEX - 1)
    ]
    projected_rows = collect_sorted_rows(
        run("status_mix_projection", records)
        .filter("horizon <= 2")
        .drop("source_system")
    )
    assert projected_rows == [
        (1, "DRAWING", 0.5),
        (1, "REPAID", 1.5),
        (2, "DRAWING", 0.25),
        (2, "REPAID", 1.75),
    ]


def test_point_in_time_portfolio_includes_cutoff_date_and_excludes_later_uploads(run):
    records = [
        make_loan_record("on the day", 35, "2024-01-05", borrowers_obligation_usd=1),
        make_loan_record("on the day", 35, "2024-01-31", borrowers_obligation_usd=2),
        make_loan_record("restated", 35, "2024-01-05"),
        make_loan_record("restated", 35, "2024-02-01", borrowers_obligation_usd=30),
        make_loan_record("late", 35, "2024-02-01", borrowers_obligation_usd=400),
        make_loan_record("next year", 36, "2024-01-31", borrowers_obligation_usd=5000),
    ]
    assert collect_sorted_rows(run("portfolio_as_known", records)) == [
        ("IBRD", "2023-12-31", 2, 3, 2, 432, 1)
    ]


def test_value_at_risk_is_third_largest_loss_including_ties(run):
    records = [
        make_loan_record(
            code, DECEMBER_MONTH_INDEX, country_code=code, borrowers_obligation_usd=100
        )
        for code in ("AA", "BB", "ZZ")
    ]
    countries = [
        dict(iso2_code="AA", income_group="Low", currency="AAD"),
        dict(iso2_code="BB", currency="BBD"),
    ]
    rates = [
        make_rate_document(month(index), AAD=rate)
        for index, rate in [(0, 1), (5, 4), (6, 6), (7, 9), (8, 10), (9, 5)]
    ]
    value_at_risk_df = run(
        "fx_value_at_risk", records, countries=countries, fx_documents=rates
    )
    assert collect_sorted_rows(value_at_risk_df) == [
        ("Low", 100, 50, pytest.approx(400 / 3)),
        (None, 100, 0, 0),
    ]


def test_lookback_window_excludes_upload_exactly_thirty_days_old(run):
    records = [
        make_loan_record("newest", 2, "2021-03-31"),
        make_loan_record("same", 0, "2021-03-01"),
        make_loan_record(None, 0, "2021-02-28"),
    ]
    at_cutoff = make_statement(
        IBRD,
        month(0),
        "2021-03-01",
        *(dict(loan_number=loan_number) for loan_number in ("new", "same", None))
    )
    after_cutoff = make_statement(
        IBRD, month(0), "2021-03-02", dict(loan_number="in time")
    )
    misses_df = run(
        "lookback_misses", records, loan_documents=[at_cutoff, after_cutoff]
    )
    expected = [("new", "missing", None), (None, "stale", "2021-02-28")]
    assert (
        collect_sorted_rows(misses_df, "loan_number", "kind", "target_uploaded_at")
        == expected
    )


def test_schema_check_counts_records_from_duplicate_files_once(run):
    # The unparseable interest rate is synthetic test data.
    document = make_statement(
        IBRD,
        month(0),
        month(0),
        *(dict(interest_rate=rate) for rate in (1.5, "100", None)),
        {}
    )
    document["jsontext"] = document["jsontext"].replace(
        "{}", '{"Interest_Rate": "n/a"}'
    )
    schema_check_df = run("raw_schema_check", [], loan_documents=[document] * 2).filter(
        "lower(field) = 'interest_rate'"
    )
    assert collect_sorted_rows(schema_check_df) == [
        ("IBRD", "Interest_Rate", None, 3, 0, 0, 1),
        ("IBRD", "interest_rate", "decimal(4,2)", 1, 1, 1, 1),
        ("IDA", "interest_rate", "decimal(4,2)", 0, 0, 0, 0),
    ]


def test_borrower_remaining_term_is_debt_weighted_and_non_negative(run):
    terms = dict(borrower="Port", country_code="ZZ", original_principal_amount_usd=100)
    records = [
        make_loan_record("A", 0, borrowers_obligation_usd=99, **terms),
        make_loan_record(
            "A",
            1,
            borrowers_obligation_usd=30,
            last_repayment_date="2021-03-10",
            guarantor="State",
            **terms
        ),
        make_loan_record(
            "B",
            0,
            borrowers_obligation_usd=10,
            last_repayment_date="2020-01-01",
            **terms
        ),
        make_loan_record("C", 1, borrowers_obligation_usd=5, **terms),
        make_loan_record(None, 1, borrowers_obligation_usd=1000, **terms),
    ]
    positions_df = run("borrower_positions", records).drop("borrower_id")
    assert collect_sorted_rows(positions_df) == [
        ("Port", "ZZ", None, 3, "2021-01-31", 45, 30, 300, 7.5)
    ]
