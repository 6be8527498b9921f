"""Test loan history and mart business rules on examples small enough to verify manually."""

from datetime import date

import pytest

from lendmart.book import LoanBook
from lendmart.models import marts
from lendmart.portfolios import IBRD, IDA
from lendmart.quality.keys import check_key_constraints, summarize_key_checks
from tests.builders import collect_sorted_rows, make_typed_record, write_extracts


def make_ibrd_record(
    snapshot_date: str,
    end_of_period: str | None,
    uploaded_at: str | None = None,
    **fields
) -> dict:
    defaults = dict(loan_number="A", loan_type="FSL", end_of_period=end_of_period)
    return make_typed_record(IBRD, snapshot_date, uploaded_at, **defaults | fields)


@pytest.fixture
def book_of(spark, tmp_path):
    return lambda *records, **tables: LoanBook(
        spark, write_extracts(tmp_path, ibrd_records=list(records), **tables)
    )


def test_deduplicates_by_latest_upload_then_load_order(book_of):
    book = book_of(
        make_ibrd_record(
            "2024-02-10", "2024-01-31", "2024-03-01", borrower="corrected"
        ),
        make_ibrd_record(
            "2024-02-10", "2024-01-31", "2024-03-01", borrower="corrected again"
        ),
        make_ibrd_record(
            "2024-02-10", "2024-01-31", "2024-02-10", borrower="loaded late"
        ),
    )
    assert collect_sorted_rows(book.records, "borrower") == [("corrected again",)]


def test_guarantees_and_grants_are_dropped_after_corrections(book_of):
    book = book_of(
        make_ibrd_record("2024-02-10", "2024-01-31"),
        make_ibrd_record("2024-02-10", "2024-01-31", "2024-03-01", loan_type="GURB"),
        make_ibrd_record(
            "2024-02-10", "2024-01-31", loan_number="untyped", loan_type=None
        ),
        make_ibrd_record(
            "2024-02-10", "2024-01-31", loan_number="lower case", loan_type="gurb"
        ),
        ida_records=[
            make_typed_record(IDA, "2024-02-10", loan_number=number)
            for number in ("IDA71", "IDAH1", None)
        ],
    )
    assert collect_sorted_rows(book.loan_rows, "loan_number", "loan_type") == [
        ("IDA71", "IDA7"),
        ("lower case", "gurb"),
    ]


def test_history_row_is_valid_until_next_loan_period(book_of):
    book = book_of(
        make_ibrd_record("2024-02-10", "2024-01-31"),
        make_ibrd_record("2024-02-20", "2024-01-31"),
        make_ibrd_record("2024-04-10", "2024-03-31", loan_status="latest dated"),
        make_ibrd_record("2024-05-10", None),
    )
    assert collect_sorted_rows(
        book.history, "snapshot_date", "valid_from", "valid_to", "is_current"
    ) == [
        ("2024-02-10", "2024-01-31", "2024-01-30", False),
        ("2024-02-20", "2024-01-31", "2024-03-30", False),
        ("2024-04-10", "2024-03-31", "9999-12-31", True),
        ("2024-05-10", None, "9999-12-31", True),
    ]
    assert collect_sorted_rows(book.balances, "snapshot_date") == [
        ("2024-02-20",),
        ("2024-04-10",),
    ]
    assert collect_sorted_rows(book.star.dim_loans, "loan_status") == [
        ("latest dated",)
    ]


def test_period_correction_moves_balance_to_corrected_month(book_of):
    book = book_of(
        make_ibrd_record("2024-02-10", "2024-01-31"),
        make_ibrd_record("2024-02-10", "2023-12-15", "2024-03-01"),
    )
    assert collect_sorted_rows(book.balances_of(date(2024, 1, 31))) == []
    assert collect_sorted_rows(book.balances_of(date(2023, 12, 1)), "month") == [
        ("2023-12-31",)
    ]


def test_dim_date_uses_iso_weeks_with_sunday_as_day_zero(spark):
    dates_df = marts.dim_date(spark, date(2021, 1, 3), date(2021, 1, 4))
    assert collect_sorted_rows(
        dates_df,
        "week_start_date",
        "week_of_year",
        "day_of_week",
        "day_name",
        "is_weekend",
    ) == [
        ("2020-12-28", 53, 0, "Sunday", True),
        ("2021-01-04", 1, 1, "Monday", False),
    ]


def test_key_checks_detect_incorrect_dimension_grain(book_of):
    book = book_of(
        make_ibrd_record("2024-02-10", "2024-01-31"),
        make_ibrd_record("2024-03-10", "2024-02-29"),
    )
    star = book.star._replace(
        dim_loans=marts.dim_loans(book.loan_rows, per_snapshot=True)
    )
    assert collect_sorted_rows(
        summarize_key_checks(check_key_constraints(star))
        .filter("status != 'pass'")
        .drop("checked_count")
    ) == [
        ("dim_loans", "loan_id", "unique", 2, "fail"),
        ("fact_loan_balances", "country_id", "relationship", 2, "warn"),
    ]
