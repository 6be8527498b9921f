from datetime import date

import pytest

from lendmart.plans import jobs
from lendmart.portfolios import IBRD
from lendmart.streaming.jobs import stream_loan_upserts
from tests.builders import (
    collect_sorted_rows,
    make_statement,
    fail_after_moves,
    make_typed_record,
    write_extracts,
)

MARCH_DATE_RANGE = dict(first_day=date(2025, 3, 1), last_day=date(2025, 3, 31))


def make_debt_statement(
    snapshot_date: str, uploaded_at: str, debt: int, loan_number: str = "A"
) -> dict:
    loan = dict(
        loan_number=loan_number,
        loan_type="FSL",
        end_of_period=snapshot_date,
        borrowers_obligation_usd=debt,
    )
    return make_statement(IBRD, snapshot_date, uploaded_at, loan)


def test_withdrawal_restores_overwritten_records_despite_interruption_and_reloads(
    spark, tmp_path, warehouse, monkeypatch
):
    original = make_debt_statement("2025-01-31", "2025-02-28", 10)
    bad_update = make_debt_statement("2025-01-31", "2025-03-01", 99)
    bad_insert = make_debt_statement("2025-02-28", "2025-03-31", 98)
    later_upload = make_debt_statement("2025-01-31", "2025-04-01", 7, "B")
    data_dir = write_extracts(
        tmp_path,
        loan_documents=[original, bad_update, bad_update, bad_insert, later_upload],
    )
    options = dict(warehouse_dir=warehouse.root, **MARCH_DATE_RANGE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_moves(patch, 1, within="period=")
        jobs.withdraw_loan_uploads(spark, data_dir, **options)

    changes_df = jobs.withdraw_loan_uploads(spark, data_dir, **options)
    assert collect_sorted_rows(changes_df) == [
        (
            "IBRD",
            "A",
            "2025-01-31",
            "restored",
            bad_update["object_key"],
            99,
            original["object_key"],
            10,
        ),
        (
            "IBRD",
            "A",
            "2025-02-28",
            "removed",
            bad_insert["object_key"],
            98,
            None,
            None,
        ),
    ]
    facts_df = warehouse.read("marts.fact_loan_balances")
    assert collect_sorted_rows(facts_df, "borrowers_obligation_usd", "is_current") == [
        (10, True),
        (7, True),
    ]
    for load_job in (
        jobs.stage_ibrd_snapshots,
        jobs.merge_ibrd_snapshots,
        stream_loan_upserts,
    ):
        assert collect_sorted_rows(
            load_job(spark, data_dir, warehouse_dir=warehouse.root),
            "borrowers_obligation_usd",
        ) == [(10,), (7,)]


def test_withdrawal_restores_backfilled_record(spark, tmp_path, warehouse):
    backfill_records = [
        make_typed_record(
            IBRD, "2025-01-31", loan_number=loan_number, borrowers_obligation_usd=10
        )
        for loan_number in "AB"
    ]
    data_dir = write_extracts(
        tmp_path,
        ibrd_records=backfill_records,
        loan_documents=[make_debt_statement("2025-01-31", "2025-03-05", 99)],
    )
    jobs.merge_ibrd_snapshots(spark, data_dir, warehouse_dir=warehouse.root)
    changes_df = jobs.withdraw_loan_uploads(
        spark, data_dir, warehouse_dir=warehouse.root, **MARCH_DATE_RANGE
    )
    assert collect_sorted_rows(
        changes_df, "action", "new_object_key", "new_obligation_usd"
    ) == [("restored", None, 10)]
