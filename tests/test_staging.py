from decimal import Decimal

import pytest

from lendmart.models.quotes import parse_rate_envelopes
from lendmart.models.statements import read_records
from lendmart.plans import jobs, staging
from lendmart.plans.feeds import FX_FEED, IBRD_FEED, build_quarantine_rows
from lendmart.portfolios import IBRD
from tests.builders import (
    make_documents_df,
    make_rate_document,
    collect_sorted_rows,
    make_statement,
    fail_after_moves,
    make_typed_record,
    write_extracts,
)
from tests.comparing import assert_matches_definition

SNAPSHOT_DATE = "2025-01-10"


def make_ibrd_statement(uploaded_at: str, *loan_numbers: str, **fields) -> dict:
    return make_statement(
        IBRD,
        SNAPSHOT_DATE,
        uploaded_at,
        *(dict(loan_number=number, **fields) for number in loan_numbers),
    )


def staged(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read(IBRD_FEED.staging_table), "loan_number", "uploaded_at"
    )


def test_full_load_overwrites_table_and_quarantines_unparseable_input(spark, warehouse):
    staging.load_in_full(
        warehouse,
        IBRD_FEED,
        make_documents_df(spark, make_ibrd_statement("2025-01-11", "gone")),
    )
    # The truncated document and the unparseable amount are synthetic.
    truncated = make_ibrd_statement("2025-01-14", "A") | {"jsontext": '{"loans": ['}
    documents = [
        make_ibrd_statement("2025-01-12", "A"),
        make_ibrd_statement("2025-01-13", "A", disbursed_amount_usd="n/a"),
        truncated,
        truncated,
    ]
    staging.load_in_full(warehouse, IBRD_FEED, make_documents_df(spark, *documents))
    assert staged(warehouse) == [("A", "2025-01-12")]
    assert collect_sorted_rows(
        warehouse.read(IBRD_FEED.quarantine_table),
        "reason",
        "record_index",
        "field",
        "raw_value",
    ) == [
        ("bad_number", 0, "disbursed_amount", "n/a"),
        ("invalid_json", None, None, None),
    ]


@pytest.mark.parametrize("load", [staging.load_in_full, staging.load_increment])
def test_strict_load_fails_before_writing(spark, warehouse, load):
    with pytest.raises(
        staging.UnparseableValueError, match=r"interest_rate is '100' \(too_large\)"
    ):
        load(
            warehouse,
            IBRD_FEED,
            make_documents_df(
                spark, make_ibrd_statement("2025-01-12", "A", interest_rate=100)
            ),
            strict=True,
        )
    assert not warehouse.holds("staging")


def test_merge_upserts_records_within_30_day_lookback(spark, warehouse):
    staging.load_increment(warehouse, IBRD_FEED, make_documents_df(spark))
    staging.load_increment(
        warehouse,
        IBRD_FEED,
        make_documents_df(spark, make_ibrd_statement("2025-03-31", "kept", "replaced")),
    )
    late_documents_df = make_documents_df(
        spark,
        make_ibrd_statement("2025-03-01", "too late"),
        make_ibrd_statement("2025-03-02", "added", "replaced"),
    )
    staging.load_increment(warehouse, IBRD_FEED, late_documents_df)
    assert staged(warehouse) == [
        ("added", "2025-03-02"),
        ("kept", "2025-03-31"),
        ("replaced", "2025-03-02"),
    ]


def test_merge_without_changes_does_not_rewrite_files(spark, warehouse):
    documents_df = make_documents_df(spark, make_ibrd_statement("2025-03-31", "A"))
    file_listings = []
    for _ in range(2):
        staging.load_increment(warehouse, IBRD_FEED, documents_df)
        file_listings.append(warehouse.read(IBRD_FEED.staging_table).inputFiles())
    assert file_listings[0] == file_listings[1] != []


def test_fx_merge_uses_72_hour_lookback_and_accepts_null_rates(spark, warehouse):
    initial_document = make_rate_document("2025-03-10", "2025-03-12 02:30:00", AAD=2)
    staging.load_increment(
        warehouse, FX_FEED, make_documents_df(spark, initial_document)
    )
    late_documents = [
        make_rate_document("2025-03-07", "2025-03-09 02:30:00", AAD=3),
        make_rate_document("2025-03-08", "2025-03-09 02:30:01", AAD=4),
        make_rate_document("2025-03-10", "2025-03-12 09:00:00", AAD=None),
    ]
    staging.load_increment(
        warehouse, FX_FEED, make_documents_df(spark, initial_document, *late_documents)
    )
    rates_df = warehouse.read(FX_FEED.staging_table)
    assert collect_sorted_rows(rates_df, "reported_date", "fx_rate") == [
        ("2025-03-08", 4),
        ("2025-03-10", None),
    ]


def test_full_refresh_ignores_existing_target_and_lookback(spark, tmp_path, warehouse):
    existing_record = make_typed_record(
        IBRD, SNAPSHOT_DATE, "2025-03-31", loan_number="past"
    )
    data_dir = write_extracts(
        tmp_path,
        ibrd_records=[existing_record],
        loan_documents=[make_ibrd_statement("2025-01-11", "late")],
    )
    jobs.merge_ibrd_snapshots(spark, data_dir, warehouse_dir=warehouse.root)
    assert staged(warehouse) == [("past", "2025-03-31")]
    jobs.merge_ibrd_snapshots(
        spark, data_dir, warehouse_dir=warehouse.root, full_refresh=True
    )
    assert staged(warehouse) == [("late", "2025-01-11")]


def test_interrupted_merge_recovers_on_retry(
    spark, awkward_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_moves(patch, 1, within="period=")
        jobs.merge_ibrd_snapshots(spark, awkward_dir, warehouse_dir=warehouse.root)
    with pytest.raises(RuntimeError, match="hasn't finished"):
        warehouse.require(IBRD_FEED.staging_table)
    quarantined_rows = collect_sorted_rows(warehouse.read(IBRD_FEED.quarantine_table))
    merged_df = jobs.merge_ibrd_snapshots(
        spark, awkward_dir, warehouse_dir=warehouse.root
    )
    assert_matches_definition(merged_df, "merge_ibrd_snapshots", awkward_dir)
    assert (
        collect_sorted_rows(warehouse.read(IBRD_FEED.quarantine_table))
        == quarantined_rows
        != []
    )


def make_raw_document(record_json: str) -> dict:
    """Build a statement document from a single record's raw JSON text."""
    empty_statement = make_ibrd_statement("2025-01-12")
    return empty_statement | {
        "jsontext": empty_statement["jsontext"].replace("[]", f"[{record_json}]")
    }


@pytest.mark.parametrize("undeclared", ["", ', "note": 0.12345678901234567890123'])
def test_values_parse_exactly_regardless_of_undeclared_fields(spark, undeclared):
    fields_json = '"loan_number": 12345678.0, "borrower": "a\\": 1.50, b", "disbursed_amount": 1.00499999999999999999e0'
    records_df = read_records(
        make_documents_df(spark, make_raw_document(f"{{{fields_json}{undeclared}}}"))
    )
    expected = [("12345678.0", 'a": 1.50, b', Decimal("1.00"))]
    assert (
        collect_sorted_rows(
            records_df, "loan_number", "borrower", "disbursed_amount_usd"
        )
        == expected
    )


def test_double_overflow_is_quarantined_as_too_large(spark):
    quarantine_df = build_quarantine_rows(
        read_records(
            make_documents_df(spark, make_raw_document('{"disbursed_amount": 1e400}'))
        )
    )
    assert collect_sorted_rows(quarantine_df, "reason", "raw_value") == [
        ("too_large", "1e400")
    ]


def test_rate_envelope_requires_string_base_and_integer_timestamp(spark):
    cases = {
        ('"1.5"', "7"): None,
        ("1.5", "7"): "bad_envelope",
        ("[]", "7"): "bad_envelope",
    }
    cases |= {('"USD"', timestamp): "bad_envelope" for timestamp in ("7.0", '"7"')}
    for (base, timestamp), expected_defect in cases.items():
        data = f'{{"base": {base}, "timestamp": {timestamp}, "rates": {{}}}}'
        text = f'{{"uploaded_at": "2025-01-01 00:00:00", "data": {data}}}'
        parsed_df = parse_rate_envelopes(
            make_documents_df(
                spark, make_rate_document("2025-01-01") | {"jsontext": text}
            )
        )
        assert collect_sorted_rows(parsed_df, "defect") == [(expected_defect,)]
