from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from lendmart.book import LoanBook
from lendmart.models import marts
from lendmart.plans import gates, jobs
from lendmart.plans.build import BUILT_TABLES
from lendmart.plans.feeds import FX_FEED
from lendmart.portfolios import IBRD
from lendmart.quality.expectations import ExpectationFailed
from lendmart.sources.extracts import read_extract
from tests.builders import (
    with_read_counter,
    make_rate_document,
    collect_sorted_rows,
    make_statement,
    write_extracts,
)


def make_daily_statement(day: str, *disbursed_amounts: int) -> dict:
    loan = dict(
        loan_type="FSL",
        country_code="AA",
        end_of_period=day,
        original_principal_amount_usd=100,
    )
    loans = (
        loan | dict(loan_number=str(number), disbursed_amount_usd=amount)
        for number, amount in enumerate(disbursed_amounts)
    )
    return make_statement(IBRD, day, day, *loans)


def test_run_publishes_only_when_no_gate_blocks(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_build(max_failure_rate: float, **options) -> None:
        options |= dict(
            warehouse_dir=warehouse.root,
            tolerated_share=max_failure_rate,
            check_time=datetime(2025, 2, 1),
        )
        jobs.gated_warehouse_build(spark, str(tmp_path), **options)

    def list_published_files() -> list[list[str]]:
        return [sorted(warehouse.read(name).inputFiles()) for name in BUILT_TABLES]

    statements = [make_daily_statement("2025-01-31", 10, 20, 100, 101)]
    rates = [make_rate_document("2025-01-31", AAD=2, BBD=None)]
    write_extracts(
        tmp_path,
        loan_documents=statements,
        fx_documents=rates,
        countries=[dict(iso2_code="AA")],
    )
    with pytest.raises(ExpectationFailed, match="'loans' blocked run 1"):
        run_build(0.24, strict=True)
    assert not any(map(warehouse.holds, BUILT_TABLES))
    run_build(0.25)
    files_before = list_published_files()

    write_extracts(tmp_path, loan_documents=[make_daily_statement("2025-01-15", 5)])
    original_dim_loans = marts.dim_loans
    monkeypatch.setattr(
        marts,
        "dim_loans",
        lambda df: original_dim_loans(df).withColumn("borrower_id", lit("nobody")),
    )
    run_build(0.25)

    assert list_published_files() == files_before
    assert collect_sorted_rows(warehouse.read(gates.RESULTS)) == [
        (1, "freshness", 2, 1, "warn", None),
        (1, "keys", None, None, "skipped", None),
        (1, "loans", 4, 1, "block", None),
        (1, "rates", None, None, "skipped", None),
        (2, "freshness", 2, 1, "warn", 4),
        (2, "keys", 18, 0, "pass", 4),
        (2, "loans", 4, 1, "warn", 4),
        (2, "rates", 1, 0, "pass", 4),
        (3, "freshness", 2, 1, "warn", 4),
        (3, "keys", 18, 1, "block", 4),
        (3, "loans", 5, 1, "warn", 4),
        (3, "rates", 1, 0, "pass", 4),
    ]
    assert collect_sorted_rows(
        warehouse.read(gates.FAILURES).filter("run = 3"), "subject", "reason"
    ) == [
        ("IDA", "silent for too long"),
        ("dim_loans borrower_id nobody", "relationship"),
        (
            f"{statements[0]['object_key']} record 3",
            "disbursed 1.00 beyond the principal",
        ),
    ]


def test_run_reads_inputs_once_and_counts_edge_case_documents_correctly(
    spark, tmp_path, warehouse
):
    statement = make_daily_statement("2025-01-31", 10, 101, None)
    rate_document = make_rate_document("2025-01-31", AAD=2, BBD=-1, CCD="n/a")
    # The documents with a null key, an unexpected key prefix or truncated JSON are synthetic.
    edge_cases = [
        make_rate_document("2025-01-30", AAD=3) | {"object_key": None},
        make_rate_document("2025-01-29", AAD=4)
        | {"object_key": "elsewhere/rates.json"},
        make_rate_document("2025-01-28") | {"jsontext": '{"data": {'},
        make_rate_document("2025-01-27") | {"jsontext": None},
        make_rate_document("2025-01-26"),
    ]
    data_dir = write_extracts(
        tmp_path,
        loan_documents=[statement, statement],
        fx_documents=[rate_document, rate_document, *edge_cases],
    )
    source = LoanBook(spark, data_dir)
    source.loan_documents, landed_at_reads = with_read_counter(
        source.loan_documents, "landed_at"
    )
    source.fx_documents, fx_json_reads = with_read_counter(
        source.fx_documents, "jsontext"
    )
    reference_dfs = source.countries, read_extract(spark, data_dir, "economies")

    assert gates.build_with_quality_gates(
        warehouse, source, *reference_dfs, 0.5, datetime(2025, 2, 1)
    ).is_published
    assert collect_sorted_rows(warehouse.read(gates.RESULTS).drop("run")) == [
        ("freshness", 2, 1, "warn", 3),
        ("keys", 18, 0, "pass", 3),
        ("loans", 2, 1, "warn", 3),
        ("rates", 3, 1, "warn", 3),
    ]
    assert collect_sorted_rows(
        warehouse.read(gates.FAILURES).filter("gate = 'rates'"), "reason"
    ) == [("not_positive",)]
    assert collect_sorted_rows(
        warehouse.read(FX_FEED.staging_table), "quote_currency", "fx_rate"
    ) == [("AAD", 2), ("BBD", -1)]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(FX_FEED.quarantine_table), "reason"
    )
    assert quarantined_rows == [("bad_number",), ("invalid_json",), ("invalid_json",)]
    assert (landed_at_reads.value, fx_json_reads.value) == (2, 7)
