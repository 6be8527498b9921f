"""Test that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lendmart.portfolios import IBRD
from lendmart.session import run_concurrently
from lendmart.sources.extracts import read_extract, stream_documents
from lendmart.storage.scratch import get_scratch_dir
from lendmart.streaming import jobs, live_loans, monitors, raw_loader
from lendmart.streaming.runner import await_all, start_batches
from tests.awkward import make_edge_case_tables
from tests.builders import (
    make_documents_df,
    make_rate_document,
    collect_sorted_rows,
    make_statement,
    fail_after_moves,
    write_extracts,
)
from tests.comparing import assert_matches_definition

STREAMING_JOBS = [
    jobs.ingest_raw_documents,
    jobs.stream_loan_upserts,
    jobs.stream_fx_upserts,
    jobs.stream_current_loans,
    jobs.stream_country_exposure,
    jobs.stream_local_currency_balances,
    jobs.stream_fx_alerts,
    jobs.stream_landing_volume,
]


def report(snapshot_date: str, uploaded_at: str, period: str, **fields) -> dict:
    loan = dict(
        loan_number="A",
        loan_type="FSL",
        end_of_period=period,
        country_code="AA",
        borrowers_obligation_usd=10,
    )
    return make_statement(IBRD, snapshot_date, uploaded_at, loan | fields)


@pytest.fixture(scope="module")
def after_three_runs(spark, tmp_path_factory):
    """Stream shuffled documents over three runs, deleting the second run's checkpoint commits to simulate a crash."""
    data_dir = tmp_path_factory.mktemp("arriving")
    warehouse_dir = tmp_path_factory.mktemp("live")
    tables = make_edge_case_tables(seed=11)
    streaming_inputs = {
        name: tables.pop(name) for name in ("loan_documents", "fx_documents")
    }
    for rows in streaming_inputs.values():
        Random(1).shuffle(rows)
    write_extracts(data_dir, **tables)
    for run_index in range(3):
        write_extracts(
            data_dir,
            **{name: rows[run_index::3] for name, rows in streaming_inputs.items()},
        )
        tasks = [
            lambda job=job: job(spark, str(data_dir), warehouse_dir=str(warehouse_dir))
            for job in STREAMING_JOBS
        ]
        results = run_concurrently(spark, *tasks)
        if run_index == 1:
            for commit_file in list(
                warehouse_dir.glob("streams/*/checkpoint/commits/*1*")
            ):
                commit_file.unlink()
    return str(data_dir), warehouse_dir, dict(zip(STREAMING_JOBS, results))


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_result_is_independent_of_arrival_order(after_three_runs, job):
    data_dir, _, results = after_three_runs
    assert_matches_definition(results[job], job.__name__, data_dir)


def test_each_file_is_ingested_intact_exactly_once(spark, after_three_runs):
    data_dir, warehouse_dir, _ = after_three_runs
    columns = ("object_key", "jsontext")
    table_dirs = [
        *warehouse_dir.glob("raw/*"),
        warehouse_dir / "quarantine" / "landed_files",
    ]
    ingested_rows = [
        row
        for path in table_dirs
        for row in collect_sorted_rows(spark.read.parquet(str(path)), *columns)
    ]
    source_rows = [
        row
        for name in ("loan_documents", "fx_documents")
        for row in set(
            collect_sorted_rows(read_extract(spark, data_dir, name), *columns)
        )
    ]
    assert len(table_dirs) == 4 and sorted(ingested_rows) == sorted(source_rows)


def test_failed_batch_files_are_not_skipped_as_duplicates_on_replay(spark, warehouse):
    document = report("2025-03-10", "2025-03-10", "2025-02-28")
    load_batch = partial(
        raw_loader.load_batch,
        warehouse,
        "statements",
        make_documents_df(spark, document),
    )
    with patch.object(
        raw_loader, "route_documents", side_effect=OSError
    ), pytest.raises(OSError):
        load_batch(0)
    load_batch(0)
    load_batch(1)
    assert collect_sorted_rows(warehouse.read("raw.ibrd_documents"), "object_key") == [
        (document["object_key"],)
    ]


def test_corrections_retract_current_balance(spark, warehouse):
    steps = [
        (report("2025-03-10", "2025-03-10", "2025-02-28"), ["2025-02-28"]),
        (report("2025-02-10", "2025-04-01", "2025-01-31"), ["2025-02-28"]),
        (report("2025-03-10", "2025-04-02", "2024-12-31"), ["2025-01-31"]),
        (
            report("2025-02-10", "2025-04-03", "2025-01-31", loan_type="GURB"),
            ["2024-12-31"],
        ),
        (report("2025-03-10", "2025-04-04", None), []),
    ]
    for batch_id, (document, expected_periods) in enumerate(steps):
        live_loans.update_current_loans(
            warehouse, make_documents_df(spark, document), batch_id
        )
        assert [
            day
            for (day,) in collect_sorted_rows(
                warehouse.read("live.current_loans"), "end_of_period"
            )
        ] == expected_periods


def test_correction_moves_exposure_to_another_month_and_country(spark, warehouse):
    original = report("2025-03-10", "2025-03-10", "2025-02-28")
    correction = report("2025-03-10", "2025-04-01", "2025-01-15", country_code="BB")
    for batch_id, document in enumerate([original, correction, original]):
        live_loans.update_country_exposure(
            warehouse, make_documents_df(spark, document), batch_id
        )
    assert collect_sorted_rows(warehouse.read("live.country_exposure")) == [
        ("2025-01-31", "IBRD", "BB", 1, 10, 0)
    ]


def test_rate_update_revalues_only_affected_months(spark, awkward_dir, warehouse):
    countries_df = read_extract(spark, awkward_dir, "countries")
    table_dir = Path(warehouse.path("live.local_currency_balances"))

    def process_batch(batch_id: int, loans: list, rates: list) -> tuple[list, set]:
        files_before = set(table_dir.glob("*/*.parquet"))
        batch_dfs = make_documents_df(spark, *loans), make_documents_df(spark, *rates)
        live_loans.update_local_balances(warehouse, countries_df, *batch_dfs, batch_id)
        balances = collect_sorted_rows(
            warehouse.read("live.local_currency_balances"), "month", "obligation_local"
        )
        return [amount for _, amount in balances], {
            path.parent.name
            for path in set(table_dir.glob("*/*.parquet")) - files_before
        }

    january = "period=2025-01-01"
    april = "period=2025-04-01"
    loans = [
        report("2025-02-10", "2025-02-10", "2025-01-31"),
        report("2025-05-10", "2025-05-10", "2025-04-30"),
    ]
    retraction = make_rate_document("2025-03-03", "2025-06-01 00:00:00", AAD=None)
    assert process_batch(0, loans, [make_rate_document("2025-03-03", AAD=3)]) == (
        [None, 30],
        {january, april},
    )
    assert process_batch(1, [], [make_rate_document("2024-11-11", AAD=2)]) == (
        [20, 30],
        {january},
    )
    assert process_batch(2, [], [retraction]) == ([20, 20], {april})
    assert process_batch(3, [], [make_rate_document("2025-05-01", AAD=9)]) == (
        [20, 20],
        set(),
    )


def test_late_arriving_rate_retracts_alert(spark, warehouse):
    rate_jump_df = make_documents_df(
        spark,
        make_rate_document("2025-01-01", AAD=100),
        make_rate_document("2025-01-09", AAD=110),
    )
    monitors.update_fx_alerts(warehouse, rate_jump_df, 0)
    assert collect_sorted_rows(
        warehouse.read("live.fx_alerts"), "previous_date", "reported_date"
    ) == [("2025-01-01", "2025-01-09")]
    monitors.update_fx_alerts(
        warehouse,
        make_documents_df(spark, make_rate_document("2025-01-05", AAD=105)),
        1,
    )
    assert collect_sorted_rows(warehouse.read("live.fx_alerts")) == []


def test_query_failure_stops_concurrent_queries(spark, awkward_dir, tmp_path):
    def fail_batch(*_):
        raise OSError("disk full")

    queries = [
        start_batches(
            stream_documents(spark, awkward_dir, "fx_documents"),
            str(tmp_path / name),
            handler,
            "1 second",
        )
        for name, handler in [("healthy", lambda *_: None), ("failing", fail_batch)]
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_stream_reads_new_files_from_warehouse_landing_zone(
    spark, awkward_dir, warehouse
):
    warehouse.publish("raw.countries", read_extract(spark, awkward_dir, "countries"))
    steps = [
        (report("2025-02-10", "2025-02-10", "2025-01-31"), None),
        (make_rate_document("2025-01-30", AAD=2), 20),
    ]
    for document, expected_balance in steps:
        warehouse.landing_zone().put(make_documents_df(spark, document))
        balances_df = jobs.stream_local_currency_balances(
            spark, warehouse.root, warehouse_dir=warehouse.root
        )
        assert collect_sorted_rows(balances_df, "obligation_local") == [
            (expected_balance,)
        ]


@pytest.mark.parametrize("is_journalled", [True, False])
def test_missing_partition_is_restored_after_interruption(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch, is_journalled
):
    update_balances = partial(
        live_loans.update_local_balances,
        warehouse,
        read_extract(spark, awkward_dir, "countries"),
    )
    loans = [
        report("2025-02-10", "2025-02-10", "2025-01-31"),
        report("2025-05-10", "2025-05-10", "2025-04-30"),
    ]
    update_balances(make_documents_df(spark, *loans), make_documents_df(spark), 0)
    january_dir = Path(
        warehouse.path("live.local_currency_balances"), "period=2025-01-01"
    )
    rates_only_batch = make_documents_df(spark), make_documents_df(
        spark, make_rate_document("2024-11-11", AAD=2)
    )
    if is_journalled:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            fail_after_moves(patch, 1, within=january_dir.name)
            update_balances(*rates_only_batch, 1)
    else:
        january_dir.rename(tmp_path / "lost")
    assert not january_dir.exists()
    update_balances(*rates_only_batch, 1)
    balances_df = warehouse.read("live.local_currency_balances")
    assert collect_sorted_rows(balances_df, "month", "obligation_local") == [
        ("2025-01-31", 20),
        ("2025-04-30", 20),
    ]


@pytest.mark.parametrize(
    "name",
    [live_loans.CURRENT_LOANS, live_loans.COUNTRY_EXPOSURE, live_loans.LOCAL_BALANCES],
)
def test_single_record_batch_rewrites_few_files_and_cleans_up_scratch_dirs(
    spark, awkward_dir, warehouse, name
):
    def process_batch(batch_id: int, *documents: dict) -> set[Path]:
        input_dfs = [make_documents_df(spark, *documents)]
        if name == live_loans.LOCAL_BALANCES:
            input_dfs = [
                read_extract(spark, awkward_dir, "countries"),
                *input_dfs,
                make_documents_df(spark),
            ]
        getattr(live_loans, "update_" + name.replace("_currency", ""))(
            warehouse, *input_dfs, batch_id
        )
        return {
            path
            for path in Path(warehouse.root).rglob("*.parquet")
            if "_replaced" not in path.parts
        }

    def make_monthly_statement(day: str) -> dict:
        loans = [
            dict(loan_number=loan_number, loan_type="FSL", end_of_period=day)
            for loan_number in "ABCDEFG"
        ]
        return make_statement(IBRD, day, day, *loans)

    files_before = process_batch(
        0, *(make_monthly_statement(f"2024-{month:02}-28") for month in range(1, 13))
    )
    scratch_paths_before = set(Path(get_scratch_dir(spark)).iterdir())
    files_after = process_batch(1, report("2024-12-28", "2025-01-05", "2024-12-28"))
    assert (
        len(files_before - files_after) <= 2
        and len(files_after - files_before) <= 3
        and len(files_before) >= 14
    )
    assert set(Path(get_scratch_dir(spark)).iterdir()) == scratch_paths_before


def test_replayed_batch_does_not_double_count_exposure(spark, warehouse):
    first = report("2025-03-10", "2025-03-10", "2025-02-28")
    second = report("2025-03-11", "2025-03-11", "2025-02-28", loan_number="B")
    for batch_id, document in [(0, first), (1, second), (1, second)]:
        live_loans.update_country_exposure(
            warehouse, make_documents_df(spark, document), batch_id
        )
    assert collect_sorted_rows(warehouse.read("live.country_exposure")) == [
        ("2025-02-28", "IBRD", "AA", 2, 20, 0)
    ]
