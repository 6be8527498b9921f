import pytest
from pyspark.sql.functions import lit

from lendmart.book import open_book
from lendmart.models import marts
from lendmart.models.history import is_loan
from lendmart.plans import jobs, staging
from lendmart.plans.build import BUILT_TABLES, control_totals
from lendmart.portfolios import IBRD
from lendmart.quality import keys
from lendmart.reports import jobs as reports
from lendmart.streaming.jobs import ingest_raw_documents
from lendmart.warehouse import Warehouse
from lendmart.warehouse.catalog import register_tables
from lendmart.warehouse.layout import TABLES
from tests.builders import (
    DEFINED_OPTIONS,
    make_rate_document,
    collect_sorted_rows,
    make_statement,
    write_extracts,
)
from tests.comparing import assert_matches_definition


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    jobs.warehouse_full_build(
        spark, awkward_dir, warehouse_dir=warehouse.root, register=True
    )
    return warehouse


def test_dim_date_matches_sql_definition(spark, empty_dir):
    assert_matches_definition(marts.dim_date(spark), "dim_date", empty_dir)


def test_parquet_files_match_declared_schemas(spark, built):
    for table_name in BUILT_TABLES:
        assert spark.read.parquet(built.path(table_name)).drop("period").dtypes == list(
            TABLES[table_name].columns.items()
        )


def test_star_schema_sql_joins_preserve_fact_row_count(spark, built):
    join_sql = "marts.fact_loan_balances JOIN marts.dim_borrowers USING (borrower_id) JOIN marts.dim_loans USING (loan_id)"
    assert (
        spark.sql(f"SELECT 1 FROM {join_sql}").count()
        == built.read("marts.fact_loan_balances").count()
        > 0
    )
    assert (
        spark.table("staging.ida_snapshots").count()
        == built.read("staging.ida_snapshots").count()
        > 0
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("marts.fact_loan_balances")
    )


def test_catalog_rejects_table_name_registered_to_another_warehouse(
    spark, built, warehouse
):
    warehouse.publish("marts.dim_date", marts.dim_date(spark))
    with pytest.raises(ValueError, match="marts.dim_date already stands for"):
        register_tables(warehouse)
    assert register_tables(warehouse, "trial_") == ["trial_marts.dim_date"]


def test_reports_run_on_a_built_warehouse(spark, awkward_dir, built):
    local_balances_df = reports.local_currency_balances(spark, built.root).drop(
        "end_of_period"
    )
    assert_matches_definition(
        local_balances_df, "stream_local_currency_balances", awkward_dir
    )


def test_failed_step_blocks_only_downstream_steps(spark, awkward_dir, built, warehouse):
    with pytest.raises(staging.UnparseableValueError):
        jobs.warehouse_full_build(
            spark, awkward_dir, warehouse_dir=warehouse.root, strict=True
        )
    assert list(filter(warehouse.holds, BUILT_TABLES)) == [
        "raw.countries",
        "raw.economies",
        "marts.dim_countries",
        "marts.dim_date",
    ]
    totals_df = jobs.warehouse_full_build(
        spark, awkward_dir, warehouse_dir=warehouse.root
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(control_totals(built))


def test_incremental_build_from_raw_tables_updates_is_current(
    spark, tmp_path, warehouse
):
    def ingest_and_build(period: str, snapshot_date: str) -> list[tuple]:
        statement = make_statement(
            IBRD,
            snapshot_date,
            snapshot_date,
            dict(loan_number="A", loan_type="FSL", end_of_period=period),
        )
        data_dir = write_extracts(
            tmp_path,
            loan_documents=[statement],
            fx_documents=[make_rate_document(period, AAD=2)],
        )
        ingest_raw_documents(spark, data_dir, warehouse_dir=warehouse.root)
        facts_df = jobs.warehouse_incremental_build(
            spark, data_dir, warehouse_dir=warehouse.root, from_raw_tables=True
        )
        return collect_sorted_rows(facts_df, "balance_date", "is_current")

    assert ingest_and_build("2025-01-31", "2025-02-10") == [("2025-01-31", True)]
    assert ingest_and_build("2025-02-28", "2025-03-10") == [
        ("2025-01-31", False),
        ("2025-02-28", True),
    ]
    assert warehouse.read("marts.fact_fx_rates").count() == 2


def test_loan_files_to_balances_is_idempotent(spark, awkward_dir, warehouse):
    options = DEFINED_OPTIONS["loan_files_to_balances"]
    for _ in range(2):
        facts_df = jobs.loan_files_to_balances(
            spark, awkward_dir, warehouse_dir=warehouse.root, **options
        )
    assert_matches_definition(facts_df, "loan_files_to_balances", awkward_dir)
    object_keys = collect_sorted_rows(
        warehouse.read("raw.ibrd_documents"), "object_key"
    )
    assert len(object_keys) == len(set(object_keys))


def test_marts_read_published_loan_history(spark, awkward_dir, warehouse):
    options = dict(excluded_ibrd_types=["FSL"], excluded_ida_types=[])
    history_df = jobs.loan_history(
        spark, awkward_dir, warehouse_dir=warehouse.root, **options
    )
    loan_types = set(collect_sorted_rows(history_df, "source_system", "loan_type"))
    assert {("IBRD", "GURB"), ("IDA", "IDAG")} <= loan_types
    assert not {("IBRD", "FSL"), ("IBRD", None), ("IDA", None)} & loan_types
    facts_df = jobs.fact_loan_balances(spark, warehouse.root)
    assert collect_sorted_rows(facts_df, "loan_date_id") == collect_sorted_rows(
        history_df, "loan_snapshot_id"
    )


def test_refuses_to_overwrite_unmanaged_directory(spark, awkward_dir, tmp_path):
    unmanaged_dir = tmp_path / "marts" / "dim_loans"
    unmanaged_dir.mkdir(parents=True)
    with pytest.raises(FileExistsError):
        jobs.dim_loans(spark, awkward_dir, warehouse_dir=str(tmp_path))
    assert set(tmp_path.rglob("*")) == {unmanaged_dir, unmanaged_dir.parent}


def test_report_on_unbuilt_warehouse_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="no staging.loan_history yet"):
        reports.disbursement_trend(spark, warehouse.root)


def test_single_month_report_scans_one_partition(spark, built):
    month = built.table("staging.loan_history").periods()[-1]
    input_files = open_book(spark, built.root).balances_of(month).inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {f"period={month}"}


def test_partitioning_preserves_facts_with_null_dates(built):
    null_date_count = (
        built.staged_records().filter(is_loan()).filter("end_of_period IS NULL").count()
    )
    assert (
        built.read("marts.fact_loan_balances").filter("balance_date IS NULL").count()
        == null_date_count
        > 0
    )


def test_borrower_positions_reads_only_stored_marts(spark, built):
    input_files = reports.borrower_positions(spark, built.root).inputFiles()
    assert input_files and all(f"{built.root}/marts/" in path for path in input_files)


def test_key_checks_detect_orphan_and_duplicate_keys(spark, built):
    def get_failed_checks(star_schema: marts.StarSchema) -> list[tuple]:
        checks_df = keys.summarize_key_checks(keys.check_key_constraints(star_schema))
        return collect_sorted_rows(
            checks_df.filter("status = 'fail'"),
            "table_name",
            "column_name",
            "check_name",
            "failed_count",
        )

    star_schema = open_book(spark, built.root).star
    invalid_loan_df = (
        star_schema.dim_loans.orderBy("loan_id")
        .limit(1)
        .withColumn("borrower_id", lit("nobody"))
    )
    assert get_failed_checks(star_schema) == []
    assert get_failed_checks(
        star_schema._replace(dim_loans=star_schema.dim_loans.union(invalid_loan_df))
    ) == [
        ("dim_loans", "borrower_id", "relationship", 1),
        ("dim_loans", "loan_id", "unique", 2),
    ]
