"""Jobs that land, stage and model the data.

Each job reads the extracts in ``data_dir``, writes under ``warehouse_dir`` and returns the data it wrote. Without a
``warehouse_dir``, it does a dry run against a new scratch warehouse in shared storage.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmart import defaults
from lendmart.book import StagedLoanBook, open_book
from lendmart.functions.dates import utc_literal, utc_now
from lendmart.models import attributes, countries, history, marts
from lendmart.plans import build, gates, landing, staging, withdrawal
from lendmart.plans.feeds import (
    FEED_BY_PORTFOLIO,
    FX_FEED,
    IBRD_FEED,
    IDA_FEED,
    LOAN_FEEDS,
    Feed,
)
from lendmart.portfolios import IBRD, IDA, PORTFOLIOS, Portfolio
from lendmart.quality.expectations import ExpectationFailed
from lendmart.session import run_concurrently
from lendmart.sources.extracts import (
    has_extract,
    read_documents,
    read_extract,
    stream_documents,
)
from lendmart.sources.lists import (
    COUNTRIES,
    ECONOMIES,
    load_reference_list,
    write_reference_csv,
)
from lendmart.streaming.raw_loader import load_raw_documents
from lendmart.warehouse import Warehouse
from lendmart.warehouse.catalog import register_tables
from lendmart.warehouse.layout import LINEAGE_COLUMNS


def land_loan_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    file_names: Sequence[str] | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Wrap downloaded statement files (all, or ``file_names``) and land each once in its portfolio's folder.

    Their upload date is set to ``run_day``, which defaults to today in UTC.
    """
    loan_files = read_documents(spark, data_dir, "loan_files")
    if file_names is not None:
        loan_files = loan_files.filter(col("file_name").isin(*file_names))
    has_archive = has_extract(spark, data_dir, "loan_documents")
    archive = read_extract(spark, data_dir, "loan_documents") if has_archive else None
    run_day = run_day or utc_now().date()
    return landing.land_statement_files(
        Warehouse(spark, warehouse_dir), loan_files, run_day, archive
    )


def land_fx_responses(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Timestamp the rate provider's valid responses and land them in daily folders."""
    responses = read_documents(spark, data_dir, "fx_responses")
    return landing.land_rate_responses(Warehouse(spark, warehouse_dir), responses)


def stage_ibrd_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild IBRD staging from all its documents: one typed row per loan and snapshot."""
    return _stage_feed(
        Warehouse(spark, warehouse_dir), IBRD_FEED, data_dir, "loan_documents", strict
    )


def stage_ida_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild IDA staging from all its documents: one typed row per credit and snapshot."""
    return _stage_feed(
        Warehouse(spark, warehouse_dir), IDA_FEED, data_dir, "loan_documents", strict
    )


def stage_fx_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild FX staging from all rate documents: one row per base currency, quote currency and day."""
    return _stage_feed(
        Warehouse(spark, warehouse_dir), FX_FEED, data_dir, "fx_documents", strict
    )


def merge_ibrd_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the last 30 days of IBRD uploads into staging, first backfilling the table if it doesn't exist."""
    return _merge_snapshots(
        Warehouse(spark, warehouse_dir), IBRD, data_dir, full_refresh
    )


def merge_ida_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the last 30 days of IDA uploads into staging, first backfilling the table if it doesn't exist."""
    return _merge_snapshots(
        Warehouse(spark, warehouse_dir), IDA, data_dir, full_refresh
    )


def merge_fx_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cut_over: datetime = defaults.CUTOVER_TIME,
) -> DataFrame:
    """Upsert the last 3 days of FX uploads into staging, seeding a new table with documents landed before cutover."""
    warehouse = Warehouse(spark, warehouse_dir)
    documents = read_documents(spark, data_dir, "fx_documents")
    if not warehouse.table(FX_FEED.staging_table).exists():
        staging.load_increment(
            warehouse,
            FX_FEED,
            documents.filter(col("landed_at") < utc_literal(cut_over)),
        )
    staging.load_increment(warehouse, FX_FEED, documents)
    return _read_staging(warehouse, FX_FEED)


def build_country_list(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Derive the country list from the country service and the ISO registries, and write it to a new CSV folder."""
    warehouse = Warehouse(spark, warehouse_dir)
    read = partial(read_extract, spark, data_dir)
    entries = countries.parse_page_entries(read("country_pages"))
    registry = read("iso_countries")
    country_list = countries.country_list(
        entries, registry, read("iso_currencies"), read("currency_overrides")
    )
    skipped = countries.find_unregistered_entries(entries, registry)
    run_concurrently(
        spark,
        lambda: write_reference_csv(
            country_list, csv_dir or warehouse.new_export("countries"), COUNTRIES
        ),
        lambda: warehouse.publish("audit.skipped_country_entries", skipped),
    )
    return country_list


def loan_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    excluded_ibrd_types: Sequence[str] = IBRD.excluded_types,
    excluded_ida_types: Sequence[str] = IDA.excluded_types,
) -> DataFrame:
    """Publish both portfolios' loans as ``staging.loan_history``, each row with the days on which it holds."""
    is_loan = history.is_loan(
        {IBRD.name: excluded_ibrd_types, IDA.name: excluded_ida_types}
    )
    df = open_book(spark, data_dir).history_to_store(is_loan)
    return _publish(df, "staging.loan_history", warehouse_dir, laid_out=True).drop(
        "snapshot_date"
    )


def dim_borrowers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    per_snapshot: bool = False,
) -> DataFrame:
    """Build the borrower dimension: one row per name and country, or optionally per loan snapshot."""
    df = marts.dim_borrowers(open_book(spark, data_dir).loan_rows, per_snapshot)
    return _publish(
        df,
        "marts.dim_borrowers_per_snapshot" if per_snapshot else "marts.dim_borrowers",
        warehouse_dir,
    )


def dim_borrowers_per_snapshot(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the borrower dimension with a row for every loan in every snapshot."""
    return dim_borrowers(
        spark, data_dir, warehouse_dir=warehouse_dir, per_snapshot=True
    )


def dim_loans(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the loan dimension from each loan's latest row."""
    return _publish(
        marts.dim_loans(open_book(spark, data_dir).loan_rows),
        "marts.dim_loans",
        warehouse_dir,
    )


def dim_loans_per_snapshot(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the loan dimension with each loan's terms in every snapshot."""
    df = marts.dim_loans(open_book(spark, data_dir).loan_rows, per_snapshot=True)
    return _publish(df, "marts.dim_loans_per_snapshot", warehouse_dir)


def loan_product_attributes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive each loan's product line, interest rate type and fiscal year of approval."""
    df = attributes.derive_loan_attributes(open_book(spark, data_dir).loan_rows)
    return _publish(df, "marts.loan_attributes", warehouse_dir)


def borrower_types(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each borrower as central or local government, public agency, financial institution or company."""
    df = attributes.classify_borrowers(
        marts.dim_borrowers(open_book(spark, data_dir).loan_rows)
    )
    return _publish(df, "marts.borrower_types", warehouse_dir)


def dim_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    countries_csv: str | None = None,
) -> DataFrame:
    """Load the country list, from CSV if a file is given, and build the country dimension."""
    country_list = load_reference_list(spark, COUNTRIES, data_dir, countries_csv)
    return build.build_countries(Warehouse(spark, warehouse_dir), country_list)


def fact_loan_balances(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the loan balance fact table, with foreign keys to loans, borrowers and countries."""
    df = open_book(spark, data_dir).facts_to_store()
    return _publish(df, "marts.fact_loan_balances", warehouse_dir, laid_out=True)


def fact_fx_rates(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily exchange rate fact table."""
    return _publish(
        marts.fact_fx_rates(open_book(spark, data_dir).quotes),
        "marts.fact_fx_rates",
        warehouse_dir,
    )


def monthly_fx_by_country(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each country's monthly mean and closing exchange rate."""
    book = open_book(spark, data_dir)
    df = marts.monthly_fx_by_country(book.rates, book.countries)
    return _publish(df, "marts.monthly_fx_by_country", warehouse_dir)


def warehouse_full_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    countries_csv: str | None = None,
    economies_csv: str | None = None,
    from_raw_tables: bool = False,
    strict: bool = False,
    register: bool = False,
) -> DataFrame:
    """Fully rebuild every table from the documents and reference lists, and return row counts and control totals.

    With ``from_raw_tables``, documents are read from the warehouse tables populated by the raw loader.
    With ``register``, the tables are also registered in the session catalog under the raw, staging and marts schemas.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = (
        StagedLoanBook(warehouse) if from_raw_tables else open_book(spark, data_dir)
    )
    build.build_warehouse(
        warehouse,
        source.loan_documents,
        source.fx_documents,
        load_reference_list(spark, COUNTRIES, data_dir, countries_csv),
        load_reference_list(spark, ECONOMIES, data_dir, economies_csv),
        full_refresh=True,
        strict=strict,
    )
    if register:
        register_tables(warehouse)
    return build.control_totals(warehouse)


def gated_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    tolerated_share: float = 0.05,
    check_time: datetime | None = None,
    countries_csv: str | None = None,
    economies_csv: str | None = None,
    from_raw_tables: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Validate the raw documents, build all tables, check the new marts' keys, and publish only if no gate blocks.

    Returns the gate results for all of the warehouse's runs. Freshness is evaluated at ``check_time``, which defaults
    to the current UTC time. With ``strict``, a blocked run raises ``ExpectationFailed``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = gates.build_with_quality_gates(
        warehouse,
        StagedLoanBook(warehouse) if from_raw_tables else open_book(spark, data_dir),
        load_reference_list(spark, COUNTRIES, data_dir, countries_csv),
        load_reference_list(spark, ECONOMIES, data_dir, economies_csv),
        tolerated_share,
        check_time or utc_now(),
    )
    if strict and not run.is_published:
        raise ExpectationFailed(
            f"The gate '{run.blocked_by}' blocked run {run.number}; see {gates.FAILURES}."
        )
    return warehouse.read(gates.RESULTS)


def warehouse_incremental_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    countries_csv: str | None = None,
    from_raw_tables: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the routine build: merge recent documents into staging, rebuild the marts and return the balance facts.

    With ``from_raw_tables``, documents are read from the warehouse tables populated by the raw loader.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = (
        StagedLoanBook(warehouse) if from_raw_tables else open_book(spark, data_dir)
    )
    country_list = load_reference_list(spark, COUNTRIES, data_dir, countries_csv)
    run_concurrently(
        spark,
        *(
            partial(_backfill, warehouse, portfolio, data_dir)
            for portfolio in PORTFOLIOS
        ),
    )
    build.build_warehouse(
        warehouse,
        source.loan_documents,
        source.fx_documents,
        country_list,
        strict=strict,
    )
    return warehouse.read("marts.fact_loan_balances")


def loan_files_to_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Land the downloaded files, load and stage all stored documents, and build the balance facts."""
    warehouse = Warehouse(spark, warehouse_dir)
    land_loan_files(spark, data_dir, warehouse_dir=warehouse.root, run_day=run_day)
    load_raw_documents(
        warehouse,
        {"loan_documents": stream_documents(spark, data_dir, "loan_documents")},
    )
    run_concurrently(
        spark,
        *(
            partial(
                staging.load_in_full, warehouse, feed, warehouse.read(feed.raw_table)
            )
            for feed in LOAN_FEEDS
        ),
    )
    build.build_loan_marts(warehouse)
    return warehouse.read("marts.fact_loan_balances")


def withdraw_loan_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date,
    last_day: date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Roll back statements uploaded in a date range from staging and the marts, and return the changed records.

    Missing staging tables are fully loaded first, so a dry run previews the effect of the rollback.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    documents = open_book(spark, data_dir).loan_documents
    if unstaged_feeds := [
        feed for feed in LOAN_FEEDS if not warehouse.table(feed.staging_table).exists()
    ]:
        run_concurrently(
            spark,
            *(
                partial(staging.load_in_full, warehouse, feed, documents)
                for feed in unstaged_feeds
            ),
        )
        build.build_loan_marts(warehouse)
    backfill_records = {
        portfolio: read_extract(spark, data_dir, portfolio.extract)
        for portfolio, feed in FEED_BY_PORTFOLIO.items()
        if staging.is_backfilled(warehouse, feed)
    }
    return withdrawal.withdraw_uploads(
        warehouse, documents, first_day, last_day, backfill_records
    )


def _publish(
    df: DataFrame, table: str, warehouse_dir: str | None, laid_out: bool = False
) -> DataFrame:
    return Warehouse(df.sparkSession, warehouse_dir).publish(
        table, df, laid_out=laid_out
    )


def _read_staging(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.read(feed.staging_table).drop(*LINEAGE_COLUMNS)


def _stage_feed(
    warehouse: Warehouse, feed: Feed, data_dir: str, extract: str, strict: bool = False
) -> DataFrame:
    staging.load_in_full(
        warehouse, feed, read_documents(warehouse.spark, data_dir, extract), strict
    )
    return _read_staging(warehouse, feed)


def _backfill(warehouse: Warehouse, portfolio: Portfolio, data_dir: str) -> None:
    """Initialize a missing staging table from the portfolio's historical extract, if there is one."""
    is_new = not warehouse.table(FEED_BY_PORTFOLIO[portfolio].staging_table).exists()
    if is_new and has_extract(warehouse.spark, data_dir, portfolio.extract):
        staging.backfill(
            warehouse,
            portfolio,
            read_extract(warehouse.spark, data_dir, portfolio.extract),
        )


def _merge_snapshots(
    warehouse: Warehouse, portfolio: Portfolio, data_dir: str, full_refresh: bool
) -> DataFrame:
    feed = FEED_BY_PORTFOLIO[portfolio]
    if full_refresh:
        return _stage_feed(warehouse, feed, data_dir, "loan_documents")
    _backfill(warehouse, portfolio, data_dir)
    staging.load_increment(
        warehouse, feed, read_documents(warehouse.spark, data_dir, "loan_documents")
    )
    return _read_staging(warehouse, feed)
