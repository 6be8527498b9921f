"""Streaming jobs that read the document tables in ``data_dir``, or its landing zone if it is a warehouse.

Each job processes new files, updates its tables under ``warehouse_dir`` and returns the result. With an
``interval`` it runs continuously instead. Without a ``warehouse_dir`` it does a trial run from scratch.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendmart.book import open_book
from lendmart.operators.joins import union_all
from lendmart.plans.feeds import FX_FEED, LOAN_FEEDS
from lendmart.sources.extracts import has_extract, stream_documents
from lendmart.streaming import live_loans, monitors
from lendmart.streaming.raw_loader import LOAD_AUDIT_TABLE, load_raw_documents
from lendmart.streaming.runner import BatchHandler, run_batches
from lendmart.streaming.upserts import upsert_batch
from lendmart.warehouse import Warehouse, is_warehouse

_LOANS, _RATES = "loan_documents", "fx_documents"


def ingest_raw_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load each landed file once into the raw table for its folder, and return the load audit log.

    Reads the warehouse's landing zone and the document tables. The tables are optional if the landing zone exists.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_names = [
        name
        for name in (_LOANS, _RATES)
        if has_extract(spark, data_dir, name) or not warehouse.holds("landing")
    ]
    load_raw_documents(
        warehouse,
        {name: stream_documents(spark, data_dir, name) for name in source_names},
        interval,
    )
    return warehouse.read(LOAD_AUDIT_TABLE)


def stream_loan_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert into both portfolios' staging tables, and return the latest records with their source object keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_batches(
        _documents(spark, data_dir, _LOANS),
        warehouse.stream_folder("loan_upserts"),
        lambda documents, _: upsert_batch(warehouse, LOAN_FEEDS, documents),
        interval,
    )
    return warehouse.staged_records().select(
        "source_system",
        "loan_snapshot_id",
        "loan_number",
        "snapshot_date",
        "uploaded_at",
        "object_key",
        "end_of_period",
        "loan_status",
        "loan_type",
        "borrower",
        "country_code",
        "disbursed_amount_usd",
        "borrowers_obligation_usd",
    )


def stream_fx_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert exchange rates into their staging table, keeping the latest upload for each day."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_batches(
        _documents(spark, data_dir, _RATES),
        warehouse.stream_folder("fx_upserts"),
        lambda documents, _: upsert_batch(warehouse, [FX_FEED], documents),
        interval,
    )
    return warehouse.read(FX_FEED.staging_table).drop("object_key")


def stream_current_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each loan's latest balance, even when statements and corrections arrive out of order."""
    warehouse = Warehouse(spark, warehouse_dir)
    process_batch = partial(live_loans.update_current_loans, warehouse)
    return _maintain_live_table(
        warehouse,
        live_loans.CURRENT_LOANS,
        _documents(spark, data_dir, _LOANS),
        process_batch,
        interval,
    )


def stream_country_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly obligation and undisbursed totals per portfolio and country, applying corrections."""
    warehouse = Warehouse(spark, warehouse_dir)
    process_batch = partial(live_loans.update_country_exposure, warehouse)
    documents = _documents(spark, data_dir, _LOANS)
    return _maintain_live_table(
        warehouse, live_loans.COUNTRY_EXPOSURE, documents, process_batch, interval
    )


def stream_local_currency_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain balances in local currency, revaluing them when a late or corrected rate arrives."""
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(documents: DataFrame, batch_id: int) -> None:
        loan_documents, fx_documents = (
            documents.filter(col("origin") == name) for name in (_LOANS, _RATES)
        )
        live_loans.update_local_balances(
            warehouse,
            open_book(spark, data_dir).countries,
            loan_documents,
            fx_documents,
            batch_id,
        )

    balances = _maintain_live_table(
        warehouse,
        live_loans.LOCAL_BALANCES,
        _stream_all_documents(spark, data_dir),
        process_batch,
        interval,
    )
    return balances.drop("end_of_period")


def stream_fx_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
    threshold: Decimal = monitors.ALERT_CHANGE_THRESHOLD,
) -> DataFrame:
    """Maintain alerts for rate changes above ``threshold``. A correction can update or retract an alert."""
    warehouse = Warehouse(spark, warehouse_dir)
    process_batch = partial(monitors.update_fx_alerts, warehouse, threshold=threshold)
    return _maintain_live_table(
        warehouse,
        monitors.FX_ALERTS,
        _documents(spark, data_dir, _RATES),
        process_batch,
        interval,
    )


def stream_landing_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of total, invalid and late files per source."""
    warehouse = Warehouse(spark, warehouse_dir)
    process_batch = partial(monitors.update_landing_volume, warehouse)
    return _maintain_live_table(
        warehouse,
        monitors.LANDING_VOLUME,
        _stream_all_documents(spark, data_dir),
        process_batch,
        interval,
    )


def _documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a document table, or the corresponding landing zone files if ``data_dir`` is a warehouse."""
    if is_warehouse(spark, data_dir):
        return (
            Warehouse(spark, data_dir)
            .landing_zone()
            .stream()
            .filter(FX_FEED.owns_document() == (name == _RATES))
        )
    return stream_documents(spark, data_dir, name)


def _stream_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loan and FX streams so they share one checkpoint. ``origin`` identifies each file's source table."""
    return union_all(
        _documents(spark, data_dir, name).withColumn("origin", lit(name))
        for name in (_LOANS, _RATES)
    )


def _maintain_live_table(
    warehouse: Warehouse,
    name: str,
    documents: DataFrame,
    process_batch: BatchHandler,
    interval: str | None,
) -> DataFrame:
    run_batches(documents, warehouse.stream_folder(name), process_batch, interval)
    return warehouse.read(f"live.{name}")
