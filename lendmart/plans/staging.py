"""Full and incremental loads of a feed's documents into its staging table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from lendmart.functions.dates import utc_literal
from lendmart.models.records import (
    from_source_columns,
    resolve_corrections_by_month,
    to_staging_columns,
)
from lendmart.operators.joins import broadcast_if_small
from lendmart.plans.feeds import (
    FEED_BY_PORTFOLIO,
    FX_FEED,
    Feed,
    feed_name,
    build_quarantine_rows,
)
from lendmart.portfolios import Portfolio
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.warehouse import Warehouse
from lendmart.warehouse.layout import LINEAGE_COLUMNS

WITHDRAWN_DOCUMENTS_TABLE = "audit.withdrawn_documents"


class UnparseableValueError(ValueError):
    """Raised when a strict load finds a value that cannot be parsed as its declared type."""


def filter_loadable_documents(
    warehouse: Warehouse, feed: Feed, documents: DataFrame
) -> DataFrame:
    """Return the documents in the feed's folder that have not been withdrawn."""
    feed_documents = documents.filter(feed.owns_document())
    if not warehouse.holds(WITHDRAWN_DOCUMENTS_TABLE):
        return feed_documents
    withdrawn_keys = warehouse.read(WITHDRAWN_DOCUMENTS_TABLE).select("object_key")
    return feed_documents.join(
        broadcast_if_small(withdrawn_keys, withdrawn_keys.count()),
        "object_key",
        "left_anti",
    )


def load_in_full(
    warehouse: Warehouse, feed: Feed, documents: DataFrame, strict: bool = False
) -> None:
    """Parse the documents and overwrite the feed's staging and quarantine tables.

    With ``strict``, an unparseable value fails the load before anything is written.
    """
    with cached(
        feed.parse(filter_loadable_documents(warehouse, feed, documents))
    ) as parsed_df:
        load_parsed(warehouse, feed, parsed_df, strict)


def load_parsed(
    warehouse: Warehouse, feed: Feed, parsed_df: DataFrame, strict: bool = False
) -> None:
    """Run a full load from the parsed and cached output of ``filter_loadable_documents``. See ``load_in_full``."""
    if strict:
        _raise_on_unparseable(parsed_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(feed.staging_table).replace(feed.stage(parsed_df)),
        lambda: warehouse.table(feed.quarantine_table).replace(
            build_quarantine_rows(parsed_df)
        ),
    )


def load_increment(
    warehouse: Warehouse, feed: Feed, documents: DataFrame, strict: bool = False
) -> None:
    """Upsert the documents uploaded within the lookback window, or all of them if the table is missing or empty.

    An incoming row replaces the existing row with the same key, regardless of upload order. Nothing is deleted.
    Rows already loaded from the same document are skipped, so a run with no new data rewrites nothing.
    """
    target = warehouse.table(feed.staging_table)
    target.recover()
    existing_df = target.read()
    cutoff = lookback_start(existing_df, feed) if target.exists() else None
    documents = filter_loadable_documents(warehouse, feed, documents)
    if cutoff:
        documents = _filter_uploaded_after(documents, feed, cutoff)

    with cached(feed.parse(documents)) as parsed_df:
        if strict:
            _raise_on_unparseable(parsed_df)
        # Quarantine rejected rows first: the upsert advances the lookback window, so a rerun might miss them.
        warehouse.table(feed.quarantine_table).add_missing(
            build_quarantine_rows(parsed_df)
        )
        incoming_df = feed.stage(parsed_df)
        if cutoff:
            recent_df = existing_df.filter(
                col("uploaded_at") > utc_literal(cutoff).cast(feed.stamp_type)
            )
            incoming_df = incoming_df.join(
                recent_df, [feed.key, *feed.precedence], "left_anti"
            )
        target.upsert(incoming_df, feed.key)


def backfill(warehouse: Warehouse, portfolio: Portfolio, records: DataFrame) -> None:
    """Overwrite a portfolio's staging table with its typed historical records."""
    warehouse.table(FEED_BY_PORTFOLIO[portfolio].staging_table).replace(
        build_backfill_rows(portfolio, records), laid_out=True
    )


def is_backfilled(warehouse: Warehouse, feed: Feed) -> bool:
    """Return whether the feed's staging table contains rows backfilled from typed records."""
    table = warehouse.table(feed.staging_table)
    table.recover()
    return not table.read().filter("object_key IS NULL").isEmpty()


def build_backfill_rows(portfolio: Portfolio, records: DataFrame) -> DataFrame:
    """Convert typed records to staging rows partitioned by month. They have no source document, so lineage is null."""
    resolved_df = to_staging_columns(
        resolve_corrections_by_month(from_source_columns(records, portfolio)), portfolio
    )
    null_lineage = {
        name: lit(None).cast(data_type) for name, data_type in LINEAGE_COLUMNS.items()
    }
    return resolved_df.withColumns(null_lineage)


def quarantine_unrouted(
    warehouse: Warehouse, documents: DataFrame, feeds: Sequence[Feed]
) -> None:
    """Quarantine the documents that match none of the feeds. Only their object keys are read.

    Statements and rates are loaded concurrently, so each has its own quarantine table.
    """
    table_name = (
        "quarantine.unrouted_rates"
        if FX_FEED in feeds
        else "quarantine.unrouted_statements"
    )
    unrouted_keys = (
        documents.filter(feed_name(feeds).isNull()).select("object_key").distinct()
    )
    warehouse.table(table_name).add_missing(unrouted_keys)


def lookback_start(staged_df: DataFrame, feed: Feed) -> date | None:
    """Return the latest staged upload time minus the feed's lookback, or None if there are no rows."""
    (latest_upload,) = staged_df.agg(F.max("uploaded_at")).first()
    return latest_upload and latest_upload - feed.lookback


def _filter_uploaded_after(documents: DataFrame, feed: Feed, cutoff: date) -> DataFrame:
    """Keep documents uploaded after ``cutoff``, plus those with no valid upload time so they can be quarantined.

    Raw tables store the upload time as a column, which lets Spark skip old files using Parquet statistics.
    """
    if "stamped_at" in documents.columns:
        return documents.filter(
            isnull("stamped_at") | (col("stamped_at") > utc_literal(cutoff))
        )
    return documents.filter(
        coalesce(feed.upload_time() > utc_literal(cutoff), lit(True))
    )


def _raise_on_unparseable(parsed_df: DataFrame) -> None:
    error = build_quarantine_rows(parsed_df).filter("field IS NOT NULL").first()
    if error:
        raise UnparseableValueError(
            f"{error.object_key}: {error.field} is {error.raw_value!r} ({error.reason})"
        )
