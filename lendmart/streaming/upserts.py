"""Streaming upserts into the staging tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lendmart.plans.feeds import Feed, build_quarantine_rows
from lendmart.plans.staging import filter_loadable_documents, quarantine_unrouted
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.warehouse import Warehouse


def upsert_batch(
    warehouse: Warehouse, feeds: Sequence[Feed], documents: DataFrame
) -> None:
    """Upsert documents into the feeds' staging tables, and quarantine invalid or unrouted data.

    On a key conflict, the row with the later upload is kept, so the upsert is idempotent and independent
    of arrival order.
    """
    run_concurrently(
        warehouse.spark,
        partial(quarantine_unrouted, warehouse, documents, feeds),
        *(partial(_upsert_feed, warehouse, feed, documents) for feed in feeds),
    )


def _upsert_feed(warehouse: Warehouse, feed: Feed, documents: DataFrame) -> None:
    with cached(
        feed.parse(filter_loadable_documents(warehouse, feed, documents))
    ) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(feed.staging_table).upsert(
                feed.stage(parsed), feed.key, feed.precedence
            ),
            lambda: warehouse.table(feed.quarantine_table).add_missing(
                build_quarantine_rows(parsed)
            ),
        )
