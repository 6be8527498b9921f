"""Ingest landed files as-is into the three raw tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    map_keys,
    when,
)

from lendmart.functions.json_values import parse_outline, parse_value_sql
from lendmart.operators.joins import broadcast_if_small
from lendmart.operators.latest import keep_latest
from lendmart.plans.feeds import FEEDS, FX_FEED, feed_name
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.storage.table import MonthlyLog, TableSpec
from lendmart.streaming.runner import await_all, start_batches
from lendmart.warehouse import Warehouse

LOAD_AUDIT_TABLE = "audit.raw_loads"

_SEEN_KEYS_SPEC = TableSpec(
    "The keys that a stream has brought.",
    dict(object_key="string", key_day="date"),
    "key_day",
)
_ENVELOPE_SCHEMA = "struct<uploaded_at: string, loans: array<string>, data: struct<rates: map<string, string>>>"


def load_raw_documents(
    warehouse: Warehouse, streams: Mapping[str, DataFrame], interval: str | None = None
) -> None:
    """Ingest the named file streams and the warehouse's landing zone, deduplicating each stream by object key."""
    if interval or warehouse.holds("landing"):
        streams = {**streams, "landing_zone": warehouse.landing_zone().stream()}
    await_all(
        start_batches(
            documents,
            warehouse.stream_folder(f"raw_{name}"),
            partial(load_batch, warehouse, name),
            interval,
        )
        for name, documents in streams.items()
    )


def load_batch(
    warehouse: Warehouse, stream: str, documents: DataFrame, batch_id: int
) -> None:
    """Write files that are new to this stream to the audit log, and to either a raw table or quarantine."""
    stream_dir = warehouse.stream_folder(f"raw_{stream}")
    key_log = MonthlyLog(
        warehouse.spark,
        f"{stream_dir}/keys",
        _SEEN_KEYS_SPEC,
        lambda df: df.dropDuplicates(["object_key"]),
    )
    with cached(
        documents.groupBy("object_key").count().withColumn("key_day", _parse_key_date())
    ) as key_counts:
        months = key_log.partitions_of(key_counts)
        key_log.compact(batch_id, months)
        seen_keys = key_log.read_before(batch_id, months)
        # A replay ignores its own batch's keys, so it is safe to log them before the documents are written.
        run_concurrently(
            warehouse.spark,
            lambda: _write_batch(
                warehouse,
                _deduplicate_new_documents(documents, key_counts, seen_keys),
                stream,
                batch_id,
            ),
            lambda: key_log.append(key_counts, batch_id),
        )


def _parse_key_date() -> Column:
    """Parse the date in the object key's path, if any, so duplicate checks only need to read that month's partition."""
    return expr(
        parse_value_sql(r"regexp_extract(object_key, r'\d{4}-\d\d-\d\d', 0)", "date")
    )


def _deduplicate_new_documents(
    documents: DataFrame, key_counts: DataFrame, seen_keys: DataFrame
) -> DataFrame:
    """Return one document per unseen object key. Only the payloads of duplicated keys are shuffled."""
    seen_flags = seen_keys.selectExpr("object_key", "true AS is_known").distinct()
    flagged_keys = key_counts.join(seen_flags, "object_key", "left")
    duplicate_keys = flagged_keys.filter("count > 1 OR is_known").select(
        "object_key", "is_known"
    )
    if not (duplicate_count := duplicate_keys.count()):
        return documents
    unique_documents = documents.join(
        broadcast_if_small(duplicate_keys, duplicate_count), "object_key", "left_anti"
    )
    batch_duplicates = documents.join(
        broadcast_if_small(duplicate_keys.filter("is_known IS NULL"), duplicate_count),
        "object_key",
        "left_semi",
    )
    return unique_documents.unionByName(
        keep_latest(batch_duplicates, ["object_key"], ["landed_at"])
    )


def _write_batch(
    warehouse: Warehouse, documents: DataFrame, stream: str, batch_id: int
) -> None:
    target_table = coalesce(
        when(col("status") != "loaded", "quarantine.landed_files"),
        *(when(col("raw_table") == feed.name, feed.raw_table) for feed in FEEDS),
    )
    observation = Observation()
    observed = route_documents(documents).observe(
        observation, collect_set(target_table).alias("tables")
    )
    with warehouse.spooled(observed) as routed:
        # Spark may report no observed metrics for an empty batch.
        tables = observation.get.get("tables", [])
        dfs_by_table = {LOAD_AUDIT_TABLE: routed} | {
            table: routed.filter(target_table == table) for table in tables
        }
        write_tasks = [
            partial(warehouse.log(table).write, df, stream, batch_id)
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(warehouse.spark, *write_tasks)


def route_documents(documents: DataFrame) -> DataFrame:
    """Add each file's target ``raw_table``, load ``status``, record or rate count, and upload timestamp."""
    status = (
        when(isnull("raw_table"), "unrouted")
        .when(~col("is_json"), "malformed")
        .otherwise("loaded")
    )
    is_fx = col("raw_table") == FX_FEED.name
    item_count = when(is_fx, array_size(map_keys("json.data.rates"))).when(
        ~is_fx, array_size("json.loans")
    )
    upload_timestamp = coalesce(
        *(
            when(feed.owns_document(), feed.read_stamp("json.uploaded_at"))
            for feed in FEEDS
        )
    )
    return documents.select(
        "*", feed_name().alias("raw_table"), parse_outline("jsontext", _ENVELOPE_SCHEMA)
    ).select(
        *documents.columns,
        "raw_table",
        status.alias("status"),
        item_count.alias("item_count"),
        upload_timestamp.alias("stamped_at"),
    )
