"""Roll back faulty uploads from a loaded warehouse and restore the records they overwrote.

The steps are ordered so that a full rerun recovers from a failure after any of them: mark the documents as withdrawn,
log each affected record, correct staging, and rebuild the marts. The raw documents are retained.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get_json_object, isnull, left, lit, when

from lendmart.models.records import from_staging_columns
from lendmart.models.statements import parse_statement_envelopes
from lendmart.operators.days import distinct_days
from lendmart.operators.joins import union_all
from lendmart.operators.latest import keep_latest
from lendmart.plans import build, staging
from lendmart.plans.feeds import FEED_BY_PORTFOLIO, IBRD_FEED
from lendmart.portfolios import PORTFOLIOS, Portfolio
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.warehouse import Warehouse


def withdraw_uploads(
    warehouse: Warehouse,
    documents: DataFrame,
    first_day: date,
    last_day: date,
    past: Mapping[Portfolio, DataFrame],
) -> DataFrame:
    """Withdraw the well-formed documents uploaded in the inclusive date range and return the withdrawn records.

    ``documents`` holds every document the warehouse was loaded from; ``past`` holds the typed backfill records.
    """
    in_range_df = documents.filter(
        IBRD_FEED.upload_time().cast("date").between(first_day, last_day)
    )
    valid_df = (
        parse_statement_envelopes(in_range_df)
        .filter("defect IS NULL")
        .select("object_key", "uploaded_at")
        .distinct()
    )
    warehouse.table(staging.WITHDRAWN_DOCUMENTS_TABLE).add_missing(valid_df)
    rewrite_tasks = [
        partial(
            _rewrite_affected_partitions,
            warehouse,
            portfolio,
            documents,
            past.get(portfolio),
        )
        for portfolio in PORTFOLIOS
    ]
    run_concurrently(warehouse.spark, *rewrite_tasks)
    build.build_loan_marts(warehouse)

    withdrawn_documents = warehouse.read(staging.WITHDRAWN_DOCUMENTS_TABLE).filter(
        col("uploaded_at").between(first_day, last_day)
    )
    audit_log_df = union_all(
        warehouse.read(_withdrawal_log_name(portfolio)) for portfolio in PORTFOLIOS
    )
    return audit_log_df.join(
        withdrawn_documents, expr("old_object_key = object_key"), "left_semi"
    )


def _withdrawal_log_name(portfolio: Portfolio) -> str:
    return f"audit.withdrawn_{portfolio.slug}_records"


def _rewrite_affected_partitions(
    warehouse: Warehouse,
    portfolio: Portfolio,
    documents: DataFrame,
    past: DataFrame | None,
) -> None:
    """Rewrite the monthly staging partitions with withdrawn records, parsing only the affected snapshots' documents."""
    feed = FEED_BY_PORTFOLIO[portfolio]
    table = warehouse.table(feed.staging_table)
    withdrawn_documents = warehouse.read(staging.WITHDRAWN_DOCUMENTS_TABLE)
    table.recover()
    snapshot_dates = distinct_days(
        table.read().join(withdrawn_documents, "object_key", "left_semi"),
        "snapshot_date",
    )
    if not snapshot_dates:
        return
    months = {day.replace(day=1) for day in snapshot_dates}
    existing_df = table.read(months)
    withdrawn_records = existing_df.join(withdrawn_documents, "object_key", "left_semi")

    is_affected_snapshot = left(
        get_json_object("jsontext", "$.snapshot_date"), lit(10)
    ).isin([str(day) for day in snapshot_dates])
    candidates = table.spec.conform(
        feed.stage(
            feed.parse(
                staging.filter_loadable_documents(warehouse, feed, documents).filter(
                    is_affected_snapshot
                )
            )
        )
    )
    if past is not None:
        backfill_df = staging.build_backfill_rows(
            portfolio, past.filter(col("snapshot_date").isin(snapshot_dates))
        )
        candidates = keep_latest(
            candidates.unionByName(table.spec.conform(backfill_df)),
            [feed.key],
            feed.precedence,
        )

    with cached(
        candidates.join(withdrawn_records, feed.key, "left_semi")
    ) as restored_records:
        outcomes = _classify_withdrawals(
            from_staging_columns(withdrawn_records, portfolio), restored_records
        )
        warehouse.table(_withdrawal_log_name(portfolio)).add_missing(outcomes)
        table.replace_partitions(
            existing_df.join(
                withdrawn_documents, "object_key", "left_anti"
            ).unionByName(restored_records),
            months,
        )


def _classify_withdrawals(
    withdrawn_records: DataFrame, restored_records: DataFrame
) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            "object_key": f"{prefix}_object_key",
            "borrowers_obligation_usd": f"{prefix}_obligation_usd",
        }
        return df.withColumnsRenamed(column_mapping)

    replacements = prefix_columns(
        restored_records.select(
            "loan_snapshot_id", "object_key", "borrowers_obligation_usd"
        ),
        "new",
    )
    action = when(isnull("is_restored"), "removed").otherwise("restored")
    joined_df = prefix_columns(withdrawn_records, "old").join(
        replacements.withColumn("is_restored", lit(True)), "loan_snapshot_id", "left"
    )
    return joined_df.withColumn("action", action)
