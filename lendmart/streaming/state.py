"""State that the live tables persist between micro-batches: the loan records and FX quotes received so far."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from lendmart.functions.dates import in_months
from lendmart.models import quotes, statements
from lendmart.models.balances import get_monthly_balances
from lendmart.models.history import is_loan
from lendmart.models.records import RECORD_KEY
from lendmart.operators.days import distinct_days
from lendmart.operators.latest import keep_latest
from lendmart.plans.feeds import FX_FEED
from lendmart.portfolios import DATE, FIELD_TYPES, TEXT
from lendmart.storage.scratch import cached
from lendmart.storage.table import MonthlyLog, Table, TableSpec
from lendmart.warehouse import Warehouse
from lendmart.warehouse.layout import LINEAGE_COLUMNS, TABLES


class RecordLog:
    """A log of selected fields from a stream's records with a non-null loan number, partitioned by snapshot month.

    Each batch only appends its own rows. Corrections are merged on read and during compaction, so the versions a batch
    supersedes stay visible if it is replayed. A small index maps snapshot months to reporting months, which lets
    readers prune partitions.
    """

    def __init__(self, warehouse: Warehouse, stream: str, fields: Sequence[str]):
        field_types = {
            name: FIELD_TYPES[name]
            for name in ("loan_number", "loan_type", "end_of_period", *fields)
        }
        self._columns = dict(
            source_system=TEXT,
            snapshot_date=DATE,
            uploaded_at=DATE,
            **LINEAGE_COLUMNS,
            **field_types,
        )
        log_spec = TableSpec(
            "Each batch's standing records.",
            self._columns,
            partition_by="snapshot_date",
        )
        index_spec = TableSpec(
            "The months that each snapshot month reports on.",
            dict(snapshot_month=DATE, month=DATE),
        )
        self._log = MonthlyLog(
            warehouse.spark,
            f"{warehouse.stream_folder(stream)}/records",
            log_spec,
            _deduplicate_deliveries,
        )
        self._index = Table(
            warehouse.spark, f"{warehouse.stream_folder(stream)}/months", index_spec
        )
        self._reported: set[tuple[date, date | None]] = set()

    def append(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the latest version of each record in the batch. Must be called first in every batch."""
        records = statements.get_latest_records(
            statements.read_records(documents).filter("loan_number IS NOT NULL")
        )
        self._index.recover()
        self._reported = set(map(tuple, self._index.read().collect()))
        with cached(records.select(*self._columns)) as records:
            batch_index = records.selectExpr(
                "trunc(snapshot_date, 'month')", "trunc(end_of_period, 'month')"
            ).distinct()
            month_pairs = set(map(tuple, batch_index.collect()))
            if not month_pairs <= self._reported:
                self._index.replace(self._index.read().union(batch_index).distinct())
                self._reported |= month_pairs
            snapshot_months = {snapshot_month for snapshot_month, _ in month_pairs}
            self._log.append(records, batch_id, snapshot_months)
        return self._log.read(snapshot_months).filter(col("batch_id") == batch_id)

    def deliveries(self) -> DataFrame:
        return self._log.read()

    def months(self) -> set[date]:
        """Return the start date of every reporting month seen so far."""
        return {month for _, month in self._reported if month}

    def rivals_of(self, records: DataFrame) -> DataFrame:
        """Return all logged versions of the given records, matched by loan and snapshot."""
        return self._log.read(self._log.partitions_of(records)).join(
            records, list(RECORD_KEY), "left_semi"
        )

    def months_touched_by(self, records: DataFrame) -> set[date]:
        """Return the reporting months of the given records and of their other logged versions."""
        return set(
            distinct_days(self.rivals_of(records), trunc("end_of_period", "month"))
        )

    def reporting_on(self, months: Collection[date]) -> DataFrame:
        """Read the snapshot month partitions that affect the balances of the given reporting months."""
        return self._log.read(
            {
                snapshot_month
                for snapshot_month, month in self._reported
                if month in months
            }
        )


def get_latest_loan_rows(deliveries: DataFrame) -> DataFrame:
    """Deduplicate logged records to their latest versions, then filter to loans."""
    return _deduplicate_deliveries(deliveries).filter(is_loan())


def logged_balances(deliveries: DataFrame, months: Collection[date]) -> DataFrame:
    """Compute the balances for the given months from logged records."""
    return get_monthly_balances(
        get_latest_loan_rows(deliveries).filter(in_months("end_of_period", months))
    )


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return keep_latest(deliveries, RECORD_KEY, statements.PRECEDENCE)


class QuoteTable:
    """A state table of a stream's latest USD quotes, with one row per currency and day."""

    def __init__(self, warehouse: Warehouse, stream: str):
        path = f"{warehouse.stream_folder(stream)}/quotes"
        self._table = Table(warehouse.spark, path, TABLES[FX_FEED.staging_table])

    def merge(self, batch_quotes: DataFrame) -> DataFrame:
        """Upsert a batch's quotes from ``get_latest_usd_quotes``, and return all valid rates."""
        self._table.upsert(batch_quotes, FX_FEED.key, FX_FEED.precedence)
        return quotes.get_valid_rates(self._table.read())


def get_latest_usd_quotes(documents: DataFrame) -> DataFrame:
    """Return the documents' latest USD quotes. Invalid quotes are included because they retract that day's rate."""
    return quotes.standing_quotes(quotes.read_quotes(documents)).filter(
        col("base_currency") == quotes.BASE_CURRENCY
    )
