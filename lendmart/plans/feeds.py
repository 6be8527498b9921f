"""Definitions of the three document feeds, shared by batch and streaming loads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from lendmart.functions.json_values import parse_value_sql
from lendmart.models import quotes, statements
from lendmart.models.records import to_staging_columns
from lendmart.portfolios import IBRD, IDA, Portfolio

# Lookback windows for incremental loads, measured from the latest staged upload.
STATEMENT_LOOKBACK = timedelta(days=30)
RATE_LOOKBACK = timedelta(days=3)


@dataclass(frozen=True)
class Feed:
    """A document source with one landing folder and one target staging table.

    ``parse`` turns documents into rows with a ``rejects`` column, and ``stage`` deduplicates them by ``key``,
    keeping the row that ranks highest by ``precedence``. ``lookback`` is how late an upload may arrive.
    """

    name: str
    folder: str
    table_name: str
    key: str
    precedence: tuple[str, ...]
    lookback: timedelta
    stamp_type: str
    parse: Callable[[DataFrame], DataFrame]
    stage: Callable[[DataFrame], DataFrame]

    @property
    def raw_table(self) -> str:
        return f"raw.{self.name}_documents"

    @property
    def staging_table(self) -> str:
        return f"staging.{self.table_name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine.{self.table_name}"

    def owns_document(self) -> Column:
        return col("object_key").startswith(self.folder)

    def read_stamp(self, text_sql: str) -> Column:
        """Parse an envelope's ``uploaded_at`` string as a timestamp, or null if it is invalid."""
        return expr(parse_value_sql(text_sql, self.stamp_type)).cast("timestamp_ntz")

    def upload_time(self) -> Column:
        """Extract a document's ``uploaded_at`` timestamp, or null if it is invalid. Much cheaper than ``parse``."""
        parse_sql = parse_value_sql("stamp", self.stamp_type)
        uploaded_at_sql = f"transform(array(get_json_object(jsontext, '$.uploaded_at')), stamp -> {parse_sql})[0]"
        return expr(uploaded_at_sql).cast("timestamp_ntz")


def _build_statement_feed(portfolio: Portfolio) -> Feed:
    return Feed(
        name=portfolio.slug,
        folder=portfolio.folder,
        table_name=f"{portfolio.slug}_snapshots",
        key="loan_snapshot_id",
        precedence=statements.PRECEDENCE,
        lookback=STATEMENT_LOOKBACK,
        stamp_type="date",
        parse=lambda documents: statements.read_records(documents, [portfolio]),
        stage=lambda records: to_staging_columns(
            statements.get_latest_records(records), portfolio
        ),
    )


IBRD_FEED = _build_statement_feed(IBRD)
IDA_FEED = _build_statement_feed(IDA)
FX_FEED = Feed(
    name="fx",
    folder=quotes.RATES_FOLDER,
    table_name="fx_rates",
    key="fx_rate_id",
    precedence=quotes.PRECEDENCE_COLUMNS,
    lookback=RATE_LOOKBACK,
    stamp_type="timestamp_ntz",
    parse=quotes.read_quotes,
    stage=quotes.standing_quotes,
)

LOAN_FEEDS = (IBRD_FEED, IDA_FEED)
FEEDS = (*LOAN_FEEDS, FX_FEED)
FEED_BY_PORTFOLIO = {IBRD: IBRD_FEED, IDA: IDA_FEED}


def feed_name(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return the name of the feed whose folder is a prefix of ``object_key``, or null if none matches."""
    return coalesce(*(when(feed.owns_document(), feed.name) for feed in feeds))


def build_quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Build quarantine rows from a feed's parsed rows: one per malformed document and per unparseable value."""
    index_sql = (
        "record_index"
        if "record_index" in parsed.columns
        else "CAST(NULL AS int) AS record_index"
    )
    return parsed.selectExpr("object_key", index_sql, "inline(rejects)").distinct()
