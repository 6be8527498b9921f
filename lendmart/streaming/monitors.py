"""Live tables for feed monitoring. Each update function processes one micro-batch."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length

from lendmart.functions.money import safe_divide
from lendmart.models.quotes import parse_rate_envelopes
from lendmart.models.statements import parse_statement_envelopes
from lendmart.models.valuation import with_previous_rate
from lendmart.operators.days import distinct_days
from lendmart.operators.joins import union_all
from lendmart.plans.feeds import FX_FEED, feed_name
from lendmart.portfolios import DATE, TEXT
from lendmart.storage.table import BatchLog, TableSpec
from lendmart.streaming.state import QuoteTable, get_latest_usd_quotes
from lendmart.warehouse import Warehouse
from lendmart.warehouse.layout import FLAG, INT

FX_ALERTS = "fx_alerts"
LANDING_VOLUME = "landing_volume"

# Alert when the relative change between consecutive rates exceeds this value.
ALERT_CHANGE_THRESHOLD = Decimal("0.05")
# A file is late if it lands at least this many days after its upload.
LATE_DAYS = 2

_FILE_LOG = TableSpec(
    "Each batch's files.",
    dict(
        origin=TEXT,
        object_key=TEXT,
        landed_day=DATE,
        size=INT,
        is_sound=FLAG,
        is_late=FLAG,
    ),
)


def update_fx_alerts(
    warehouse: Warehouse,
    documents: DataFrame,
    batch_id: int,
    threshold: Decimal = ALERT_CHANGE_THRESHOLD,
) -> None:
    """Update the alerts for rates whose relative change from the currency's previous rate exceeds ``threshold``.

    Alerts are fully recomputed from the stored daily rates, whose row count doesn't grow with repeated fetches.
    """
    rates = QuoteTable(warehouse, FX_ALERTS).merge(get_latest_usd_quotes(documents))
    alerts = (
        with_previous_rate(rates)
        .filter(
            F.abs(col("fx_rate") - col("previous_rate"))
            > col("previous_rate") * lit(threshold)
        )
        .withColumn("change", safe_divide("fx_rate", "previous_rate") - 1)
    )
    warehouse.table(f"live.{FX_ALERTS}").replace(alerts)


def update_landing_volume(
    warehouse: Warehouse, documents: DataFrame, batch_id: int
) -> None:
    """Recompute the daily file counts for the dates in the batch. Each object key is counted once per ``origin``."""
    log = BatchLog(
        warehouse.spark, f"{warehouse.stream_folder(LANDING_VOLUME)}/files", _FILE_LOG
    )
    table = warehouse.table(f"live.{LANDING_VOLUME}")
    batch_files = log.write(
        _extract_file_metadata(documents).distinct(), LANDING_VOLUME, batch_id
    )
    if batch_id == 0:
        table.replace(_daily_volume(batch_files))
    else:
        is_affected_day = col("landed_day").isin(
            distinct_days(batch_files, "landed_day")
        )
        table.replace_where(
            is_affected_day,
            _daily_volume(log.read().filter(is_affected_day).distinct()),
        )


def _extract_file_metadata(documents: DataFrame) -> DataFrame:
    with_size = documents.withColumn("size", octet_length("jsontext"))
    is_fx = FX_FEED.owns_document()
    return union_all(
        envelopes.selectExpr(
            "origin",
            "object_key",
            "CAST(landed_at AS date) AS landed_day",
            "size",
            "defect IS NULL AS is_sound",
            f"defect IS NULL AND date_diff(landed_at, uploaded_at) >= {LATE_DAYS} AS is_late",
        )
        for envelopes in (
            parse_statement_envelopes(with_size.filter(~is_fx)),
            parse_rate_envelopes(with_size.filter(is_fx)),
        )
    )


def _daily_volume(file_metadata: DataFrame) -> DataFrame:
    return file_metadata.groupBy(
        coalesce(feed_name(), lit("unrouted")).alias("source"), "landed_day"
    ).agg(
        count("*").alias("file_count"),
        F.sum("size").alias("byte_count"),
        count_if(~col("is_sound")).alias("unsound_count"),
        count_if("is_late").alias("late_count"),
    )
