"""Live balance tables. Each update function processes one micro-batch and recomputes only the affected data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, expr, lit, trunc

from lendmart.functions.dates import in_months, valid_until
from lendmart.functions.money import total
from lendmart.models.balances import get_latest_balances
from lendmart.models.history import is_loan
from lendmart.models.records import RECORD_KEY
from lendmart.models.valuation import debts_by_currency, convert_debts_to_local_currency
from lendmart.operators.asof import AsOfIndex
from lendmart.operators.joins import union_all
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.storage.table import Table, TableSpec
from lendmart.streaming.state import (
    QuoteTable,
    RecordLog,
    get_latest_usd_quotes,
    logged_balances,
    get_latest_loan_rows,
)
from lendmart.warehouse import Warehouse

CURRENT_LOANS = "current_loans"
COUNTRY_EXPOSURE = "country_exposure"
LOCAL_BALANCES = "local_currency_balances"

_DEBT_FIELDS = ("country_code", "borrowers_obligation_usd")
_EXPOSURE_KEY = ("month", "source_system", "country_code")


def update_current_loans(
    warehouse: Warehouse, documents: DataFrame, batch_id: int
) -> None:
    """Update each loan's latest balance, rewriting only the buckets that contain the batch's loans.

    The existing row and the batch's records determine the balance, unless a correction retracts or backdates
    the existing row. Only those loans require a full scan of the log.
    """
    log = RecordLog(
        warehouse,
        CURRENT_LOANS,
        [*_DEBT_FIELDS, "undisbursed_amount_usd", "loan_status", "borrower"],
    )
    table = warehouse.table(f"live.{CURRENT_LOANS}")
    batch_records = log.append(documents, batch_id)
    if batch_id == 0:
        table.replace(get_latest_balances(batch_records.filter(is_loan())))
        return

    table.recover()
    buckets = table.partitions_of(batch_records)
    join_keys = list(RECORD_KEY)
    existing = table.read(buckets)
    with cached(get_latest_loan_rows(log.rivals_of(batch_records))) as latest_records:
        retracted = existing.join(batch_records, join_keys, "left_semi").join(
            latest_records, [*join_keys, "end_of_period"], "left_anti"
        )
        candidates = [
            existing.join(batch_records, "loan_number", "left_semi").join(
                batch_records, join_keys, "left_anti"
            ),
            latest_records,
        ]
        if not retracted.isEmpty():
            candidates.append(
                get_latest_loan_rows(
                    log.deliveries().join(retracted, "loan_number", "left_semi")
                )
            )
        unchanged = existing.join(batch_records, "loan_number", "left_anti")
        table.replace_partitions(
            union_all([unchanged, get_latest_balances(union_all(candidates))]), buckets
        )


def update_country_exposure(
    warehouse: Warehouse, documents: DataFrame, batch_id: int
) -> None:
    """Incrementally update the monthly totals per portfolio and country.

    For the affected loans and months, subtract the old balances from the running totals and add the new ones.
    The totals store the ID of the last applied batch, so a replay doesn't double-count.
    """
    log = RecordLog(
        warehouse, COUNTRY_EXPOSURE, [*_DEBT_FIELDS, "undisbursed_amount_usd"]
    )
    table = warehouse.table(f"live.{COUNTRY_EXPOSURE}")
    totals_spec = TableSpec(
        "Running totals, those without loans too.",
        table.spec.columns | {"batch_id": "bigint"},
    )
    totals_table = Table(
        warehouse.spark,
        f"{warehouse.stream_folder(COUNTRY_EXPOSURE)}/totals",
        totals_spec,
    )
    totals_table.recover()
    if totals_table.read().filter(col("batch_id") == batch_id).isEmpty():
        batch_records = log.append(documents, batch_id)
        months = log.months_touched_by(batch_records)
        with cached(
            log.reporting_on(months).join(batch_records, "loan_number", "left_semi")
        ) as record_versions:
            retractions = _contributions(
                logged_balances(
                    record_versions.filter(col("batch_id") < batch_id), months
                ),
                sign=-1,
            )
            additions = _contributions(logged_balances(record_versions, months), sign=1)
            updated_totals = _country_totals(
                union_all([totals_table.read(), retractions, additions])
            )
            totals_table.replace(
                updated_totals.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
    table.replace(totals_table.read().filter("loan_count > 0"))


def update_local_balances(
    warehouse: Warehouse,
    countries: DataFrame,
    loan_documents: DataFrame,
    fx_documents: DataFrame,
    batch_id: int,
) -> None:
    """Update local currency balances, overwriting the monthly partitions affected by new records or rates.

    Only the batch's loans are recomputed from the log; other loans' existing debts are just revalued. A month that is
    in the log but missing from the table, whether new or lost, is rebuilt in full.
    """
    log = RecordLog(warehouse, LOCAL_BALANCES, _DEBT_FIELDS)
    table = warehouse.table(f"live.{LOCAL_BALANCES}")
    table.recover()
    with cached(get_latest_usd_quotes(fx_documents)) as batch_quotes:
        batch_records, rates = run_concurrently(
            warehouse.spark,
            lambda: log.append(loan_documents, batch_id),
            lambda: QuoteTable(warehouse, LOCAL_BALANCES).merge(batch_quotes),
        )
        existing_months = set(table.periods()) if batch_id else set()
        revalued_months = (
            _get_affected_months(batch_quotes, rates, existing_months)
            if existing_months
            else set()
        )
    missing_months = log.months() - existing_months
    revised_months = (
        log.months_touched_by(batch_records) & existing_months
        if existing_months
        else set()
    )
    if table.exists() and not missing_months | revised_months | revalued_months:
        return

    revised_balances = logged_balances(
        log.reporting_on(revised_months).join(
            batch_records, "loan_number", "left_semi"
        ),
        revised_months,
    )
    recomputed_debts = debts_by_currency(
        revised_balances.unionByName(
            logged_balances(log.reporting_on(missing_months), missing_months)
        ),
        countries,
    )
    is_revised = expr("loan_number = arrived") & in_months("month", revised_months)
    unchanged_debts = table.read(revised_months | revalued_months).join(
        batch_records.selectExpr("loan_number AS arrived"), is_revised, "left_anti"
    )
    rate_index = AsOfIndex(rates, "currency", "reported_date", is_stored=True)
    debts = recomputed_debts.unionByName(
        unchanged_debts.select(*recomputed_debts.columns)
    )
    table.replace_partitions(
        convert_debts_to_local_currency(debts, rate_index),
        missing_months | revised_months | revalued_months,
    )


def _contributions(balances: DataFrame, sign: int) -> DataFrame:
    return balances.selectExpr(
        *_EXPOSURE_KEY,
        f"{sign} AS loan_count",
        f"{sign} * borrowers_obligation_usd AS obligation_usd",
        f"{sign} * undisbursed_amount_usd AS undisbursed_usd",
    )


def _country_totals(contributions: DataFrame) -> DataFrame:
    amount_sums = [
        total(name).alias(name) for name in ("obligation_usd", "undisbursed_usd")
    ]
    return contributions.groupBy(*_EXPOSURE_KEY).agg(
        F.sum("loan_count").alias("loan_count"), *amount_sums
    )


def _get_affected_months(
    batch_quotes: DataFrame, rates: DataFrame, months: set[date]
) -> set[date]:
    """Filter ``months``, given as start dates, to those affected by the batch's quotes.

    A quote applies from its reported date until the next rate for the same currency.
    """
    timeline = union_all(
        [
            batch_quotes.selectExpr("quote_currency AS currency", "reported_date"),
            rates.selectExpr("currency", "reported_date", "reported_date AS rate_date"),
        ]
    )
    next_rate_window = Window.partitionBy("currency").orderBy(
        desc("reported_date"), asc_nulls_first("rate_date")
    )
    validity_ranges = (
        timeline.withColumn(
            "until", valid_until(F.min("rate_date").over(next_rate_window))
        )
        .filter("rate_date IS NULL")
        .groupBy(trunc("reported_date", "month"))
        .agg(F.max("until"))
        .collect()
    )
    return {
        month
        for month in months
        if any(start <= month <= end for start, end in validity_ranges)
    }
