"""Build the warehouse: reference lists, staging, the loan history and the marts.

Steps are written in dependency order. Loans, rates, countries and the date dimension are independent and are
built concurrently. A failure stops only its own branch and is raised once the others have finished.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lendmart.models import marts
from lendmart.models.history import build_history_by_month, is_loan
from lendmart.operators.joins import union_all
from lendmart.plans import staging
from lendmart.plans.feeds import FX_FEED, LOAN_FEEDS
from lendmart.session import run_concurrently
from lendmart.sources.lists import COUNTRIES, overlong_values
from lendmart.warehouse import Warehouse

BUILT_TABLES = (
    "raw.countries",
    "raw.economies",
    "staging.ibrd_snapshots",
    "staging.ida_snapshots",
    "staging.fx_rates",
    "staging.loan_history",
    "marts.dim_borrowers",
    "marts.dim_loans",
    "marts.dim_countries",
    "marts.dim_date",
    "marts.fact_loan_balances",
    "marts.fact_fx_rates",
)

# A table's control total is the sum of the first of these columns present in its schema.
_CONTROL_COLUMNS = (
    "borrowers_obligation_usd",
    "original_principal_amount_usd",
    "fx_rate",
)


def build_warehouse(
    warehouse: Warehouse,
    loan_documents: DataFrame,
    fx_documents: DataFrame,
    countries: DataFrame,
    economies: DataFrame | None = None,
    *,
    full_refresh: bool = False,
    strict: bool = False,
    fx_entries: DataFrame | None = None,
) -> None:
    """Stage the documents, incrementally unless ``full_refresh``, and rebuild every mart from staging.

    Callers that have cached the ``read_quotes`` output for the FX documents can pass it as ``fx_entries``. A full
    refresh then stages it instead of reparsing the documents, and unpersists it afterwards.
    """
    spark = warehouse.spark
    load = partial(
        staging.load_in_full if full_refresh else staging.load_increment,
        warehouse,
        strict=strict,
    )

    def build_loans() -> None:
        run_concurrently(
            spark, *(partial(load, feed, loan_documents) for feed in LOAN_FEEDS)
        )
        build_loan_marts(warehouse)

    def build_fx_rates() -> None:
        if full_refresh and fx_entries is not None:
            staging.load_parsed(
                warehouse,
                FX_FEED,
                staging.filter_loadable_documents(warehouse, FX_FEED, fx_entries),
                strict,
            )
            fx_entries.unpersist()
        else:
            load(FX_FEED, fx_documents)
        warehouse.publish(
            "marts.fact_fx_rates",
            marts.fact_fx_rates(warehouse.read(FX_FEED.staging_table)),
        )

    def quarantine_unrouted_documents() -> None:
        staging.quarantine_unrouted(warehouse, loan_documents, LOAN_FEEDS)
        staging.quarantine_unrouted(warehouse, fx_documents, [FX_FEED])

    branches = [
        build_loans,
        build_fx_rates,
        quarantine_unrouted_documents,
        lambda: build_countries(warehouse, countries),
        lambda: warehouse.publish("marts.dim_date", marts.dim_date(spark)),
    ]
    if economies is not None:
        branches.append(lambda: warehouse.publish("raw.economies", economies))
    run_concurrently(spark, *branches)


def build_loan_marts(warehouse: Warehouse) -> None:
    """Rebuild the loan history from staging, then its three marts. The fact table reuses its monthly partitioning."""
    loan_rows = warehouse.staged_records().filter(is_loan())
    history = warehouse.publish(
        "staging.loan_history",
        build_history_by_month(loan_rows, loan_rows),
        laid_out=True,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "marts.fact_loan_balances", marts.fact_loan_balances(history), laid_out=True
        ),
        lambda: warehouse.publish("marts.dim_borrowers", marts.dim_borrowers(history)),
        # Filtering is safe because a loan's latest row is always flagged as current.
        lambda: warehouse.publish(
            "marts.dim_loans", marts.dim_loans(history.filter("is_current"))
        ),
    )


def build_countries(warehouse: Warehouse, countries: DataFrame) -> DataFrame:
    """Publish the country list, audit values over the length limit, and build and return the country dimension."""
    raw_countries = warehouse.publish("raw.countries", countries)
    warehouse.publish(
        "audit.overlong_country_values", overlong_values(raw_countries, COUNTRIES)
    )
    return warehouse.publish("marts.dim_countries", marts.dim_countries(raw_countries))


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Read back each built table and return its row count and control total, for reconciling two builds."""

    def summarize_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        column = next(
            (column for column in _CONTROL_COLUMNS if column in table.spec.columns),
            None,
        )
        total_sql = f"coalesce(sum({column}), 0)" if column else "NULL"
        return table.read().select(
            lit(name).alias("table_name"),
            expr("count(*) AS row_count"),
            expr(f"CAST({total_sql} AS decimal(38,8)) AS control_total"),
        )

    return union_all(map(summarize_table, BUILT_TABLES))
