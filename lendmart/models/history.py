"""Combined loan history for both portfolios, with a validity interval for each row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, lead, trunc

from lendmart.functions.dates import valid_until
from lendmart.functions.keys import loan_snapshot_id
from lendmart.models.records import DELIVERY_ORDER, RECORD_KEY
from lendmart.operators.ranges import select_rows_by_key
from lendmart.portfolios import PORTFOLIOS

# Sort order for a loan's rows. Tiebreakers are needed because two snapshots can report the same period.
LOAN_ORDER = ("end_of_period", "snapshot_date", "source_system")

EXCLUDED_TYPES = {portfolio.name: portfolio.excluded_types for portfolio in PORTFOLIOS}


def loan_timeline_window() -> WindowSpec:
    """Return a chronological per-loan window, null periods last. Steps that use it share one shuffle and sort."""
    return Window.partitionBy("loan_number").orderBy(
        asc_nulls_last(LOAN_ORDER[0]), *LOAN_ORDER[1:]
    )


def is_loan(excluded_types: Mapping[str, Sequence[str]] = EXCLUDED_TYPES) -> Column:
    """Check that ``loan_type`` is set and is not one of the portfolio's guarantee or grant types. Never null."""
    condition = isnotnull("loan_type")
    for portfolio, types in excluded_types.items():
        condition &= (col("source_system") != portfolio) | ~col("loan_type").isin(
            *types
        )
    return condition


def loan_history(loan_rows: DataFrame) -> DataFrame:
    """Add a surrogate key and a validity interval that runs from each row's period end until the loan's next one."""
    return _with_validity(loan_rows, _next_period())


def build_history_by_month(loan_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ``loan_history`` rows, clustered by month for writing. Full records are shuffled only once.

    Only keys and periods are read from the deduplicated ``loan_rows``. The other columns come from ``deliveries``,
    which is either the data before deduplication or the same rows if corrections are already resolved.
    """
    month = trunc("end_of_period", "month").alias("_month")
    join_keys = [
        *RECORD_KEY,
        "end_of_period",
        *(name for name in DELIVERY_ORDER if name in deliveries.columns),
    ]
    next_periods = loan_rows.select(
        month, *join_keys, _next_period().alias("_next_period")
    )
    matched_rows = select_rows_by_key(
        deliveries.select(month, "*"), next_periods, ["_month", *join_keys]
    )
    return _with_validity(matched_rows, col("_next_period")).drop(
        "_month", "_next_period"
    )


def _next_period() -> Column:
    return lead("end_of_period").over(loan_timeline_window())


def _with_validity(loan_rows: DataFrame, next_period: Column) -> DataFrame:
    return loan_rows.withColumns(
        {
            "loan_snapshot_id": loan_snapshot_id(),
            "valid_from": col("end_of_period"),
            "valid_to": valid_until(next_period),
            "is_current": next_period.isNull(),
        }
    )
