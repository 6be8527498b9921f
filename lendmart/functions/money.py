"""Monetary arithmetic. Amounts use decimals; only ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

TOTAL_TYPE = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars, rounded half away from zero to two decimal places."""
    return (_to_column(cents).cast("decimal(34,16)") * lit(Decimal("0.01"))).cast(
        "decimal(16,2)"
    )


def to_local_currency(amount_usd: Column | str, units_per_usd: Column | str) -> Column:
    """Convert USD to local currency, rounding the exact product half away from zero to two decimal places."""
    return (_to_column(amount_usd) * _to_column(units_per_usd)).cast(TOTAL_TYPE)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching the optional ``condition``, returning 0 if there are no values."""
    filtered_amount = (
        amount if condition is None else when(condition, _to_column(amount))
    )
    return coalesce(F.sum(filtered_amount), lit(0)).cast(TOTAL_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
