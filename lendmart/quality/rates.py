"""Data quality checks for exchange rates: implausible quotes and coverage gaps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    date_sub,
    isnotnull,
    lead,
    lit,
    sort_array,
)

from lendmart.models.quotes import (
    BASE_CURRENCY,
    filter_parseable_quotes,
    standing_quotes,
    get_valid_rates,
)
from lendmart.models.valuation import rate_window, repartition_by_currency
from lendmart.operators.asof import AsOfIndex

# A quote is an outlier if it differs from the median of the previous HISTORY_LENGTH rates by more than a
# factor of TOLERATED_FACTOR. The check requires at least SHORTEST_HISTORY previous rates.
HISTORY_LENGTH = 30
SHORTEST_HISTORY = 3
TOLERATED_FACTOR = 2


def implausible_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the distinct USD quotes from ``read_quotes`` that are non-positive or far from the rolling median."""
    return validate_quotes(raw_quotes).filter("reason IS NOT NULL").distinct()


def validate_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return every USD quote with a non-null rate, adding a failure ``reason`` that is null for plausible quotes.

    Rolling medians are computed once per currency and day, then attached to each quote with an as-of lookup.
    """
    recent_rates = sort_array(
        collect_list("fx_rate").over(rate_window().rowsBetween(1 - HISTORY_LENGTH, 0))
    )
    median_sql = "(recent[(size(recent) - 1) DIV 2] + recent[size(recent) DIV 2]) * 0.5"
    medians = (
        repartition_by_currency(get_valid_rates(standing_quotes(raw_quotes)))
        .withColumn("recent", recent_rates)
        .selectExpr(
            "currency",
            "reported_date",
            f"IF(size(recent) >= {SHORTEST_HISTORY}, {median_sql}, NULL) AS median",
        )
    )
    quotes = filter_parseable_quotes(raw_quotes).filter(
        (col("base_currency") == BASE_CURRENCY) & isnotnull("fx_rate")
    )
    quotes_with_median = AsOfIndex(medians, "currency", "reported_date").look_up(
        quotes, "quote_currency", date_sub("reported_date", 1), median="median"
    )
    reason_sql = f"""
        CASE WHEN fx_rate <= 0 THEN 'not_positive'
             WHEN fx_rate * {TOLERATED_FACTOR} < median THEN 'too_low'
             WHEN fx_rate > median * {TOLERATED_FACTOR} THEN 'too_high'
        END AS reason"""
    return quotes_with_median.selectExpr(
        "object_key",
        "quote_currency",
        "reported_date",
        "fx_rate",
        "double(median) AS reference_rate",
        reason_sql,
    )


def coverage_gaps(
    rates: DataFrame, countries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the date ranges with no rate for each currency in ``countries``, within the given dates (inclusive)."""
    currencies = (
        countries.filter("currency IS NOT NULL")
        .groupBy("currency")
        .agg(count("*").alias("country_count"))
    )
    covered_dates = rates.filter(
        col("reported_date").between(start_date, end_date)
    ).select("currency", "reported_date")
    # Treat the dates just outside the range as covered, so every gap lies between two covered dates.
    sentinel_rows = currencies.select("currency", lit(start_date - timedelta(days=1)))
    day_before_next = date_sub(lead("reported_date").over(rate_window()), 1)
    return (
        covered_dates.union(sentinel_rows)
        .select(
            "currency",
            date_add("reported_date", 1).alias("gap_start"),
            coalesce(day_before_next, lit(end_date)).alias("gap_end"),
        )
        .withColumn("day_count", date_diff("gap_end", "gap_start") + 1)
        .filter("day_count > 0")
        .join(currencies, "currency")
    )
