"""Time series reports on USD exchange rates. The ``move`` column is the log return between consecutive rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_diff,
    date_sub,
    lead,
    log,
    stddev_samp,
    unix_date,
)

from lendmart.functions.money import safe_divide
from lendmart.models.valuation import (
    rate_window,
    repartition_by_currency,
    with_previous_rate,
)
from lendmart.operators.correlation import series_correlations
from lendmart.operators.days import with_date_bounds

# Volatility window length in days, and the minimum number of overlapping returns to correlate two currencies.
VOLATILITY_DAYS = 90
MIN_SHARED_RETURNS = 12


def daily_calendar(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's rates to a daily series, from its first date to the latest date of any currency."""
    rate_intervals = rates.withColumn(
        "until", date_sub(lead("reported_date").over(rate_window()), 1)
    )
    return (
        with_date_bounds(rate_intervals, "reported_date")
        .selectExpr(
            "currency",
            "explode(sequence(reported_date, coalesce(until, latest))) AS calendar_date",
            "fx_rate",
            "reported_date AS rate_date",
        )
        .withColumn("age_days", date_diff("calendar_date", "rate_date"))
    )


def rolling_volatility(
    rates: DataFrame, window_days: int = VOLATILITY_DAYS
) -> DataFrame:
    """Compute the rolling standard deviation of log returns and the drawdown from peak value per currency and date."""
    date_window = Window.partitionBy("currency").orderBy(unix_date("reported_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    return _with_log_returns(repartition_by_currency(rates)).select(
        "currency",
        "reported_date",
        count("move").over(rolling_window).alias("move_count"),
        stddev_samp("move").over(rolling_window).alias("volatility"),
        (1 - safe_divide(F.min("fx_rate").over(date_window), "fx_rate")).alias(
            "drawdown"
        ),
    )


def log_return_correlations(
    rates: DataFrame, min_shared_returns: int = MIN_SHARED_RETURNS
) -> DataFrame:
    """Compute pairwise currency correlations over log returns with matching start and end dates."""
    log_returns = _with_log_returns(rates).filter("move IS NOT NULL")
    pairs = series_correlations(
        log_returns,
        "currency",
        ["previous_date", "reported_date"],
        "move",
        min_shared_returns,
    )
    return pairs.toDF("currency_a", "currency_b", "move_count", "correlation")


def _with_log_returns(rates: DataFrame) -> DataFrame:
    return with_previous_rate(rates).withColumn(
        "move", log(safe_divide("fx_rate", "previous_rate"))
    )
