"""Approximate distinct counts and quantiles from mergeable sketches, for dashboards where exact ones are too slow."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from lendmart.reports.measures import sum_measures, loan_count

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The quantile rank error is at most 1 / _QUANTILE_ACCURACY of the group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def active_borrowers(balances: DataFrame) -> DataFrame:
    """Estimate distinct borrowers and projects with debt per region, merging monthly sketches for years and ``all``."""
    borrower_hash = xxhash64("borrower", isnull("borrower"), "country_code")
    # Hash the project ID too, because the sketch ignores empty strings.
    project_hash = when(isnotnull("project_id"), xxhash64("project_id"))
    monthly_sketches = (
        balances.filter("borrowers_obligation_usd > 0")
        .groupBy("region", "month")
        .agg(
            count("*").alias("balance_count"),
            hll_sketch_agg(borrower_hash, _REGISTER_BITS).alias("borrower"),
            hll_sketch_agg(project_hash, _REGISTER_BITS).alias("project"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("borrower", "project")
    ]
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(*sum_measures("balance_count"), *estimates)
    )


def obligation_quantiles(balances: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of outstanding loan size per portfolio and month."""
    quantiles = percentile_approx(
        "borrowers_obligation_usd", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        balances.filter("borrowers_obligation_usd > 0")
        .groupBy("source_system", "month")
        .agg(
            loan_count(),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
