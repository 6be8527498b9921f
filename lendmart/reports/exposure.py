"""Exposure reports by region, borrower, instrument and project."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    least,
    lit,
    quarter,
    row_number,
    struct,
    when,
    year,
)

from lendmart.functions.keys import country_id
from lendmart.functions.money import safe_divide, total
from lendmart.models.balances import latest_value, get_monthly_balances
from lendmart.models.history import is_loan
from lendmart.models.marts import dim_countries
from lendmart.operators.ranks import value_ranks
from lendmart.portfolios import PORTFOLIOS
from lendmart.reports.measures import sum_measures, loan_count, obligation, undisbursed

# Number of largest borrowers used in rankings and concentration metrics.
TOP_BORROWERS = 10

_ROLLUP_LEVELS = ("region", "country_code", "source_system")


def quarterly_exposure(balances: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute quarter-end totals by the country dimension's region and income group, and the loan dimension's type.

    The loan type comes from the latest balance via a window function, which avoids joining the loan dimension.
    Facts are pre-aggregated by borrower before the join to the country dimension.
    """
    borrower_totals = (
        balances.withColumn("loan_type", latest_value("loan_type"))
        .filter("month(month) % 3 = 0")
        .groupBy("month", "loan_type", "country_code", "borrower")
        .agg(loan_count(), obligation(), undisbursed())
    )
    return (
        borrower_totals.select("*", country_id())
        .join(dim_countries(countries), "country_id", "left")
        .groupBy(
            year("month").alias("year"),
            quarter("month").alias("quarter"),
            "region",
            "income_group",
            "loan_type",
        )
        .agg(
            *sum_measures("loan_count"),
            count("*").alias("borrower_count"),
            *sum_measures("obligation_usd", "undisbursed_usd"),
        )
    )


def exposure_rollup(balances: DataFrame) -> DataFrame:
    """Roll up monthly totals and exact project counts by ``level``: overall (0), region (1), country (2), portfolio (3).

    A distinct count in a rollup would shuffle every row once per level. Instead, each project is flagged in
    exactly one finest-grain group per subtotal, and the flags are summed like any additive measure.
    """
    project_totals = balances.groupBy("month", "project_id", *_ROLLUP_LEVELS).agg(
        loan_count(), obligation(), undisbursed()
    )
    project_window = Window.partitionBy("month", "project_id").orderBy(*_ROLLUP_LEVELS)
    subtotal_keys = [
        struct("month", *_ROLLUP_LEVELS[:level])
        for level in range(len(_ROLLUP_LEVELS) + 1)
    ]
    first_row_flags = {
        f"opens_{level}": isnotnull("project_id")
        & ~key.eqNullSafe(lag(key).over(project_window))
        for level, key in enumerate(subtotal_keys)
    }
    level = len(_ROLLUP_LEVELS) - bit_count(grouping_id())
    return (
        project_totals.withColumns(first_row_flags)
        .groupingSets(
            [
                ["month", *_ROLLUP_LEVELS[:depth]]
                for depth in range(len(first_row_flags))
            ],
            "month",
            *_ROLLUP_LEVELS,
        )
        .agg(
            level.alias("level"),
            array(*map(count_if, first_row_flags))[level].alias("project_count"),
            *sum_measures("loan_count", "obligation_usd", "undisbursed_usd"),
        )
        .select(
            "month",
            "level",
            *_ROLLUP_LEVELS,
            "loan_count",
            "project_count",
            "obligation_usd",
            "undisbursed_usd",
        )
    )


def top_borrowers(balances: DataFrame, top_n: int = TOP_BORROWERS) -> DataFrame:
    """Return the ``top_n`` borrowers by debt per month and region, with their share of the regional total.

    Spark applies the rank limit to each input partition, so no single task ranks all of a region's borrowers.
    """
    valid_balances = balances.dropna(subset=["region", "borrower", "country_code"])
    debtors = _debtors(valid_balances, "month", "region")
    region_totals = debtors.groupBy("month", "region").agg(
        F.sum("obligation_usd").alias("region_usd")
    )
    rank_window = Window.partitionBy("month", "region").orderBy(
        desc("obligation_usd"), "borrower", "country_code"
    )
    return (
        debtors.withColumn("borrower_rank", row_number().over(rank_window))
        .filter(col("borrower_rank") <= top_n)
        .join(region_totals, ["month", "region"])
        .select(
            "month",
            "region",
            "borrower_rank",
            "borrower",
            "country_code",
            "loan_count",
            "obligation_usd",
            safe_divide("obligation_usd", "region_usd").alias("region_share"),
        )
    )


def concentration(balances: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index, top-ten share and Gini index of borrower debt per portfolio and month.

    Gini uses ranks to avoid pairwise comparisons: each debt is weighted by the count of smaller minus larger debts.
    """
    group_cols = ["source_system", "month"]
    ranked = value_ranks(_debtors(balances, *group_cols), group_cols, "obligation_usd")
    debt = col("obligation_usd").cast("double")
    ties = col("ties")
    count_above = col("group_size") - col("below") - ties
    total_debt = F.sum(debt * ties)
    return ranked.groupBy(*group_cols).agg(
        F.sum(ties).alias("borrower_count"),
        total(col("obligation_usd") * ties).alias("obligation_usd"),
        (F.sum(debt * debt * ties) / (total_debt * total_debt)).alias("hhi"),
        (
            F.sum(debt * least(ties, greatest(TOP_BORROWERS - count_above, lit(0))))
            / total_debt
        ).alias("top10_share"),
        (
            F.sum(debt * ties * (col("below") - count_above))
            / (F.sum(ties) * total_debt)
        ).alias("gini"),
    )


def weighted_interest_rates(balances: DataFrame) -> DataFrame:
    """Compute the debt-weighted rate per month and instrument. A rate of 0 denotes multiple rates and is excluded."""
    priced_debt = total("borrowers_obligation_usd", col("interest_rate") != 0)
    return (
        balances.filter("borrowers_obligation_usd > 0")
        .groupBy("month", "source_system", "loan_type")
        .agg(
            loan_count(),
            obligation(),
            safe_divide(
                expr("sum(borrowers_obligation_usd * interest_rate)"), priced_debt
            ).alias("weighted_rate"),
            safe_divide(priced_debt, obligation()).alias("priced_share"),
        )
    )


def project_financing(balances: DataFrame) -> DataFrame:
    """Aggregate one month's balances by project. A project is blended if both portfolios lend to it."""
    name_by_loan = when(
        isnotnull("project_name"), struct("loan_number", "project_name")
    )
    principal_totals = [
        total(
            "original_principal_amount_usd", col("source_system") == portfolio.name
        ).alias(f"{portfolio.slug}_principal_usd")
        for portfolio in PORTFOLIOS
    ]
    return (
        balances.filter("project_id IS NOT NULL")
        .groupBy("project_id")
        .agg(
            F.min(name_by_loan)["project_name"].alias("project_name"),
            loan_count(),
            count_distinct("country_code").alias("country_count"),
            *principal_totals,
            total("disbursed_amount_usd").alias("disbursed_usd"),
            (F.min("source_system") != F.max("source_system")).alias("is_blended"),
            F.min("board_approval_date").alias("first_approval"),
        )
    )


def excluded_instruments(records: DataFrame) -> DataFrame:
    """Compute monthly totals of the current non-loan records: guarantees, grants and records without a type."""
    return (
        get_monthly_balances(records.filter(~is_loan()))
        .groupBy("month", "source_system", "loan_type")
        .agg(
            count("*").alias("instrument_count"),
            total("original_principal_amount_usd").alias("principal_usd"),
            total("disbursed_amount_usd").alias("disbursed_usd"),
            undisbursed(),
        )
    )


def _debtors(balances: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate balances by group and borrower, keeping borrowers with a positive obligation."""
    borrower_totals = balances.groupBy(*group_cols, "borrower", "country_code").agg(
        loan_count(), obligation()
    )
    return borrower_totals.filter("obligation_usd > 0")
