"""Compare sketch-based approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from lendmart.definitions import build_definition_query
from lendmart.reports import estimates, jobs
from tests.comparing import run_sql

OUTSTANDING_BALANCES_SQL = (
    f"({build_definition_query('balances')}) WHERE borrowers_obligation_usd > 0"
)


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT region, period, count(*), count(DISTINCT (borrower, country_code)), count(DISTINCT project_id)
            FROM (SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period FROM {OUTSTANDING_BALANCES_SQL})
            GROUP BY ALL""",
        data_dir,
    )
    estimates_by_group = {
        row[:2]: row[2:]
        for row in jobs.approx_active_borrowers(spark, data_dir).collect()
    }
    assert len(estimates_by_group) == len(exact_rows)
    for region, period, balance_count, *distinct_counts in exact_rows:
        assert estimates_by_group[region, period] == (
            balance_count,
            *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts),
        )


def test_distinct_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    high_cardinality_df = spark.range(600_000).selectExpr(
        "'North' AS region",
        "last_day(make_date(2024, 1 + id % 3, 1)) AS month",
        "string(id DIV 2) AS borrower",
        "'AA' AS country_code",
        "string(id DIV 6) AS project_id",
        "1 AS borrowers_obligation_usd",
    )
    totals = (
        estimates.active_borrowers(high_cardinality_df).filter("period = 'all'").first()
    )
    assert (totals.borrower_estimate, totals.project_estimate) == pytest.approx(
        (300_000, 100_000), rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    obligations_sql = f"SELECT source_system, month, list(borrowers_obligation_usd) FROM {OUTSTANDING_BALANCES_SQL} GROUP BY ALL"
    _, groups = run_sql(obligations_sql, data_dir)
    estimates_by_group = {
        row[:2]: row[2:]
        for row in jobs.approx_obligation_quantiles(spark, data_dir).collect()
    }
    assert len(estimates_by_group) == len(groups)
    for portfolio, month, values in groups:
        values.sort()
        count, *quantiles = estimates_by_group[portfolio, month]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
