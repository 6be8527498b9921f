"""Run every job on sample, edge-case and empty datasets, and compare its output with its SQL definition if it has one."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lendmart.definitions import list_definition_names
from lendmart.jobs import JOBS
from tests.builders import DEFINED_OPTIONS
from tests.comparing import assert_matches_definition


def check(spark, name: str, data_dir: str) -> bool:
    """Run a job, validate its output and return whether it produced any rows."""
    result_df = JOBS[name](spark, data_dir, **DEFINED_OPTIONS.get(name, {}))
    if name in list_definition_names():
        return assert_matches_definition(result_df, name, data_dir) > 0
    rows = result_df.collect()
    assert not any(
        isinstance(value, float) and math.isnan(value) for row in rows for value in row
    )
    return bool(rows)


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since Spark query planning dominates runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check,
                spark,
                case["name"],
                request.getfixturevalue(f"{case['tables']}_dir"),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_job_produces_valid_output(outcomes, name, tables):
    has_rows = outcomes[name, tables].result()
    assert has_rows or tables == "empty", "these tables don't exercise the job"
