"""Expectations on raw documents: checks that persist failing rows and return a result that can gate a build."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendmart.models.quotes import read_quotes
from lendmart.quality.documents import disbursement_excess, excess_by_statement
from lendmart.quality.rates import implausible_quotes
from lendmart.session import run_concurrently
from lendmart.storage.scratch import cached
from lendmart.warehouse import Warehouse


class ExpectationFailed(ValueError):
    """Raised when an enforced expectation fails."""


@dataclass(frozen=True)
class ExpectationResult:
    """The result of an expectation: its ``report`` and the persisted failing rows."""

    expectation: str
    report: DataFrame
    failures: DataFrame

    @property
    def passed(self) -> bool:
        return self.failures.isEmpty()

    def enforce(self) -> None:
        if not self.passed:
            raise ExpectationFailed(
                f"{self.failures.count()} rows break the expectation that {self.expectation}."
            )


def expect_disbursed_within_principal(
    warehouse: Warehouse, loan_documents: DataFrame
) -> ExpectationResult:
    """Check all raw records, including superseded ones, for over-disbursement. Report one row per statement."""
    with cached(disbursement_excess(loan_documents)) as records:
        report, failures = run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(
                "audit.disbursement_expectation", excess_by_statement(records)
            ),
            lambda: warehouse.publish(
                "audit.over_disbursed_records", records.filter("excess_usd > 0")
            ),
        )
    return ExpectationResult(
        "no loan disburses more than its principal", report, failures
    )


def expect_plausible_quotes(
    warehouse: Warehouse, fx_documents: DataFrame
) -> ExpectationResult:
    """Check all raw quotes, including superseded ones, for outliers. Report the failing quotes."""
    with cached(read_quotes(fx_documents)) as quotes:
        failures = warehouse.publish(
            "audit.implausible_quotes", implausible_quotes(quotes)
        )
    return ExpectationResult(
        "every quote lies near its currency's recent rates", failures, failures
    )
