"""Full build with quality gates (write-audit-publish): validate the raw data, build, check the keys, then publish."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lendmart.book import LoanBook, StagedLoanBook
from lendmart.models.quotes import read_quotes
from lendmart.plans import build
from lendmart.quality import documents, keys, rates
from lendmart.storage.scratch import cached
from lendmart.warehouse import DraftWarehouse, Warehouse

GATES = ("freshness", "loans", "rates", "keys")
RESULTS = "audit.gate_results"
FAILURES = "audit.gate_failures"

_FACT_TABLE = "marts.fact_loan_balances"
# This key check covers every balance fact, so its checked count is the fact table's row count.
_FACT_COUNT_CHECK = ("fact_loan_balances", "not_null")


@dataclass(frozen=True)
class GatedRun:
    """Outcome of a gated build: its per-warehouse run number and the gate that blocked publishing, if any."""

    number: int
    blocked_by: str | None

    @property
    def is_published(self) -> bool:
        return self.blocked_by is None


@dataclass(frozen=True)
class _GateResult:
    """Result of one quality gate. ``fact_count`` is set only by the keys gate, which reads the new marts."""

    checked: int
    failed: int
    tolerated_share: float
    fact_count: int | None = None

    @property
    def status(self) -> str:
        return (
            "pass"
            if not self.failed
            else (
                "block" if self.failed / self.checked > self.tolerated_share else "warn"
            )
        )


def build_with_quality_gates(
    warehouse: Warehouse,
    source: LoanBook,
    countries: DataFrame,
    economies: DataFrame,
    tolerated_share: float,
    check_time: datetime,
) -> GatedRun:
    """Run the gates in order, log their results and failing records, and publish the build unless one blocks.

    A stale source only warns. The raw loan and rate gates block if their failure rate exceeds ``tolerated_share``,
    and the keys gate blocks on any failed check. A blocked or failed run leaves all built tables unchanged.
    """
    run_id = (warehouse.read(RESULTS).agg(F.max("run")).first()[0] or 0) + 1
    draft = DraftWarehouse(warehouse, build.BUILT_TABLES)

    def log_failures(gate: str, failures: DataFrame) -> None:
        warehouse.log(FAILURES).write(
            failures.withColumns({"run": lit(run_id), "gate": lit(gate)}), gate, run_id
        )

    def run_gates() -> Iterator[_GateResult]:
        freshness = documents.source_freshness(source.loan_documents, check_time)
        stale_reason = "IF(status = 'warn', 'silent for too long', NULL) AS reason"
        evaluated = freshness.selectExpr("source_system AS subject", stale_reason)
        yield _count_failures(evaluated, 1.0, partial(log_failures, "freshness"))

        excess_reason = "IF(excess_usd > 0, 'disbursed ' || excess_usd || ' beyond the principal', NULL) AS reason"
        records = documents.disbursement_excess(source.loan_documents).filter(
            "excess_usd IS NOT NULL"
        )
        evaluated = records.selectExpr(
            "object_key || ' record ' || record_index AS subject", excess_reason
        )
        yield _count_failures(
            evaluated, tolerated_share, partial(log_failures, "loans")
        )

        with cached(read_quotes(source.fx_documents)) as entries:
            evaluated = rates.validate_quotes(entries).selectExpr(
                "object_key || ' ' || quote_currency AS subject", "reason"
            )
            yield _count_failures(
                evaluated.distinct(), tolerated_share, partial(log_failures, "rates")
            )

            raw_documents = source.loan_documents, source.fx_documents
            build.build_warehouse(
                draft,
                *raw_documents,
                countries,
                economies,
                full_refresh=True,
                fx_entries=entries,
            )

        with cached(
            keys.check_key_constraints(StagedLoanBook(draft).star)
        ) as key_results:
            checks = keys.summarize_key_checks(key_results).collect()
            subject = "concat_ws(' ', table_name, column_name, key) AS subject"
            log_failures(
                "keys",
                key_results.filter("failed_count > 0").selectExpr(
                    subject, "check_name AS reason"
                ),
            )
        (fact_count,) = (
            check.checked_count
            for check in checks
            if (check.table_name, check.check_name) == _FACT_COUNT_CHECK
        )
        yield _GateResult(
            len(checks),
            sum(check.status == "fail" for check in checks),
            0.0,
            fact_count,
        )

    outcomes = dict.fromkeys(GATES, "NULL, NULL, 'skipped'")
    blocked_by = None
    for gate, gate_result in zip(GATES, run_gates()):
        outcomes[gate] = (
            f"{gate_result.checked}L, {gate_result.failed}L, '{gate_result.status}'"
        )
        if gate_result.status == "block":
            blocked_by = gate
            row_count = (
                warehouse.read(_FACT_TABLE).count()
                if warehouse.table(_FACT_TABLE).exists()
                else None
            )
            break
    else:
        draft.release()
        row_count = gate_result.fact_count

    values_sql = ", ".join(
        f"({run_id}, '{gate}', {outcome})" for gate, outcome in outcomes.items()
    )
    results = warehouse.spark.sql(
        f"VALUES {values_sql} AS results(run, gate, checked_count, failed_count, status)"
    )
    warehouse.log(RESULTS).write(
        results.withColumn("published_rows", lit(row_count).cast("bigint")),
        "gates",
        run_id,
    )
    return GatedRun(run_id, blocked_by)


def _count_failures(
    df: DataFrame, tolerated_share: float, log_failures: Callable[[DataFrame], None]
) -> _GateResult:
    """Count checked and failed rows in the same pass that logs the failures (rows with a non-null ``reason``)."""
    observation = Observation()
    observed = df.observe(
        observation, count("*").alias("checked"), count("reason").alias("failed")
    )
    log_failures(observed.filter("reason IS NOT NULL"))
    # Spark may report no metrics for an empty DataFrame.
    metrics = observation.get
    return _GateResult(
        metrics.get("checked", 0), metrics.get("failed", 0), tolerated_share
    )
