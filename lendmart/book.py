"""The loan book: the core views of the data on which marts, checks and reports are built."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from lendmart.functions.keys import loan_snapshot_id
from lendmart.models import marts
from lendmart.models.balances import get_balances_for_months, get_monthly_balances
from lendmart.models.history import build_history_by_month, is_loan, loan_history
from lendmart.models.quotes import (
    is_rate_file,
    read_quotes,
    standing_quotes,
    get_valid_rates,
)
from lendmart.models.records import from_source_columns, resolve_corrections
from lendmart.operators.joins import screened, union_all
from lendmart.portfolios import PORTFOLIOS
from lendmart.session import run_concurrently, clone_session
from lendmart.sources.extracts import read_documents, read_extract
from lendmart.warehouse import Warehouse, is_warehouse

# Records expand to many times their Parquet size in a sort, so Spark's default 128 MB input partitions can spill.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


class LoanBook:
    """Loan book backed by a directory of extracts. All views are lazy, so a report scans only the columns it uses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def loan_documents(self) -> DataFrame:
        return read_documents(self.spark, self.folder, "loan_documents")

    @cached_property
    def fx_documents(self) -> DataFrame:
        return read_documents(self.spark, self.folder, "fx_documents")

    @cached_property
    def deliveries(self) -> DataFrame:
        """All source records from both portfolios, including duplicates and corrections."""
        return union_all(
            from_source_columns(
                read_extract(self.spark, self.folder, portfolio.extract), portfolio
            )
            for portfolio in PORTFOLIOS
        )

    @cached_property
    def records(self) -> DataFrame:
        """One record per portfolio, loan and snapshot, with corrections resolved."""
        return resolve_corrections(self.deliveries)

    @cached_property
    def loan_rows(self) -> DataFrame:
        """The resolved records, excluding guarantees and grants."""
        return self.records.filter(is_loan())

    @cached_property
    def history(self) -> DataFrame:
        """The loan rows with their validity date ranges."""
        return loan_history(self.loan_rows)

    def history_to_store(self, condition: Column) -> DataFrame:
        """Build the history of the resolved records that match ``condition``, partitioned by month."""
        return build_history_by_month(
            self.records.filter(condition), self.deliveries.filter(condition)
        )

    def facts_to_store(self) -> DataFrame:
        """Build the balance fact table, partitioned by month."""
        return marts.fact_loan_balances(self.history_to_store(is_loan()))

    @cached_property
    def balances(self) -> DataFrame:
        """The latest row per loan and month."""
        return get_monthly_balances(self.loan_rows)

    def balances_of(self, *months: date) -> DataFrame:
        """Return balances for the months containing the given dates, reading only those months' snapshots."""
        return get_balances_for_months(self.loan_rows, self.deliveries, months)

    @cached_property
    def quotes(self) -> DataFrame:
        """The effective quote per base, currency and day."""
        return standing_quotes(read_quotes(self.fx_documents))

    @cached_property
    def rates(self) -> DataFrame:
        """The valid USD exchange rate per currency and day."""
        return get_valid_rates(self.quotes)

    @cached_property
    def countries(self) -> DataFrame:
        return read_extract(self.spark, self.folder, "countries")

    @cached_property
    def star(self) -> marts.StarSchema:
        return marts.StarSchema(
            marts.dim_borrowers(self.loan_rows),
            marts.dim_countries(self.countries),
            marts.dim_date(self.spark),
            marts.dim_loans(self.loan_rows),
            marts.fact_fx_rates(self.quotes),
            marts.fact_loan_balances(self.history),
        )

    def stored_marts(self, *names: str) -> list[DataFrame]:
        """Return the named marts as stored. Extracts contain no marts, so they are built in a temporary warehouse.

        Each table shuffles only its own columns. Loan terms, the bulk of a record, are shuffled for very few
        historical snapshots.
        """
        temp_warehouse = Warehouse(self.spark)
        book = LoanBook(clone_session(self.spark, _SMALL_PARTITION_CONF), self.folder)
        facts_df = temp_warehouse.publish(
            "marts.fact_loan_balances", book.facts_to_store(), laid_out=True
        )
        builders = {
            "dim_borrowers": lambda: marts.dim_borrowers(book.loan_rows),
            "dim_countries": lambda: marts.dim_countries(self.countries),
            "dim_date": lambda: marts.dim_date(self.spark),
            # The is_current rows always include each loan's latest row.
            "dim_loans": lambda: marts.dim_loans(
                book._loan_rows_covering(facts_df.filter("is_current"))
            ),
            "fact_fx_rates": lambda: marts.fact_fx_rates(self.quotes),
        }
        pending = [name for name in names if name != "fact_loan_balances"]
        run_concurrently(
            self.spark,
            *(
                partial(temp_warehouse.publish, f"marts.{name}", builders[name]())
                for name in pending
            ),
        )
        return [temp_warehouse.read(f"marts.{name}") for name in names]

    def create_views(self) -> None:
        """Register the six marts, ``loan_history``, ``balances`` and ``rates`` as temporary views."""
        views = dict(
            self.star._asdict(),
            loan_history=self.history,
            balances=self.balances,
            rates=self.rates,
        )
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _loan_rows_covering(self, facts_df: DataFrame) -> DataFrame:
        """Return a superset of the loan rows for ``facts_df``. The prefilter keeps all versions of a record or none."""
        deliveries_df = screened(
            self.deliveries, loan_snapshot_id(), facts_df.select("loan_date_id")
        )
        return resolve_corrections(deliveries_df).filter(is_loan())


class StagedLoanBook(LoanBook):
    """Loan book backed by a warehouse. Corrections are already resolved, saving a shuffle, and no JSON is parsed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    @cached_property
    def loan_documents(self) -> DataFrame:
        return self._read_raw("raw.ibrd_documents", "raw.ida_documents").filter(
            ~is_rate_file()
        )

    @cached_property
    def fx_documents(self) -> DataFrame:
        return self._read_raw("raw.fx_documents").filter(is_rate_file())

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.records

    @cached_property
    def records(self) -> DataFrame:
        self.warehouse.require("staging.ibrd_snapshots", "staging.ida_snapshots")
        return self.warehouse.staged_records()

    @cached_property
    def loan_rows(self) -> DataFrame:
        return self._read("staging.loan_history")

    @cached_property
    def history(self) -> DataFrame:
        return self.loan_rows

    def facts_to_store(self) -> DataFrame:
        return marts.fact_loan_balances(self.history)

    def balances_of(self, *months: date) -> DataFrame:
        self.warehouse.require("staging.loan_history")
        periods = {day.replace(day=1) for day in months}
        return get_monthly_balances(
            self.warehouse.table("staging.loan_history").read(periods)
        )

    @cached_property
    def quotes(self) -> DataFrame:
        return self._read("staging.fx_rates")

    @cached_property
    def countries(self) -> DataFrame:
        return self._read("raw.countries")

    @cached_property
    def star(self) -> marts.StarSchema:
        return marts.StarSchema(*self.stored_marts(*marts.StarSchema._fields))

    def stored_marts(self, *names: str) -> list[DataFrame]:
        return [self._read(f"marts.{name}") for name in names]

    def _read(self, name: str) -> DataFrame:
        self.warehouse.require(name)
        return self.warehouse.read(name)

    def _read_raw(self, *names: str) -> DataFrame:
        """Return the union of the named raw tables and the quarantined landed files."""
        if not self.warehouse.holds("audit.raw_loads"):
            raise FileNotFoundError(
                f"No documents have been loaded into {self.folder} yet."
            )
        return union_all(map(self.warehouse.read, [*names, "quarantine.landed_files"]))


def open_book(spark: SparkSession, folder: str) -> LoanBook:
    """Open the loan book for a directory containing either a built warehouse or extracts."""
    return (
        StagedLoanBook(Warehouse(spark, folder))
        if is_warehouse(spark, folder)
        else LoanBook(spark, folder)
    )
