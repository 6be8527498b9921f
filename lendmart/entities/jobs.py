"""Entity resolution jobs for the borrowers in ``data_dir``, a directory of extracts or a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.book import open_book
from lendmart.defaults import REPORTING_MONTH
from lendmart.entities import groups, masters, spellings
from lendmart.functions.dates import month_end_of


def borrower_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants within a country that split one borrower across several keys."""
    return spellings.find_name_matches(open_book(spark, data_dir).loan_rows)


def borrower_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants, acronyms and renamed borrowers into one master record per institution."""
    return masters.build_master_records(
        masters.resolve_borrowers(open_book(spark, data_dir).loan_rows)
    )


def borrower_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each borrower dimension key to its master record so that facts can be aggregated by institution."""
    return masters.build_master_keys(
        masters.resolve_borrowers(open_book(spark, data_dir).loan_rows)
    )


def connected_borrower_groups(
    spark: SparkSession, data_dir: str, *, month: date = REPORTING_MONTH
) -> DataFrame:
    """Group borrowers connected by shared loans or projects, and sum each group's debt."""
    return groups.find_connected_groups(
        open_book(spark, data_dir).loan_rows, month_end_of(month)
    )
