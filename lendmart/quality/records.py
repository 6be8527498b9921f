"""Data quality checks for typed records as delivered, before corrections are resolved."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    expr,
    lit,
    struct,
)

from lendmart.models.records import RECORD_KEY
from lendmart.operators.joins import union_all
from lendmart.operators.latest import keep_latest
from lendmart.portfolios import DATE, MONEY, PERCENT


def column_profile(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` and return exact null, blank and distinct counts for every other column.

    All columns are profiled in one pass by unpivoting them to rows, with partial aggregation before the shuffle.
    """
    column_types = {
        name: data_type for name, data_type in records.dtypes if name != key
    }

    def build_struct_sql(index: int, name: str) -> str:
        """Build a column's unpivot struct. Dates and amounts stay numeric, which groups much faster than strings."""
        number_sql = {DATE: f"unix_date({name})", MONEY: name, PERCENT: name}.get(
            column_types[name]
        )
        text_sql = "NULL" if number_sql else name
        return f"struct({index} AS index, string({text_sql}) AS text, CAST({number_sql or 'NULL'} AS {MONEY}) AS number)"

    frequencies = (
        keep_latest(records, [key], [key])
        .selectExpr(
            f"inline(array({', '.join(build_struct_sql(*column) for column in enumerate(column_types))}))"
        )
        .groupBy("index", "text", "number")
        .agg(count("*").alias("n"))
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    placeholders = records.sparkSession.range(
        len(column_types), numPartitions=1
    ).selectExpr("int(id) AS index", "0L AS n")
    return (
        union_all([frequencies, placeholders])
        .withColumn("is_null", expr("text IS NULL AND number IS NULL"))
        .groupBy(lit(list(column_types))[col("index")].alias("column_name"))
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(IF(is_null, n, 0)) AS null_count"),
            expr("sum(IF(trim(text) = '', n, 0)) AS blank_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("max(IF(is_null, 0, n)) AS top_count"),
        )
    )


def restatements(deliveries: DataFrame) -> DataFrame:
    """Return loan snapshots with multiple versions, and the amount changes from the first version to the last."""
    version = struct(
        "uploaded_at", "record_id", "borrowers_obligation_usd", "disbursed_amount_usd"
    )
    return (
        deliveries.filter("loan_number IS NOT NULL")
        .select(*RECORD_KEY, version.alias("version"))
        .distinct()
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("version_count"),
            F.min("version").alias("first"),
            F.max("version").alias("last"),
        )
        .filter("version_count > 1")
        .selectExpr(
            "source_system",
            "loan_number",
            "snapshot_date",
            "version_count",
            "first.uploaded_at AS first_uploaded_at",
            "last.uploaded_at AS last_uploaded_at",
            "last.borrowers_obligation_usd - first.borrowers_obligation_usd AS obligation_change_usd",
            "last.disbursed_amount_usd - first.disbursed_amount_usd AS disbursed_change_usd",
        )
    )


def upload_delays(deliveries: DataFrame) -> DataFrame:
    """Return each portfolio's record count and cumulative share by snapshot-to-upload delay in days."""
    by_portfolio = Window.partitionBy("source_system")
    cumulative_share = F.sum("record_count").over(
        by_portfolio.orderBy("delay_days")
    ) / F.sum("record_count").over(by_portfolio)
    return (
        deliveries.groupBy(
            "source_system",
            date_diff("uploaded_at", "snapshot_date").alias("delay_days"),
        )
        .agg(count_distinct("record_id").alias("record_count"))
        .withColumn("arrived_share", cumulative_share)
    )
