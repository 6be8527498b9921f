"""Data quality checks on raw statement documents, intended to run before a build.

A file delivered more than once is counted once. Deduplication happens after each file has been reduced to a few
narrow rows, so the JSON payloads are never shuffled.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lendmart.functions.dates import utc_literal
from lendmart.functions.json_values import parse_value_sql
from lendmart.functions.money import total
from lendmart.models.history import is_loan
from lendmart.models.records import RECORD_KEY
from lendmart.models.statements import (
    PRECEDENCE,
    parse_statements,
    read_records,
    source_system,
    get_latest_records,
)
from lendmart.operators.days import distinct_days
from lendmart.operators.joins import null_safe_join, union_all
from lendmart.plans.feeds import STATEMENT_LOOKBACK
from lendmart.portfolios import PORTFOLIOS, TEXT
from lendmart.storage.scratch import materialize

# Maximum time a portfolio may go without a new file. Statements arrive monthly.
FRESHNESS_THRESHOLD = timedelta(days=30)

_DECLARED_KEYS = [
    (portfolio.name, field.key, field.type)
    for portfolio in PORTFOLIOS
    for field in portfolio.published
]


def source_freshness(
    documents: DataFrame, check_time: datetime, max_age: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Each portfolio's files and their last arrival, with status ``warn`` if it has been silent for too long."""
    portfolios = _create_literal_df(
        documents.sparkSession,
        [(portfolio.name,) for portfolio in PORTFOLIOS],
        "source_system",
    )
    arrivals = documents.select(source_system(), "object_key", "landed_at").filter(
        "source_system IS NOT NULL"
    )
    is_fresh = col("last_landed_at") >= utc_literal(check_time - max_age)
    return (
        union_all([portfolios, arrivals])
        .groupBy("source_system")
        .agg(
            count_distinct("object_key").alias("file_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("status", when(is_fresh, "pass").otherwise("warn"))
    )


def disbursement_excess(documents: DataFrame) -> DataFrame:
    """Return every raw record with ``excess_usd``: disbursed amount minus principal, or null if either is unknown."""
    fields = ("loan_number", "disbursed_amount_usd", "original_principal_amount_usd")
    return (
        read_records(documents, fields=fields)
        .filter("record_index IS NOT NULL")
        .select("object_key", "record_index", "source_system", "snapshot_date", *fields)
        .distinct()
        .withColumn(
            "excess_usd",
            col("disbursed_amount_usd") - col("original_principal_amount_usd"),
        )
    )


def excess_by_statement(records: DataFrame) -> DataFrame:
    """Aggregate the output of ``disbursement_excess`` by portfolio and snapshot date."""
    is_over_disbursed = col("excess_usd") > 0
    return (
        records.groupBy("source_system", "snapshot_date")
        .agg(
            count("*").alias("record_count"),
            count("excess_usd").alias("checked_count"),
            count_if(is_over_disbursed).alias("failed_count"),
            total("excess_usd", is_over_disbursed).alias("excess_usd"),
        )
        .withColumn("passed", col("failed_count") == 0)
    )


def schema_drift(documents: DataFrame) -> DataFrame:
    """Count missing, null, unparseable and valid values per portfolio and JSON key, including undeclared keys."""
    declared_fields = _create_literal_df(
        documents.sparkSession,
        _DECLARED_KEYS,
        "source_system",
        "field",
        "declared_type",
    )
    field_counts = (
        union_all([declared_fields, _key_counts(documents)])
        .groupBy("source_system", "field")
        .agg(
            F.max("declared_type").alias("declared_type"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("present", "filled", "readable")
            ),
        )
    )
    record_count = F.sum(when(isnull("field"), col("present")).otherwise(0)).over(
        Window.partitionBy("source_system")
    )
    return field_counts.select(
        "source_system",
        "field",
        "declared_type",
        (record_count - col("present")).alias("missing_count"),
        (col("present") - col("filled")).alias("null_count"),
        (col("filled") - col("readable")).alias("unreadable_count"),
        col("readable").alias("readable_count"),
    ).filter("field IS NOT NULL")


def load_reconciliation(documents: DataFrame) -> DataFrame:
    """Count the rejected, superseded, excluded and loaded records in each statement."""
    source_records = (
        read_records(documents)
        .filter("defect IS NULL")
        .select(
            *RECORD_KEY,
            *PRECEDENCE,
            expr("record_index IS NOT NULL AND rejects IS NULL AS is_readable"),
            is_loan().alias("is_loan"),
            "borrowers_obligation_usd",
        )
        .distinct()
    )
    valid_version = when(
        col("is_readable"), struct(*PRECEDENCE, "is_loan", "borrowers_obligation_usd")
    )
    per_loan_df = source_records.groupBy(*RECORD_KEY).agg(
        expr("count_if(coalesce(record_index, 0) = 0) AS documents"),
        count("record_index").alias("records"),
        count_if("is_readable").alias("readable"),
        F.max(valid_version).alias("standing"),
    )
    is_loaded = col("standing.is_loan")
    return per_loan_df.groupBy("source_system", "snapshot_date").agg(
        F.sum("documents").alias("document_count"),
        F.sum("records").alias("record_count"),
        (F.sum("records") - F.sum("readable")).alias("rejected_count"),
        (F.sum("readable") - count("standing")).alias("superseded_count"),
        count_if(~is_loaded).alias("excluded_count"),
        count_if(is_loaded).alias("loaded_count"),
        total("standing.borrowers_obligation_usd", is_loaded).alias(
            "loaded_obligation_usd"
        ),
    )


def lookback_misses(documents: DataFrame, loaded_records: DataFrame) -> DataFrame:
    """Return source records that are missing or stale in ``loaded_records`` but fall outside the lookback window.

    An incremental merge only covers the lookback from the latest loaded upload, so these need a full refresh.
    """
    cutoffs = loaded_records.groupBy("source_system").agg(
        date_sub(F.max("uploaded_at"), STATEMENT_LOOKBACK.days).alias("cutoff")
    )
    latest_records = get_latest_records(read_records(documents)).select(
        *RECORD_KEY, "object_key", "uploaded_at"
    )
    # Safe to broadcast: there is only one cutoff per portfolio.
    outside_lookback_df = materialize(
        latest_records.join(broadcast(cutoffs), "source_system").filter(
            "uploaded_at <= cutoff"
        ),
        "late",
    )
    target_df = (
        loaded_records.filter(
            col("snapshot_date").isin(
                distinct_days(outside_lookback_df, "snapshot_date")
            )
        )
        .groupBy(*RECORD_KEY)
        .agg(F.max("uploaded_at").alias("target_uploaded_at"))
    )
    return (
        null_safe_join(outside_lookback_df, target_df, RECORD_KEY, "left")
        .filter("target_uploaded_at IS NULL OR target_uploaded_at < uploaded_at")
        .selectExpr(
            "source_system",
            "loan_number",
            "snapshot_date",
            "IF(target_uploaded_at IS NULL, 'missing', 'stale') AS kind",
            "object_key",
            "uploaded_at",
            "target_uploaded_at",
        )
    )


def _key_counts(documents: DataFrame) -> DataFrame:
    """Count ``present``, non-null (``filled``) and parseable (``readable``) values per document and JSON key.

    The row with a null ``field`` holds the document's record count.
    """
    is_parseable = isnotnull("value")
    for portfolio in PORTFOLIOS:
        for data_type in sorted({field.type for field in portfolio.published} - {TEXT}):
            keys = [
                field.key for field in portfolio.published if field.type == data_type
            ]
            has_type = (col("source_system") == portfolio.name) & col("field").isin(
                keys
            )
            is_parseable &= ~has_type | isnotnull(
                expr(parse_value_sql("value", data_type))
            )

    copy_count_sql = "sum(first_records) OVER (PARTITION BY object_key)"
    return (
        parse_statements(documents, "map<string, string>")
        .selectExpr(
            "object_key", "source_system", "posexplode(loans) AS (record_index, record)"
        )
        .selectExpr(
            "* EXCEPT (record)",
            "inline(concat(array(struct(NULL AS key, NULL AS value)), map_entries(record))) AS (field, value)",
        )
        .groupBy("object_key", "source_system", "field")
        .agg(
            count("*").alias("present"),
            count("value").alias("filled"),
            count_if(is_parseable).alias("readable"),
            expr("count_if(field IS NULL AND record_index = 0) AS first_records"),
        )
        .selectExpr(
            "source_system",
            "field",
            *(
                f"{name} DIV {copy_count_sql} AS {name}"
                for name in ("present", "filled", "readable")
            ),
        )
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple[str, ...]], *column_names: str
) -> DataFrame:
    values_sql = ", ".join(f"({', '.join(map(repr, row))})" for row in rows)
    return spark.sql(f"VALUES {values_sql} AS given({', '.join(column_names)})")
