"""Primary key and referential integrity checks for the star schema."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, when

from lendmart.models.marts import StarSchema
from lendmart.operators.joins import union_all

# Maps each table to its primary key column.
_PRIMARY_KEYS = {
    "dim_borrowers": "borrower_id",
    "dim_countries": "country_id",
    "dim_date": "calendar_date",
    "dim_loans": "loan_id",
    "fact_fx_rates": "fx_rate_id",
    "fact_loan_balances": "loan_date_id",
}
# Maps each foreign key, as (table, column), to the referenced table.
_FOREIGN_KEYS = {
    ("dim_loans", "borrower_id"): "dim_borrowers",
    ("fact_fx_rates", "reported_date"): "dim_date",
    ("fact_loan_balances", "balance_date"): "dim_date",
    ("fact_loan_balances", "borrower_id"): "dim_borrowers",
    ("fact_loan_balances", "country_id"): "dim_countries",
    ("fact_loan_balances", "loan_id"): "dim_loans",
}
# These are maintained independently of the statements, so an orphaned key indicates a data issue, not a broken build.
_WARN_ONLY_DIMENSIONS = ("dim_countries", "dim_date")


def check_key_constraints(star: StarSchema) -> DataFrame:
    """Count checked and failed rows per check and ``key``. Null foreign keys are not treated as orphans.

    Primary and foreign keys are counted in a single aggregation, so each table is scanned once with no joins.
    """
    target_tables = {
        (table, key): table for table, key in _PRIMARY_KEYS.items()
    } | _FOREIGN_KEYS

    def unpivot_keys(table_name: str, df: DataFrame) -> DataFrame:
        stack_args = [
            f"'{target}', string({key}), '{table}_{key}'"
            for (table, key), target in target_tables.items()
            if table == table_name
        ]
        # Scope uniqueness by portfolio, since both may report the same loan number on the same day.
        scope = "source_system" if table_name == "fact_loan_balances" else "''"
        unpivoted_df = df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target, key, mention)",
            f"{scope} AS scope",
        )
        return unpivoted_df.withColumn(
            "scope", when(col("target") == table_name, col("scope")).otherwise("")
        )

    key_counts = (
        union_all(
            unpivot_keys(table_name, df) for table_name, df in star._asdict().items()
        )
        .groupBy("target", "key", "scope")
        .agg(
            *(
                expr(f"count_if(mention = '{table}_{key}') AS {table}_{key}")
                for table, key in target_tables
            )
        )
    )
    check_structs_sql = ", ".join(
        f"struct('{table}', '{key}', '{check}', IF({filter_sql}, {table}_{key}, 0), {failure_sql})"
        for table, key, check, filter_sql, failure_sql in _iter_key_checks()
    )
    return (
        key_counts.selectExpr(f"inline(array({check_structs_sql}))", "key")
        .toDF(
            "table_name", "column_name", "check_name", "checked_count", "fails", "key"
        )
        .filter("checked_count > 0")
        .selectExpr("* EXCEPT (fails)", "IF(fails, checked_count, 0) AS failed_count")
    )


def summarize_key_checks(check_results: DataFrame) -> DataFrame:
    """Return one row per check with its ``status``: ``pass``, ``fail``, or ``warn`` for country or date orphans."""
    values_sql = ", ".join(
        f"('{table}', '{key}', '{check}', 0L, 0L)"
        for table, key, check, _, _ in _iter_key_checks()
    )
    all_checks = check_results.sparkSession.sql(
        f"VALUES {values_sql} AS checks(table_name, column_name, check_name, checked_count, failed_count)"
    )
    warn_only_columns = [
        f"{table}.{key}"
        for (table, key), target in _FOREIGN_KEYS.items()
        if target in _WARN_ONLY_DIMENSIONS
    ]
    is_warn_only = concat_ws(".", "table_name", "column_name").isin(warn_only_columns)
    return (
        union_all([all_checks, check_results])
        .groupBy("table_name", "column_name", "check_name")
        .agg(*(F.sum(name).alias(name) for name in ("checked_count", "failed_count")))
        .withColumn(
            "status",
            when(col("failed_count") == 0, "pass")
            .when(is_warn_only, "warn")
            .otherwise("fail"),
        )
    )


def _iter_key_checks() -> Iterator[tuple[str, str, str, str, str]]:
    """Yield (table, column, check name, filter SQL, failure SQL). Both predicates apply to the per-key counts."""
    for table, key in _PRIMARY_KEYS.items():
        yield table, key, "not_null", "true", "key IS NULL"
        yield table, key, "unique", "key IS NOT NULL", f"{table}_{key} > 1"
    for (table, key), target in _FOREIGN_KEYS.items():
        yield table, key, "relationship", "key IS NOT NULL", f"{target}_{_PRIMARY_KEYS[target]} = 0"


def calendar_coverage(star: StarSchema) -> DataFrame:
    """Return the date dimension with daily fact counts. Fact dates missing from the dimension have null attributes."""
    fact_date_dfs = [
        star.fact_loan_balances.selectExpr(
            "balance_date AS calendar_date", "true AS is_balance"
        ),
        star.fact_fx_rates.selectExpr(
            "reported_date AS calendar_date", "false AS is_balance"
        ),
    ]
    count_exprs = [
        expr("count_if(is_balance) AS balance_count"),
        expr("count_if(NOT is_balance) AS rate_count"),
    ]
    daily_counts = union_all(fact_date_dfs).groupBy("calendar_date").agg(*count_exprs)
    return star.dim_date.join(daily_counts, "calendar_date", "full").fillna(
        0, ["balance_count", "rate_count"]
    )
