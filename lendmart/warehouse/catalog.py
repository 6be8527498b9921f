"""Register warehouse tables in the Spark SQL catalog, for queries such as ``SELECT * FROM marts.dim_loans``."""

from pyspark.sql import DataFrame

from lendmart.storage import files
from lendmart.storage.table import BATCH_COLUMNS, TableSpec
from lendmart.warehouse.access import Warehouse
from lendmart.warehouse.glossary import get_column_description
from lendmart.warehouse.layout import LOGS, TABLES


def register_tables(warehouse: Warehouse, schema_prefix: str = "") -> list[str]:
    """Register every written table as an external table, with comments, and return the qualified names.

    Rerun after each load to sync the catalog's partitions. Raises ValueError if a name is already registered
    with a different location; existing tables are never dropped.
    """
    spark = warehouse.spark
    registered = []
    for name, spec in (TABLES | LOGS).items():
        if not warehouse.holds(name):
            continue
        qualified_name = schema_prefix + name
        location = files.qualify_path(spark, warehouse.path(name))
        partition_ddl = BATCH_COLUMNS if name in LOGS else _partition_column_ddl(spec)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified_name.rpartition('.')[0]}")
        spark.sql(_create_table_ddl(qualified_name, spec, partition_ddl, location))
        (location_row,) = (
            spark.sql(f"DESCRIBE EXTENDED {qualified_name}")
            .filter("col_name = 'Location'")
            .collect()
        )
        if files.qualify_path(spark, location_row.data_type) != location:
            raise ValueError(
                f"{qualified_name} already stands for {location_row.data_type}; choose a schema prefix."
            )
        if partition_ddl:
            spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        spark.catalog.refreshTable(qualified_name)
        registered.append(qualified_name)
    return registered


def save_bucketed_by_loan(df: DataFrame, name: str, num_buckets: int) -> DataFrame:
    """Save loan rows or balances as a new catalog table, bucketed by loan number, and return it.

    Bucketing lets per-loan time series reports run without a shuffle. Aim for about one bucket per 256 MB.
    """
    df.repartition(num_buckets, "loan_number").write.bucketBy(
        num_buckets, "loan_number"
    ).saveAsTable(name, "parquet")
    return df.sparkSession.table(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_column_ddl(spec: TableSpec) -> str | None:
    if not spec.partition_by:
        return None
    data_type, label = (
        ("int", "A hash")
        if spec.buckets
        else ("date", f"The first day of the {spec.partition_unit}")
    )
    return (
        f"{spec.partition_column} {data_type} COMMENT '{label} of {spec.partition_by}.'"
    )


def _create_table_ddl(
    name: str, spec: TableSpec, partition_ddl: str | None, location: str
) -> str:
    column_defs = [
        f"`{column}` {data_type}"
        + (
            f" COMMENT {_quote_sql_string(comment)}"
            if (comment := get_column_description(column))
            else ""
        )
        for column, data_type in spec.columns.items()
    ]
    partition_clause = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(column_defs)}) USING parquet {partition_clause}"
        f" LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(spec.description)}"
    )
