"""Helpers for building small test inputs. All names, amounts and documents are synthetic."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from lendmart.functions.dates import month_end_of
from lendmart.models.balances import get_monthly_balances
from lendmart.portfolios import FIELD_TYPES, MONEY, PERCENT, Portfolio
from lendmart.sources.extracts import SCHEMAS
from lendmart.storage import files

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
    PERCENT: pa.decimal128(4, 2),
    "decimal(16,8)": pa.decimal128(16, 8),
}
_record_ids = count(1)

# Dates assumed by the SQL definitions, for jobs that default to the current time or require explicit dates.
DEFINED_OPTIONS = {
    "land_loan_files": dict(run_day=date(2025, 6, 20)),
    "loan_files_to_balances": dict(run_day=date(2025, 6, 20)),
    "source_freshness": dict(check_time=datetime(2025, 6, 25)),
    "gated_warehouse_build": dict(check_time=datetime(2025, 6, 25)),
    "withdraw_loan_uploads": dict(
        first_day=date(2025, 3, 1), last_day=date(2025, 3, 31)
    ),
}


def _table(ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dates and timestamps may be ISO strings, and decimals any number."""
    schema = [column.split(" ") for column in ddl.split(", ")]
    names = [name for name, _ in schema]

    def coerce(value, dtype: str):
        if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
            return (date if dtype == "date" else datetime).fromisoformat(value)
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    columns = [
        pa.array([coerce(row.get(name), dtype) for row in records], _ARROW_TYPES[dtype])
        for name, dtype in schema
    ]
    return pa.table(columns, names)


def make_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(_table(ddl, rows), ddl)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with dates as ISO strings."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        (
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ),
        key=repr,
    )


def write_extracts(folder: Path, **tables: list) -> str:
    """Append the given rows to each named table as a new Parquet file. Other missing tables are created empty."""
    for name, ddl in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _table(ddl, tables.get(name, [])), path / f"{uuid.uuid4().hex}.parquet"
            )
    return str(folder)


def published(portfolio: Portfolio, fields: dict) -> dict:
    """Rename fields from warehouse column names to the portfolio's source keys."""
    return {
        field.key: fields[field.name]
        for field in portfolio.published
        if field.name in fields
    }


def make_typed_record(
    portfolio: Portfolio, snapshot_date, uploaded_at=None, **fields
) -> dict:
    metadata = dict(
        snapshot_date=snapshot_date, uploaded_at=uploaded_at or snapshot_date
    )
    return dict(record_id=next(_record_ids), **metadata, **published(portfolio, fields))


def make_statement(
    portfolio: Portfolio,
    snapshot_date,
    uploaded_at,
    *loans: dict,
    name: str | None = None,
) -> dict:
    """Build a ``loan_documents`` row from loans keyed by warehouse column names."""
    records = [published(portfolio, loan) for loan in loans]
    return dict(
        object_key=f"{portfolio.folder}{snapshot_date}/{name or uploaded_at}.json",
        landed_at=f"{uploaded_at} 12:00:00",
        jsontext=json.dumps(
            dict(snapshot_date=snapshot_date, uploaded_at=uploaded_at, loans=records),
            default=str,
        ),
    )


def make_rate_document(
    reported_date, uploaded_at=None, base: str = "USD", **rates
) -> dict:
    """Build an ``fx_documents`` row."""
    uploaded_at = uploaded_at or f"{reported_date} 22:00:00"
    epoch_seconds = int(
        datetime.fromisoformat(f"{reported_date} 02:30:00")
        .replace(tzinfo=UTC)
        .timestamp()
    )
    return dict(
        object_key=f"fx-rates/{reported_date}/{base}_{uploaded_at.replace(':', '-')}.json",
        landed_at=uploaded_at,
        jsontext=json.dumps(
            dict(
                uploaded_at=uploaded_at,
                data=dict(timestamp=epoch_seconds, base=base, rates=rates),
            )
        ),
    )


def make_documents_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, SCHEMAS["loan_documents"], list(rows))


def month(offset: int) -> date:
    """Return the month-end date ``offset`` months after January 2021."""
    return month_end_of(date(2021, 1, 1), offset)


def loan_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a loan DataFrame with warehouse column names. Defaults to IBRD and a snapshot ten days after period end."""
    fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())
    records = [
        dict(source_system="IBRD", snapshot_date=row["end_of_period"] + timedelta(10))
        | row
        for row in rows
    ]
    return make_df(
        spark, f"source_system string, snapshot_date date, {fields_ddl}", records
    )


def balances(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return get_monthly_balances(loan_rows(spark, rows))


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the values read from ``column``."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def track_read(value):
        read_count.add(1)
        return value

    return (
        df.withColumn(column, udf(track_read, df.schema[column].dataType)(column)),
        read_count,
    )


def fail_after_moves(monkeypatch, max_moves: int, within: str = "") -> None:
    """Simulate a killed job: allow ``max_moves`` moves whose source path contains ``within``, then fail on the next."""
    original_move, move_counter = files.move, count()

    def move_or_fail(spark: SparkSession, path: str, destination: str) -> None:
        if within in path and next(move_counter) >= max_moves:
            raise InterruptedError
        original_move(spark, path, destination)

    monkeypatch.setattr(files, "move", move_or_fail)
