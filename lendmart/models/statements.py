"""Parse statement documents: ``{"snapshot_date": ..., "uploaded_at": ..., "loans": [record, ...]}``."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.json_values import (
    parse_values,
    parse_value_sql,
    reject_sql,
    parse_error_reason_sql,
)
from lendmart.models.records import RECORD_KEY
from lendmart.operators.latest import keep_latest
from lendmart.portfolios import DATE, FIELD_TYPES, PORTFOLIOS, TEXT, Field, Portfolio

# Deduplication keeps the delivery with the highest values in these columns.
PRECEDENCE = ("uploaded_at", "object_key", "record_index")


def source_system() -> Column:
    """Derive the portfolio name from the ``object_key`` prefix; null if no portfolio folder matches."""
    cases = " ".join(
        f"WHEN startswith(object_key, '{p.folder}') THEN '{p.name}'" for p in PORTFOLIOS
    )
    return F.expr(f"CASE {cases} END AS source_system")


def parse_statements(documents: DataFrame, record_type: str) -> DataFrame:
    """Replace ``jsontext`` with the portfolio, the envelope dates and ``loans``, an array of ``record_type``.

    ``defect`` holds the validation error, or null for a valid document. Invalid documents have null ``loans``.
    """
    envelope_schema = f"struct<snapshot_date: string, uploaded_at: string, loans: array<{record_type}>>"
    passthrough_cols = [column for column in documents.columns if column != "jsontext"]
    defect_sql = """
        CASE WHEN source_system IS NULL THEN 'unrouted'
             WHEN NOT is_json THEN 'invalid_json'
             WHEN snapshot_date IS NULL OR uploaded_at IS NULL OR json.loans IS NULL
                  OR exists(json.loans, record -> record IS NULL) THEN 'bad_envelope'
        END AS defect"""
    return (
        documents.select(
            *passthrough_cols,
            source_system(),
            parse_values("jsontext", envelope_schema),
        )
        .selectExpr(
            "*",
            *(
                f"{parse_value_sql(f'json.{key}', DATE)} AS {key}"
                for key in ("snapshot_date", "uploaded_at")
            ),
        )
        .selectExpr("*", defect_sql)
        .selectExpr(
            "* EXCEPT (is_json, json)", "IF(defect IS NULL, json.loans, NULL) AS loans"
        )
    )


def parse_statement_envelopes(documents: DataFrame) -> DataFrame:
    """Parse only the envelopes, like ``parse_statements`` but without the cost of parsing record fields."""
    return parse_statements(documents, "struct<>").drop("loans")


def read_records(
    documents: DataFrame,
    portfolios: Sequence[Portfolio] = PORTFOLIOS,
    fields: Collection[str] = FIELD_TYPES,
) -> DataFrame:
    """Explode the portfolios' documents into one row per record, with ``fields`` in warehouse names and types.

    An empty or invalid document yields one row with a null ``record_index``.
    ``rejects`` lists the errors (field, reason and raw value) that exclude a row from staging, and is null
    for valid rows. This lets a single pass over the JSON feed both staging and quarantine.
    """
    selected_fields = [
        field
        for portfolio in portfolios
        for field in portfolio.fields
        if field.name in fields
    ]
    names = sorted({field.name for field in selected_fields})
    record_type = f"struct<{', '.join(sorted({f'{field.key}: string' for field in selected_fields if field.key}))}>"
    cast_exprs = [
        f"{parse_value_sql(_raw_value_sql(portfolios, name), FIELD_TYPES[name])} AS {name}"
        for name in names
    ]
    derived_exprs = [
        f"{_portfolio_case_sql(portfolios, name, lambda field: field.formula or field.name)} AS {name}"
        for name in names
    ]
    envelope_cols = [
        "object_key",
        "source_system",
        "snapshot_date",
        "uploaded_at",
        "defect",
    ]
    return (
        parse_statements(documents.select("object_key", "jsontext"), record_type)
        .selectExpr(*envelope_cols, "posexplode_outer(loans) AS (record_index, record)")
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *envelope_cols,
            "record_index",
            *derived_exprs,
            _rejects_sql(portfolios, names),
        )
    )


def filter_parseable_records(records: DataFrame) -> DataFrame:
    """Filter ``read_records`` output to records without parse errors, dropping placeholder rows."""
    return records.filter("record_index IS NOT NULL AND rejects IS NULL").drop(
        "defect", "rejects"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest parseable ``read_records`` row per portfolio, loan and snapshot."""
    return keep_latest(filter_parseable_records(records), RECORD_KEY, PRECEDENCE)


def _portfolio_case_sql(
    portfolios: Sequence[Portfolio], field_name: str, to_sql: Callable[[Field], str]
) -> str:
    """Build SQL for a field whose definition varies by portfolio; null for portfolios without the field."""
    exprs = {
        p.name: to_sql(field)
        for p in portfolios
        for field in p.fields
        if field.name == field_name
    }
    if len(exprs) == len(portfolios) and len(set(exprs.values())) == 1:
        return exprs[portfolios[0].name]
    cases = " ".join(
        f"WHEN '{portfolio_name}' THEN {expr}" for portfolio_name, expr in exprs.items()
    )
    return f"CASE source_system {cases} END"


def _raw_value_sql(portfolios: Sequence[Portfolio], field_name: str) -> str:
    """Build SQL that extracts a field's raw string value from the record."""
    return _portfolio_case_sql(
        portfolios,
        field_name,
        lambda field: f"record.{field.key}" if field.key else "NULL",
    )


def _rejects_sql(portfolios: Sequence[Portfolio], field_names: Sequence[str]) -> str:
    """Build SQL listing the document error or the field parse errors. The array is only built for invalid rows."""
    reject_exprs = {}
    for name in field_names:
        if FIELD_TYPES[name] != TEXT:
            raw_value = _raw_value_sql(portfolios, name)
            key = _portfolio_case_sql(portfolios, name, lambda field: f"'{field.key}'")
            reason = parse_error_reason_sql(raw_value, FIELD_TYPES[name])
            reject_exprs[f"{name} IS NULL AND {raw_value} IS NOT NULL"] = reject_sql(
                reason, key, raw_value
            )
    elements_sql = ", ".join(
        f"IF({condition}, {expr}, NULL)" for condition, expr in reject_exprs.items()
    )
    return f"""
        CASE WHEN defect IS NOT NULL THEN array({reject_sql("defect")})
             WHEN {" OR ".join(reject_exprs) or "false"} THEN array_compact(array({elements_sql}))
        END AS rejects"""
