"""Specs for all warehouse tables, keyed by ``schema.name``. These schemas are enforced on write."""

from collections.abc import Iterable

from lendmart.functions.money import TOTAL_TYPE
from lendmart.models.marts import BALANCE_MEASURES, LOAN_ATTRIBUTES
from lendmart.models.quotes import RATE
from lendmart.portfolios import DATE, FIELD_TYPES, IBRD, IDA, MONEY, TEXT, Portfolio
from lendmart.sources.lists import COUNTRIES, ECONOMIES
from lendmart.storage.table import TableSpec

TIME = "timestamp_ntz"
FLAG = "boolean"
INT = "int"
COUNT = "bigint"
REAL = "double"

# Columns that trace a staged row back to its source document; null for backfilled rows.
LINEAGE_COLUMNS = {"object_key": TEXT, "record_index": INT}

# Statement fields included in the loan history, in column order.
_HISTORY_FIELDS = """
    agreement_signing_date board_approval_date borrower borrowers_obligation_usd cancelled_amount_usd
    closed_date_most_recent country country_code currency_of_commitment disbursed_amount_usd
    undisbursed_amount_usd due_3rd_party_usd due_to_bank_usd effective_date_most_recent
    exchange_adjustment_usd first_repayment_date guarantor guarantor_country_code interest_rate
    last_disbursement_date last_repayment_date loan_number loan_status loan_type loans_held_usd
    original_principal_amount_usd project_id project_name region repaid_3rd_party_usd repaid_to_bank_usd
""".split()


def _fields(names: Iterable[str]) -> dict[str, str]:
    return {name: FIELD_TYPES[name] for name in names}


def _staged_snapshots_spec(portfolio: Portfolio) -> TableSpec:
    fields = {field.staged: field.type for field in portfolio.fields}
    return TableSpec(
        f"The standing {portfolio.name} record per loan and snapshot, typed.",
        dict(
            loan_snapshot_id=TEXT,
            **fields,
            snapshot_date=DATE,
            uploaded_at=DATE,
            **LINEAGE_COLUMNS,
        ),
        partition_by="snapshot_date",
    )


def _raw_documents_spec(document_type: str) -> TableSpec:
    return TableSpec(
        f"{document_type} documents as they landed, each once.",
        dict(object_key=TEXT, landed_at=TIME, stamped_at=TIME, jsontext=TEXT),
    )


def _withdrawn_records_spec(portfolio: Portfolio) -> TableSpec:
    return TableSpec(
        f"{portfolio.name} records that stood until their document was withdrawn, and what stood then.",
        dict(
            source_system=TEXT,
            loan_number=TEXT,
            snapshot_date=DATE,
            action=TEXT,
            old_object_key=TEXT,
            old_obligation_usd=MONEY,
            new_object_key=TEXT,
            new_obligation_usd=MONEY,
        ),
    )


def _rejects_spec(description: str) -> TableSpec:
    return TableSpec(
        description, dict(**LINEAGE_COLUMNS, field=TEXT, reason=TEXT, raw_value=TEXT)
    )


_BORROWER_COLUMNS = dict(borrower_id=TEXT, borrower=TEXT, country_code=TEXT)
_LOAN_COLUMNS = dict(loan_id=TEXT, borrower_id=TEXT, **_fields(LOAN_ATTRIBUTES))

TABLES = {
    "raw.countries": TableSpec("The hand-kept country list.", COUNTRIES.columns),
    "raw.economies": TableSpec(
        "The lender's list of economies and their aggregates.", ECONOMIES.columns
    ),
    "staging.ibrd_snapshots": _staged_snapshots_spec(IBRD),
    "staging.ida_snapshots": _staged_snapshots_spec(IDA),
    "staging.fx_rates": TableSpec(
        "The standing quote per base, currency and day.",
        dict(
            fx_rate_id=TEXT,
            uploaded_at=TIME,
            base_currency=TEXT,
            quote_currency=TEXT,
            fx_rate=RATE,
            reported_at=TIME,
            reported_date=DATE,
            object_key=TEXT,
        ),
        partition_by="reported_date",
        partition_unit="year",
    ),
    "staging.loan_history": TableSpec(
        "Both portfolios' loans without guarantees and grants, with the interval in which each row holds.",
        dict(
            loan_snapshot_id=TEXT,
            **_fields(_HISTORY_FIELDS),
            source_system=TEXT,
            end_of_period=DATE,
            valid_from=DATE,
            valid_to=DATE,
            is_current=FLAG,
            snapshot_date=DATE,
        ),
        partition_by="end_of_period",
    ),
    "marts.dim_borrowers": TableSpec(
        "One row per borrower name and country.", _BORROWER_COLUMNS
    ),
    "marts.dim_borrowers_per_snapshot": TableSpec(
        "The borrower of every loan row.", _BORROWER_COLUMNS
    ),
    "marts.dim_loans": TableSpec(
        "One row per loan, with its latest terms.", _LOAN_COLUMNS
    ),
    "marts.dim_loans_per_snapshot": TableSpec(
        "The terms of every loan in every snapshot.", _LOAN_COLUMNS
    ),
    "marts.loan_attributes": TableSpec(
        "Each numbered loan's product line, type of interest rate and fiscal year of approval.",
        dict(
            loan_id=TEXT,
            loan_number=TEXT,
            loan_type=TEXT,
            product_line=TEXT,
            interest_rate_type=TEXT,
            approval_fiscal_year=INT,
        ),
    ),
    "marts.borrower_types": TableSpec(
        "Each borrower's type of institution.",
        dict(**_BORROWER_COLUMNS, borrower_type=TEXT, type_word=TEXT),
    ),
    "marts.dim_countries": TableSpec(
        "One row per listed country.",
        dict(
            country_id=TEXT,
            country=TEXT,
            country_code_alpha_3=TEXT,
            country_code=TEXT,
            region=TEXT,
            income_group=TEXT,
            lending_type=TEXT,
            currency=TEXT,
        ),
    ),
    "marts.dim_date": TableSpec(
        "One row per calendar day.",
        dict(
            calendar_date=DATE,
            year=INT,
            quarter=INT,
            month=INT,
            month_name=TEXT,
            week_of_year=INT,
            day_of_week=INT,
            day_name=TEXT,
            is_weekend=FLAG,
            **{
                f"{unit}_{bound}_date": DATE
                for unit in ("week", "month", "quarter")
                for bound in ("start", "end")
            },
        ),
    ),
    "marts.fact_loan_balances": TableSpec(
        "The amounts of every loan in every snapshot.",
        dict(
            loan_date_id=TEXT,
            loan_id=TEXT,
            borrower_id=TEXT,
            country_id=TEXT,
            balance_date=DATE,
            **_fields(BALANCE_MEASURES),
            source_system=TEXT,
            is_current=FLAG,
        ),
        partition_by="balance_date",
    ),
    "marts.fact_fx_rates": TableSpec(
        "Daily exchange rates.",
        dict(
            fx_rate_id=TEXT,
            reported_date=DATE,
            base_currency=TEXT,
            quote_currency=TEXT,
            fx_rate=RATE,
        ),
    ),
    "marts.monthly_fx_by_country": TableSpec(
        "Monthly exchange rates per country.",
        dict(
            country_id=TEXT,
            country_code=TEXT,
            month=DATE,
            currency=TEXT,
            day_count=COUNT,
            lcu_per_usd=REAL,
            month_end_rate=RATE,
        ),
    ),
    "live.current_loans": TableSpec(
        "Each loan's latest balance.",
        dict(
            loan_number=TEXT,
            source_system=TEXT,
            end_of_period=DATE,
            snapshot_date=DATE,
            loan_status=TEXT,
            borrower=TEXT,
            country_code=TEXT,
            borrowers_obligation_usd=MONEY,
            undisbursed_amount_usd=MONEY,
        ),
        partition_by="loan_number",
        buckets=64,
    ),
    "live.country_exposure": TableSpec(
        "Monthly totals per portfolio and country.",
        dict(
            month=DATE,
            source_system=TEXT,
            country_code=TEXT,
            loan_count=COUNT,
            obligation_usd=TOTAL_TYPE,
            undisbursed_usd=TOTAL_TYPE,
        ),
    ),
    "live.local_currency_balances": TableSpec(
        "Every balance in its country's currency.",
        dict(
            loan_number=TEXT,
            month=DATE,
            end_of_period=DATE,
            currency=TEXT,
            rate_date=DATE,
            fx_rate=RATE,
            obligation_usd=MONEY,
            obligation_local=TOTAL_TYPE,
        ),
        partition_by="month",
    ),
    "live.fx_alerts": TableSpec(
        "Rates that jumped from their currency's previous one.",
        dict(
            currency=TEXT,
            reported_date=DATE,
            fx_rate=RATE,
            previous_date=DATE,
            previous_rate=RATE,
            change=REAL,
        ),
    ),
    "live.landing_volume": TableSpec(
        "Files landed per source and day.",
        dict(
            source=TEXT,
            landed_day=DATE,
            file_count=COUNT,
            byte_count=COUNT,
            unsound_count=COUNT,
            late_count=COUNT,
        ),
    ),
    "quarantine.loan_files": TableSpec(
        "Downloaded statement files that could not land.",
        dict(file_name=TEXT, reason=TEXT, body=TEXT),
    ),
    "quarantine.fx_responses": TableSpec(
        "Responses of the rate provider that could not land.",
        dict(
            request_id=COUNT, fetched_at=TIME, http_status=INT, reason=TEXT, body=TEXT
        ),
    ),
    "quarantine.ibrd_snapshots": _rejects_spec(
        "IBRD documents and values that staging rejected."
    ),
    "quarantine.ida_snapshots": _rejects_spec(
        "IDA documents and values that staging rejected."
    ),
    "quarantine.fx_rates": _rejects_spec(
        "Rate documents and values that staging rejected."
    ),
    "quarantine.unrouted_statements": TableSpec(
        "Statements in neither portfolio's folder.", dict(object_key=TEXT)
    ),
    "quarantine.unrouted_rates": TableSpec(
        "Rate documents outside their folder.", dict(object_key=TEXT)
    ),
    "quarantine.loan_documents": _rejects_spec(
        "Everything that a full load of all statement documents rejects."
    ),
    "audit.loan_file_landing": TableSpec(
        "What the last landing run did with each downloaded file.",
        dict(
            file_name=TEXT,
            source_system=TEXT,
            snapshot_date=DATE,
            object_key=TEXT,
            status=TEXT,
            record_count=INT,
        ),
    ),
    "audit.fx_response_landing": TableSpec(
        "What the last landing run did with each response.",
        dict(request_id=COUNT, status=TEXT, uploaded_at=TIME, object_key=TEXT),
    ),
    "audit.skipped_country_entries": TableSpec(
        "Entries of the country service whose code isn't registered.",
        dict(
            file_name=TEXT, country=TEXT, country_code=TEXT, iso2_code=TEXT, region=TEXT
        ),
    ),
    "audit.overlong_country_values": TableSpec(
        "Values of the country list that are longer than declared.",
        dict(row_key=TEXT, column_name=TEXT, max_length=INT, value=TEXT),
    ),
    "audit.disbursement_expectation": TableSpec(
        "Per statement, how many records disbursed more than their principal.",
        dict(
            source_system=TEXT,
            snapshot_date=DATE,
            record_count=COUNT,
            checked_count=COUNT,
            failed_count=COUNT,
            excess_usd=TOTAL_TYPE,
            passed=FLAG,
        ),
    ),
    "audit.over_disbursed_records": TableSpec(
        "Raw records that disbursed more than their principal.",
        dict(
            **LINEAGE_COLUMNS,
            source_system=TEXT,
            snapshot_date=DATE,
            **_fields(
                ["loan_number", "disbursed_amount_usd", "original_principal_amount_usd"]
            ),
        ),
    ),
    "audit.withdrawn_documents": TableSpec(
        "Statement documents that no load may take.",
        dict(object_key=TEXT, uploaded_at=DATE),
    ),
    "audit.withdrawn_ibrd_records": _withdrawn_records_spec(IBRD),
    "audit.withdrawn_ida_records": _withdrawn_records_spec(IDA),
    "audit.implausible_quotes": TableSpec(
        "Raw quotes outside their currency's recent range.",
        dict(
            object_key=TEXT,
            quote_currency=TEXT,
            reported_date=DATE,
            fx_rate=RATE,
            reference_rate=REAL,
            reason=TEXT,
        ),
    ),
}

# Log tables, appended to per batch by the raw loader and per run by the quality gates.
LOGS = {
    "raw.ibrd_documents": _raw_documents_spec("IBRD statement"),
    "raw.ida_documents": _raw_documents_spec("IDA statement"),
    "raw.fx_documents": _raw_documents_spec("Exchange-rate"),
    "quarantine.landed_files": TableSpec(
        "Landed files that entered no raw table.",
        dict(object_key=TEXT, landed_at=TIME, status=TEXT, jsontext=TEXT),
    ),
    "audit.raw_loads": TableSpec(
        "What the raw loader did with each landed file.",
        dict(
            object_key=TEXT, landed_at=TIME, raw_table=TEXT, status=TEXT, item_count=INT
        ),
    ),
    "audit.gate_results": TableSpec(
        "What each gate of each gated build found, and how many balance facts readers saw afterwards.",
        dict(
            run=INT,
            gate=TEXT,
            checked_count=COUNT,
            failed_count=COUNT,
            status=TEXT,
            published_rows=COUNT,
        ),
    ),
    "audit.gate_failures": TableSpec(
        "The sources, records, quotes and keys that failed a gate.",
        dict(run=INT, gate=TEXT, subject=TEXT, reason=TEXT),
    ),
}
