"""The two lending portfolios and their statement schemas.

Each field has three names: the publisher's JSON key, the column in the portfolio's staging table, and
the canonical warehouse name shared by both portfolios. The library uses warehouse names internally and maps
them only when reading source data or accessing a staging table.
"""

from dataclasses import dataclass

TEXT = "string"
DATE = "date"
MONEY = "decimal(12,2)"
PERCENT = "decimal(4,2)"


@dataclass(frozen=True)
class Field:
    """A statement field. Derived fields have a SQL ``formula`` over warehouse column names instead of a ``key``."""

    name: str
    type: str
    staged: str
    key: str | None = None
    formula: str | None = None


@dataclass(frozen=True)
class Portfolio:
    """A lender's portfolio. ``excluded_types`` lists its non-loan instrument codes."""

    name: str
    fields: tuple[Field, ...]
    excluded_types: tuple[str, ...]

    @property
    def slug(self) -> str:
        return self.name.lower()

    @property
    def folder(self) -> str:
        """The object key prefix under which the portfolio's statements land."""
        return f"loan-snapshots/{self.slug}/"

    @property
    def extract(self) -> str:
        """The name of the input table containing the portfolio's typed historical records."""
        return f"{self.slug}_records"

    @property
    def published(self) -> tuple[Field, ...]:
        """The fields that the publisher sends."""
        return tuple(field for field in self.fields if field.key)

    @property
    def derived(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.formula)


# Source fields shared by both portfolios, grouped by data type.
_SHARED_TEXT_FIELDS = (
    "borrower",
    "country",
    "country_code",
    "currency_of_commitment",
    "guarantor",
    "guarantor_country_code",
    "project_id",
    "project_name",
    "region",
)
_SHARED_DATE_FIELDS = (
    "agreement_signing_date",
    "board_approval_date",
    "closed_date_most_recent",
    "effective_date_most_recent",
    "end_of_period",
    "first_repayment_date",
    "last_disbursement_date",
    "last_repayment_date",
)
_SHARED_AMOUNT_FIELDS = (
    "borrowers_obligation",
    "cancelled_amount",
    "disbursed_amount",
    "due_3rd_party",
    "exchange_adjustment",
    "original_principal_amount",
    "repaid_3rd_party",
    "sold_3rd_party",
    "undisbursed_amount",
)


def _plain_field(key: str, data_type: str, name: str | None = None) -> Field:
    return Field(name or key, data_type, staged=key, key=key)


def _amount_field(stem: str, suffix: str, name: str | None = None) -> Field:
    return Field(f"{name or stem}_usd", MONEY, staged=f"{stem}_usd", key=stem + suffix)


def _build_statement_fields(
    amount_suffix: str, extra_amounts: dict[str, str], *extra_fields: Field
) -> tuple[Field, ...]:
    fields = [
        *(_plain_field(key, TEXT) for key in _SHARED_TEXT_FIELDS),
        *(_plain_field(key, DATE) for key in _SHARED_DATE_FIELDS),
        _plain_field("interest_rate", PERCENT),
        *(_amount_field(stem, amount_suffix) for stem in _SHARED_AMOUNT_FIELDS),
        *(
            _amount_field(stem, amount_suffix, name)
            for stem, name in extra_amounts.items()
        ),
        *extra_fields,
    ]
    return tuple(sorted(fields, key=lambda field: field.name))


IBRD = Portfolio(
    "IBRD",
    _build_statement_fields(
        "",
        {
            "due_to_ibrd": "due_to_bank",
            "loans_held": "loans_held",
            "repaid_to_ibrd": "repaid_to_bank",
        },
        _plain_field("loan_number", TEXT),
        _plain_field("loan_status", TEXT),
        _plain_field("loan_type", TEXT),
    ),
    # The lender's codes for guarantees.
    excluded_types=("GURB", "GURF"),
)

IDA = Portfolio(
    "IDA",
    _build_statement_fields(
        "_us_",
        {
            "credits_held": "loans_held",
            "due_to_ida": "due_to_bank",
            "repaid_to_ida": "repaid_to_bank",
        },
        _plain_field("credit_number", TEXT, "loan_number"),
        _plain_field("credit_status", TEXT, "loan_status"),
        Field("loan_type", TEXT, staged="credit_type", formula="left(loan_number, 4)"),
        _plain_field("service_charge_rate", PERCENT),
    ),
    # The lender's codes for guarantees and grants.
    excluded_types=("IDAB", "IDAG", "IDAD", "IDAH", "IDAE"),
)

PORTFOLIOS = (IBRD, IDA)

# Maps each field's warehouse name to its data type.
FIELD_TYPES = {
    field.name: field.type for portfolio in PORTFOLIOS for field in portfolio.fields
}
