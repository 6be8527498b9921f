"""Data dictionary for the warehouse. These descriptions appear as column comments in the catalog."""

from lendmart.portfolios import PORTFOLIOS

_COLUMN_DESCRIPTIONS = {
    # Keys
    "loan_snapshot_id": "Key of a loan in one snapshot.",
    "loan_date_id": "Key of a loan in one snapshot; loan_snapshot_id in the loan history.",
    "loan_id": "Key of the loan dimension.",
    "borrower_id": "Key of the borrower dimension, from name and country code.",
    "country_id": "Key of the country dimension. A fact's key has no match if the list lacks its code.",
    "fx_rate_id": "Key of a base, a currency and a day.",
    # Loans
    "source_system": "The portfolio, IBRD or IDA.",
    "loan_number": "The lender's number for the loan or credit.",
    "loan_status": "Where the loan stands between approval and repayment.",
    "loan_type": "The instrument's code. For IDA, the start of the credit's number.",
    "borrower": "Who owes the money, as the statement spells it.",
    "borrower_type": "The kind of institution that the borrower's name tells of.",
    "type_word": "The word in the name from which the borrower's type follows.",
    "product_line": "The instrument's name.",
    "interest_rate_type": "fixed, variable, or multiple if the loan has several rates at once.",
    "approval_fiscal_year": "The fiscal year of approval, which begins in the July before.",
    "guarantor": "Who pays if the borrower doesn't.",
    "guarantor_country_code": "The lender's code for the guarantor's country.",
    "currency_of_commitment": "The currency that the loan was promised in.",
    "project_id": "The financed project. Loans of both portfolios can share one.",
    "project_name": "The financed project's title.",
    "interest_rate": "Percent a year. 0 stands for several rates, not for a free loan.",
    "board_approval_date": "When the lender approved the loan.",
    "agreement_signing_date": "When the agreement was signed.",
    "effective_date_most_recent": "When the agreement took effect, or is expected to.",
    "closed_date_most_recent": "When the right to draw ends.",
    "last_disbursement_date": "When money was last drawn.",
    "first_repayment_date": "When the first instalment is due.",
    "last_repayment_date": "When the last instalment is due.",
    # Amounts, in US dollars
    "original_principal_amount_usd": "What was committed at approval.",
    "cancelled_amount_usd": "Running total of what can no longer be drawn.",
    "disbursed_amount_usd": "Running total of what was drawn.",
    "undisbursed_amount_usd": "What can still be drawn.",
    "repaid_to_bank_usd": "Running total of principal repaid to the lender.",
    "sold_3rd_party_usd": "Running total of principal sold to others.",
    "repaid_3rd_party_usd": "Running total of principal repaid to others.",
    "due_to_bank_usd": "Principal owed to the lender.",
    "due_3rd_party_usd": "Principal owed to others.",
    "exchange_adjustment_usd": "What currency moves added to the debt.",
    "borrowers_obligation_usd": "All that is owed: to the lender, to others and through currency moves.",
    "loans_held_usd": "Principal owed to the lender plus what can still be drawn.",
    # Dates and timestamps
    "end_of_period": "The day for which the amounts hold.",
    "balance_date": "The day for which the amounts hold.",
    "snapshot_date": "The day on which the statement was taken.",
    "uploaded_at": "When the delivery was uploaded (UTC). A later one corrects an earlier one.",
    "stamped_at": "The envelope's upload time, by which incremental loads skip old files.",
    "landed_at": "When the file arrived in the store (UTC).",
    "valid_from": "The first day on which the row holds.",
    "valid_to": "The last day on which the row holds; 9999-12-31 while it is current.",
    "is_current": "Whether no row of the loan with a period end follows.",
    "week_of_year": "The ISO week.",
    "day_of_week": "0 for Sunday to 6 for Saturday.",
    "week_start_date": "The week's Monday.",
    "week_end_date": "The week's Sunday.",
    # Countries and exchange rates
    "country": "The country's name.",
    "country_code": "The country's code: two letters, but three in the raw country list.",
    "country_code_alpha_3": "The country's three-letter code.",
    "region": "The lender's region for the country.",
    "income_group": "The lender's class for the country's income per head.",
    "lending_type": "Which portfolios the country may borrow from.",
    "currency": "The code of the country's own currency.",
    "base_currency": "The currency of which one unit is priced.",
    "quote_currency": "The currency in which the base is priced.",
    "fx_rate": "Units of the currency per unit of the base.",
    "reported_at": "The provider's time for the rate (UTC).",
    "reported_date": "The UTC day of the provider's time for the rate.",
    "lcu_per_usd": "The month's mean of the daily local currency units per dollar.",
    # Lineage
    "object_key": "The document's name in the store.",
    "record_index": "The record's position in its document, from 0.",
}

_WAREHOUSE_NAMES = {
    field.staged: field.name for portfolio in PORTFOLIOS for field in portfolio.fields
}


def get_column_description(column: str) -> str | None:
    """Look up a column's description by its warehouse or staging name. Return None for self-explanatory columns."""
    return _COLUMN_DESCRIPTIONS.get(_WAREHOUSE_NAMES.get(column, column))
