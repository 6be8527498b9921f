"""Test borrower entity resolution on synthetic loan histories with known ground truth."""

import pytest

from lendmart.book import LoanBook
from lendmart.entities import masters
from lendmart.models.balances import get_latest_balances
from lendmart.models.marts import dim_borrowers
from tests.builders import loan_rows, month, collect_sorted_rows

# One entry per loan: (country code, borrower names in consecutive months).
LOANS = [
    *[("AA", ["National Water Board"] * 4)] * 3,
    ("aa ", ["NATIONAL  WATER BOARD "] * 2),
    ("AA", ["Natl. Water Board"] * 2),
    ("AA", ["National Watr Board"] * 2),
    ("AA", ["N.W.B."] * 2),
    ("BB", ["National Water Board"] * 4),
    *[("AA", ["Royal Railways", "Royal Railways", "Swift Trains", "Swift Trains"])] * 2,
    ("AA", ["State Treasury"] * 4),
    ("AA", ["Failed Grid", "Failed Grid", "State Treasury", "State Treasury"]),
    ("BB", ["Failed Port", "Failed Port", "State Treasury", "State Treasury"]),
    ("CC", ["Bank of Cland"] * 4),
    ("CC", ["Bank ofCland"] * 2),
    ("AA", ["Water District 1"] * 4),
    ("AA", ["Water District 2"] * 4),
    *[("AA", ["Dalmav Municipality"] * 2)] * 5,
    *[("AA", ["Falmav Municipality"] * 2)] * 4,
    ("AA", [None] * 2),
]


@pytest.fixture(scope="module")
def resolved(spark):
    rows = [
        dict(
            loan_number=f"L{loan_index}",
            end_of_period=month(month_index),
            borrower=name,
            country_code=None if (loan_index, month_index) == (0, 1) else country_code,
            borrowers_obligation_usd=10,
        )
        for loan_index, (country_code, names) in enumerate(LOANS)
        for month_index, name in enumerate(names)
    ]
    return masters.resolve_borrowers(loan_rows(spark, rows))


def test_builds_one_master_record_per_institution(resolved):
    masters_df = masters.build_master_records(resolved)
    assert collect_sorted_rows(
        masters_df, "country_code", "preferred_name", "spelling_count", "loan_count"
    ) == [
        ("AA", "Dalmav Municipality", 1, 5),
        ("AA", "Failed Grid", 1, 0),
        ("AA", "Falmav Municipality", 1, 4),
        ("AA", "National Water Board", 5, 7),
        ("AA", "State Treasury", 1, 2),
        ("AA", "Swift Trains", 2, 2),
        ("AA", "Water District 1", 1, 1),
        ("AA", "Water District 2", 1, 1),
        ("BB", "Failed Port", 1, 0),
        ("BB", "National Water Board", 1, 1),
        ("BB", "State Treasury", 1, 1),
        ("CC", "Bank of Cland", 2, 2),
    ]


def test_missing_country_code_is_inferred_from_loan(resolved):
    keys_df = masters.build_master_keys(resolved).filter(
        "borrower = 'National Water Board'"
    )
    master_id_by_country = dict(
        collect_sorted_rows(keys_df, "country_code", "master_id")
    )
    assert (
        master_id_by_country[None]
        == master_id_by_country["AA"]
        != master_id_by_country["BB"]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_resolution_preserves_borrowers_and_loan_totals(spark, request, tables):
    loans_df = LoanBook(spark, request.getfixturevalue(tables)).loan_rows.filter(
        "borrower IS NOT NULL"
    )
    resolved = masters.resolve_borrowers(loans_df)
    assert collect_sorted_rows(
        masters.build_master_keys(resolved), "borrower_id"
    ) == collect_sorted_rows(dim_borrowers(loans_df), "borrower_id")
    records = masters.build_master_records(resolved).collect()
    assert len({record.master_id for record in records}) == len(records)
    expected_totals = (
        get_latest_balances(loans_df)
        .selectExpr("count(*)", "sum(borrowers_obligation_usd)")
        .first()
    )
    assert (
        sum(record.loan_count for record in records),
        sum(record.obligation_usd for record in records),
    ) == expected_totals
