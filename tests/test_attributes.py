from lendmart.models.attributes import classify_borrowers, derive_loan_attributes
from tests.builders import make_df, loan_rows, month, collect_sorted_rows


def test_derives_loan_attributes_from_latest_row_and_balance_history(spark):
    def make_snapshots(loan_number: str, rates: list, **fields) -> list[dict]:
        loan_fields = dict(loan_number=loan_number, **fields)
        return [
            dict(loan_fields, end_of_period=month(index), interest_rate=rate)
            for index, rate in enumerate(rates)
        ]

    rows = [
        *make_snapshots(
            "fixed", [2, None, 2], loan_type="SCPM", board_approval_date="2019-06-30"
        ),
        dict(
            loan_number="fixed",
            end_of_period=month(0).replace(day=15),
            interest_rate=9,
            loan_type="NPL",
        ),
        *make_snapshots(
            "multiple", [2, 0, 3], loan_type="fsl", board_approval_date="2019-07-01"
        ),
        *make_snapshots("unrated", [None], loan_type="IDA5", source_system="IDA"),
        *make_snapshots(
            "variable", [2, 3], loan_type="FSL", board_approval_date="2019-12-31"
        ),
        *make_snapshots(None, [1], loan_type="FSL"),
    ]
    assert collect_sorted_rows(
        derive_loan_attributes(loan_rows(spark, rows)).drop("loan_id")
    ) == [
        ("fixed", "SCPM", "Single Currency Pool Loan", "fixed", 2019),
        ("multiple", "fsl", None, "multiple", 2020),
        ("unrated", "IDA5", "Credit", None, None),
        ("variable", "FSL", "Fixed Spread Loan", "variable", 2020),
    ]


def test_classifies_borrowers_by_name_across_spelling_variants(spark):
    expected = {
        "MIN. of Railways": "central_government",
        "Bureau du Tésor Général": "central_government",
        "Republic of Aland": "central_government",
        "Bank of the Republic": "financial_institution",
        "Northtown  Municipalty": "local_government",
        "City Water Board": "public_agency",
        "Northtown RoadsAuthority": "public_agency",
        "Société d'Énergie": "company",
        "Water Works Ltd.": "company",
        "Tank and Sons": "unknown",
        None: "unknown",
    }
    classified_df = classify_borrowers(
        make_df(spark, "borrower string", [(name,) for name in expected])
    )
    assert (
        dict(collect_sorted_rows(classified_df, "borrower", "borrower_type"))
        == expected
    )
