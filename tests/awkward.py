"""Small input tables that cover edge cases: ties, nulls, corrections and malformed documents.

All data is synthetic, including the corrupt JSON. Values are sampled from small pools to make
collisions frequent.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from lendmart.portfolios import (
    DATE,
    FIELD_TYPES,
    IBRD,
    IDA,
    MONEY,
    PERCENT,
    TEXT,
    Portfolio,
)
from tests.builders import (
    month,
    published,
    make_rate_document,
    make_statement,
    make_typed_record,
)

_VALUES_BY_FIELD = {
    "borrower": [
        *(
            "Port Trust",
            "port  trust ",
            "Port Trast",
            "Port Trusts",
            "Water Board",
            "Rail Co",
            "Grid",
            "",
            " ",
            "x",
        ),
        *(
            "Crédit Rural",
            "Crédit Rural",
            "Credit Rural",
            "Fund \U0001f30d",
            "Fund Ａ",
            "Mill",
            "Dam",
            "Zoo",
        ),
    ],
    "country_code": ["AA", "AA", "AA", "BB", "NA", "CC", "DD", "aa", "BB ", "", "ZZ"],
    "country": ["Aland", "Twin", "Nowhere"],
    "region": ["NORTH", "NORTH", "North ", "SOUTH"],
    "guarantor": ["Aland", "Twin"],
    "guarantor_country_code": ["AA", "BB", "NA", "CC", "DD", "EE", "ZZ", "aa"],
    "currency_of_commitment": ["USD", "AAD", "XXX", "usd"],
    "loan_status": ["Disbursing", " DISBURSING ", "Repaying", "Repaid", ""],
    "loan_type": ["FSL", "FSL", "FSL", "SCL", "GURB", "GURF", "gurb", "GUBF", "IDAG"],
    "project_id": [f"P{i}" for i in range(40)] + [""],
    "project_name": ["Roads", "Schools", "n" * 3000],
}
_VALUES_BY_TYPE = {
    MONEY: [
        Decimal(text)
        for text in (
            "0",
            "0",
            "0.01",
            "-5.25",
            "100",
            "100",
            "250.50",
            "7000",
            "9999999999.99",
        )
    ],
    PERCENT: [Decimal(text) for text in ("0", "0.75", "4.93", "-0.10", "99.99")],
    DATE: [
        date(1999, 2, 28),
        date(2020, 2, 29),
        date(2022, 6, 15),
        date(2024, 12, 31),
        date(2031, 1, 1),
    ],
}
_LOAN_NUMBERS = {
    IBRD: [*(f"IBRD{i}" for i in range(22)), "IDA71", "IDA72", "", None, None],
    IDA: [
        *(f"IDA7{i}" for i in range(12)),
        "IDAG1",
        "IDAB1",
        "idag1",
        "ID",
        "GURB1",
        None,
    ],
}
_BAD_VALUES = [
    *(
        "",
        "n/a",
        "1,250.00",
        " 5",
        "+5",
        ".5",
        "5.",
        "007",
        "1e2",
        "-0.005",
        "99.995",
        "9999999999.995",
        1e30,
        12.345,
    ),
    *(
        "2023-02-30",
        "2023-2-3",
        "2024",
        "2024-02-29T23:59:59.000",
        "2024-02-29 10:00:00",
        20240229,
    ),
    *(True, [1], {"a": 1}),
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    loans = {
        portfolio: [_make_loan(rng, number) for number in numbers]
        for portfolio, numbers in _LOAN_NUMBERS.items()
    }
    statements = _make_statements(rng, loans)
    return dict(
        ibrd_records=_make_records(rng, IBRD, loans[IBRD]),
        ida_records=_make_records(rng, IDA, loans[IDA]),
        loan_documents=[
            *statements,
            make_rate_document("2022-05-05", "2022-05-09 01:02:03", AAD=1),
        ],
        fx_documents=[*_make_rate_documents(rng), statements[0]],
        loan_files=_make_loan_files(loans),
        fx_responses=_make_rate_responses(),
        **_make_reference_lists(),
    )


def _pick_field_value(rng: Random, name: str):
    return (
        None
        if rng.random() < 0.08
        else rng.choice(
            _VALUES_BY_FIELD.get(name) or _VALUES_BY_TYPE[FIELD_TYPES[name]]
        )
    )


def _make_loan(rng: Random, loan_number: str | None) -> dict:
    return {
        name: loan_number if name == "loan_number" else _pick_field_value(rng, name)
        for name in FIELD_TYPES
    }


def _mutate_loan(rng: Random, loan: dict, prob: float) -> dict:
    field_probs = {
        name: prob / 4 if FIELD_TYPES[name] == TEXT else prob
        for name in loan
        if name != "loan_number"
    }
    return loan | {
        name: _pick_field_value(rng, name)
        for name, p in field_probs.items()
        if rng.random() < p
    }


def _pick_period(rng: Random, month_index: int) -> date | None:
    irregular_periods = [
        None,
        month(month_index).replace(day=15),
        month(month_index - 1),
        month(month_index - 13),
    ]
    return rng.choice(irregular_periods) if rng.random() < 0.1 else month(month_index)


def _make_records(rng: Random, portfolio: Portfolio, loans: list[dict]) -> list[dict]:
    rows = []
    for loan in loans:
        for month_index in range(
            rng.choice([0, 0, 20, 47]), rng.choice([30, 48, 48, 48])
        ):
            loan = _mutate_loan(rng, loan, 0.08)
            for version in range(rng.choice([0, *[1] * 12, 2, 3])):
                snapshot_date = month(month_index) + timedelta(
                    rng.choice([10, 10, 10, 12])
                )
                fields = _mutate_loan(rng, loan, 0.3 * version) | {
                    "end_of_period": _pick_period(rng, month_index)
                }
                uploaded_at = min(
                    snapshot_date + timedelta(rng.choice([0, 0, 21, 200])),
                    date(2025, 1, 20),
                )
                rows += [
                    make_typed_record(portfolio, snapshot_date, uploaded_at, **fields)
                ] * rng.choice([1, 1, 1, 1, 2])
    # The record with the latest period overall is superseded by a correction with a null period.
    for period in (date(2025, 9, 30), None):
        rows.append(
            make_typed_record(
                portfolio,
                "2025-01-15",
                **loans[0] | {"end_of_period": period, "loan_type": "FSL"},
            )
        )
    rng.shuffle(rows)
    return rows


def _make_statements(rng: Random, loans: dict[Portfolio, list[dict]]) -> list[dict]:
    def make_record(portfolio: Portfolio, month_index: int) -> dict:
        loan = _mutate_loan(rng, rng.choice(loans[portfolio]), 0.3) | {
            "end_of_period": _pick_period(rng, month_index)
        }
        for name in rng.sample(
            [name for name in loan if FIELD_TYPES[name] != TEXT],
            rng.choice([0, 0, 0, 1, 2]),
        ):
            loan[name] = rng.choice(_BAD_VALUES)
        return {name: value for name, value in loan.items() if rng.random() > 0.02}

    rows = []
    for i in range(70):
        portfolio, month_index = rng.choice([IBRD, IDA]), rng.choice(
            [30, 46, 47, 48, 49]
        )
        uploaded_at = rng.choice(
            ["2024-12-12", "2024-12-21", "2024-12-22", "2025-03-10", "2025-03-10"]
        )
        records = [
            make_record(portfolio, month_index)
            for _ in range(rng.choice([0, 1, 8, 15]))
        ]
        row = make_statement(
            portfolio,
            month(month_index) + timedelta(10),
            uploaded_at,
            *records,
            name=f"part_{i}",
        )
        row["landed_at"] = datetime.fromisoformat(uploaded_at) + timedelta(
            hours=rng.choice([0, 47.9, 48])
        )
        if i % 9 == 0:
            row["jsontext"] = row["jsontext"].replace(
                '"region"', '"extra": null, "Region"'
            )
        rows += [row] * rng.choice([1, 1, 1, 3])

    envelope = (
        '{"snapshot_date": "2025-04-10", "uploaded_at": "2025-04-11", "loans": %s}'
    )
    valid_json = envelope % "[{}]"
    payloads = [
        *("", "null", "[]", "7", "{}", f"{valid_json} {{}}", valid_json[:-3]),
        *(
            envelope % loans
            for loans in (
                "[]",
                "[{}]",
                "null",
                '{"error": 1}',
                "[{}, 1]",
                "[null]",
                "[[]]",
                '"[]"',
            )
        ),
        *(
            valid_json.replace('"2025-04-11"', day)
            for day in ('"2025-04-31"', "null", "1", '"2025-04-11T08:00:00"')
        ),
    ]
    edge_cases = {
        f"{IDA.folder}2025-04-10/odd_{i}.json": text for i, text in enumerate(payloads)
    }
    edge_cases |= dict.fromkeys(
        ["Loan-Snapshots/ibrd/a.json", "loan-snapshots/ibrdx/a.json"], valid_json
    )
    edge_cases[f"{IBRD.folder}2025-05-10/ibrd_05-10-2025.json"] = valid_json
    return rows + [
        dict(object_key=key, landed_at="2025-03-09 02:30:00", jsontext=text)
        for key, text in edge_cases.items()
    ]


def _make_rate_documents(rng: Random) -> list[dict]:
    edge_case_rates = [
        None,
        0,
        -1,
        "n/a",
        "",
        1e9,
        "2.5",
        2.5e-3,
        4e-9,
        "0.000000005",
        300,
        1.123456789012,
        True,
        {},
    ]
    rows = []
    for _ in range(220):
        day = rng.choice(
            [
                date(2020, 12, 28) + timedelta(rng.randrange(0, 1620, 9)),
                month(rng.randrange(52)),
            ]
        )
        uploaded_at = datetime.fromisoformat(f"{day} 22:00:00") + timedelta(
            hours=rng.choice([0, 0, 1, 72])
        )
        rates = dict(
            USD=1,
            AAD=rng.choice([2, 2.1, 1.9, 2.04, 4, 1]),
            NAD=round(rng.uniform(9, 11), 6),
            aad=3,
        )
        rates |= dict(BBD=rng.choice([50, 51.5])) if day.year == 2023 else {}
        rates |= {
            code: rng.choice(edge_case_rates)
            for code in rates
            if code != "USD" and rng.random() < 0.12
        }
        row = make_rate_document(
            day,
            str(uploaded_at),
            rng.choice(["USD"] * 9 + ["EUR", "usd", "USDX", ""]),
            **rates,
        )
        row["object_key"] += f".{len(rows)}"
        row["landed_at"] = uploaded_at + timedelta(rng.choice([0, 0, 0, 2, 400]))
        rows += [row] * rng.choice([1, 1, 1, 2])

    valid_json = make_rate_document("2024-03-10", "2024-03-10 02:30:00", AAD=2)[
        "jsontext"
    ]
    edits = [
        *(
            ("1710037800", seconds)
            for seconds in ('"1710037800"', "1710037800.5", "null", "-86401")
        ),
        *(
            ('{"AAD": 2}', rates)
            for rates in ("{}", "[]", "null", '{"AAD": 2', '{"AAD": 3}')
        ),
        *(('"USD"', base) for base in ("840", "null")),
        *(
            (" 02:30:00", time)
            for time in ("", "T02:30:00", " 02:30:00.5", " 25:00:00")
        ),
    ]
    edge_cases = [
        dict(
            object_key=f"fx-rates/odd/{i}.json",
            landed_at="2024-03-10 02:30:00",
            jsontext=valid_json.replace(*edit),
        )
        for i, edit in enumerate(edits)
    ]
    return [
        *rows,
        *edge_cases,
        dict(
            object_key="rates/a.json",
            landed_at="2024-03-10 23:59:59",
            jsontext=valid_json,
        ),
    ]


def _make_loan_files(loans: dict[Portfolio, list[dict]]) -> list[tuple]:
    def make_body(portfolio: Portfolio) -> str:
        return json.dumps(
            [published(portfolio, loan) for loan in loans[portfolio]], default=str
        )

    file_names = [
        *(
            "ibrd_05-10-2025.json",
            "ibrd_a_03-10-2025.json",
            "IBRD_B_03-10-2025.JSON",
            "ibrd_florida_06-10-2025.json",
        ),
        *(
            "ibrd_06-10-2025.v2.json",
            "ibrd_06-10-2025",
            "06-10-2025.ibrd",
            "other_06-10-2025.json",
            "",
        ),
        *("ibrd_6-10-2025.json", "ibrd_02-30-2025.json", "ibrd_2025-06-10.json"),
        *("_ibrd: 50%+[é]_06-11-2025.json", ".ibrd_06-12-2025"),
    ]
    bodies = [
        make_body(IDA),
        "[]",
        '{"error": true}',
        "[{}",
        "",
        "[1, 2]",
        "null",
        "[] []",
    ]
    return [
        *((name, make_body(IBRD)) for name in file_names),
        *((f"ida_{i}_06-10-2025.json", text) for i, text in enumerate(bodies)),
    ]


def _make_rate_responses() -> list[tuple]:
    return [
        (1, "2025-03-09 02:30:00.900", 200, '{"rates": {"AAD": 1.10}}'),
        (2, "2025-03-09 02:30:00.900", 200, '{"rates": {"AAD": 1.20}}'),
        (3, "2025-03-09 02:30:00.100", 200, "{}"),
        (4, "2025-03-09 02:30:00.950", 200, '{"rates": '),
        (5, "2025-06-01 23:59:59.999", 200, "null"),
        (6, "2025-06-02 00:00:00", 429, "{}"),
        (7, "2025-06-02 00:00:01", None, None),
        (8, "2025-06-02 00:00:02", 200, None),
    ]


def _make_reference_lists() -> dict[str, list]:
    def make_entry(code: str | None, region: str | None = "North ") -> dict:
        return dict(
            id=f"{code}X",
            iso2Code=code,
            name=f'Land, "{code}"',
            region=dict(value=region),
            lendingType=None,
        )

    page = [
        *map(make_entry, ["AA", "AA", "bb", "DD", "Z9"]),
        make_entry("NA", None),
        make_entry("CC", "Aggregates"),
    ]
    return dict(
        countries=[
            ("Aland", "AAA", "AA", "North ", "Low", "IDA", "AAD"),
            ("Twin", "BBB", "BB", "North", "Low", "Blend", "BBD"),
            ("Twin", "BBB", "EE", 'East, "far"', "High", "", "AAD"),
            ("N'amé\nland", "NAM", "NA", None, None, None, "NAD"),
            (None, None, "CC", "South", "High", "IBRD", None),
            ("Dland", "DDDD", "DD", "South", "Middle", "IBRD", "NONE"),
        ],
        economies=[
            (" Aland ", "AAA", "North", "low", "IDA"),
            ("Twin, Rep.", "BBB", "North", "Low", None),
            (None, "NAM", "", None, None),
            ("World", "DDDD", None, None, None),
            ("Fland", "FFF", "South", "High", ""),
        ],
        country_pages=[
            ("1.json", json.dumps([{"page": 1}, [*page, make_entry(None), 5]])),
            ("2.json", '[{"message": "no such page"}]'),
            ("3.json", '[{"page": 3}, [{"iso2Code": "AA"}'),
            ("4.json", '[{"page": 4}, {"iso2Code": "AA"}]'),
        ],
        iso_countries=[
            (code, f"{code}X", f"00{n}", code)
            for n, code in enumerate(["AA", "BB", "NA", "CC", "DD"])
        ],
        iso_currencies=[
            (f"00{n}", code, code)
            for n, code in enumerate(["AAD", "BBD", "NAD", "CCD"])
        ],
        currency_overrides=[("AA", "EUR"), ("BB", "EUR"), ("CC", "EUR")],
    )
