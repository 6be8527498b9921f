import hashlib
import json
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit

from lendmart.functions.dates import from_epoch_seconds, in_months, month_end_of
from lendmart.functions.growth import solve_growth_factor
from lendmart.functions.json_values import parse_outline, parse_values, parse_value_sql
from lendmart.functions.keys import NULL_TOKEN, surrogate_key
from lendmart.functions.money import cents_to_dollars, to_local_currency, safe_divide
from lendmart.functions.text import normalize_name, name_key
from tests.builders import make_df


def evaluate_expression(spark, data_type: str, inputs, expression) -> dict:
    """Evaluate an expression over column ``x`` and map each input to its result."""
    results = (
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select(expression)
        .collect()
    )
    return {value: result for value, (result,) in zip(inputs, results)}


def test_surrogate_key_preserves_null_position(spark):
    df = make_df(
        spark,
        "a string, b date",
        [("é", "2024-02-29"), (None, "2024-02-29"), ("é", None)],
    )
    hash_inputs = ["é-2024-02-29", f"{NULL_TOKEN}-2024-02-29", f"é-{NULL_TOKEN}"]
    keys = [key for (key,) in df.select(surrogate_key("a", "b")).collect()]
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    expected = {
        12.5: Decimal("0.13"),
        -12.5: Decimal("-0.13"),
        100.4999: Decimal("1.00"),
        None: None,
    }
    assert (
        evaluate_expression(spark, "decimal(16,8)", expected, cents_to_dollars("x"))
        == expected
    )
    assert evaluate_expression(
        spark, "bigint", [10**15 + 1], cents_to_dollars("x")
    ) == {10**15 + 1: Decimal("10000000000000.01")}


def test_to_local_currency_preserves_precision_at_max_amount(spark):
    amount = Decimal("9999999999.99")
    rate = Decimal("99999999.99999999")
    converted = evaluate_expression(
        spark, "decimal(12,2)", [amount], to_local_currency("x", lit(rate))
    )
    assert converted[amount] == (amount * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, "int", [0, None, 4], safe_divide(lit(1), "x")
    ) == {0: None, None: None, 4: 0.25}


def test_date_parsing_accepts_only_complete_valid_dates(spark):
    valid_inputs = [
        "2024-02-29",
        "2024-02-29T23:59",
        "2024-02-29T00:00:00.000",
        "2024-02-29T23:00:00-08:00",
    ]
    invalid_inputs = ["", "2024", "2024-2-29", "2023-02-29", " 2024-02-29"]
    invalid_inputs += [f"2024-02-29{suffix}" for suffix in (" 10:00", "T", "\n")]
    expected = dict.fromkeys(valid_inputs, date(2024, 2, 29)) | dict.fromkeys(
        invalid_inputs
    )
    assert (
        evaluate_expression(
            spark, "string", expected, expr(parse_value_sql("x", "date"))
        )
        == expected
    )


def test_decimal_parsing_accepts_only_in_range_json_numbers(spark):
    valid_inputs = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "99.994": "99.99",
        "2E1": "20",
        "5e-3": "0.01",
        "-0": "0",
    }
    invalid_inputs = [
        "",
        "n/a",
        "1,5",
        " 1",
        "+1",
        ".5",
        "5.",
        "01",
        "NaN",
        "1d",
        "99.995",
        "1e400",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(
            spark, "string", expected, expr(parse_value_sql("x", "decimal(4,2)"))
        )
        == expected
    )


@pytest.mark.parametrize("parse", [parse_outline, parse_values])
def test_json_validation_requires_strict_complete_json(spark, parse):
    # The malformed inputs are synthetic.
    malformed = [
        "",
        '{"a": [1',
        "{'a': []}",
        "{a: 1}",
        '{"a": [NaN]}',
        '{"a": [1,]}',
        '{"a": [01]}',
    ]
    malformed += [
        "{} {}",
        "{}, {}",
        "{}]",
        '1,"end of the document"',
        '1, "b": 2',
        "1}} {",
        "{1.5: 2}",
        "[1.5.5]",
    ]
    schema_mismatches = [
        "null",
        "7",
        '"text"',
        "[{}]",
        '{"a": 5}',
        '{"a": ""}',
        '{"A": [1]}',
    ]
    expected = dict.fromkeys(malformed, (False, None)) | dict.fromkeys(
        schema_mismatches, (True, None)
    )
    expected[' {"a": [1, "x", null]}\n'] = (True, ["1", "x", None])
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    parsed_df = input_df.select(
        "text", parse("text", "struct<a: array<string>>")
    ).select("text", "is_json", "json.a")
    assert {row.text: row[1:] for row in parsed_df.collect()} == expected


@pytest.mark.parametrize("parse", [parse_outline, parse_values])
def test_json_validation_matches_python_parser_on_fuzzed_input(spark, parse):
    # The corruption is synthetic: up to two characters are inserted, replaced or deleted.
    rng, expected = Random(8), {}
    for _ in range(20_000):
        text = (
            r'{"a": [{"b": -1.5e3, "c": "x\"é"}, {}], "d": [null, true, {"e": "\n"}]}'
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            char = rng.choice([*"{}[],:\"'\\ \t\n\0/.+-0e", ""])
            text = text[:position] + char + text[position + rng.randint(0, 1) :]
        try:
            json.loads(text)
            expected[text] = True
        except ValueError:
            expected[text] = False
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    parsed_rows = input_df.select(
        "text", parse("text", "struct<a: array<struct<b: string>>>")
    ).collect()
    assert [row.text for row in parsed_rows if row.is_json != expected[row.text]] == []


def test_unquoted_numbers_keep_full_precision_until_rounded(spark):
    rng = Random(1)
    suffixes = [
        "",
        "5",
        "499",
        "501",
        "4999999",
        "49999999999999999",
        "50000000000000001",
    ]
    amounts = [
        Decimal(rng.randrange(10 ** rng.randint(1, 12) - 1)).scaleb(-2)
        for _ in range(3000)
    ]
    numbers = [f"{amount}{suffix}" for amount in amounts for suffix in suffixes]
    parsed_df = (
        make_df(spark, "text string", [(f'{{"a": {number}}}',) for number in numbers])
        .select(parse_values("text", "struct<a: string>"))
        .selectExpr(parse_value_sql("json.a", "decimal(12,2)"))
    )
    assert parsed_df.collect() == [
        (Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP),)
        for number in numbers
    ]


def test_from_epoch_seconds_returns_utc_regardless_of_session_timezone(spark):
    expected = {
        1710037800: "2024-03-10 02:30:00",
        -1: "1969-12-31 23:59:59",
        10**17: None,
    }
    assert (
        evaluate_expression(
            spark, "bigint", expected, from_epoch_seconds(col("x")).cast("string")
        )
        == expected
    )


def test_month_arithmetic(spark):
    assert month_end_of(date(2023, 12, 1), 2) == date(2024, 2, 29)
    assert month_end_of(date(2024, 1, 31), -1) == date(2023, 12, 31)
    assert month_end_of(date.max) == date.max
    expected = {
        "2024-01-01": True,
        "2024-02-15": False,
        "2024-03-31": True,
        "2024-04-01": False,
    }
    assert (
        evaluate_expression(
            spark,
            "date",
            expected,
            in_months("x", [date(2024, 1, 31), date(2024, 3, 2)]),
        )
        == expected
    )


def test_name_key_normalizes_spelling_variants(spark):
    expected = {
        " The  MIN. of Fin.": "ministry finance",
        "Société d'Énergie, Ltd.": "societe energie",
        "Socie\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT} Energie": "societe energie",
        "N.W.B.": "nwb",
        "The": "the",
        " ?": "?",
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, name_key(normalize_name("x")))
        == expected
    )


@pytest.mark.parametrize("factor", [1.0, 1.07, 0.5, 1e-6, 1e9])
def test_solve_growth_factor_recovers_known_factor(spark, factor):
    cash_flows = [(1e9, 1 / 365), (250.0, 31 / 365), (0.01, 4.0)]
    future_value = sum(amount * factor**years for amount, years in cash_flows)
    cash_flows_sql = ", ".join(
        f"struct({amount}D AS amount, {years}D AS years)"
        for amount, years in cash_flows
    )
    input_df = spark.sql(
        f"SELECT array({cash_flows_sql}) AS stakes, {future_value}D AS outcome"
    )
    assert math.isclose(
        input_df.select(solve_growth_factor("stakes", "outcome")).first()[0],
        factor,
        rel_tol=1e-10,
    )


def test_solve_growth_factor_raises_on_non_convergence(spark):
    cash_flows_sql = (
        "array(struct(9D AS amount, 0.1D AS years), struct(1D AS amount, 9D AS years))"
    )
    input_df = spark.sql(f"SELECT {cash_flows_sql} AS stakes, 50D AS outcome")
    with pytest.raises(SparkRuntimeException, match="not found within 1 steps"):
        input_df.select(
            solve_growth_factor("stakes", "outcome", most_steps=1)
        ).collect()
