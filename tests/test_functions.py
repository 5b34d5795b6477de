"""Test cleaning, parsing, rounding and JSON validation. The malformed values are synthetic."""

import json
import math
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from fundwatch.functions import json_text, numbers, parsing, text


def evaluate(spark, function, values, data_type="string"):
    result_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).select(function(col("value")))
    return [value for (value,) in result_df.collect()]


TEXT_CASES = {
    text.trimmed: {
        "\t a b\xa0\n": "a b",
        " \N{EM SPACE}": "",
        "\x1fa": "\x1fa",
        None: None,
    },
    text.blank_to_null: {" A ": "A", " \t": None, "": None},
    text.missing_to_null: {"N/A": None, "null": None, "Nada": "Nada"},
    text.digits_only: {"1-91": "191", "x": ""},
    text.cleaned_cnpj: {
        "12.345.678/0001-90": "12345678000190",
        "191": "00000000000191",
        "abc": None,
        "1" * 15: "1" * 15,
    },
    parsing.parse_id: {
        "628.0": 628,
        " 7\t": 7,
        "1.00": None,
        "1.0.0": None,
        "-1": None,
        "9" * 19: None,
    },
    parsing.parse_number: {
        "1.5": 1.5,
        " -.5e1\xa0": -5.0,
        "1,5": None,
        "NaN": None,
        "1d": None,
        "1e999": None,
    },
    parsing.parse_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e2": Decimal(100),
        "1e18": None,
    },
    parsing.parse_count: {
        "12.0": 12,
        "1e3": 1000,
        "12.5": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    },
    parsing.parse_date: {
        " 2024-02-29\n": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "0000-01-01": None,
    },
    parsing.parse_compact_date: {
        "20240229": date(2024, 2, 29),
        "20240231": None,
        "2024-2-9": None,
        "202402": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_is_cleaned_and_parsed(spark, function):
    cases = TEXT_CASES[function]
    assert evaluate(spark, function, cases) == list(cases.values())


def test_parse_date_accepts_custom_format(spark):
    parsed = evaluate(
        spark,
        lambda value: parsing.parse_date(value, "dd/MM/yyyy"),
        [" 18/01/2022", "31/02/2022"],
    )
    assert parsed == [date(2022, 1, 18), None]


def test_unknown_values_rank_last(spark):
    assert evaluate(
        spark, lambda value: text.position_in(value, ["a", "b"]), ["b", "a", "c", None]
    ) == [2, 1, 3, 3]


def test_nan_and_infinity_are_null(spark):
    assert evaluate(
        spark, numbers.finite, [1.0, math.nan, math.inf, -math.inf], "double"
    ) == [1.0, None, None, None]


def test_ties_round_away_from_zero(spark):
    ties = [
        sign * (Decimal(step) / 100 + Decimal("0.005"))
        for step in range(0, 200_000, 97)
        for sign in (1, -1)
    ]
    expected = [float(tie.quantize(Decimal("0.01"), "ROUND_HALF_UP")) for tie in ties]
    assert (
        evaluate(
            spark,
            lambda value: numbers.round_half_up(value, 2),
            map(float, ties),
            "double",
        )
        == expected
    )


def test_formats_numbers_with_fixed_decimal_places(spark):
    cases = {
        1234567.0: "1234567.00",
        -0.001: "0.00",
        61.235: "61.24",
        1.0049999: "1.00",
        None: "N/D",
    }
    assert evaluate(
        spark, lambda value: numbers.format_fixed(value, 2), cases, "double"
    ) == list(cases.values())


@pytest.fixture(scope="module")
def json_bodies():
    """Return small mutations of a valid JSON document, plus fragments that could parse inside a larger one."""
    document = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\n\\u00e9"}, "a": ""}'
    rng = Random(1)
    bodies = [
        None,
        "",
        "1,2",
        '1],"x":[2',
        '{"a":1},"x":{}',
        "{'a':1}",
        '{"a":NaN}',
        document * 2,
        f" {document}\n",
    ]
    for _ in range(3_000):
        offset = rng.randrange(len(document) + 1)
        bodies.append(
            document[:offset]
            + rng.choice(["", *'{}[]",:\\ \t0x'])
            + document[offset + rng.randrange(3) :]
        )
    return [
        *bodies,
        "{}",
        "null",
        '{"a":1}]}',
        '{"a":1}],"x":[2',
        '{"a":1},{"a":2}',
        '{"b":"text","a":"kept"}',
    ]


def test_json_validation_matches_strict_parser(spark, json_bodies):
    def is_valid(body):
        try:
            json.loads(body, parse_constant=int)
        except (TypeError, ValueError):
            return False
        return True

    assert evaluate(spark, json_text.is_valid_json, json_bodies) == [
        is_valid(body) for body in json_bodies
    ]


def test_parses_only_complete_json_objects(spark, json_bodies):
    def parse_expected(body):
        try:
            document = json.loads(body, parse_constant=int)
        except (TypeError, ValueError):
            return None
        if not (document and isinstance(document, dict)):
            return None
        return [document["b"].get("c") if isinstance(document.get("b"), dict) else None]

    fields = {"a": "string", "b": "struct<c: string>"}
    parsed = evaluate(
        spark, lambda body: json_text.parse_object(body, fields), json_bodies
    )
    assert [document and [document.b and document.b.c] for document in parsed] == list(
        map(parse_expected, json_bodies)
    )
