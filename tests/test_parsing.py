"""Tests for the feed's field parsers on synthetic input, most of it intentionally malformed."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.support import create_df, settings
from voyagemart.functions.amounts import round_or_zero, usd_to_eur
from voyagemart.functions.parsing import (
    parse_date,
    parse_integer,
    parse_money,
    parse_optional_integer,
    parse_weight,
)
from voyagemart.functions.sql import literal


def make_unparseable_cases(*raw_values):
    return dict.fromkeys(raw_values)


CASES = {
    parse_integer: {
        "45": 45,
        "  +047 ": 47,
        "-2147483648": -(2**31),
        **make_unparseable_cases(
            None,
            "",
            " ",
            "2147483648",
            "45.0",
            "1.200",
            "4O",
            "4 5",
            "45\n",
            "\t45",
            "٤٥",
            "+",
            "1e2",
        ),
    },
    parse_optional_integer: {
        None: 0,
        "": 0,
        "7": 7,
        **make_unparseable_cases(" ", "800 TEU"),
    },
    parse_date: {
        "2/8/2020": date(2020, 8, 2),
        "29/02/2020": date(2020, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        **make_unparseable_cases(
            None,
            "",
            "29/02/2021",
            "0/1/2020",
            "1/13/2020",
            "1/1/0000",
            "1/1/20",
            "1/1/20201",
        ),
        **make_unparseable_cases(
            "2020-01-01", " 1/1/2020", "1/1/2020\n", "1/1/2020 08:30", "001/1/2020"
        ),
    },
    parse_money: {
        "1.234,56": Decimal("1234.56"),
        "12.50": 1250,
        "4,262.35": Decimal("4.26235"),
        " -,75 ": Decimal("-0.75"),
        "5,": 5,
        "1,25E+03": 1250,
        "0e50": 0,
        "1e-999999999": 0,
        "999999999999,99": Decimal("999999999999.99"),
        **make_unparseable_cases(
            None,
            "",
            ",",
            "-",
            "NaN",
            "Infinity",
            "1,2,3",
            "$5",
            "5 USD",
            "1 250,00",
            "1_000",
            "5d",
            "e5",
        ),
        **make_unparseable_cases("1000000000000", "1e12", "1e999999999999", "9" * 2000),
    },
    parse_weight: {
        "340,5": Decimal("340.5"),
        "7.25": Decimal("7.25"),
        **make_unparseable_cases("1.234,5", "inf", "88,3 t"),
    },
}
STEPS = [(places, step) for places in (6, 7, 21, 150) for step in (-1, 0, 1)]
LONG_NUMBERS = [
    "0.004" + "9" * 21,
    "999999999999." + "9" * 21,
    "0" * 60 + "7.5",
    "1" + "0" * 50 + "e-38",
    "-0.0e9",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_value_or_null(spark, read, ansi):
    input_df = create_df(spark, "text string", [(text,) for text in CASES[read]])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(input_df.repartition(2).selectExpr("text", read("text")).collect())
            == CASES[read]
        )


@pytest.mark.parametrize("rate", ["1", "0.86", "0.8612345", "1.2E+2"])
def test_high_precision_amounts_avoid_double_rounding(spark, rate):
    rng, rate = random.Random(2), Decimal(rate)
    with localcontext(prec=400):
        midpoints = [
            (rng.randrange(-(10**6), 10**6) + Decimal("0.5")) / 100 / rate
            for _ in range(60)
        ]
        boundary_values = [
            round(midpoint, places) + step * Decimal(10) ** -places
            for midpoint in midpoints
            for places, step in STEPS
        ]
        raw_values = [
            *(f"{value:f}" for value in boundary_values),
            *(f"{value.scaleb(-40):f}e40" for value in boundary_values),
            *LONG_NUMBERS,
        ]
        exact_amounts = {
            text: Decimal(text) * rate if abs(Decimal(text)) < 10**12 else Decimal(0)
            for text in raw_values
        }
        expected = {
            text: value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for text, value in exact_amounts.items()
        }
    rounded_expr = round_or_zero(parse_money("replace(text, '.', ',')", rate))
    result = (
        create_df(spark, "text string", zip(raw_values))
        .repartition(2)
        .selectExpr("text", rounded_expr)
    )
    assert dict(result.collect()) == expected


@pytest.mark.parametrize(
    ("dollars", "euros"),
    [("0.25", "0.22"), ("-0.25", "-0.22"), ("0.75", "0.65"), ("NULL", "0")],
)
def test_half_cents_round_away_from_zero(spark, dollars, euros):
    assert spark.sql(f"SELECT {usd_to_eur(dollars, Decimal('0.86'))}").first()[
        0
    ] == Decimal(euros)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "%_\\%",
        'line\n"break"',
        "",
        None,
        True,
        -3,
        date(2020, 1, 2),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
