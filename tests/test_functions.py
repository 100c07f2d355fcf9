"""Test scalar SQL expressions against Python's parsing, rounding and calendar functions."""

import math
import random
import sys
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest

from starloom.functions import cells, dates, measures
from starloom.functions.folding import fold_case_and_accents
from starloom.functions.sql_text import quoted
from starloom.model.extract import MISSING_TOKENS
from tests.support import create_df


def evaluate(spark, data_type: str, values: list, expression: str) -> list:
    df = create_df(spark, f"place int, x {data_type}", enumerate(values))
    return [value for _, value in sorted(df.selectExpr("place", expression).collect())]


def assert_maps(spark, expression: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, "string", list(cases), expression))) == cases


def test_parse_date_reads_month_first_and_drops_time(spark):
    date_strings = [
        "3/7/2024",
        "03/07/2024",
        "3-7-2024",
        "2024-03-07",
        "3/7/2024 0:05",
        "2024-03-07 23:59:59",
    ]
    cases = dict.fromkeys(date_strings, date(2024, 3, 7)) | {
        "2/29/2024": date(2024, 2, 29)
    }
    assert_maps(
        spark,
        cells.parse_date("x"),
        cases | {"1/1/0001": date.min, "12/31/9999": date.max},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "2/30/2024",
        "2/29/2023",
        "31/12/2024",
        "0/1/2024",
        "3/7/24",
        "3/7-2024",
        "2024-3-7",
        "2024/03/07",
        " 3/7/2024",
        "3/7/2024 ",
        "3/7/2024\n",
        "3/7/2024 24:00",
        "3/7/2024 1:60",
        "3/7/2024 1:5",
        "3/7/2024  1:05",
        "2024-03-07T01:05",
        "2024",
        "45412",
        "1/1/0000",
        "٣/7/2024",
    ]
    assert_maps(spark, cells.parse_date("x"), dict.fromkeys(invalid))


def test_custom_date_patterns_override_defaults(spark):
    cases = {
        "3/7/2024": date(2024, 7, 3),
        "31.12.24": date(2024, 12, 31),
        "12/31/2024": None,
    }
    assert_maps(spark, cells.parse_date("x", ["d/M/yyyy", "d.M.yy"]), cases)


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    cases = {
        "4.10": 4.1,
        " -7 ": -7.0,
        "+.5": 0.5,
        "5.": 5.0,
        "3.57E+01": 35.7,
        "1e-400": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "1e",
        "$4",
        "4,10",
        "15%",
        "7d",
        "7f",
        "inf",
        "NaN",
        "0x1p3",
        "\t4",
        "4\n",
    ]
    expression = cells.null_if_infinite(cells.parse_number("x"))
    assert_maps(
        spark, expression, cases | dict.fromkeys([*invalid, "1e999", "٤", "1 2"])
    )


def test_missing_tokens_match_exactly(spark):
    unchanged = [" ", " NA", "na", "N/A ", "none"]
    cases = dict.fromkeys(MISSING_TOKENS) | dict(zip(unchanged, unchanged))
    assert_maps(spark, cells.null_if_missing("x", MISSING_TOKENS), cases)


def test_first_word_splits_like_python(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    names = (
        [f"{sep}Acme,{sep}Chair" for sep in [*whitespace, "​", "﻿", "-"]]
        + whitespace
        + [""]
    )
    assert_maps(
        spark,
        cells.first_word("x"),
        {name: next(iter(name.split()), None) for name in names},
    )


def to_stored_decimal(number: float, places: int) -> Decimal:
    rounded = Decimal(number).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN)
    return rounded.quantize(Decimal("0.01"), ROUND_HALF_UP)


def get_adjacent_floats(numbers: list[float]) -> list[float]:
    return [
        sign * math.nextafter(n, target)
        for n in numbers
        for target in (0, n, math.inf)
        for sign in (1, -1)
    ]


@pytest.mark.parametrize("places", [2, 4])
def test_rounding_uses_exact_binary_value(spark, places):
    rng = random.Random(places)
    midpoints = [
        float(f"{rng.randrange(10 ** rng.randint(1, 12))}5e-{places + 1}")
        for _ in range(3000)
    ]
    numbers = get_adjacent_floats(
        [2.675, 2.665, 0.125, 0.375, 0.00005, 0.03125, 0.0, *midpoints]
    )
    expected = [
        Decimal(n).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN)
        for n in numbers
    ]
    assert (
        evaluate(spark, "double", numbers, measures.round_exact("x", places))
        == expected
    )


def test_discount_is_rounded_twice(spark):
    actual = evaluate(
        spark,
        "double",
        [0.155, 0.002, 0.00496, -0.125],
        measures.round_to_decimal("x", 4, "decimal(5,2)"),
    )
    assert actual == [
        Decimal("0.16"),
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("-0.13"),
    ]


@pytest.mark.parametrize(
    ("places", "precision", "edge"),
    [(2, 12, 9999999999.995), (2, 10, 99999999.995), (4, 5, 999.99495)],
)
def test_fits_decimal_matches_rounding_at_overflow_boundary(
    spark, places, precision, edge
):
    numbers = get_adjacent_floats([edge, 1.0, 1e15])
    actual = evaluate(
        spark,
        "double",
        numbers,
        measures.fits_decimal("x", places, f"decimal({precision},2)"),
    )
    assert actual == [
        abs(to_stored_decimal(number, places)) < 10 ** (precision - 2)
        for number in numbers
    ]


def test_fits_int_checks_truncated_value(spark):
    numbers = [2**31 - 0.5, 2.0**31, -(2**31) - 0.5, -(2.0**31) - 1]
    assert evaluate(spark, "double", numbers, measures.fits_int("x")) == [
        True,
        False,
        True,
        False,
    ]


def test_calendar_attributes_across_year_boundaries(spark):
    days = [date(2015, 12, 20) + timedelta(days=n) for n in range(2300)]
    actual = evaluate(
        spark,
        "date",
        days,
        f"struct({', '.join(dates.calendar_attributes('x').values())})",
    )
    assert list(map(tuple, actual)) == [
        (
            int(f"{d:%Y%m%d}"),
            d,
            d.year,
            (d.month + 2) // 3,
            f"Q{(d.month + 2) // 3}",
            d.month,
            f"{d:%B}",
            f"{d:%b}",
            d.isocalendar().week,
            d.day,
            d.isoweekday(),
            f"{d:%A}",
            int(d.isoweekday() > 5),
        )
        for d in days
    ]


def test_folding_ignores_case_accents_and_trailing_spaces_only(spark):
    variants = dict.fromkeys(["León", "LEÓN  ", "León", "leon"], "leon")
    unchanged = [" leon", "le\xa0on", "le-on", "le³n", "leon\t"]
    assert_maps(
        spark,
        fold_case_and_accents("x"),
        variants | dict(zip(unchanged, unchanged)) | {"İzmir": "izmir", "Việt": "viet"},
    )


def test_quoted_literals_round_trip(spark):
    texts = ["it's", "back\\slash\\", "\\'", "a\nb", "100%", "\\u0041", "é\U0001f600"]
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts
