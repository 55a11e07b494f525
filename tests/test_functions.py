"""Tests for parsing numbers, dates and timestamps from strings."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest

from tallyhouse.functions import numbers, text, times
from tallyhouse.functions.sql import literal
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.settings import DateRange, Run
from tests.builders import day, naive_timestamp
from tests.hostile import EDGE_CASE_NUMBERS
from tests.support import rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression on string column ``x`` and maps each input to its result."""

    def evaluate_expression(expression, inputs):
        return dict(
            rows(
                create_literal_df(spark, {"x": "string"}, [[x] for x in inputs]),
                "x",
                expression,
            )
        )

    return evaluate_expression


def generate_numeric_strings():
    rng = random.Random(5)
    tokens = [
        "0",
        "00",
        "1",
        "5",
        "99",
        "004",
        "123456789",
        ".",
        ".",
        "-",
        "+",
        "e",
        "E-",
        " ",
        "\xa0",
        "x",
    ]
    samples = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2500)}
    edge_cases = {
        "9223372036854775807.9",
        "-9223372036854775808",
        "0." + "9" * 40,
        "2.674" + "9" * 40,
        "0e50",
    }
    edge_cases |= {
        "." + "9" * 20,
        "9" * 25 + "e-24",
        "-0.000" + "9" * 30 + "e22",
        "922337203685477580.7" + "9" * 25 + "e1",
    }
    return sorted(
        {x for x in samples if not re.search("[eE]-?[0-9]{10}", x)}
        | edge_cases
        | set(EDGE_CASE_NUMBERS)
    )


def reference_parse_decimal(raw_value, quantum, rounding, limit):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", raw_value.strip()
    ):
        return None
    value = Decimal(raw_value.strip())
    if not -2 * limit < value < 2 * limit:
        return None
    return value.quantize(Decimal(quantum), rounding, Context(prec=60))


def test_parse_bigint_matches_exact_arithmetic(evaluate):
    expected = {
        x: reference_parse_decimal(x, "1", ROUND_DOWN, 2**63)
        for x in generate_numeric_strings()
    }
    expected = {
        x: n if n is not None and -(2**63) <= n < 2**63 else None
        for x, n in expected.items()
    }
    assert evaluate(numbers.parse_bigint("x"), expected) == expected


def test_parse_decimal_matches_exact_arithmetic(evaluate):
    expected = {
        x: reference_parse_decimal(x, "0.01", ROUND_HALF_UP, 10**8)
        for x in generate_numeric_strings()
    }
    expected = {
        x: n if n is not None and abs(n) < 10**8 else None for x, n in expected.items()
    }
    assert evaluate(numbers.parse_decimal("x", "decimal(10,2)"), expected) == expected


def test_parses_exponents_of_arbitrary_length(evaluate):
    expected = {
        "0." + "0" * 9_999 + "7e10000": 7,
        "-75" + "0" * 200_000 + "e-200001": Decimal("-7.5"),
        "3e" + "0" * 5_000 + "2": 300,
        **dict.fromkeys(["0e" + "9" * 400, "1e-" + "9" * 400, "9e-4294967295"], 0),
        **dict.fromkeys(["1e" + "9" * 400, "1e4294967297", "9" * 200_000]),
    }
    assert evaluate(numbers.parse_decimal("x", "decimal(10,2)"), expected) == expected
    assert evaluate(numbers.parse_bigint("x"), expected) == {
        x: n and int(n) for x, n in expected.items()
    }


def test_sums_are_exact_before_truncation(evaluate):
    rng, nines = random.Random(6), "0." + "9" * 60
    candidates = [
        "1",
        "-1",
        "0.5",
        " -.5 ",
        nines,
        f"-{nines}",
        "1e-60",
        "-1e-60",
        "25e-1",
        "-1e-900",
        "0.",
        str(2**63 - 1),
    ]
    cases = [
        ["0.9999999999999999999"],
        *(rng.choices(candidates, k=rng.randint(1, 6)) for _ in range(1_500)),
    ]
    expected = {
        ";".join([*terms, "n/a"]): int(sum(map(Fraction, terms))) for terms in cases
    }
    expected |= {"": 0, None: None, "1;1e19": None, "1;-1e-" + "9" * 400: 0}
    assert evaluate(numbers.truncated_sum("split(x, ';')"), expected) == expected


def test_ratios_are_rounded_once(spark):
    pairs = [
        (1, 200),
        (-1, 200),
        (1, 3),
        (5 * 10**15 - 1, 10**18),
        (7, -2),
        (2**62, 10**4),
        (1, 0),
    ]
    df = create_literal_df(spark, {"a": "bigint", "b": "bigint"}, pairs)
    for a, b, quotient in rows(df, "a", "b", numbers.rounded_ratio("a", "b", 18, 2)):
        cents = b and int(abs(Fraction(a, b)) * 100 + Fraction(1, 2)) * (
            1 if a * b > 0 else -1
        )
        assert quotient == (Decimal(cents) / 100 if b else None)


def test_lenient_timestamp_parsing(evaluate):
    midnight = naive_timestamp("01-05")
    expected = {
        "2025-01-05T10:30:00Z": naive_timestamp("01-05 10:30"),
        " 2025-01-05 10:30+01:30 (26d ago)": naive_timestamp("01-05 09:00"),
        "2025-01-05T23:30-00:45\t": naive_timestamp("01-06 00:15"),
        "2025-01-05T10:30:01.1234569": naive_timestamp("01-05 10:30:01.123456"),
        "2025-03-09T02:30": naive_timestamp("03-09 02:30"),
        "2025-01-05 (26d ago)": midnight,
        "2025-01-05 or so": midnight,
        "2025-01-05T25:61:00Z": midnight,
        **dict.fromkeys(
            ["(never)", "2025", "10:30", "2025-02-30", "2025-02-30T10:00Z", "", None]
        ),
    }
    assert evaluate(times.parse_lenient_timestamp("x"), expected) == expected


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            times.iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-5", "2025-01-05\n"],
        ),
        (
            times.compact_date,
            {"20250105": day("01-05")},
            ["2025015", "202501051", "00000101", "2025-01-05"],
        ),
        (
            times.leading_date,
            {"2025-01-05T23:00:00-0700": day("01-05")},
            [" 2025-01-05", "2025-13-05"],
        ),
        (
            times.utc_timestamp,
            {"2025-01-05T10:30:00Z": naive_timestamp("01-05 10:30")},
            ["2025-01-05T10:30:00"],
        ),
        (
            times.offset_timestamp,
            {"2025-01-05T23:00:00-0730": naive_timestamp("01-06 06:30")},
            ["2025-01-05T23:00Z"],
        ),
        (
            times.epoch_timestamp,
            {"-1": datetime(1969, 12, 31, 23, 59, 59)},
            ["soon", "9" * 18],
        ),
    ],
)
def test_strict_date_and_timestamp_parsing(evaluate, reader, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(reader("x"), expected) == expected


def test_micros_to_utc_date_handles_day_boundaries_around_the_epoch(evaluate):
    expected = {
        "-1": date(1969, 12, 31),
        "0": date(1970, 1, 1),
        "86399999999": date(1970, 1, 1),
    }
    assert evaluate(times.micros_to_utc_date("bigint(x)"), expected) == expected


def test_trim_preserves_inner_whitespace(evaluate):
    inputs = [
        "",
        " ",
        "a",
        "\t a\nb \r\n",
        "\xa0\U0001f33f\u2003",
        " " * 50_000 + "x" + " " * 50_000 + "y",
    ]
    assert evaluate(text.trim_whitespace("x"), inputs) == {x: x.strip() for x in inputs}


def test_special_characters_round_trip_through_sql_literals(spark):
    inputs = [
        "it's",
        "a\\",
        "\\'; --",
        "${spark.master}",
        "{x} :y ?",
        "\n\0",
        "\\u0041",
        "%_",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs
    assert rows(create_literal_df(spark, {"x": "string"}, [[x] for x in inputs])) == [
        (x,) for x in sorted(inputs)
    ]


def test_run_lookback_windows():
    run = Run(target_date=day("04-30"))
    assert run.recent_days == DateRange(day("04-01"), day("04-30"))
    assert run.profile_days == DateRange(day("03-31"), day("04-30"))
    with pytest.raises(ValueError, match="at least 1"):
        Run(lookback_days=0)
