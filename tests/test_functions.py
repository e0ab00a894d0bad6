"""Test money and time expressions with boundary values and invalid input."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from strata.functions import money, times
from strata.functions.times import utc
from strata.plans import orders
from strata.session import create_small_df
from tests.compare import records
from tests.made_up import INF, NAN


def evaluate_column_function(spark, function, values, value_type: str) -> list:
    df = create_small_df(
        spark, [{"value": value} for value in values], f"value {value_type}"
    )
    return [
        row["out"] for row in records(df.select(function(F.col("value")).alias("out")))
    ]


def test_to_cents_rounds_decimal_representation_half_up(spark):
    rng = random.Random(3)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.125,
        -0.004,
        1e-300,
        999999999999.99,
        1e15 + 0.5,
        1e25,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(16), n % 4) for n in range(2000)
    ]
    expected = [
        (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP) for amount in amounts
    ]
    assert (
        evaluate_column_function(spark, money.to_cents, amounts, "double") == expected
    )


def test_to_cents_returns_null_for_non_finite_amounts(spark):
    assert (
        evaluate_column_function(
            spark, money.to_cents, [NAN, INF, -INF, None], "double"
        )
        == [None] * 4
    )


def test_rounded_quotient_avoids_double_rounding(spark):
    pairs = [
        (1, 2),
        (-1, 2),
        (2, 3),
        (-4, 3),
        (10**12, 2 * 10**12 + 1),
        (10**29 + 5, 10),
        (0, 7),
    ]
    with localcontext(prec=60):
        expected = [(Decimal(a) / b).quantize(1, ROUND_HALF_UP) for a, b in pairs]
    values = [{"a": Decimal(a), "b": b} for a, b in [*pairs, (1, 0)]]
    actual = evaluate_column_function(
        spark,
        lambda pair: money.rounded_quotient(pair["a"], pair["b"]),
        values,
        "struct<a: decimal(38,0), b: bigint>",
    )
    assert actual == [*expected, None]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            times.strict_date,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
            | dict.fromkeys(["2025-02-29", "2025-1-01", "2025-01-01 "])
            | dict.fromkeys(["2025-01-01\n", "٢٠٢٥-01-01"]),
        ),
        (
            times.lenient_date,
            dict.fromkeys(
                ["2025", "\t2025-1 ", "2025-01-1T x", "2025-1-1 ?"], date(2025, 1, 1)
            )
            | dict.fromkeys(
                ["20251", "+2025", "2025-1T", "2025-13", "2025-01-01x", ""]
            ),
        ),
        (
            times.zoned_time,
            dict.fromkeys(
                [
                    "2025-01-01T10:00:00Z",
                    "2025-01-01T15:30+05:30",
                    "2025-01-01T06:00:00.000-0400",
                ],
                utc(2025, 1, 1, 10),
            )
            | {"2025-01-01T11:00:00,123456789+01": utc(2025, 1, 1, 10, 0, 0, 123456)}
            | dict.fromkeys(
                ["2025-01-01T10:00:00", "2025-01-01T25:00:00Z", "2025-01-01Z", "now"]
            ),
        ),
    ],
)
def test_date_and_timestamp_parsing(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, "string")))
        == cases
    )


def test_strict_date_matches_python_on_mutated_dates(spark):
    def parse_with_python(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None

    texts = {"2024-02-29", "0001-10-01"}
    for _ in range(2):
        texts |= {
            t[:i] + c + t[i + 1 :]
            for t in texts
            for i in range(10)
            for c in "03 T-+\n\x7fé"
        }
    texts = sorted(texts)
    assert evaluate_column_function(spark, times.strict_date, texts, "string") == list(
        map(parse_with_python, texts)
    )


def test_clean_id_uppercases_and_trims_only_ascii_spaces(spark):
    ids = ["  größe ", "\ta", "\xa0a b", "   ", None]
    cleaned = evaluate_column_function(
        spark, lambda _: orders.clean_id("value"), ids, "string"
    )
    assert cleaned == ["GRÖSSE", "\tA", "\xa0A B", "", None]
