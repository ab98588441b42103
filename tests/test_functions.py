"""Tests for monetary arithmetic and CSV cell parsing."""

import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, transform
from pyspark.sql.types import StringType, StructField

from tests.support.build import money
from weekone.functions.cells import cell_text, parse_cell, split_record
from weekone.functions.numbers import percent_of_limit
from weekone.schemas import MONEY, QA_ROWS, build_schema
from weekone.sources.columns import create_literal_df

MARCH_FIRST = date(2024, 3, 1)


def compute_percentages(spark, amount_limit_pairs) -> list[Decimal]:
    df = create_literal_df(
        spark, amount_limit_pairs, build_schema(amount=MONEY, limit=MONEY)
    )
    return [
        row[0] for row in df.select(percent_of_limit(df.amount, df["limit"])).collect()
    ]


def evaluate_expression(spark, expression: Column, texts) -> list:
    df = create_literal_df(
        spark, ([text] for text in texts), build_schema(text=StringType())
    )
    return [row[0] for row in df.select(expression).collect()]


def test_percentages_round_half_even_and_are_zero_without_positive_limit(spark):
    cases = {(1, 800): 0.12, (3, 800): 0.38, (-1, 800): -0.12, (900, 100): 900}
    cases |= {(5, 0): 0, (5, -100): 0, (5, None): 0}

    actual = compute_percentages(spark, [tuple(map(money, pair)) for pair in cases])

    assert actual == list(map(money, cases.values()))


def test_percentages_match_exact_arithmetic_near_rounding_ties(spark):
    rng = Random(0)
    pairs_in_cents = []
    for _ in range(2000):
        limit = rng.randrange(1, 10 ** rng.randint(2, 14))
        tie_amount = Fraction(2 * rng.randint(-9999, 9999) + 1, 20_000) * limit
        pairs_in_cents.append((int(tie_amount) + rng.randint(-1, 1), limit))

    actual = compute_percentages(
        spark, [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs_in_cents]
    )

    assert actual == [
        Decimal(round(Fraction(10_000 * a, b))) / 100 for a, b in pairs_in_cents
    ]


def test_split_record_round_trips_csv_writer_output(spark):
    rng = Random(0)
    records = [
        ["".join(rng.choices('ab ,"\\é確', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "," * 50_000, "x" * 50_000])
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        ).writerow(record)

    cells = transform(split_record(col("text")), cell_text)
    actual = evaluate_expression(spark, cells, buffer.getvalue().splitlines())

    assert actual == [[cell or None for cell in record] for record in records]


def test_split_record_returns_null_for_malformed_quoting(spark):
    # These lines are intentionally malformed.
    lines = ['"a', 'a,"b', '"a"b,c', 'a"b,c', ' "a",b', '"a" ,b', '"""']

    assert evaluate_expression(spark, split_record(col("text")), lines) == [None] * len(
        lines
    )


@pytest.mark.parametrize(
    ("field", "accepted", "refused"),
    [
        (
            QA_ROWS["tran_code"],
            {"7": 7, "-7.0": -7, "007": 7, "2147483647": 2147483647},
            [
                "2147483648",
                "+7",
                " 7",
                "7 ",
                "7\n",
                "7.",
                "7.00",
                "7.5",
                "1e3",
                "７",
                "-",
            ],
        ),
        (
            QA_ROWS["transaction_amount"],
            {
                "18": money(18),
                "-18.2": money(-18.2),
                "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
            },
            ["1" + "0" * 16, "18.205", "$18.20", ".5", "5.", "1,000", "1e2", "NaN"],
        ),
        (
            QA_ROWS["transaction_date"],
            dict.fromkeys(
                ["2024-03-01", "2024-03-01 23:59:59", "3/1/2024"], MARCH_FIRST
            ),
            [
                "2023-02-29",
                "2024-3-1",
                "2024-03-01 24:00:00",
                "2024-03-01T10:00:00",
                "31/1/2024",
            ],
        ),
        (
            StructField("lastDate", StringType()),
            {"03/01/2024": MARCH_FIRST},
            ["3/1/24", "2024"],
        ),
    ],
    ids=["code", "money", "date", "named like a date"],
)
def test_parse_cell_enforces_strict_formats(spark, field, accepted, refused):
    actual = evaluate_expression(
        spark, parse_cell(col("text"), field), [*accepted, *refused]
    )

    assert actual == [*accepted.values(), *[None] * len(refused)]
