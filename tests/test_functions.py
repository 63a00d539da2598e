"""Column functions: strict dates, names and amount texts."""

import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medstrata.functions import (
    amount_text_is_valid,
    parse_amount_text,
    strict_date,
    strict_date_sql,
)
from medstrata.functions.codes import normal_codes

D = datetime.date
DATES = [
    ("2020-03-04", D(2020, 3, 4)),
    ("2020-3-4", D(2020, 3, 4)),
    (" 2020-03-04 ", D(2020, 3, 4)),
    ("2020-02-29", D(2020, 2, 29)),
    ("2021-02-29", None),
    ("nope", None),
    ("", None),
    (None, None),
    ("2020", None),
    ("2020-03", None),
    ("2020-03-04 junk", None),
    ("2020-03-04 10:11:12", None),
    ("2020/03/04", None),
    ("epoch", None),
    ("infinity", None),
    ("20-03-04", None),
    ("03/04/2020", None),
    ("2024-13-01", None),
    ("2024-001-05", None),
    ("12024-01-05", None),
    ("+2024-01-05", None),
    ("\t2024-01-05", None),
    ("2024-01-05T00:00:00", None),
    ("19850602", None),
]


def test_strict_date_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [d for _, d in DATES]


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=D(1000, 1, 1), max_value=D(9999, 12, 31)), st.booleans(), st.booleans())
def test_strict_date_round_trip(spark, day, pad, spaces):
    text = day.isoformat() if pad else f"{day.year:04d}-{day.month}-{day.day}"
    if spaces:
        text = f"  {text} "
    got = spark.createDataFrame([(text,)], "t string").select(strict_date("t")).first()[0]
    assert got == day


AMOUNTS = [
    ("123.45", Decimal("123.45")),
    ("123", Decimal("123.00")),
    ("123.4", Decimal("123.40")),
    ("12.345", Decimal("12.35")),
    ("12.344999", Decimal("12.34")),
    ("-0.005", Decimal("-0.01")),
    ("0.004999999999999999999999999999999999999999", Decimal("0.00")),
    ("+7.5", Decimal("7.50")),
    ("  42.10 ", Decimal("42.10")),
    ("00000000000000000099.999", Decimal("100.00")),
    ("99999999.994", Decimal("99999999.99")),
    ("99999999.995", None),
    ("123456789", None),
    ("n/a", None),
    ("12,50", None),
    ("", None),
    ("--5", None),
    ("5.", None),
    (".5", None),
    ("1e3", None),
    ("1" * 60, None),
]


def test_amount_texts(spark):
    rows = [(t,) for t, _ in AMOUNTS] + [(None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(parse_amount_text("t").alias("v"), amount_text_is_valid("t").alias("ok")).collect()
    for (text, want), row in zip(AMOUNTS, got):
        assert row["v"] == want, text
        assert row["ok"] == (want is not None), text
    assert got[-1]["v"] is None and got[-1]["ok"] is True


@settings(max_examples=40, deadline=None)
@given(st.decimals(min_value=Decimal("-99999999.994"), max_value=Decimal("99999999.994"), places=5))
def test_amount_rounds_half_away_from_zero(spark, value):
    text = format(value, "f")
    got = spark.createDataFrame([(text,)], "t string").select(parse_amount_text("t")).first()[0]
    from decimal import ROUND_HALF_UP

    assert got == value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _python_amount(text):
    """Independent statement of the amount rule with Python decimals."""
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None:
        return True, None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return False, None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False, None
    if abs(value) >= Decimal(10) ** 8:
        return False, None
    return True, value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-., ", min_size=0, max_size=14), min_size=1, max_size=40))
def test_amount_parser_matches_decimal_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_amount_text("t").alias("v"), amount_text_is_valid("t").alias("ok")).collect()
    for text, row in zip(texts, got):
        ok, value = _python_amount(text)
        assert (row["ok"], row["v"]) == (ok, value), text


def test_texts_with_a_final_newline_are_rejected(spark):
    row = spark.createDataFrame([("2024-01-05\n", "12.50\n", "E11.9\n")], "d string, a string, c string").select(
        strict_date("d"), F.expr(strict_date_sql("d")), amount_text_is_valid("a"), parse_amount_text("a"), normal_codes("c")
    )
    assert tuple(row.first()) == (None, None, False, None, [])
