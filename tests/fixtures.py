"""Small hand-made tables for exact tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from medstrata.sources.schemas import RAW_PATIENTS, RAW_VISITS

LOADED = datetime.datetime(2026, 1, 1)

GOLDEN_PATIENTS = [
    ("P101", "john", "doe", "M", "1985-06-12"),
    ("P102", "jane", "smith", "F", "1992-01-25"),
    ("P103", "robert", "johnson", "M", "1978-11-03"),
]
GOLDEN_VISITS = [
    ("V1001", "P101", "2026-07-01", "A01.0", Decimal("250.00")),
    ("V1002", "P102", "2026-07-02", "B20.0", Decimal("1100.50")),
    ("V1003", "P101", "2026-07-05", "C34.9", Decimal("450.75")),
    ("V1004", "P103", "2026-07-10", "E11.9", Decimal("300.00")),
]
GOLDEN_SUMMARY = [
    ("P101", "JOHN DOE", "M", datetime.date(1985, 6, 12), 2, Decimal("700.75"), datetime.date(2026, 7, 5)),
    ("P102", "JANE SMITH", "F", datetime.date(1992, 1, 25), 1, Decimal("1100.50"), datetime.date(2026, 7, 2)),
    ("P103", "ROBERT JOHNSON", "M", datetime.date(1978, 11, 3), 1, Decimal("300.00"), datetime.date(2026, 7, 10)),
]

# Edge cases: unmatched, NULL and differently cased ids, NULL names, bad dates,
# repeated and conflicting patient rows, repeated visit ids, negative amounts.
EDGE_PATIENTS = [
    ("E1", "ana", "ruiz", "F", "1990-01-01"),
    ("E2", "bo", None, "M", "1980-05-05"),
    ("E3", "cy", "lee", None, "unknown"),
    ("E4", "di", "fox", "F", "1970-07-07"),
    ("E4", "DI", "Fox", "F", "1970-07-07"),
    ("E5", "ed", "kim", "M", "1960-06-06"),
    ("E5", "ed", "kim", "U", "1960-06-06"),
    ("E6", " gil", "", "M", "2001-02-29"),
    (None, "fay", "orr", "F", "2000-02-29"),
]
EDGE_VISITS = [
    ("W1", "E2", "2025-01-10", None, Decimal("10.00")),
    (None, "E2", "2025-02-10", None, Decimal("5.25")),
    ("W2", "E3", "n/a", None, None),
    ("W3", "E4", "2025-03-01", None, Decimal("100.00")),
    ("W4", "E5", "2025-04-01", None, Decimal("40.00")),
    ("W5", None, "2025-05-01", None, Decimal("7.00")),
    ("W6", "e1", "2025-06-01", None, Decimal("9.00")),
    ("W7", "E6", "2025-07-01", None, Decimal("20.00")),
    ("W7", "E6", "2025-13-01", None, Decimal("-25.50")),
]
D = datetime.date
EDGE_SUMMARY = [
    ("E1", "ANA RUIZ", "F", D(1990, 1, 1), 0, Decimal("0.00"), None),
    ("E2", None, "M", D(1980, 5, 5), 1, Decimal("15.25"), D(2025, 2, 10)),
    ("E3", "CY LEE", None, None, 1, Decimal("0.00"), None),
    ("E4", "DI FOX", "F", D(1970, 7, 7), 2, Decimal("200.00"), D(2025, 3, 1)),
    ("E5", "ED KIM", "M", D(1960, 6, 6), 1, Decimal("40.00"), D(2025, 4, 1)),
    ("E5", "ED KIM", "U", D(1960, 6, 6), 1, Decimal("40.00"), D(2025, 4, 1)),
    ("E6", " GIL ", "M", None, 2, Decimal("-5.50"), D(2025, 7, 1)),
    (None, "FAY ORR", "F", D(2000, 2, 29), 0, Decimal("0.00"), None),
]


def patients_df(spark, rows, loaded=LOADED):
    return spark.createDataFrame([(*r, loaded) for r in rows], RAW_PATIENTS)


def visits_df(spark, rows, loaded=LOADED):
    return spark.createDataFrame([(*r, loaded) for r in rows], RAW_VISITS)
