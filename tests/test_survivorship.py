"""The latest record per key, against a brute-force choice in Python."""

import datetime
from collections import Counter

from medstrata.plans.survivorship import latest_per_key

T = datetime.datetime


def test_latest_record_per_key(spark):
    # Made-up loads: a resend, a later change, NULL load times, a tie on load time, NULL keys.
    rows = [
        ("P1", "ann", T(2025, 1, 1)),
        ("P1", "ann", T(2025, 1, 1)),
        ("P1", "anne", T(2025, 2, 1)),
        ("P2", "bo", None),
        ("P2", "bob", T(2024, 1, 1)),
        ("P3", "cy", None),
        ("P3", "cyd", None),
        ("P4", "di", T(2025, 3, 3)),
        ("P4", "dee", T(2025, 3, 3)),
        (None, "x", T(2025, 1, 1)),
        (None, "x", T(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "patient_id string, name string, created_at timestamp_ntz")
    got = Counter(tuple(r) for r in latest_per_key(df, "patient_id").collect())

    def rank(row):
        # NULL load times lose to any load time; ties go to the greater other columns.
        return (row[2] is not None, row[2] or T.min, row[1] is not None, row[1] or "")

    expected = Counter()
    for key in {r[0] for r in rows if r[0] is not None}:
        expected[max((r for r in rows if r[0] == key), key=rank)] += 1
    expected.update(r for r in rows if r[0] is None)
    assert got == expected
