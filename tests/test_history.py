"""Stored histories: repeated refreshes and batches change nothing twice."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from medstrata.plans.history import apply_patient_batches, start_patient_history, store_marts, stored_mart_at, stored_marts
from tests.warehouses import LAYOUT


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_marts_are_kept_per_refresh(spark, warehouse):
    # Made-up patients and visits loaded on different days.
    first, second, third = (datetime(2025, 1, day) for day in (1, 2, 3))
    patients = spark.createDataFrame(
        [("P1", "ann", "lee", "F", "1990-01-01", first), ("P2", "bo", "ray", None, "x", third), ("P3", "cy", "fox", "M", None, None)],
        "patient_id string, first_name string, last_name string, gender string, dob string, created_at timestamp_ntz",
    )
    visits = spark.createDataFrame(
        [("V1", "P1", "2024-12-01", "A", Decimal("1.50"), second), ("V2", "P1", "2024-11-01", "A", Decimal("2.00"), third), ("V3", "P1", None, "A", None, None)],
        "visit_id string, patient_id string, visit_date string, diagnosis_code string, total_amount decimal(10,2), created_at timestamp_ntz",
    )
    store_marts(warehouse, patients, visits, [first, second], LAYOUT)
    store_marts(warehouse, patients, visits.where("false"), [third], LAYOUT)
    store_marts(warehouse, patients, visits, [third], LAYOUT)
    ann = ("P1", "ANN LEE", "F", date(1990, 1, 1))
    last = [(*ann, 2, Decimal("3.50"), date(2024, 12, 1)), ("P2", "BO RAY", None, None, 0, Decimal("0.00"), None)]
    assert rows(stored_marts(warehouse, LAYOUT)) == Counter(
        [(first, *ann, 0, Decimal("0.00"), None), (second, *ann, 1, Decimal("1.50"), date(2024, 12, 1)), *((third, *row) for row in last)]
    )
    assert rows(stored_mart_at(warehouse, datetime(2026, 1, 1), LAYOUT)) == Counter(last)
    assert stored_mart_at(warehouse, datetime(2024, 1, 1), LAYOUT).isEmpty()
    store_marts(warehouse, patients.where("false"), visits, [third], LAYOUT)
    assert stored_mart_at(warehouse, third, LAYOUT).isEmpty()


def test_patient_records_follow_batches(spark, warehouse):
    # Made-up records: a change and its return, conflicting records, a resend, a new id.
    names = "patient_id string, first_name string, last_name string, gender string, dob string"
    loaded = spark.createDataFrame([("P1", "ann", "lee", None, None), ("P2", "bo", "x", None, None), ("P2", "bob", "x", None, None), (None, "cy", "x", None, None)], names)
    batches = spark.createDataFrame(
        [(1, "P1", "anne", "lee", None, None), (2, "P1", "Ann", "lee", None, None), (2, "P2", "BOB", "x", None, None), (3, "P1", "ANN", "lee", None, None), (3, "P4", "di", "x", None, None)],
        f"batch_id bigint, {names}",
    )
    expected = Counter([
        ("P1", "ANN", None, 1), ("P1", "ANNE", 1, 2), ("P1", "ANN", 2, None), ("P2", "BO", None, 2), ("P2", "BOB", None, None), ("P4", "DI", 3, None),
    ])

    def history(location):
        return rows(spark.read.parquet(location).select("patient_id", "first_name", "from_batch", "to_batch"))

    start_patient_history(warehouse, loaded, LAYOUT)
    assert history(apply_patient_batches(warehouse, batches, LAYOUT)) == expected
    assert history(apply_patient_batches(warehouse, batches, LAYOUT)) == expected
    start_patient_history(warehouse, loaded, LAYOUT)
    for batch in (1, 1, 2, 3):
        location = apply_patient_batches(warehouse, batches.where(f"batch_id = {batch}"), LAYOUT)
    assert history(location) == expected
