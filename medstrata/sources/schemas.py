"""Schemas of the raw sources, the pending insert batches and the models."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MONEY_GRAND_TOTAL = DecimalType(30, 2)

# Column that the raw tables stamp with the load time when an insert omits it.
INGEST_COLUMN = "created_at"


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_PATIENTS = _struct(
    ("patient_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("dob", StringType()),
    ("created_at", TimestampNTZType()),
)

RAW_VISITS = _struct(
    ("visit_id", StringType()),
    ("patient_id", StringType()),
    ("visit_date", StringType()),
    ("diagnosis_code", StringType()),
    ("total_amount", MONEY),
    ("created_at", TimestampNTZType()),
)

RAW_SCHEMAS = {"raw_patients": RAW_PATIENTS, "raw_visits": RAW_VISITS}

# Pending appends: the raw columns without the load time, plus the load run.
PATIENT_INSERTS = _struct(
    ("batch_id", LongType()),
    ("patient_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("dob", StringType()),
)

VISIT_INSERTS = _struct(
    ("batch_id", LongType()),
    ("visit_id", StringType()),
    ("patient_id", StringType()),
    ("visit_date", StringType()),
    ("diagnosis_code", StringType()),
    ("total_amount", StringType()),
)

STG_PATIENTS = _struct(
    ("patient_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("birth_date", DateType()),
    ("created_at", TimestampNTZType()),
)

STG_VISITS = _struct(
    ("visit_id", StringType()),
    ("patient_id", StringType()),
    ("visit_date", DateType()),
    ("diagnosis_code", StringType()),
    ("total_amount", MONEY),
    ("created_at", TimestampNTZType()),
)

PATIENT_SUMMARY = _struct(
    ("patient_id", StringType()),
    ("full_name", StringType()),
    ("gender", StringType()),
    ("birth_date", DateType()),
    ("total_visits", LongType()),
    ("total_spent", MONEY_TOTAL),
    ("latest_visit_date", DateType()),
)

SUMMARY_KEYS = ["patient_id", "full_name", "gender", "birth_date"]
SUMMARY_MEASURES = ["total_visits", "total_spent", "latest_visit_date"]
