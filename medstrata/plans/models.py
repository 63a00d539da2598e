"""The three models: two staging projections and the patient summary mart.

Staging projections are written once as Spark SQL expression text, so the
same definition serves a DataFrame ``selectExpr`` and a persistent
``CREATE VIEW`` (persistent views need SQL text and cannot refer to
temporary views). Both are one row out per row in, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medstrata.functions.dates import strict_date_sql
from medstrata.operators.rollup import ChildMeasure, child_aggregates, regroup_parents
from medstrata.sources.schemas import MONEY_TOTAL, SUMMARY_KEYS

# stg_patients: names upper-cased (not trimmed), birth date typed strictly.
STG_PATIENTS_SELECT = [
    "patient_id",
    "upper(first_name) AS first_name",
    "upper(last_name) AS last_name",
    "gender",
    f"{strict_date_sql('dob')} AS birth_date",
    "created_at",
]

# stg_visits: visit date typed strictly, everything else as loaded.
STG_VISITS_SELECT = [
    "visit_id",
    "patient_id",
    f"{strict_date_sql('visit_date')} AS visit_date",
    "diagnosis_code",
    "total_amount",
    "created_at",
]

SUMMARY_MEASURES = [
    ChildMeasure("total_visits", "count", "visit_id", "bigint", 0),
    ChildMeasure("total_spent", "sum", "total_amount", MONEY_TOTAL, 0),
    ChildMeasure("latest_visit_date", "max", "visit_date", "date"),
]


def stg_patients(raw_patients: DataFrame) -> DataFrame:
    return raw_patients.selectExpr(*STG_PATIENTS_SELECT)


def stg_visits(raw_visits: DataFrame) -> DataFrame:
    return raw_visits.selectExpr(*STG_VISITS_SELECT)


def stg_patients_sql(source: str) -> str:
    return f"SELECT {', '.join(STG_PATIENTS_SELECT)} FROM {source}"


def stg_visits_sql(source: str) -> str:
    return f"SELECT {', '.join(STG_VISITS_SELECT)} FROM {source}"


def summary_parents(staged_patients: DataFrame, *also: str) -> DataFrame:
    """The mart's group columns, and the other named ones, per staged patient row."""
    return staged_patients.selectExpr(
        "patient_id",
        "concat(first_name, ' ', last_name) AS full_name",
        "gender",
        "birth_date",
        *also,
    )


def visit_totals(staged_visits: DataFrame, *within: str) -> DataFrame:
    """Per patient id (and values of ``within``): visit count, amount sum and latest date (batch or stream)."""
    return child_aggregates(staged_visits, "patient_id", SUMMARY_MEASURES, *within)


def added_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Visit totals of several sets of visits brought together, one row per key."""
    return totals.groupBy(*keys).agg(*[_combine(m).alias(f"__{m.name}") for m in SUMMARY_MEASURES])


def running_totals() -> dict[str, Column]:
    """What brings the visit totals of several sets of visits together, by the name of the total."""
    return {f"__{m.name}": F.max(f"__{m.name}") if m.kind == "max" else F.sum(f"__{m.name}") for m in SUMMARY_MEASURES}


def repeated_totals(copies: Column) -> list[Column]:
    """The mart's measures of a patient row that is there ``copies`` times, each with the same visit totals."""
    def value(m: ChildMeasure) -> Column:
        total = F.col(f"__{m.name}")
        total = {"count": copies * total, "sum": copies.cast("decimal(12,0)") * total.cast(MONEY_TOTAL), "max": total}[m.kind]
        return (total if m.empty is None else F.coalesce(total, F.lit(m.empty))).cast(m.dtype).alias(m.name)

    return [value(m) for m in SUMMARY_MEASURES]


def _combine(measure: ChildMeasure) -> Column:
    combined = F.max(f"__{measure.name}") if measure.kind == "max" else F.sum(f"__{measure.name}")
    return combined.cast({"count": "bigint", "sum": MONEY_TOTAL, "max": "date"}[measure.kind])


def summary_from_totals(staged_patients: DataFrame, totals: DataFrame) -> DataFrame:
    """The mart from staged patients and per-patient visit totals."""
    summary = regroup_parents(summary_parents(staged_patients), totals, "patient_id", SUMMARY_KEYS, SUMMARY_MEASURES)
    return summary.select(*SUMMARY_KEYS, *[m.name for m in SUMMARY_MEASURES])


def fct_patient_summary(staged_patients: DataFrame, staged_visits: DataFrame) -> DataFrame:
    """Per patient group: visit count, total spend and latest visit date.

    Patients left-join their visits on exactly equal ``patient_id`` and group
    by (patient_id, full_name, gender, birth_date). ``total_visits`` counts
    non-NULL visit ids, ``total_spent`` sums amounts (0.00 when none) and
    ``latest_visit_date`` is the latest parsed date. Nothing is deduplicated.
    """
    return summary_from_totals(staged_patients, visit_totals(staged_visits))


def patient_summary_from_raw(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """The mart computed straight from raw rows, through both staging projections."""
    return fct_patient_summary(stg_patients(raw_patients), stg_visits(raw_visits))
