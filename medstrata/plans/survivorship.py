"""Survivorship: one current record per key, for marts that must not double count.

The raw tables keep every load: resent patient rows, reloaded and corrected
visits. These views keep, per non-NULL key, the record loaded last
(greatest ``created_at``; rows without a load time lose to any row with
one, and ties go to the greatest remaining columns, so the choice is
deterministic). Rows with a NULL key cannot be matched to other loads and
are kept as they are.

The choice is a grouped ``max`` over a struct led by the load time: an
aggregate with map-side partial aggregation, so a key loaded many times
never gathers its rows in one task, and NULL keys never form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medstrata.plans.models import patient_summary_from_raw


def latest_per_key(df: DataFrame, key: str, order_first: str = "created_at") -> DataFrame:
    """Per non-NULL ``key``, the row with the greatest (order_first, other columns)."""
    others = [c for c in df.columns if c not in (key, order_first)]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(order_first, *others)).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in [order_first, *others]])
        .select(*df.columns)
    )
    return picked.unionByName(df.where(F.col(key).isNull()))


def latest_patient_records(raw_patients: DataFrame) -> DataFrame:
    return latest_per_key(raw_patients, "patient_id")


def latest_visit_versions(raw_visits: DataFrame) -> DataFrame:
    return latest_per_key(raw_visits, "visit_id")


def current_patient_summary(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """The mart over the latest patient record and the latest version of each visit."""
    return patient_summary_from_raw(latest_patient_records(raw_patients), latest_visit_versions(raw_visits))
