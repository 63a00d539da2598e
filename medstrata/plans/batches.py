"""Pending insert batches: typing, whole-batch rejection and previews.

A load run appends one batch per raw table. A visit batch is rejected whole
when any of its amount texts does not type to decimal(10,2); patient batches
are never rejected. The per-batch verdict is one small aggregate (a partial
row per batch per task), joined back to the rows, so a batch of any size is
never gathered into one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medstrata.functions.amounts import amount_text_is_valid, parse_amount_text
from medstrata.plans.models import patient_summary_from_raw
from medstrata.sources.schemas import SUMMARY_KEYS, SUMMARY_MEASURES


log = logging.getLogger(__name__)


def _rows():
    return F.count(F.lit(1))


VISIT_COLUMNS = ["visit_id", "patient_id", "visit_date", "diagnosis_code", "total_amount"]
PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "gender", "dob"]


def visit_batch_verdicts(visit_inserts: DataFrame) -> DataFrame:
    """(batch_id, batch_rows, bad_rows, accepted) per visit batch."""
    return (
        visit_inserts.groupBy("batch_id")
        .agg(
            _rows().alias("batch_rows"),
            F.count(F.when(~amount_text_is_valid("total_amount"), 1)).alias("bad_rows"),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
    )


def rejected_visit_batches(visit_inserts: DataFrame) -> DataFrame:
    """Visit batches a load would reject whole: their rows and invalid amount texts counted."""
    return visit_batch_verdicts(visit_inserts).where(~F.col("accepted")).select("batch_id", "batch_rows", "bad_rows")


def rejected_amount_texts(visit_inserts: DataFrame) -> DataFrame:
    """Every distinct invalid amount text of each rejected batch, with its rows."""
    return (
        visit_inserts.where(~amount_text_is_valid("total_amount"))
        .groupBy("batch_id", F.col("total_amount").alias("amount_text"))
        .agg(_rows().alias("n_rows"))
    )


def log_rejected(visit_inserts: DataFrame, place: str) -> None:
    """Store every invalid amount text of the rejected batches at ``place``, and log how many rows each batch has of them."""
    rejected_amount_texts(visit_inserts).write.parquet(place)
    texts = visit_inserts.sparkSession.read.parquet(place)
    per_batch = texts.groupBy("batch_id").agg(F.sum("n_rows").alias("n"), F.min("amount_text").alias("first"))
    for r in per_batch.orderBy("batch_id").toLocalIterator():
        log.warning("visit batch %s rejected: %s rows with an invalid amount, such as %r; all are in %s", r["batch_id"], r["n"], r["first"], place)


def typed_visit_batch(visit_inserts: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Rows of accepted visit batches with the amount typed to decimal(10,2).

    ``accepted`` holds their ``batch_id`` where the verdicts are known already.
    """
    if accepted is None:
        accepted = visit_batch_verdicts(visit_inserts).where(F.col("accepted")).select("batch_id")
    return visit_inserts.join(accepted, "batch_id", "left_semi").select(
        "batch_id",
        "visit_id",
        "patient_id",
        "visit_date",
        "diagnosis_code",
        parse_amount_text("total_amount").alias("total_amount"),
    )


def accepted_patient_rows(patient_inserts: DataFrame) -> DataFrame:
    """Patient batches are never rejected: every pending row, with its batch."""
    return patient_inserts.select("batch_id", *PATIENT_COLUMNS)


def as_raw_rows(batch_rows: DataFrame, columns: list[str], loaded_at=None) -> DataFrame:
    """Batch rows shaped as raw rows, stamped with ``loaded_at`` (NULL when not given)."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.lit(None).cast("timestamp_ntz")
    return batch_rows.select(*columns, stamp.alias("created_at"))


def pending_visit_overlap(raw_visits: DataFrame, visit_inserts: DataFrame) -> DataFrame:
    """Pending rows whose visit id is loaded already: 'resend' or 'correction'.

    The raw table is first cut down to the pending ids with a semi join, so
    the work grows with the pending batches, not with everything loaded.
    """
    pending = visit_inserts.where(F.col("visit_id").isNotNull()).select(
        "batch_id", "visit_id", "patient_id", "visit_date", "diagnosis_code",
        parse_amount_text("total_amount").alias("total_amount"),
    )
    pending_ids = pending.select("visit_id").distinct()
    loaded = raw_visits.join(pending_ids, "visit_id", "left_semi")
    per_id = loaded.groupBy("visit_id").agg(_rows().alias("raw_rows"))
    variants = loaded.select(*VISIT_COLUMNS).distinct().withColumn("same", F.lit(True))
    p, v = pending.alias("p"), variants.alias("v")
    cond = [F.col("p.visit_id") == F.col("v.visit_id")] + [
        F.col(f"p.{c}").eqNullSafe(F.col(f"v.{c}")) for c in VISIT_COLUMNS[1:]
    ]
    marked = p.join(v, cond, "left").select("p.batch_id", "p.visit_id", F.col("v.same"))
    return marked.join(per_id, "visit_id", "inner").select(
        "batch_id",
        "visit_id",
        F.when(F.col("same"), "resend").otherwise("correction").alias("kind"),
        "raw_rows",
    )


def pending_patient_changes(raw_patients: DataFrame, patient_inserts: DataFrame) -> DataFrame:
    """Each pending patient row as 'null_id', 'new', 'resend' or 'change'.

    Only raw rows of pending ids are read past a semi join.
    """
    pending_ids = patient_inserts.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    relevant = raw_patients.join(pending_ids, "patient_id", "left_semi")
    ids = relevant.select("patient_id").distinct().withColumn("known", F.lit(True))
    variants = (
        relevant.select(*PATIENT_COLUMNS)
        .distinct()
        .withColumn("same", F.lit(True))
    )
    p, v = patient_inserts.alias("p"), variants.alias("v")
    cond = [F.col("p.patient_id") == F.col("v.patient_id")] + [
        F.col(f"p.{c}").eqNullSafe(F.col(f"v.{c}")) for c in PATIENT_COLUMNS[1:]
    ]
    marked = p.join(v, cond, "left").select("p.batch_id", "p.patient_id", F.col("v.same"))
    marked = marked.join(ids, "patient_id", "left")
    return marked.select(
        "batch_id",
        "patient_id",
        F.when(F.col("patient_id").isNull(), "null_id")
        .when(F.col("known").isNull(), "new")
        .when(F.col("same"), "resend")
        .otherwise("change")
        .alias("kind"),
    )


def orphans_resolved_by_load(raw_patients: DataFrame, raw_visits: DataFrame, patient_inserts: DataFrame) -> DataFrame:
    """Visit patient ids unmatched today that pending patient rows will match.

    The patient table is cut down to the pending ids with a semi join first.
    """
    pending = (
        patient_inserts.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(_rows().alias("pending_rows"), F.min("batch_id").alias("first_batch_id"))
    )
    pending_ids = pending.select("patient_id")
    known = raw_patients.join(pending_ids, "patient_id", "left_semi").select("patient_id").distinct()
    # counted before any join, so that a hot id is one row per task by then
    visits = raw_visits.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(_rows().alias("visit_rows"))
    orphan_ids = visits.join(known, "patient_id", "left_anti")
    return orphan_ids.join(pending, "patient_id", "inner").select(
        "patient_id", "visit_rows", "pending_rows", "first_batch_id"
    )


# ---------------------------------------------------------------- what a load changes in the mart


def affected_patient_ids(new_patients: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Distinct patient ids (NULL included) whose mart groups new rows can change."""
    return (
        new_patients.select("patient_id")
        .unionByName(new_visits.select("patient_id").where(F.col("patient_id").isNotNull()))
        .distinct()
    )


def restrict_to(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose patient_id is among ``ids`` (NULL matching NULL)."""
    return df.join(ids, df["patient_id"].eqNullSafe(ids["patient_id"]), "left_semi")


def summary_for_ids(raw_patients: DataFrame, raw_visits: DataFrame, ids: DataFrame) -> DataFrame:
    """Mart rows of the given patient ids only, computed from those ids' raw rows."""
    return patient_summary_from_raw(restrict_to(raw_patients, ids), restrict_to(raw_visits, ids))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two marts, matched on the key, NULLs equal."""
    b, a = before.alias("b"), after.alias("a")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in SUMMARY_KEYS]
    joined = b.withColumn("_in_b", F.lit(True)).alias("b").join(
        a.withColumn("_in_a", F.lit(True)).alias("a"), cond, "full_outer"
    )
    differs = F.lit(False)
    for m in SUMMARY_MEASURES:
        differs = differs | ~F.col(f"b.{m}").eqNullSafe(F.col(f"a.{m}"))
    change = (
        F.when(F.col("b._in_b").isNull(), "added")
        .when(F.col("a._in_a").isNull(), "removed")
        .when(differs, "changed")
    )
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in SUMMARY_KEYS],
        change.alias("change"),
        F.col("b.total_visits").alias("old_total_visits"),
        F.col("a.total_visits").alias("new_total_visits"),
        F.col("b.total_spent").alias("old_total_spent"),
        F.col("a.total_spent").alias("new_total_spent"),
        F.col("b.latest_visit_date").alias("old_latest_visit_date"),
        F.col("a.latest_visit_date").alias("new_latest_visit_date"),
    ).where(F.col("change").isNotNull())


def load_change_report(
    raw_patients: DataFrame, raw_visits: DataFrame, patient_inserts: DataFrame, visit_inserts: DataFrame
) -> DataFrame:
    """What appending the accepted batches would change in the mart.

    Only patient ids that the batches touch can change, so both marts are
    computed for those ids alone; every other group is equal before and after.
    The accepted batch rows feed four semi joins and two unions, so they are
    checkpointed once (to the shared checkpoint folder) instead of being
    typed and verified again for each use.
    """
    new_patients = as_raw_rows(accepted_patient_rows(patient_inserts), PATIENT_COLUMNS)
    new_visits = as_raw_rows(typed_visit_batch(visit_inserts), VISIT_COLUMNS).checkpoint()
    ids = affected_patient_ids(new_patients, new_visits).checkpoint()
    before = summary_for_ids(raw_patients, raw_visits, ids)
    after = summary_for_ids(
        raw_patients.unionByName(new_patients), raw_visits.unionByName(new_visits), ids
    )
    return mart_changes(before, after)
