"""Bringing the stored mart up to date with new load runs, without a full rebuild.

Only patient ids named by the new batch rows can change in the mart. The
mart is grouped from per-patient visit totals (count, sum, latest date),
which the build stores beside it; they are additive, so a run adds the new
visit rows' totals to them and never reads the visits loaded before. The
touched ids' groups are then regrouped from their patient rows (a semi join
on the patient table, which is far smaller than the visits) and the new
totals; every other stored mart row is kept. Totals and mart are written to
fresh folders and swapped in like any replacement.

Progress is kept in a ledger table next to the mart, one row per applied
batch. A run first records its batches as 'started' with the run's load
time, then appends them, swaps the mart and records them 'applied'. A run
resumed after a stop takes up exactly the batches recorded as 'started' (new
arrivals wait for the next run): raw rows stamped with that load time show
whether the append already happened, and the totals' ``through`` column
whether they already hold the run, so no batch is appended or added twice. Batch ids are load-run metadata, a handful per run, so the ledger's
rows for a run are read to the driver.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medstrata.plans.batches import (
    PATIENT_COLUMNS,
    VISIT_COLUMNS,
    affected_patient_ids,
    log_rejected,
    restrict_to,
    typed_visit_batch,
    visit_batch_verdicts,
)
from medstrata.plans.ledger import Layout, ledger_rows, loads_in_force, read_ledger, record
from medstrata.plans.models import (
    added_totals,
    stg_patients,
    stg_visits,
    visit_totals,
)
from medstrata.plans.refresh import COVERED, covering, publish_mart, totals_name
from medstrata.sources.catalog import Warehouse, layer_name
from medstrata.sources.schemas import INGEST_COLUMN, PATIENT_SUMMARY

SUMMARY_COLUMNS = PATIENT_SUMMARY.fieldNames()

def incremental_update(
    warehouse: Warehouse,
    patient_inserts: DataFrame,
    visit_inserts: DataFrame,
    layout: Layout = Layout(),
    loaded_at: datetime.datetime | None = None,
) -> str:
    """Apply every batch not yet applied; returns the mart's location afterwards."""
    spark = warehouse.spark
    raw = layer_name(spark, layout.raw)
    mart_layer = layer_name(spark, layout.mart)
    ledger = read_ledger(warehouse, layout).coalesce(1).checkpoint()  # a row per batch and step, read many times here
    applied = loads_in_force(ledger, "applied")
    started = loads_in_force(ledger, "started").join(applied, ["table_name", "batch_id"], "left_anti")

    def todo(inserts: DataFrame, table: str) -> DataFrame:
        done = applied.where(F.col("table_name") == table).select("batch_id")
        return inserts.join(done, "batch_id", "left_anti")

    new_patients = todo(patient_inserts, layout.patients)
    new_visits = todo(visit_inserts, layout.visits)

    resumed = started.collect()
    if resumed:
        stamp = resumed[0]["loaded_at"]
        run = [(r["table_name"], r["batch_id"]) for r in resumed if r["loaded_at"] == stamp]
    else:
        stamp = loaded_at or spark.sql("SELECT localtimestamp() AS t").first()["t"]
        verdicts = visit_batch_verdicts(new_visits).collect()
        run = [(layout.visits, r["batch_id"]) for r in verdicts if r["accepted"]]
        run += [(layout.patients, r["batch_id"]) for r in new_patients.select("batch_id").distinct().collect()]
        rejected = [(layout.visits, r["batch_id"]) for r in verdicts if not r["accepted"]]
        if rejected:
            log_rejected(new_visits, warehouse.fresh_location(raw, "rejected_amount_texts"))
            record(warehouse, layout, ledger_rows(spark, rejected, stamp, "rejected"))
        if run:
            record(warehouse, layout, ledger_rows(spark, run, stamp, "started"))
    stamp_col = F.lit(stamp).cast("timestamp_ntz").alias(INGEST_COLUMN)
    in_run = ledger_rows(spark, run, stamp, "started")
    patient_batches, visit_batches = (in_run.where(F.col("table_name") == table).select("batch_id") for table in (layout.patients, layout.visits))
    patient_rows = new_patients.join(patient_batches, "batch_id", "left_semi").select(*PATIENT_COLUMNS, stamp_col).checkpoint()
    visit_rows = typed_visit_batch(new_visits, visit_batches).select(*VISIT_COLUMNS, stamp_col).checkpoint()  # a run has accepted batches only
    for table, rows, cols in (
        (layout.patients, patient_rows, PATIENT_COLUMNS),
        (layout.visits, visit_rows, VISIT_COLUMNS),
    ):
        stamped = warehouse.table(raw, table).where(F.col(INGEST_COLUMN) == F.lit(stamp).cast("timestamp_ntz"))
        if run and stamped.isEmpty():
            warehouse.append(f"`{raw}`.`{table}`", rows, [*cols, INGEST_COLUMN])

    patients, visits = warehouse.table(raw, layout.patients), warehouse.table(raw, layout.visits)
    now = (patients.count(), visits.count())
    stored = stored_totals(warehouse, layout)
    covered = stored and stored.select(*COVERED).first()
    before_run = (now[0] - patient_rows.count(), now[1] - visit_rows.count())
    if not covered or tuple(covered) not in (now, before_run):
        totals = covering(visit_totals(stg_visits(visits)), *now)
        location = publish_mart(warehouse, layout, stg_patients(patients), totals)
    elif not run:
        return warehouse.location(mart_layer, layout.summary)
    else:
        totals = stored.drop(*COVERED)
        if tuple(covered) != now:
            totals = added_totals(totals.unionByName(visit_totals(stg_visits(visit_rows))), "patient_id")
        ids = affected_patient_ids(patient_rows, visit_rows)
        mart = spark.read.parquet(warehouse.location(mart_layer, layout.summary)).select(*SUMMARY_COLUMNS)
        touched = stg_patients(restrict_to(patients, ids))
        location = publish_mart(warehouse, layout, touched, covering(totals, *now), mart, ids)
    if run:
        record(warehouse, layout, ledger_rows(spark, run, stamp, "applied"))
    return location


def stored_totals(warehouse: Warehouse, layout: Layout) -> DataFrame | None:
    """The per-patient visit totals published with the mart, if there are any."""
    mart_layer = layer_name(warehouse.spark, layout.mart)
    if warehouse.exists(mart_layer, layout.summary) and warehouse.exists(mart_layer, totals_name(layout)):
        return warehouse.spark.read.parquet(warehouse.location(mart_layer, totals_name(layout)))
    return None
