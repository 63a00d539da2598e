"""Histories kept across loads.

* The mart of every refresh, under its refresh time, so that a past mart is
  read instead of recomputed. Refreshes are appended; a log names the run that
  counts for each refresh time, so repeating a refresh replaces its rows, and a
  run that stopped half-way is never seen.
* The records of every patient: from which batch to which each one was current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medstrata.operators.spread import PART, dealt_in_parts, tasks_for
from medstrata.plans import models
from medstrata.plans.refresh import Layout, current_time
from medstrata.sources.catalog import Warehouse
from medstrata.sources.schemas import INGEST_COLUMN, SUMMARY_KEYS

RECORD = ["patient_id", "first_name", "last_name", "gender", "birth_date"]


# ---------------------------------------------------------------- past marts


def marts_at(raw_patients: DataFrame, raw_visits: DataFrame, times: list[datetime]) -> DataFrame:
    """The mart over the rows loaded by each time, with that time as ``refreshed_at``.

    Rows count from the first refresh that sees them; its place among the times is their ``turn``. A patient's totals, and the
    number of equal patient rows, stay the same from one turn that adds rows to the next, so they are worked
    out once for each such stretch, and only finished mart rows are repeated for its refreshes. Rows without a load
    time never count.
    """
    every = [F.lit(str(t)).cast("timestamp_ntz") for t in sorted(set(times))]
    turn = sum(((F.col(INGEST_COLUMN) > t).cast("int") for t in every), F.lit(0))
    tasks = tasks_for(raw_visits, raw_patients)

    def seen(rows: DataFrame) -> DataFrame:
        return rows.withColumn("turn", turn).where(F.col("turn") < len(every))

    patients = models.summary_parents(seen(models.stg_patients(raw_patients)), "turn").repartition(tasks, "patient_id")
    copies = patients.groupBy(*SUMMARY_KEYS, "turn").agg(F.count(F.lit(1)).alias("copies"))
    records = _stretches(copies, SUMMARY_KEYS, {"copies": F.sum("copies")}, len(every))

    visits = seen(models.stg_visits(raw_visits)).where("patient_id is not null").drop("diagnosis_code", INGEST_COLUMN)
    added = models.visit_totals(dealt_in_parts(visits, tasks, ["patient_id", "turn"], ["visit_id", "total_amount"]), "turn", PART).drop(PART)
    none_yet = patients.where("patient_id is not null").select("patient_id", "turn").distinct()  # totals begin with the patient
    added = added.unionByName(none_yet, allowMissingColumns=True).repartition(tasks, "patient_id")
    totals = _stretches(models.added_totals(added, "patient_id", "turn"), ["patient_id"], models.running_totals(), len(every))

    r, t = records.alias("r"), totals.alias("t")
    together = (F.col("r.patient_id") == F.col("t.patient_id")) & (F.col("r.turn") < F.col("t.until")) & (F.col("t.turn") < F.col("r.until"))
    turns = F.sequence(F.greatest("r.turn", "t.turn"), F.least("r.until", "t.until") - 1)  # both skip NULL
    marts = r.join(t, together, "left").select(
        *(F.col(f"r.{key}") for key in SUMMARY_KEYS), *models.repeated_totals(F.col("copies")), F.explode(turns).alias("turn")
    )
    return marts.select(F.get(F.array(*every), F.col("turn")).alias("refreshed_at"), *SUMMARY_KEYS, *(m.name for m in models.SUMMARY_MEASURES))


def _stretches(rows: DataFrame, keys: list[str], running: dict[str, Column], end: int) -> DataFrame:
    """Running values per key from each ``turn`` that has a row ``until`` the next one, or the end."""
    in_order = Window.partitionBy(*keys).orderBy("turn")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = [value.over(so_far).alias(name) for name, value in running.items()]
    return rows.select(*keys, "turn", F.lead("turn", 1, end).over(in_order).alias("until"), *values)


def _history(layout: Layout) -> tuple[str, str]:
    return f"{layout.summary}_history", f"{layout.summary}_refreshes"


def _append(warehouse: Warehouse, layout: Layout, name: str, rows: DataFrame) -> None:
    layer = warehouse.ensure_layer(layout.mart)
    if not warehouse.exists(layer, name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        location = warehouse.fresh_location(layer, name)
        warehouse.spark.sql(f"CREATE TABLE `{layer}`.`{name}` ({columns}) USING parquet LOCATION '{location}'")
    warehouse.append(f"`{layer}`.`{name}`", rows, rows.columns)


def store_marts(
    warehouse: Warehouse, raw_patients: DataFrame, raw_visits: DataFrame, times: list[datetime], layout: Layout = Layout()
) -> None:
    """Keep the mart of each refresh time; those of other times stay as they are."""
    marts, refreshes = _history(layout)
    run = current_time(warehouse.spark)
    stored_at = F.lit(str(run)).cast("timestamp_ntz")
    _append(warehouse, layout, marts, marts_at(raw_patients, raw_visits, times).withColumn("stored_at", stored_at))
    log = [(t, run) for t in times]
    _append(warehouse, layout, refreshes, warehouse.spark.createDataFrame(log, "refreshed_at timestamp_ntz, stored_at timestamp_ntz"))


def stored_marts(warehouse: Warehouse, layout: Layout = Layout()) -> DataFrame:
    """Every refresh's mart as stored last."""
    layer = warehouse.ensure_layer(layout.mart)
    marts, refreshes = (warehouse.table(layer, name) for name in _history(layout))
    valid = refreshes.groupBy("refreshed_at").agg(F.max("stored_at").alias("stored_at"))
    return marts.join(valid, ["refreshed_at", "stored_at"], "left_semi").drop("stored_at")


def stored_mart_at(warehouse: Warehouse, time: datetime, layout: Layout = Layout()) -> DataFrame:
    """The mart as of any time: that of the latest refresh at or before it; no rows if there was none."""
    refreshes = warehouse.table(warehouse.ensure_layer(layout.mart), _history(layout)[1])
    latest = refreshes.where(F.col("refreshed_at") <= F.lit(str(time)).cast("timestamp_ntz")).agg(F.max("refreshed_at")).first()[0]
    then = F.lit(None if latest is None else str(latest)).cast("timestamp_ntz")
    return stored_marts(warehouse, layout).where(F.col("refreshed_at") == then).drop("refreshed_at")


# ---------------------------------------------------------------- patient records


def record_stretches(loads: DataFrame) -> DataFrame:
    """One row per record and unbroken stretch of loads in which its patient id had it.

    ``loads`` holds each load's distinct records with ``batch_id`` (NULL for the
    earliest load) and ``since``, the batch from which the record counts as current.
    """
    in_order = Window.partitionBy("patient_id").orderBy(F.col("batch_id").asc_nulls_first())
    next_load = Window.partitionBy("patient_id").orderBy("turn").rangeBetween(1, 1)
    own = Window.partitionBy(*RECORD).orderBy("turn")
    return (
        loads.withColumn("turn", F.dense_rank().over(in_order))
        .withColumn("next_batch", F.min("batch_id").over(next_load))
        .withColumn("stretch", F.col("turn") - F.row_number().over(own))
        .groupBy(*RECORD, "stretch")
        .agg(F.min_by("since", "turn").alias("from_batch"), F.max_by("next_batch", "turn").alias("to_batch"))
        .drop("stretch")
    )


def _records(patients: DataFrame, *also: str) -> DataFrame:
    staged = [column for column in models.STG_PATIENTS_SELECT if column != INGEST_COLUMN]
    return patients.where("patient_id is not null").selectExpr(*staged, *also).distinct()


def _records_name(layout: Layout) -> str:
    return f"{layout.stg_patients}_history"


def start_patient_history(warehouse: Warehouse, raw_patients: DataFrame, layout: Layout = Layout()) -> str:
    """Begin the history anew: the records of the first load are all current."""
    nothing = F.lit(None).cast("bigint")
    first = _records(raw_patients).select("*", nothing.alias("from_batch"), nothing.alias("to_batch"))
    return warehouse.replace_table(layout.mart, _records_name(layout), first)


def apply_patient_batches(warehouse: Warehouse, patient_inserts: DataFrame, layout: Layout = Layout()) -> str:
    """Bring the stored history up to date with batches in ascending batch_id; returns its location.

    A batch ends the records of the ids it names that it does not repeat. Batches up
    to the last one that changed anything are passed over, so applying one again has no effect.
    """
    layer = warehouse.ensure_layer(layout.mart)
    stored = warehouse.spark.read.parquet(warehouse.location(layer, _records_name(layout)))
    last = stored.agg(F.max(F.greatest("from_batch", "to_batch"))).first()[0]
    new = patient_inserts if last is None else patient_inserts.where(F.col("batch_id") > last)
    current = stored.where("to_batch is null").select(*RECORD, F.lit(None).cast("bigint").alias("batch_id"), F.col("from_batch").alias("since"))
    loads = current.unionByName(_records(new, "batch_id", "batch_id AS since"))
    history = stored.where("to_batch is not null").unionByName(record_stretches(loads))
    return warehouse.replace_table(layout.mart, _records_name(layout), history)


FIRST, LAST = -(1 << 63), (1 << 63) - 1  # stand for the load before all batches, and for a record still current


def visits_with_records(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Each visit with the patient records current once its own load was complete.

    ``visits`` are staged, with ``batch_id`` (NULL for the first load). Several rows where records conflict,
    one with NULL details where the patient was not yet known. The patient id is the join's key and the load an
    interval beside it, so Spark can split the visits of a hot patient over tasks.
    """
    records = history.select(
        F.col("patient_id").alias("known_id"), "first_name", "last_name", F.col("gender"), "birth_date",
        F.coalesce("from_batch", F.lit(FIRST)).alias("begins"), F.coalesce("to_batch", F.lit(LAST)).alias("ends"),
    )
    load = F.coalesce("batch_id", F.lit(FIRST))
    current = (F.col("patient_id") == F.col("known_id")) & (F.col("begins") <= load) & (load < F.col("ends"))
    return visits.join(records, current, "left").drop("known_id", "begins", "ends")
