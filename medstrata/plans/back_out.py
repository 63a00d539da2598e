"""Taking one faulty load back out of the raw tables and the mart, as if it had never run.

Raw tables have no key, and rows equal to the batch's may have come with other loads. So exactly as many
copies leave as the batch brought: the table's rows of the batch's load time are counted per distinct row,
the batch's own count is taken off, and the rest is written out again. All other rows are copied as they are,
and the table is pointed at the new files once they are complete.

In the mart, only the batch's patients can change. Their visit counts and sums are reduced; a latest
visit date cannot be reduced, so where it came from the batch, it is found again in the remaining visits.

The ledger notes where each table's new files go before they are written. A run that follows a stop sees
there which tables have already been replaced, and takes nothing out twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medstrata.plans.batches import PATIENT_COLUMNS, VISIT_COLUMNS, affected_patient_ids, restrict_to, typed_visit_batch
from medstrata.plans.incremental import SUMMARY_COLUMNS, stored_totals
from medstrata.plans.ledger import Layout, ledger_rows, loads_in_force, read_ledger, record
from medstrata.plans.models import SUMMARY_MEASURES, stg_patients, stg_visits, visit_totals
from medstrata.plans.refresh import COVERED, covering, publish_mart
from medstrata.sources.catalog import Warehouse, layer_name
from medstrata.sources.schemas import INGEST_COLUMN

#: Copies of one row that are written out from one array.
COPIES_AT_ONCE = 10_000


def without_copies(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` less one equal row for each row of ``gone``; NULLs are equal, and what isn't there can't leave."""
    columns = rows.columns
    signed = rows.select("*", F.lit(1).alias("__copies")).union(gone.select(*columns, F.lit(-1)))
    left = signed.groupBy(*columns).agg(F.sum("__copies").alias("__copies")).where("__copies > 0")
    blocks = left.withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1, F.lit(COPIES_AT_ONCE))))
    until = F.least(F.col("__copies"), F.col("__from") + COPIES_AT_ONCE) - 1
    return blocks.select(*columns, F.explode(F.sequence("__from", until))).select(*columns)


def back_out(
    warehouse: Warehouse, batch_id: int, patient_inserts: DataFrame, visit_inserts: DataFrame, layout: Layout = Layout()
) -> str:
    """Take every load of the batch out again; returns the mart's location afterwards.

    The inserts hold the batch as it was loaded. A batch that was never loaded, or is out already, changes nothing.
    """
    spark = warehouse.spark
    raw = layer_name(spark, layout.raw)
    tables = {
        layout.patients: patient_inserts.where(F.col("batch_id") == batch_id).select(*PATIENT_COLUMNS),
        layout.visits: typed_visit_batch(visit_inserts.where(F.col("batch_id") == batch_id)).select(*VISIT_COLUMNS),
    }
    ledger = read_ledger(warehouse, layout).where(F.col("batch_id") == batch_id)
    loads = loads_in_force(ledger, "loaded", "applied").collect()
    planned = {folder_name(r["location"]) for r in ledger.where("state = 'leaving'").collect()}
    gone, before = {}, []
    for name, rows in tables.items():
        stamps = [r["loaded_at"] for r in loads if r["table_name"] == name]
        before.append(warehouse.table(raw, name).count())
        times = F.array(*(F.lit(stamp).cast("timestamp_ntz") for stamp in stamps)).cast("array<timestamp_ntz>")
        gone[name] = rows.withColumn(INGEST_COLUMN, F.explode(times))
        if stamps and folder_name(warehouse.location(raw, name)) not in planned:
            location = warehouse.fresh_location(raw, name)
            for stamp in stamps:
                record(warehouse, layout, ledger_rows(spark, [(name, batch_id)], stamp, "leaving", location))
            replace_without(warehouse, raw, name, gone[name], times, location)
        for stamp in stamps:
            record(warehouse, layout, ledger_rows(spark, [(name, batch_id)], stamp, "left"))
    return mend_mart(warehouse, layout, *gone.values(), tuple(before))


def folder_name(location: str) -> str:
    return location.rstrip("/").rsplit("/", 1)[-1]


def replace_without(warehouse: Warehouse, raw: str, name: str, gone: DataFrame, times: Column, location: str) -> None:
    """Write the table without the rows of ``gone``, all loaded at ``times``, and point it there."""
    stored = warehouse.table(raw, name).select(*gone.columns)
    of_load = F.coalesce(F.array_contains(times, F.col(INGEST_COLUMN)), F.lit(False))
    stored.where(~of_load).union(without_copies(stored.where(of_load), gone)).write.parquet(location)
    warehouse.move_table(raw, name, location)


def mend_mart(warehouse: Warehouse, layout: Layout, gone_patients: DataFrame, gone_visits: DataFrame, before: tuple[int, int]) -> str:
    """Bring the mart, built over ``before`` many raw rows, up to date without the rows gone; returns its location."""
    raw = layer_name(warehouse.spark, layout.raw)
    patients, visits = warehouse.table(raw, layout.patients), warehouse.table(raw, layout.visits)
    now, stored = (patients.count(), visits.count()), stored_totals(warehouse, layout)
    covered = stored and stored.select(*COVERED).first()
    location = stored and warehouse.location(layer_name(warehouse.spark, layout.mart), layout.summary)
    if covered and tuple(covered) == now:
        return location
    if not covered or tuple(covered) != before:  # stopped in between, or rows came by other ways
        return publish_mart(warehouse, layout, stg_patients(patients), covering(visit_totals(stg_visits(visits)), *now))
    totals = reduced_totals(stored.drop(*COVERED), visit_totals(stg_visits(gone_visits)), visits)
    ids = affected_patient_ids(gone_patients, gone_visits).checkpoint()
    mart = warehouse.spark.read.parquet(location).select(*SUMMARY_COLUMNS)
    return publish_mart(warehouse, layout, stg_patients(restrict_to(patients, ids)), covering(totals, *now), mart, ids)


def reduced_totals(totals: DataFrame, gone: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit totals per patient less those of visits gone; ``visits`` are the raw rows that remain."""
    less = gone.select("patient_id", *(F.col(f"__{m.name}").alias(f"less_{m.name}") for m in SUMMARY_MEASURES))
    both = totals.join(less, "patient_id", "left")
    latest_gone = F.coalesce(*(F.col(f"less_{m.name}") >= F.col(f"__{m.name}") for m in SUMMARY_MEASURES if m.kind == "max"), F.lit(False))
    reduced = [
        F.col(f"__{m.name}") if m.kind == "max"
        else (F.col(f"__{m.name}") - F.coalesce(f"less_{m.name}", F.lit(0))).cast(totals.schema[f"__{m.name}"].dataType).alias(f"__{m.name}")
        for m in SUMMARY_MEASURES
    ]
    again = both.where(latest_gone).select("patient_id")
    return both.where(~latest_gone).select("patient_id", *reduced).unionByName(visit_totals(stg_visits(visits.join(again, "patient_id", "left_semi"))))
