"""Jobs that write: loads, the checked refresh and layered publishing.

Each run works in a fresh folder under the shared ``spark.checkpoint.dir``
and registers its layers (``raw``, ``stg``, ``analytics``) in the session
catalog. Input tables in a folder are read through the staging views, never copied,
never written to and never registered as raw tables. Only loads fill the raw tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.functions.dates import strict_date_sql
from medstrata.operators.quality import store_split
from medstrata.plans import reports
from medstrata.plans.back_out import back_out
from medstrata.plans.batches import typed_visit_batch
from medstrata.plans.daily_patients import TABLE as DAILY_PATIENTS
from medstrata.plans.daily_patients import add_daily_patients, patients_by_span, stored_daily_patients
from medstrata.plans.history import apply_patient_batches, start_patient_history, store_marts, stored_marts, visits_with_records
from medstrata.plans.incremental import incremental_update
from medstrata.plans.refresh import (
    Layout,
    append_run,
    build_mart,
    checked_refresh,
    load_pending,
    publish_staging,
    reset_raw_tables,
)
from medstrata.sources.catalog import Warehouse, layer_name
from medstrata.sources.declared import read_declarations, schema_matches
from medstrata.sources.files import fresh_workspace, read_table, table_path
from medstrata.sources.schemas import PATIENT_INSERTS, RAW_PATIENTS, RAW_VISITS, VISIT_INSERTS


log = logging.getLogger(__name__)

#: Refresh times kept by default: the first day of each month from February 2024 to February 2027.
MONTH_STARTS = [datetime(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 38)]


def warehouse_for(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, fresh_workspace(spark, purpose))


def lasting_warehouse(spark: SparkSession) -> Warehouse:
    """Loaded tables and marts live beside the session's other tables, not with its checkpoints; later sessions find them."""
    return Warehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/medstrata", lasting=True)


def files_in(folder: str) -> Callable[[str], str]:
    return lambda table: table_path(folder, table)


def checked_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check the folder's raw tables, then build over them; a bad source is reported and nothing is written."""
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    return checked_refresh(warehouse_for(spark, "refresh"), declared, files=files_in(folder))


def load_then_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending batches into fresh raw tables and build over those; returns the stored mart."""
    warehouse = lasting_warehouse(spark)
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    raw_load_reset_job(spark, folder)
    report = checked_refresh(warehouse, declared)
    for row in report.collect():
        log.info("%s: %s, %s failures", row["check_name"], row["status"], row["failures"])
    layout = Layout()
    return spark.read.parquet(warehouse.location(layer_name(spark, layout.mart), layout.summary))


def append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the folder's pending batches to the raw tables as they are; one row per table."""
    return append_run(lasting_warehouse(spark).recall(), *pending_batches(spark, folder))


def update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append batches not yet applied and bring the mart up to date; returns the mart."""
    return spark.read.parquet(incremental_update(lasting_warehouse(spark).recall(), *pending_batches(spark, folder)))


def back_out_job(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Take one load of the folder's batches back out, by default that with the smallest id; returns the mart."""
    patients, visits = pending_batches(spark, folder)
    return without_load(lasting_warehouse(spark).recall(), patients, visits, batch_id)


def without_load(warehouse: Warehouse, patients: DataFrame, visits: DataFrame, batch_id: int | None = None, layout: Layout = Layout()) -> DataFrame:
    """The mart after a batch, by default that with the smallest id, was taken back out."""
    if batch_id is None:
        batch_id = patients.select("batch_id").union(visits.select("batch_id")).agg(F.min("batch_id")).first()[0]
    return warehouse.spark.read.parquet(back_out(warehouse, batch_id, patients, visits, layout))


def rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """The checked build over the raw tables as loaded; the folder gives the declared columns."""
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    return checked_refresh(lasting_warehouse(spark).recall(), declared)


def pending_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "patient_inserts", PATIENT_INSERTS),
        read_table(spark, folder, "visit_inserts", VISIT_INSERTS),
    )


def raw_load_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reset both raw tables, then load the pending batches; one row per batch."""
    warehouse = lasting_warehouse(spark)
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    reset_raw_tables(warehouse, declared)
    return load_pending(warehouse, *pending_batches(spark, folder))


def raw_table_state(warehouse: Warehouse, declared, layout: Layout = Layout()) -> DataFrame:
    """(table_name, row_count, schema_ok) of each declared raw table as stored."""
    raw = layer_name(warehouse.spark, layout.raw)
    parts = []
    for name, table in declared.items():
        df = warehouse.table(raw, name)
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(schema_matches(df.schema, table)).alias("schema_ok"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_table_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw tables with empty ones of the declared columns."""
    warehouse = lasting_warehouse(spark)
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    reset_raw_tables(warehouse, declared)
    return raw_table_state(warehouse, declared)


def layered_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both views and the mart in their layers; count each relation read back."""
    warehouse = warehouse_for(spark, "layers")
    layout = Layout()
    publish_staging(warehouse, layout, files_in(folder))
    build_mart(warehouse, layout, updatable=False)
    published = [
        (layout.stg_patients, layer_name(spark, layout.staging), "view"),
        (layout.stg_visits, layer_name(spark, layout.staging), "view"),
        (layout.summary, layer_name(spark, layout.mart), "table"),
    ]
    parts = [
        warehouse.table(layer, name).select(
            F.lit(name).alias("relation"),
            F.lit(layer).alias("layer"),
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for name, layer, kind in published
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def model_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging models, then read the patient model back by its name."""
    warehouse = warehouse_for(spark, "models")
    layout = Layout()
    patients, _ = publish_staging(warehouse, layout, files_in(folder))
    return spark.table(patients)


def _published(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, str, str]:
    warehouse = warehouse_for(spark, purpose)
    patients, visits = publish_staging(warehouse, files=files_in(folder))
    return warehouse, patients, visits


def stg_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging views over the raw tables and read stg_patients."""
    _, patients, _ = _published(spark, folder, "stg")
    return spark.table(patients)


def stg_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging views over the raw tables and read stg_visits."""
    _, _, visits = _published(spark, folder, "stg")
    return spark.table(visits)


def fct_patient_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views, replace analytics.fct_patient_summary, and read it back."""
    warehouse, _, _ = _published(spark, folder, "mart")
    return spark.read.parquet(build_mart(warehouse, updatable=False))


def mart_history_job(spark: SparkSession, folder: str, times: list[datetime] = MONTH_STARTS) -> DataFrame:
    """Store the mart as it was at each refresh time; returns the stored marts of all of them."""
    warehouse = warehouse_for(spark, "mart-history")
    patients, visits = read_table(spark, folder, "raw_patients", RAW_PATIENTS), read_table(spark, folder, "raw_visits", RAW_VISITS)
    store_marts(warehouse, patients, visits, times)
    return stored_marts(warehouse)


def patient_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store which patient details were current from which batch to which, over all batches; returns that history."""
    warehouse = warehouse_for(spark, "patient-history")
    start_patient_history(warehouse, read_table(spark, folder, "raw_patients", RAW_PATIENTS))
    return spark.read.parquet(apply_patient_batches(warehouse, pending_batches(spark, folder)[0]))


def patient_record_at_visit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit, loaded or pending, with its patient's details as they were known when it was loaded."""
    history = patient_snapshot_job(spark, folder)
    loaded = read_table(spark, folder, "raw_visits", RAW_VISITS).withColumn("batch_id", F.lit(None).cast("bigint"))
    pending = typed_visit_batch(pending_batches(spark, folder)[1])
    columns = ["batch_id", "visit_id", "patient_id", f"{strict_date_sql('visit_date')} AS visit_date", "diagnosis_code", "total_amount"]
    return visits_with_records(loaded.selectExpr(*columns).union(pending.selectExpr(*columns)), history)


def stored_daily_patients_job(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Store a summary of each visit date's patients; returns the distinct patients of the ``days`` days up to each date."""
    warehouse = warehouse_for(spark, "daily-patients")
    warehouse.forget_table(Layout().mart, DAILY_PATIENTS)
    add_daily_patients(warehouse, read_table(spark, folder, "raw_visits", RAW_VISITS))
    return patients_by_span(stored_daily_patients(warehouse), days)


def visits_quality_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined visits; returns every visit row with its reason."""
    tagged = reports.visits_quality(
        read_table(spark, folder, "raw_patients", RAW_PATIENTS), read_table(spark, folder, "raw_visits", RAW_VISITS)
    )
    return store_split(tagged, f"{fresh_workspace(spark, 'visit-quality')}/raw_visits")


def patients_quality_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined patients; returns every patient row with its reason."""
    tagged = reports.patients_quality(read_table(spark, folder, "raw_patients", RAW_PATIENTS))
    return store_split(tagged, f"{fresh_workspace(spark, 'patient-quality')}/raw_patients")
