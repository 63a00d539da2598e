"""Where relations are published, and the record of which batches were loaded when.

The ledger is a table beside the mart with one row per batch and step: ``loaded`` by a plain append;
``started``, then ``applied``, or ``rejected`` by an update; ``leaving``, then ``left`` when a load is taken
back out. Batches are load runs, a handful at a time, so the rows of a few batches are read to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medstrata.sources.catalog import Warehouse, layer_name


@dataclass(frozen=True)
class Layout:
    """Where each relation is published. Layer names are trimmed before use."""

    raw: str | None = "raw"
    staging: str | None = " stg "
    mart: str | None = "analytics"
    patients: str = "raw_patients"
    visits: str = "raw_visits"
    stg_patients: str = "stg_patients"
    stg_visits: str = "stg_visits"
    summary: str = "fct_patient_summary"


LEDGER_SCHEMA = "table_name string, batch_id bigint, loaded_at timestamp_ntz, state string, location string"
LEDGER_COLUMNS = ["table_name", "batch_id", "loaded_at", "state", "location"]
LOAD = LEDGER_COLUMNS[:3]


def ledger_name(layout: Layout) -> str:
    return f"{layout.summary}_batches"


def read_ledger(warehouse: Warehouse, layout: Layout) -> DataFrame:
    mart = layer_name(warehouse.spark, layout.mart)
    if warehouse.exists(mart, ledger_name(layout)):
        return warehouse.table(mart, ledger_name(layout))
    return warehouse.spark.createDataFrame([], LEDGER_SCHEMA)


def loads_in_force(ledger: DataFrame, *states: str) -> DataFrame:
    """Loads that reached one of the states and were not taken back out: table_name, batch_id, loaded_at."""
    left = ledger.where(F.col("state") == "left").select(*LOAD)
    return ledger.where(F.col("state").isin(*states)).select(*LOAD).distinct().join(left, LOAD, "left_anti")


def record(warehouse: Warehouse, layout: Layout, rows: DataFrame) -> None:
    mart = warehouse.ensure_layer(layout.mart)
    name = ledger_name(layout)
    if not warehouse.exists(mart, name):
        warehouse.create_table(mart, name, warehouse.fresh_location(mart, name), LEDGER_SCHEMA)
    warehouse.append(f"`{mart}`.`{name}`", rows.coalesce(1), LEDGER_COLUMNS)


def ledger_rows(spark, loads: list[tuple], stamp, state: str, location: str | None = None) -> DataFrame:
    """Ledger rows in one state for (table, batch id) pairs loaded at one time."""
    return spark.createDataFrame([(table, batch, stamp, state, location) for table, batch in loads], LEDGER_SCHEMA)
