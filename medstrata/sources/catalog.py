"""Layers in the Spark catalog: raw tables, live views and replaced tables.

A layer is a Spark database. Layer names given by configuration are trimmed
and used as they are; with no name, the session's current database is used.
Every database and table gets an explicit location under the warehouse
root, so a catalog that outlives its files (or the reverse) never collides.

Two write disciplines:

* Raw tables are appended to with ``INSERT INTO t (columns) SELECT ...``.
  The load-time column has ``DEFAULT localtimestamp()``, so an insert that
  omits it is stamped with one time per statement. A reset drops the table
  and creates it empty at a fresh location, which discards earlier rows
  even when the old table was external.
* Model tables are replaced whole: the new result is written to a fresh
  folder and only then does the table point at it (``ALTER TABLE ... SET
  LOCATION``). A write that fails part-way leaves the old table readable,
  and readers see the old table or the new one, never a partial one.

A lasting warehouse also notes beside its data where each table is. A later
session whose catalog doesn't know the tables, because it is kept in memory,
registers them again from these notes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.sources.declared import DeclaredTable

LOAD_TIME_DEFAULT = "localtimestamp()"

#: Where a table was stored when; no location once it was dropped, no columns if its files tell them.
NOTES_SCHEMA = "layer string, name string, location string, columns string, noted_at string"


def layer_name(spark: SparkSession, configured: str | None) -> str:
    """The layer a relation lands in: the trimmed configured name, or the default one."""
    if configured is None:
        return spark.catalog.currentDatabase()
    return configured.strip()


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]


def _q(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"


@dataclass
class Warehouse:
    """Catalog layers whose table data lives under ``root``."""

    spark: SparkSession
    root: str
    lasting: bool = False

    def ensure_layer(self, configured: str | None) -> str:
        layer = layer_name(self.spark, configured)
        if not self.spark.catalog.databaseExists(layer):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}.db'")
        return layer

    def fresh_location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(_q(layer, name))

    # ------------------------------------------------------------ raw tables

    def reset_table(self, configured_layer: str | None, declared: DeclaredTable, load_time_column: str | None) -> str:
        """Replace a raw table with an empty one of the declared schema."""
        layer = self.ensure_layer(configured_layer)
        name = declared.table_name
        defaults = {load_time_column: LOAD_TIME_DEFAULT} if load_time_column else {}
        self.create_table(layer, name, self.fresh_location(layer, name), declared.ddl(defaults))
        return _q(layer, name)

    def create_table(self, layer: str, name: str, location: str, columns: str | None = None) -> None:
        """Register a table at a location, in place of an earlier one; its columns are those of the files by default."""
        self.spark.sql(f"DROP TABLE IF EXISTS {_q(layer, name)}")
        self.spark.sql(f"CREATE TABLE {_q(layer, name)} {f'({columns})' if columns else ''} USING parquet LOCATION '{location}'")
        self._note(layer, name, location, columns)

    def forget_table(self, configured_layer: str | None, name: str) -> None:
        """Drop a table from the catalog; its files stay."""
        layer = layer_name(self.spark, configured_layer)
        if self.spark.catalog.databaseExists(layer) and self.exists(layer, name):
            self.spark.sql(f"DROP TABLE {_q(layer, name)}")
            self._note(layer, name, None, None)

    def move_table(self, layer: str, name: str, location: str) -> None:
        """Point a table at other files of the same columns."""
        self.spark.sql(f"ALTER TABLE {_q(layer, name)} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {_q(layer, name)}")
        self._note(layer, name, location, None)

    def _note(self, layer: str, name: str, location: str | None, columns: str | None) -> None:
        if self.lasting:
            row = (layer, name, location, columns, datetime.now(timezone.utc).isoformat())
            self.spark.createDataFrame([row], NOTES_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/tables")

    def recall(self) -> Warehouse:
        """Register the tables noted here that the catalog doesn't have."""
        try:
            notes = self.spark.read.schema(NOTES_SCHEMA).json(f"{self.root}/tables")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self  # nothing was stored yet
        latest = notes.groupBy("layer", "name").agg(F.max_by("location", "noted_at").alias("location"), F.max_by("columns", F.when(F.col("columns").isNotNull(), F.col("noted_at"))).alias("columns"))
        for table in latest.where("location is not null").collect():  # a handful of tables
            if not self.exists(self.ensure_layer(table["layer"]), table["name"]):
                columns = f"({table['columns']})" if table["columns"] else ""
                self.spark.sql(f"CREATE TABLE {_q(table['layer'], table['name'])} {columns} USING parquet LOCATION '{table['location']}'")
        return self

    def append(self, qualified: str, rows: DataFrame, columns: list[str]) -> None:
        """Append rows by column name; omitted columns take their defaults."""
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"INSERT INTO {qualified} ({cols}) SELECT {cols} FROM {{rows}}", rows=rows)

    # ------------------------------------------------------------ models

    def publish_view(self, configured_layer: str | None, name: str, select_sql: str) -> str:
        """Create or replace a persistent view; it reflects its sources' current rows."""
        layer = self.ensure_layer(configured_layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {_q(layer, name)} AS {select_sql}")
        return _q(layer, name)

    def replace_table(self, configured_layer: str | None, name: str, result: DataFrame) -> str:
        """Store ``result`` as the table's whole content; returns its new location.

        The new rows are complete on storage before the table points at them.
        """
        location = self.write_version(configured_layer, name, result)
        self.publish_version(configured_layer, name, location, result)
        return location

    def write_version(self, configured_layer: str | None, name: str, result: DataFrame) -> str:
        """Write a complete new version of a table to a fresh folder, unpublished."""
        layer = self.ensure_layer(configured_layer)
        location = self.fresh_location(layer, name)
        result.write.parquet(location)
        return location

    def publish_version(self, configured_layer: str | None, name: str, location: str, result: DataFrame) -> None:
        """Point the table at a written version (a catalog change only)."""
        layer = self.ensure_layer(configured_layer)
        if self.exists(layer, name) and _same_columns(self.table(layer, name), result):
            self.move_table(layer, name, location)
        else:
            self.create_table(layer, name, location)

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(layer, name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]
