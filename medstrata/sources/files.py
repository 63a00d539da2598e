"""Locating table files and the shared working folder.

Input tables are Parquet datasets named ``<folder>/<table>.parquet``. Jobs
that write (raw loads, views, the mart, streaming state) work under the
shared folder the cluster names in ``spark.checkpoint.dir``, each run in its
own fresh sub-folder, so that nothing a run writes can collide with another
run or be lost with an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, only those columns are read."""
    df = spark.read.parquet(table_path(folder, table))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediate output."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/medstrata/{purpose}-{uuid.uuid4().hex}"
