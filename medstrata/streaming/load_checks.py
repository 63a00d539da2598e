"""Loading streamed batches in order, with the mart's tests logged after each.

Patient and visit rows arrive as files in two landing folders, cut into micro-batches in any way.
What arrives is stored first. A batch is complete once both streams have gone on to a later one, or are
closed; complete batches are then loaded by an incremental update, which keeps the live summary current.

The tests count patient ids with several summary rows, and summary rows without an id. Loads only ever add
such rows, so the counts after each batch follow from the rows that its patients add, and the
summary is not counted again. The log is written before the summary changes: a run that follows a stop
finds the batches logged and only loads them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from medstrata.plans.batches import restrict_to
from medstrata.plans.incremental import incremental_update
from medstrata.plans.ledger import Layout, loads_in_force, read_ledger
from medstrata.plans.models import STG_PATIENTS_SELECT, summary_parents
from medstrata.plans.refresh import mart_test_failures
from medstrata.sources.catalog import Warehouse, layer_name
from medstrata.sources.schemas import PATIENT_INSERTS, SUMMARY_KEYS, VISIT_INSERTS

CHECKS_SCHEMA = "batch_id bigint, unique_failures bigint, not_null_failures bigint"
#: Stands for all loads before the stream.
BEFORE = -(1 << 63)
KINDS = {"patients": PATIENT_INSERTS, "visits": VISIT_INSERTS}


def read_batch_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Rows landing under ``patients`` and ``visits`` as one stream; ``kind`` tells them apart."""
    streams = [
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing}/{kind}").withColumn("kind", F.lit(kind))
        for kind, schema in KINDS.items()
    ]
    return streams[0].unionByName(streams[1], allowMissingColumns=True)


def stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing was written yet


class CheckedLoads:
    """Loads a warehouse's streamed batches; everything kept between runs lies under ``folder``."""

    def __init__(self, warehouse: Warehouse, folder: str, layout: Layout = Layout()):
        self.warehouse, self.folder, self.layout = warehouse, folder, layout

    def run(self, batches: DataFrame) -> StreamingQuery:
        """Take in the files that have landed, and load every batch they complete."""

        def take_in(rows: DataFrame, epoch: int) -> None:
            rows.write.mode("overwrite").parquet(f"{self.folder}/arrived/epoch={epoch}")
            self.load_complete(rows.schema)

        stream = batches.writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
        return stream.foreachBatch(take_in).trigger(availableNow=True).start()

    def load_complete(self, schema: StructType, closed: bool = False) -> None:
        """Load the complete batches, or all that have arrived once no more rows come."""
        spark = self.warehouse.spark
        arrived = stored(spark, f"{self.folder}/arrived", schema)
        latest = {r["kind"]: r["latest"] for r in arrived.groupBy("kind").agg(F.max("batch_id").alias("latest")).collect()}
        if not closed:
            if len(latest) < len(KINDS):
                return
            arrived = arrived.where(F.col("batch_id") < min(latest.values()))
        ledger = read_ledger(self.warehouse, self.layout).coalesce(1).checkpoint()  # a row per batch and step
        loaded = loads_in_force(ledger, "applied").select("batch_id")
        stopped = not loads_in_force(ledger, "started").join(loaded, "batch_id", "left_anti").isEmpty()
        waiting = arrived.join(loaded, "batch_id", "left_anti").checkpoint()  # read by every step below
        ids = [r["batch_id"] for r in waiting.select("batch_id").distinct().orderBy("batch_id").collect()]  # load runs, a few at a time
        if not ids:
            return
        patients, visits = (waiting.where(F.col("kind") == kind).select(*schema.fieldNames()) for kind, schema in KINDS.items())
        self.log_checks(ids, patients)
        for _ in range(1 + stopped):  # a stopped update is completed first
            incremental_update(self.warehouse, patients, visits, self.layout)

    def log_checks(self, ids: list[int], patients: DataFrame) -> None:
        """Store the failure counts after each batch that has none yet."""
        spark = self.warehouse.spark
        log = stored(spark, f"{self.folder}/checks", CHECKS_SCHEMA)
        known = {r["batch_id"]: (r["unique_failures"], r["not_null_failures"]) for r in log.where(F.col("batch_id").isin(ids)).collect()}
        new = [batch for batch in ids if batch not in known]
        if not new:
            return
        mart = spark.read.parquet(self.warehouse.location(layer_name(spark, self.layout.mart), self.layout.summary))
        added = {r["batch_id"]: r for r in added_failures(mart, patients).collect()}  # a row per batch
        unique, not_null = mart_test_failures(mart)
        rows = []
        for batch in ids:
            if batch in added:
                unique, not_null = unique + added[batch]["unique_failures"], not_null + added[batch]["not_null_failures"]
            if batch in new:
                rows.append((batch, unique, not_null))
        spark.createDataFrame(rows, CHECKS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/checks")

    def checks(self) -> DataFrame:
        """One row per batch and test: ``failures`` and ``status`` after the batch."""
        log = stored(self.warehouse.spark, f"{self.folder}/checks", CHECKS_SCHEMA)
        tests = F.explode(F.create_map(F.lit("unique"), "unique_failures", F.lit("not_null"), "not_null_failures"))
        status = F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
        return log.select("batch_id", tests.alias("check_name", "failures")).select("*", status)


def added_failures(mart: DataFrame, patients: DataFrame) -> DataFrame:
    """Per batch of patient rows: ids that it gives a second summary row, and the rows without an id that it adds."""
    staged = patients.withColumn("created_at", F.lit(None)).selectExpr(*STG_PATIENTS_SELECT, "batch_id")
    new = summary_parents(staged, "batch_id")
    old = restrict_to(mart.select(*SUMMARY_KEYS), new.select("patient_id").distinct()).withColumn("batch_id", F.lit(BEFORE))
    begun = old.union(new).groupBy(*SUMMARY_KEYS).agg(F.min("batch_id").alias("batch_id"))
    place = F.row_number().over(Window.partitionBy("patient_id").orderBy("batch_id"))
    repeated = begun.where("patient_id is not null").withColumn("place", place).where("place = 2")
    counted = repeated.select("batch_id", F.lit(1).alias("unique"), F.lit(0).alias("not_null")).union(
        begun.where("patient_id is null").select("batch_id", F.lit(0), F.lit(1))
    )
    return counted.where(F.col("batch_id") != BEFORE).groupBy("batch_id").agg(
        F.sum("unique").alias("unique_failures"), F.sum("not_null").alias("not_null_failures")
    )
