"""Keeping visit reports current as visit rows stream in.

Visit rows arrive as Parquet files in a landing folder, in any order and
micro-batches of any size; no row is dropped for arriving late, so no
watermark bounds the state. Counts, sums and maxima of sets of visits can be
brought together, so the reports keep no state store: each micro-batch is
aggregated by itself (``run_additions``), and readers add the micro-batches up.

Exactly-once output: ``foreachBatch`` writes a batch's keys to
``<changes>/epoch=<id>``, overwriting that folder if the batch is replayed
after a restart, so a replay can neither lose nor double a row. Readers group
the log since the last snapshot of all current values.

Values that can't be brought together need a streaming aggregation in update mode
(``run_changes``): the state store keeps the running value per key, each micro-batch emits
only the keys it changed, and the current value of a key is its row from the latest epoch.
This state is kept in RocksDB, on the executors' disks, so it may outgrow their memory;
every row costs a search there.

Progress lives in the query's checkpoint folder: a restart resumes with the
files and state of the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medstrata.functions.dates import strict_date
from medstrata.operators.joins import mark_known
from medstrata.operators.quality import CLEAN, first_broken_rule
from medstrata.operators.spread import tasks_for
from medstrata.plans.models import stg_visits, summary_from_totals, visit_totals
from medstrata.sources.catalog import Warehouse
from medstrata.sources.schemas import MONEY_TOTAL, RAW_VISITS

EPOCH = "epoch"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A micro-batch stores its changes, not the files of the whole state, and keys are not looked up only to count them.
STATE_SETTINGS = {
    STATE_STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_visit_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Visit rows from Parquet files landing in a folder, a few files per micro-batch."""
    return (
        spark.readStream.schema(RAW_VISITS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _epoch_writer(changes: str, after_batch: Callable[[int], object] | None, added: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (added(batch) if added else batch).write.mode("overwrite").parquet(f"{changes}/{EPOCH}={epoch_id}")
        if after_batch is not None:
            after_batch(epoch_id)

    return write


def run_changes(
    aggregated: DataFrame,
    changes: str,
    checkpoint: str,
    after_batch: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation until the landed files are consumed.

    ``after_batch`` gets the epoch's number once its changes are stored, for example to
    republish a table built from the current values; a replayed batch runs
    it again over the same stored changes, so it must be idempotent.
    """
    conf = aggregated.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        conf.set(name, value)  # a query keeps the settings it was started with
    try:
        return (
            aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_epoch_writer(changes, after_batch))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def run_additions(
    rows: DataFrame,
    added: Callable[[DataFrame], DataFrame],
    changes: str,
    checkpoint: str,
    after_batch: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Store what each micro-batch adds per key, until the landed files are consumed.

    ``added`` aggregates the rows of one micro-batch; ``current_values`` with totals brings the
    micro-batches together. ``after_batch`` is as in ``run_changes``.
    """
    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(changes, after_batch, added))
        .trigger(availableNow=True)
        .start()
    )


def current_values(
    spark: SparkSession, changes: str, keys: list[str], snapshot: str | None = None, totals: dict[str, Column] | None = None
) -> DataFrame:
    """Each key's row from the latest epoch that changed it, or its ``totals`` over all epochs.

    ``totals`` tells for each value how those of several epochs are brought together.
    With a ``snapshot`` written by ``compact_changes``, only the epochs after
    it are read from the log (partition pruning on ``epoch``).
    """
    log = spark.read.parquet(changes)
    if snapshot is not None:
        upto = snapshot_epoch(snapshot)
        log = log.where(F.col(EPOCH) > upto).unionByName(spark.read.parquet(snapshot).withColumn(EPOCH, F.lit(upto)))
    if totals is not None:
        return log.groupBy(*keys).agg(*[total.cast(log.schema[name].dataType).alias(name) for name, total in totals.items()])
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def snapshot_epoch(snapshot: str) -> int:
    return int(snapshot.rstrip("/").rsplit("=", 1)[1])


def compact_changes(
    spark: SparkSession, changes: str, snapshots: str, keys: list[str], previous: str | None = None,
    totals: dict[str, Column] | None = None,
) -> str:
    """Write the current value of every key as of the latest stored epoch.

    Returns the snapshot folder (``<snapshots>/upto=<epoch>``); readers then
    skip every epoch up to it. Nothing is deleted: the log stays the record.
    """
    upto = spark.read.parquet(changes).agg(F.max(EPOCH)).first()[0]
    path = f"{snapshots}/upto={upto}"
    current_values(spark, changes, keys, previous, totals).write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- patient summary


def patient_totals_state(visits: DataFrame) -> DataFrame:
    """Visit count, spend and latest date per patient id: of one micro-batch, or running ones of a stream."""
    return visit_totals(stg_visits(visits))


def patient_summary(
    spark: SparkSession, staged_patients: DataFrame, changes: str, snapshot: str | None = None,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """The mart from static staged patients and the streamed per-patient totals."""
    return summary_from_totals(staged_patients, current_values(spark, changes, ["patient_id"], snapshot, totals))


def summary_publisher(
    warehouse: Warehouse, staged_patients: DataFrame, changes: str, layer: str | None, name: str,
    snapshot_every: int = 20, publish_every: int = 1, totals: dict[str, Column] | None = None,
):
    """A callback that keeps the summary table current and the change log short.

    The summary is rebuilt from one row per patient id (the streamed totals), not from
    the visits, and swapped in whole like any mart replacement, every
    ``publish_every`` epochs. Every ``snapshot_every`` epochs the current totals are
    stored, and earlier epochs are not read again; only a restarted stream reads
    the whole log once more. ``totals`` is for a log of additions, as in ``current_values``.
    """
    spark = warehouse.spark
    snapshots: list[str] = []

    def publish(epoch_id: int) -> None:
        last = snapshots[-1] if snapshots else None
        if (epoch_id + 1) % snapshot_every == 0:
            last = compact_changes(spark, changes, f"{changes}-snapshots", ["patient_id"], last, totals)
            snapshots.append(last)
        if (epoch_id + 1) % publish_every == 0:
            warehouse.replace_table(layer, name, patient_summary(spark, staged_patients, changes, last, totals))

    return publish


# ---------------------------------------------------------------- daily activity


def daily_pairs_state(visits: DataFrame) -> DataFrame:
    """Counts per (visit date, patient id); the pairs give distinct patients."""
    return visits.groupBy(strict_date("visit_date").alias("visit_date"), "patient_id").agg(
        F.count(F.lit(1)).alias("visit_rows"),
        F.count("visit_id").alias("visits"),
        F.sum("total_amount").alias("total_amount"),
    )


DAILY_KEYS = ["visit_date", "patient_id"]


def daily_totals() -> dict[str, Column]:
    return {name: F.sum(name) for name in ("visit_rows", "visits", "total_amount")}


def daily_activity(spark: SparkSession, changes: str, snapshot: str | None = None) -> DataFrame:
    pairs = current_values(spark, changes, DAILY_KEYS, snapshot, daily_totals())
    return pairs.groupBy("visit_date").agg(
        F.sum("visit_rows").cast("bigint").alias("visit_rows"),
        F.sum("visits").cast("bigint").alias("visits"),
        F.count("patient_id").alias("patients"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("total_amount"),
    )


# ---------------------------------------------------------------- repeated visit ids

VARIANT = ["visit_id", "patient_id", "visit_date", "diagnosis_code", "total_amount"]


def visit_variants_state(visits: DataFrame) -> DataFrame:
    """Row count per distinct visit variant of a non-NULL visit id."""
    return visits.where(F.col("visit_id").isNotNull()).groupBy(*VARIANT).agg(F.count(F.lit(1)).alias("n"))


def variant_totals() -> dict[str, Column]:
    return {"n": F.sum("n")}


def duplicate_visit_ids(spark: SparkSession, changes: str, snapshot: str | None = None) -> DataFrame:
    variants = current_values(spark, changes, VARIANT, snapshot, variant_totals())
    return (
        variants.groupBy("visit_id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_rows") > 1)
    )


# ---------------------------------------------------------------- quarantine


def tag_visits(visits: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """Each visit row with the first validation rule it breaks, or 'ok'.

    The stream meets the static patient table's distinct ids in a stream-static
    join; it needs no state. Both are dealt out over as many tasks as the patients need, so
    that no task holds all ids.
    """
    cols = visits.columns
    ids = raw_patients.select("patient_id").repartition(tasks_for(raw_patients), "patient_id")
    marked = mark_known(visits.hint("merge"), "patient_id", ids, "known_patient")
    reason = first_broken_rule(
        [
            ("null_visit_id", F.col("visit_id").isNull()),
            ("null_patient_id", F.col("patient_id").isNull()),
            ("unknown_patient_id", ~F.col("known_patient")),
            ("bad_visit_date", strict_date("visit_date").isNull()),
            ("null_amount", F.col("total_amount").isNull()),
        ]
    )
    return marked.select(*cols, reason.alias("reason"))


def run_quarantine(tagged: DataFrame, clean: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Append clean and quarantined rows to two sinks, each batch written once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason") == CLEAN).write.mode("overwrite").parquet(f"{clean}/{EPOCH}={epoch_id}")
            batch.where(F.col("reason") != CLEAN).write.mode("overwrite").parquet(f"{quarantine}/{EPOCH}={epoch_id}")
        finally:
            batch.unpersist()

    return (
        tagged.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(EPOCH)
