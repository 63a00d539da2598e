"""The load and build jobs: load pending batches, then a checked refresh.

``load_pending`` appends one load run: every patient batch, and every visit
batch whose amounts all type to decimal(10,2); a visit batch with any
invalid amount is rejected whole. Each raw table gets one INSERT statement;
the rows of a batch share one load time, and later batches have later ones.

``checked_refresh`` is the build: check the declared sources (stop before
any write if one fails), publish both staging views, replace the mart, then
run the mart's two data tests on the stored result. Tests run after the
mart is published, so a failing test fails the job but leaves the new mart
visible; a failed write leaves the previous mart in place.

``publish_mart`` stores the mart together with the per-patient visit totals
it is grouped from: both new versions are written in full, then both tables
are repointed, the mart first: after a stop in between, the older totals no
longer cover the raw rows, and the next update starts from there. Incremental updates build on
those totals.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from medstrata.plans import models
from medstrata.plans.ledger import Layout, ledger_name, record
from medstrata.plans.batches import (
    PATIENT_COLUMNS,
    VISIT_COLUMNS,
    log_rejected,
    typed_visit_batch,
    visit_batch_verdicts,
)
from medstrata.sources.catalog import Warehouse, layer_name
from medstrata.sources.declared import DeclaredTable, check_sources
from medstrata.sources.schemas import INGEST_COLUMN


REPORT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("relation", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)

# Columns of the stored visit totals: how many raw rows mart and totals were built from.
COVERED = ["covered_patients", "covered_visits"]


class RefreshFailed(RuntimeError):
    """The refresh stopped or one of its checks failed; ``report`` says which."""

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


def _status(failures: int | None, skipped: bool = False) -> str:
    if skipped:
        return "skipped"
    return "pass" if failures == 0 else "fail"


# ---------------------------------------------------------------- loading


def reset_raw_tables(warehouse: Warehouse, declared: dict[str, DeclaredTable], layout: Layout = Layout()) -> None:
    """Create the layers and replace both raw tables with empty declared ones.

    The ledger of loads and the mart's visit totals belong to the earlier rows and are begun anew.
    A reset that was stopped is to be run again.
    """
    for layer in (layout.raw, layout.staging, layout.mart):
        warehouse.ensure_layer(layer)
    for name in (ledger_name(layout), totals_name(layout)):
        warehouse.forget_table(layout.mart, name)
    for name in (layout.patients, layout.visits):
        warehouse.reset_table(layout.raw, declared[name], INGEST_COLUMN)


def load_pending(
    warehouse: Warehouse,
    patient_inserts: DataFrame | None,
    visit_inserts: DataFrame | None,
    layout: Layout = Layout(),
    loaded_at: str | datetime | None = None,
) -> DataFrame:
    """Append one load run to the raw tables; one report row per (table, batch).

    ``loaded_at`` is the load time of each table's first batch, by default the
    current time. Either input may be None to load only the other table.
    """
    raw = layer_name(warehouse.spark, layout.raw)
    start = loaded_at or current_time(warehouse.spark)
    report = batch_report(patient_inserts, visit_inserts, layout).checkpoint()  # one row per batch
    loaded = report.where(F.col("status") == "loaded")
    times = {name: batch_times(loaded.where(F.col("table_name") == name), start) for name in (layout.patients, layout.visits)}
    noted = [t.select(F.lit(name).alias("table_name"), "batch_id", F.col(INGEST_COLUMN).alias("loaded_at")) for name, t in times.items()]
    record(warehouse, layout, noted[0].union(noted[1]).select("*", F.lit("loaded").alias("state"), F.lit(None).cast("string").alias("location")))
    if patient_inserts is not None:
        append_stamped(warehouse, f"`{raw}`.`{layout.patients}`", patient_inserts, PATIENT_COLUMNS, times[layout.patients])
    if visit_inserts is not None:
        typed = typed_visit_batch(visit_inserts, times[layout.visits])
        append_stamped(warehouse, f"`{raw}`.`{layout.visits}`", typed, VISIT_COLUMNS, times[layout.visits])
        if not report.where(F.col("status") == "rejected").isEmpty():
            log_rejected(visit_inserts, warehouse.fresh_location(raw, "rejected_amount_texts"))
    return report


def current_time(spark: SparkSession) -> datetime:
    return spark.sql("SELECT localtimestamp() AS t").first()["t"]


def batch_times(rows: DataFrame, start: str | datetime) -> DataFrame:
    """Each batch's load time: ``start``, and a microsecond more for every batch with a smaller id."""
    smaller = F.row_number().over(Window.orderBy("batch_id")) - 1  # over one row per batch
    later = F.make_dt_interval(secs=(smaller * F.lit(Decimal("0.000001"))).cast("decimal(18,6)"))
    return rows.select("batch_id").distinct().select("batch_id", (F.lit(start).cast("timestamp_ntz") + later).alias(INGEST_COLUMN))


def append_stamped(warehouse: Warehouse, qualified: str, rows: DataFrame, columns: list[str], times: DataFrame) -> None:
    """Append the batches' rows in one statement, each with its batch's load time."""
    stamped = rows.join(times, rows["batch_id"].eqNullSafe(times["batch_id"]))
    warehouse.append(qualified, stamped.select(*columns, INGEST_COLUMN), [*columns, INGEST_COLUMN])


def append_run(
    warehouse: Warehouse,
    patient_inserts: DataFrame,
    visit_inserts: DataFrame,
    layout: Layout = Layout(),
    loaded_at: str | datetime | None = None,
) -> DataFrame:
    """Append a load run to existing raw tables; one summary row per raw table.

    Reports rows_before, rows_appended, rows_after and batches_rejected.
    """
    spark = warehouse.spark
    raw = layer_name(spark, layout.raw)
    before = {t: warehouse.table(raw, t).count() for t in (layout.patients, layout.visits)}
    report = load_pending(warehouse, patient_inserts, visit_inserts, layout, loaded_at)
    per_table = report.groupBy("table_name").agg(
        F.sum("rows_loaded").cast("bigint").alias("rows_appended"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("batches_rejected"),
    )
    parts = [
        warehouse.table(raw, t).select(
            F.lit(t).alias("table_name"),
            F.lit(before[t]).cast("bigint").alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
        )
        for t in (layout.patients, layout.visits)
    ]
    counts = parts[0].unionByName(parts[1])
    return counts.join(per_table, "table_name", "left").select(
        "table_name",
        "rows_before",
        F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
        "rows_after",
        F.coalesce("batches_rejected", F.lit(0)).cast("bigint").alias("batches_rejected"),
    )


def stamp_report(
    warehouse: Warehouse,
    patient_inserts: DataFrame,
    visit_inserts: DataFrame,
    loaded_at: str | datetime,
    layout: Layout = Layout(),
) -> DataFrame:
    """Per batch appended by the run of ``loaded_at``: its stored rows and the load times they carry.

    Rows loaded before are told apart by their load time, even those dated later than the run.
    """
    raw = layer_name(warehouse.spark, layout.raw)
    parts = []
    for table, batches in ((layout.patients, patient_inserts), (layout.visits, typed_visit_batch(visit_inserts))):
        stored = warehouse.table(raw, table).where(F.col(INGEST_COLUMN) >= F.lit(loaded_at).cast("timestamp_ntz"))
        per_time = stored.groupBy(INGEST_COLUMN).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_time.join(batch_times(batches, loaded_at), INGEST_COLUMN).groupBy("batch_id").agg(
                F.sum("n").alias("row_count"),
                F.count_distinct(INGEST_COLUMN).alias("n_stamps"),
                F.min(INGEST_COLUMN).alias(INGEST_COLUMN),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return parts[0].unionByName(parts[1])


def batch_report(patient_inserts: DataFrame | None, visit_inserts: DataFrame | None, layout: Layout = Layout()) -> DataFrame:
    parts = []
    if patient_inserts is not None:
        parts.append(_patient_batches(patient_inserts, layout))
    if visit_inserts is not None:
        parts.append(_visit_batches(visit_inserts, layout))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _patient_batches(patient_inserts: DataFrame, layout: Layout) -> DataFrame:
    return patient_inserts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_in")).select(
        F.lit(layout.patients).alias("table_name"),
        "batch_id",
        "rows_in",
        F.col("rows_in").alias("rows_loaded"),
        F.lit("loaded").alias("status"),
    )


def _visit_batches(visit_inserts: DataFrame, layout: Layout) -> DataFrame:
    return visit_batch_verdicts(visit_inserts).select(
        F.lit(layout.visits).alias("table_name"),
        "batch_id",
        F.col("batch_rows").alias("rows_in"),
        F.when(F.col("accepted"), F.col("batch_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(F.col("accepted"), "loaded").otherwise("rejected").alias("status"),
    )


# ---------------------------------------------------------------- build


def publish_staging(warehouse: Warehouse, layout: Layout = Layout(), files: Callable[[str], str] | None = None) -> tuple[str, str]:
    """Publish both staging views over the raw tables, or over files, which are only read."""
    raw = layer_name(warehouse.spark, layout.raw)
    source = lambda name: f"parquet.`{files(name)}`" if files else f"`{raw}`.`{name}`"
    p = warehouse.publish_view(layout.staging, layout.stg_patients, models.stg_patients_sql(source(layout.patients)))
    v = warehouse.publish_view(layout.staging, layout.stg_visits, models.stg_visits_sql(source(layout.visits)))
    return p, v


def totals_name(layout: Layout) -> str:
    """The table of per-patient visit totals stored beside the mart."""
    return f"{layout.summary}_visit_totals"


def build_mart(warehouse: Warehouse, layout: Layout = Layout(), updatable: bool = True) -> str:
    """Replace the mart from the published staging views; returns its location.

    The per-patient visit totals the mart is grouped from are stored beside
    it, so that incremental updates can add new visits to them without
    reading all visits again; they note how many raw rows they cover.
    Both new versions are written in full before either table is repointed,
    so a failed write leaves mart and totals as they were, together.
    A mart over files has no totals (``updatable`` false): updates add to the raw tables.
    """
    spark = warehouse.spark
    stg = layer_name(spark, layout.staging)
    patients = spark.table(f"`{stg}`.`{layout.stg_patients}`")
    visits = spark.table(f"`{stg}`.`{layout.stg_visits}`")
    if not updatable:
        location = warehouse.replace_table(layout.mart, layout.summary, models.fct_patient_summary(patients, visits))
        warehouse.forget_table(layout.mart, totals_name(layout))
        return location
    totals = covering(models.visit_totals(visits), patients.count(), visits.count())
    return publish_mart(warehouse, layout, patients, totals)


def covering(totals: DataFrame, patients: int, visits: int) -> DataFrame:
    """Totals marked with the number of raw rows behind them."""
    return totals.select("*", *(F.lit(n).cast("bigint").alias(c) for c, n in zip(COVERED, (patients, visits))))


def publish_mart(
    warehouse: Warehouse, layout: Layout, staged_patients: DataFrame, totals: DataFrame, base: DataFrame | None = None,
    ids: DataFrame | None = None,
) -> str:
    """Write new totals and the mart grouped from them, then repoint both tables.

    With ``base`` and ``ids``, only the groups of those patient ids are
    regrouped and the other rows of ``base`` (the stored mart) are kept.
    """
    spark = warehouse.spark
    totals_location = warehouse.write_version(layout.mart, totals_name(layout), totals)
    stored_totals = spark.read.parquet(totals_location).drop(*COVERED)
    if ids is None:
        mart = models.summary_from_totals(staged_patients, stored_totals)
    else:
        touched = models.summary_from_totals(staged_patients, stored_totals.join(ids, "patient_id", "left_semi"))
        kept = base.join(ids, base["patient_id"].eqNullSafe(ids["patient_id"]), "left_anti")
        mart = kept.unionByName(touched.select(*base.columns))
    mart_location = warehouse.write_version(layout.mart, layout.summary, mart)
    warehouse.publish_version(layout.mart, layout.summary, mart_location, mart)
    warehouse.publish_version(layout.mart, totals_name(layout), totals_location, totals)
    return mart_location


def mart_test_failures(mart: DataFrame) -> tuple[int, int]:
    """(unique failures, not_null failures) of the mart's patient_id in one pass."""
    per_id = mart.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    row = per_id.agg(
        F.count(F.when(F.col("patient_id").isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("patient_id").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
    ).first()
    return int(row["unique"]), int(row["not_null"])


def checked_refresh(
    warehouse: Warehouse,
    declared: dict[str, DeclaredTable],
    layout: Layout = Layout(),
    raise_on_failure: bool = False,
    files: Callable[[str], str] | None = None,
) -> DataFrame:
    """Check sources, publish views, replace the mart, test it; returns the report.

    Builds over the raw tables as stored. With ``files``, which gives each table's
    location, it checks and builds over the files there; they are not changed, and neither are the raw tables.
    """
    spark = warehouse.spark
    raw = layer_name(spark, layout.raw)
    sources = check_sources(
        spark, declared, lambda t: spark.read.parquet(files(t)) if files else warehouse.table(raw, t)
    )
    source_failures = sources.where(F.col("status") != "pass").count()
    source_name = next(iter(declared.values())).source_name if declared else None
    rows: list[tuple] = [("sources", source_name, None, source_failures, _status(source_failures))]
    if source_failures:
        rows += [
            ("unique", layout.summary, "patient_id", None, "skipped"),
            ("not_null", layout.summary, "patient_id", None, "skipped"),
        ]
    else:
        publish_staging(warehouse, layout, files)
        try:
            location = build_mart(warehouse, layout, updatable=files is None)
        except Exception as error:
            raise RefreshFailed(f"writing {layout.summary} failed; the previous mart is kept", rows) from error
        unique, not_null = mart_test_failures(spark.read.parquet(location))
        rows += [
            ("unique", layout.summary, "patient_id", unique, _status(unique)),
            ("not_null", layout.summary, "patient_id", not_null, _status(not_null)),
        ]
    if raise_on_failure and any(r[4] != "pass" for r in rows):
        raise RefreshFailed("refresh checks failed", rows)
    return report_frame(spark, rows)


def report_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)
