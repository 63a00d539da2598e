"""A load taken back out leaves raw tables and mart as if it had never run, also after a stop."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medstrata.plans.back_out import back_out, without_copies
from medstrata.plans.incremental import incremental_update
from medstrata.plans.refresh import build_mart, load_pending, publish_staging
from medstrata.sources.catalog import Warehouse
from tests.test_incremental import PATIENT_SCHEMA, VISIT_SCHEMA, full_rebuild
from tests.warehouses import LAYOUT, golden_inserts


def batches(spark):
    """Made-up loads: batch 5 holds rows equal to those of batch 6 and of the first load, and the latest dates."""
    patients = spark.createDataFrame(
        [(5, "P101", "john", "doe", "M", "1985-06-12"), (5, "P300", "new", "one", "F", "1990-01-01"), (5, None, "x", None, "U", None),
         (6, "P101", "john", "doe", "M", "1985-06-12"), (6, "P301", "other", "two", "M", "1991-01-01")],
        PATIENT_SCHEMA,
    )
    visits = spark.createDataFrame(
        [(5, "V1", "P101", "2029-01-01", "A", "5.00"), (5, "V1", "P101", "2029-01-01", "A", "5.00"), (5, "V2", "P300", "2029-01-02", "A", None),
         (5, None, None, None, None, None), (6, "V1", "P101", "2029-01-01", "A", "5.00"), (6, "V3", "P102", "2020-01-01", "B", "7.5"), (7, "V4", "P102", "2020-01-01", "B", "bad")],
        VISIT_SCHEMA,
    )
    return patients, visits


def raw_rows(warehouse):
    return {t: Counter(tuple(r)[:-1] for r in warehouse.table("t_raw", t).collect()) for t in ("raw_patients", "raw_visits")}


def start(warehouse, spark):
    load_pending(warehouse, *golden_inserts(spark), LAYOUT)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)


def stored(spark, location):
    return Counter(tuple(r) for r in spark.read.parquet(location).collect())


@pytest.mark.parametrize("by_update", [False, True])
def test_batch_leaves_and_equal_rows_stay(spark, warehouse, by_update):
    patients, visits = batches(spark)
    start(warehouse, spark)
    if not by_update:
        load_pending(warehouse, patients.where("batch_id = 6"), visits.where("batch_id = 6"), LAYOUT)
        expected = raw_rows(warehouse)
        load_pending(warehouse, patients.where("batch_id = 5"), visits.where("batch_id <> 6"), LAYOUT)
        build_mart(warehouse, LAYOUT)
    else:  # both batches share one load time
        incremental_update(warehouse, patients, visits, LAYOUT)
        expected = raw_rows(warehouse)
        for table, rows in (("raw_patients", patients), ("raw_visits", visits.withColumn("total_amount", F.expr("try_cast(total_amount AS decimal(10,2))")))):
            expected[table] -= Counter(tuple(r)[1:] for r in rows.where("batch_id = 5").collect())
    location = back_out(warehouse, 5, patients, visits, LAYOUT)
    assert raw_rows(warehouse) == expected
    assert stored(spark, location) == full_rebuild(warehouse)
    back_out(warehouse, 5, patients, visits, LAYOUT)
    back_out(warehouse, 99, patients, visits, LAYOUT)
    assert raw_rows(warehouse) == expected
    again = incremental_update(warehouse, patients.where("batch_id = 5"), visits.where("batch_id = 5"), LAYOUT)
    assert warehouse.table("t_raw", "raw_visits").where("visit_id = 'V2'").count() == 1
    assert stored(spark, again) == full_rebuild(warehouse)


class Stopping(Warehouse):
    """Stops after so many tables were pointed at new files."""

    moves = 0

    def move_table(self, layer, name, location):
        super().move_table(layer, name, location)
        self.moves -= 1
        if self.moves == 0:
            raise RuntimeError("stopped")


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_rerun_after_a_stop_completes_the_removal(spark, warehouse, moves):
    patients, visits = batches(spark)
    start(warehouse, spark)
    expected = raw_rows(warehouse)
    incremental_update(warehouse, patients.where("batch_id = 5"), visits.where("batch_id = 5"), LAYOUT)
    stopping = Stopping(spark, warehouse.root)
    stopping.moves = moves
    with pytest.raises(RuntimeError):
        back_out(stopping, 5, patients, visits, LAYOUT)
    location = back_out(warehouse, 5, patients, visits, LAYOUT)
    assert raw_rows(warehouse) == expected
    assert stored(spark, location) == full_rebuild(warehouse)


def test_copies_are_counted_exactly(spark):
    rows = spark.createDataFrame([(1, None)] * 25_000 + [(2, "b")] * 3, "a int, b string")
    gone = spark.createDataFrame([(1, None)] * 4 + [(2, "b")] * 5 + [(3, "c")], "a int, b string")
    assert [tuple(r) for r in without_copies(rows, gone).groupBy("a").count().collect()] == [(1, 24_996)]
