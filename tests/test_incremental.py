"""Incremental mart updates equal a full rebuild, survive a stop and never apply a batch twice."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medstrata.plans import batches, incremental
from medstrata.plans.incremental import incremental_update
from medstrata.plans.models import patient_summary_from_raw
from medstrata.plans.refresh import build_mart, load_pending, publish_staging
from medstrata.sources.catalog import Warehouse
from tests.warehouses import LAYOUT, LOAD_TIME, golden_inserts

PATIENT_SCHEMA = "batch_id bigint, patient_id string, first_name string, last_name string, gender string, dob string"
VISIT_SCHEMA = "batch_id bigint, visit_id string, patient_id string, visit_date string, diagnosis_code string, total_amount string"


class StopOnce(Warehouse):
    """Fails the next write of the mart part-way, as a stopped job would."""

    stop = True

    def write_version(self, configured_layer, name, result):
        if self.stop and name == LAYOUT.summary:
            self.stop = False
            broken = result.repartition(3).select(
                F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stopped"))).otherwise(F.col("patient_id")).alias("patient_id"),
                *result.columns[1:],
            )
            return super().write_version(configured_layer, name, broken)
        return super().write_version(configured_layer, name, result)


def new_batches(spark):
    # Made-up pending rows: a resent patient, a new patient, a NULL id, visits for old and new ids.
    p = spark.createDataFrame(
        [(7, "P101", "john", "doe", "M", "1985-06-12"), (7, "P200", "ivy", "lu", "F", "1999-9-9"), (7, None, "x", "y", "U", None)],
        PATIENT_SCHEMA,
    )
    v = spark.createDataFrame(
        [
            (7, "V2001", "P200", "2026-08-01", "A01", "10.005"),
            (7, "V2002", "P102", "2026-08-02", "B20", "-3"),
            (8, "V2003", "P103", "2026-08-03", "E11", "n/a"),
        ],
        VISIT_SCHEMA,
    )
    return p, v


def full_rebuild(wh):
    return Counter(tuple(r) for r in patient_summary_from_raw(wh.table("t_raw", "raw_patients"), wh.table("t_raw", "raw_visits")).collect())


def test_resume_after_stop_applies_each_batch_once(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    stopping = StopOnce(spark, warehouse.root)
    np, nv = new_batches(spark)
    with pytest.raises(Exception):
        incremental_update(stopping, np, nv, LAYOUT)
    location = incremental_update(warehouse, np, nv, LAYOUT)
    mart = Counter(tuple(r) for r in spark.read.parquet(location).collect())
    assert warehouse.table("t_raw", "raw_patients").count() == 6
    assert warehouse.table("t_raw", "raw_visits").count() == 6
    assert mart == full_rebuild(warehouse)
    again = incremental_update(warehouse, np, nv, LAYOUT)
    assert Counter(tuple(r) for r in spark.read.parquet(again).collect()) == mart
    assert warehouse.table("t_raw", "raw_visits").count() == 6


def test_resume_leaves_later_batches_for_the_next_run(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    np, nv = new_batches(spark)
    later = spark.createDataFrame([(9, "V2004", "P101", "2026-08-04", "A01", "5.00")], VISIT_SCHEMA)
    first_p, first_v = np.where("batch_id = 7"), nv.where("batch_id = 7")
    with pytest.raises(Exception):
        incremental_update(StopOnce(spark, warehouse.root), first_p, first_v, LAYOUT)
    incremental_update(warehouse, np, nv.unionByName(later), LAYOUT)
    assert warehouse.table("t_raw", "raw_visits").count() == 6
    incremental_update(warehouse, np, nv.unionByName(later), LAYOUT)
    assert warehouse.table("t_raw", "raw_visits").count() == 7
    location = incremental_update(warehouse, np, nv.unionByName(later), LAYOUT)
    assert warehouse.table("t_raw", "raw_visits").count() == 7
    assert Counter(tuple(r) for r in spark.read.parquet(location).collect()) == full_rebuild(warehouse)


def start(spark, warehouse):
    load_pending(warehouse, *golden_inserts(spark), LAYOUT, LOAD_TIME)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)


def stored(spark, location):
    return Counter(tuple(r) for r in spark.read.parquet(location).collect())


def test_full_build_between_stop_and_resume(spark, warehouse):
    start(spark, warehouse)
    batches = new_batches(spark)
    with pytest.raises(Exception):
        incremental_update(StopOnce(spark, warehouse.root), *batches, LAYOUT)
    build_mart(warehouse, LAYOUT)
    assert stored(spark, incremental_update(warehouse, *batches, LAYOUT)) == full_rebuild(warehouse)


def test_corrected_resend_of_a_rejected_batch_is_loaded(spark, warehouse):
    start(spark, warehouse)
    p, v = new_batches(spark)
    incremental_update(warehouse, p, v, LAYOUT)
    corrected = v.replace({"n/a": "4.00"}, subset=["total_amount"])
    location = incremental_update(warehouse, p, corrected, LAYOUT)
    assert warehouse.table("t_raw", "raw_visits").where("visit_id = 'V2003'").count() == 1
    assert stored(spark, location) == full_rebuild(warehouse)


def test_plain_append_before_an_update_is_taken_in(spark, warehouse):
    start(spark, warehouse)
    load_pending(warehouse, *golden_inserts(spark), LAYOUT)
    assert stored(spark, incremental_update(warehouse, *new_batches(spark), LAYOUT)) == full_rebuild(warehouse)


def test_stop_between_publishing_mart_and_totals(spark, warehouse):
    class StopBeforeTotals(Warehouse):
        def publish_version(self, configured_layer, name, location, result):
            if name != LAYOUT.summary:
                raise RuntimeError("stopped")
            super().publish_version(configured_layer, name, location, result)

    load_pending(warehouse, *golden_inserts(spark), LAYOUT, LOAD_TIME)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    load_pending(warehouse, *golden_inserts(spark), LAYOUT, LOAD_TIME)
    with pytest.raises(RuntimeError):
        build_mart(StopBeforeTotals(spark, warehouse.root), LAYOUT)
    location = incremental_update(warehouse, *new_batches(spark), LAYOUT)
    assert Counter(tuple(r) for r in spark.read.parquet(location).collect()) == full_rebuild(warehouse)


def test_amounts_are_judged_once_an_update(spark, warehouse, monkeypatch):
    load_pending(warehouse, *golden_inserts(spark), LAYOUT)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    judged, judge = [], batches.visit_batch_verdicts
    for module in (batches, incremental):
        monkeypatch.setattr(module, "visit_batch_verdicts", lambda rows: judged.append(1) or judge(rows))
    incremental_update(warehouse, *new_batches(spark), LAYOUT)
    assert len(judged) == 1
    assert Counter(tuple(r) for r in warehouse.table("t_analytics", LAYOUT.summary).collect()) == full_rebuild(warehouse)
