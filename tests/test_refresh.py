"""Loads, views, the replaced mart and the checked refresh on small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medstrata.plans.refresh import (
    RefreshFailed,
    build_mart,
    checked_refresh,
    current_time,
    load_pending,
    publish_staging,
    stamp_report,
)
from medstrata.sources.catalog import layer_name
from medstrata.sources.declared import SourceSchemaError, scan_source
from medstrata.sources.schemas import RAW_SCHEMAS
from tests import fixtures as fx
from tests.warehouses import LAYOUT, LOAD_TIME, declarations, golden_inserts


def mart_rows(wh):
    return Counter(tuple(r) for r in wh.table("t_analytics", "fct_patient_summary").collect())


def test_reset_gives_empty_declared_tables(spark, warehouse):
    for name, schema in RAW_SCHEMAS.items():
        df = warehouse.table("t_raw", name)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def test_load_refresh_golden(spark, warehouse):
    p, v = golden_inserts(spark)
    report = load_pending(warehouse, p, v, LAYOUT, LOAD_TIME).collect()
    assert {(r["table_name"], r["status"], r["rows_loaded"]) for r in report} == {
        ("raw_patients", "loaded", 3),
        ("raw_visits", "loaded", 4),
    }
    out = {r["check_name"]: r for r in checked_refresh(warehouse, declarations(spark), LAYOUT).collect()}
    assert [out[k]["status"] for k in ("sources", "unique", "not_null")] == ["pass", "pass", "pass"]
    assert mart_rows(warehouse) == Counter(fx.GOLDEN_SUMMARY)
    assert layer_name(spark, LAYOUT.staging) == "t_stg"


def test_each_batch_has_one_load_time(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, "2999-01-01")  # loaded before, but dated after the next run
    more = v.unionByName(v.withColumn("batch_id", F.lit(9)).limit(3)).unionByName(v.withColumn("batch_id", F.lit(-5)))
    started = current_time(spark)
    load_pending(warehouse, p, more, LAYOUT, started)
    rows = {(r["table_name"], r["batch_id"]): r for r in stamp_report(warehouse, p, more, started, LAYOUT).collect()}
    assert {k: (r["row_count"], r["n_stamps"]) for k, r in rows.items()} == {
        ("raw_patients", 1): (3, 1), ("raw_visits", -5): (4, 1), ("raw_visits", 1): (4, 1), ("raw_visits", 9): (3, 1),
    }
    times = [rows["raw_visits", b]["created_at"] for b in (-5, 1, 9)]
    assert started == times[0] < times[1] < times[2] <= current_time(spark)


def test_append_accumulates_and_view_is_live(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    checked_refresh(warehouse, declarations(spark), LAYOUT)
    load_pending(warehouse, None, v, LAYOUT, LOAD_TIME)
    assert warehouse.table("t_stg", "stg_visits").count() == 8
    assert mart_rows(warehouse) == Counter(fx.GOLDEN_SUMMARY)
    checked_refresh(warehouse, declarations(spark), LAYOUT)
    doubled = {r["patient_id"]: r["total_visits"] for r in warehouse.table("t_analytics", "fct_patient_summary").collect()}
    assert doubled == {"P101": 4, "P102": 2, "P103": 2}


def test_refresh_twice_gives_same_mart(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    first = checked_refresh(warehouse, declarations(spark), LAYOUT).collect()
    m1 = mart_rows(warehouse)
    second = checked_refresh(warehouse, declarations(spark), LAYOUT).collect()
    assert first == second and mart_rows(warehouse) == m1


def test_edge_refresh_publishes_and_reports_failures(spark, warehouse):
    p = spark.createDataFrame([(1, *r) for r in fx.EDGE_PATIENTS], "batch_id bigint, patient_id string, first_name string, last_name string, gender string, dob string")
    v = spark.createDataFrame(
        [(1, a, b, c, d, None if e is None else str(e)) for a, b, c, d, e in fx.EDGE_VISITS],
        "batch_id bigint, visit_id string, patient_id string, visit_date string, diagnosis_code string, total_amount string",
    )
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    with pytest.raises(RefreshFailed) as failed:
        checked_refresh(warehouse, declarations(spark), LAYOUT, raise_on_failure=True)
    report = {r[0]: r for r in failed.value.report}
    assert report["unique"][3] == 1 and report["not_null"][3] == 1
    assert mart_rows(warehouse) == Counter(fx.EDGE_SUMMARY)


def test_rejected_visit_batch_writes_nothing(spark, warehouse):
    # Made-up batches; batch 2 holds an amount text that is not a number.
    v = spark.createDataFrame(
        [(1, "V1", "P1", "2025-01-01", None, "1.00"), (2, "V2", "P1", "2025-01-01", None, "n/a"), (2, "V3", "P1", "2025-01-01", None, "2.00")],
        "batch_id bigint, visit_id string, patient_id string, visit_date string, diagnosis_code string, total_amount string",
    )
    report = {r["batch_id"]: r["status"] for r in load_pending(warehouse, None, v, LAYOUT, LOAD_TIME).collect()}
    assert report == {1: "loaded", 2: "rejected"}
    assert [r["visit_id"] for r in warehouse.table("t_raw", "raw_visits").collect()] == ["V1"]


def test_missing_source_stops_before_writing(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    checked_refresh(warehouse, declarations(spark), LAYOUT)
    before = mart_rows(warehouse)
    spark.sql("DROP TABLE t_raw.raw_visits")
    out = {r["check_name"]: r for r in checked_refresh(warehouse, declarations(spark), LAYOUT).collect()}
    assert out["sources"]["failures"] == 1 and out["sources"]["status"] == "fail"
    assert out["unique"]["status"] == "skipped" and out["unique"]["failures"] is None
    assert mart_rows(warehouse) == before


def test_source_scan_names_the_table_on_type_mismatch(spark, warehouse):
    declared = declarations(spark)
    bad = spark.createDataFrame([("V1", 1)], "visit_id string, patient_id int")
    with pytest.raises(SourceSchemaError, match="raw_visits"):
        scan_source(declared, "raw_visits", lambda t: bad)


def test_layer_without_name_is_session_default(spark):
    assert layer_name(spark, None) == spark.catalog.currentDatabase()
    assert layer_name(spark, "  stg ") == "stg"


def test_failed_write_keeps_old_mart(spark, warehouse):
    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    before = mart_rows(warehouse)
    broken = spark.range(10).repartition(4).select(
        F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("made-up write failure"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        warehouse.replace_table(LAYOUT.mart, "fct_patient_summary", broken)
    assert mart_rows(warehouse) == before


def test_failed_mart_write_keeps_mart_and_totals_together(spark, warehouse):
    from medstrata.plans.refresh import totals_name
    from medstrata.sources.catalog import Warehouse

    class FailingMartWrite(Warehouse):
        def write_version(self, configured_layer, name, result):
            if name == LAYOUT.summary:
                result = result.select(F.raise_error(F.lit("made-up write failure")).alias("patient_id"), *result.columns[1:])
            return super().write_version(configured_layer, name, result)

    p, v = golden_inserts(spark)
    load_pending(warehouse, p, v, LAYOUT, LOAD_TIME)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    before = (warehouse.location("t_analytics", "fct_patient_summary"), warehouse.location("t_analytics", totals_name(LAYOUT)))
    load_pending(warehouse, None, v, LAYOUT, LOAD_TIME)
    with pytest.raises(Exception):
        build_mart(FailingMartWrite(spark, warehouse.root), LAYOUT)
    after = (warehouse.location("t_analytics", "fct_patient_summary"), warehouse.location("t_analytics", totals_name(LAYOUT)))
    assert after == before
    assert mart_rows(warehouse) == Counter(fx.GOLDEN_SUMMARY)
