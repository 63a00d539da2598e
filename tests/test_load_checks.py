"""Streamed batches are loaded in order and tested after each, also across a stop in between."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medstrata.plans.refresh import build_mart, load_pending, publish_staging
from medstrata.sources.files import fresh_workspace
from medstrata.streaming.load_checks import CheckedLoads, read_batch_stream
from tests.test_back_out import batches
from tests.test_incremental import StopOnce, full_rebuild
from tests.warehouses import LAYOUT, golden_inserts


def test_counts_after_each_batch_survive_a_stop(spark, warehouse):
    load_pending(warehouse, *golden_inserts(spark), LAYOUT)
    publish_staging(warehouse, LAYOUT)
    build_mart(warehouse, LAYOUT)
    patients, visits = batches(spark)
    patients = patients.withColumn("gender", F.when(F.col("batch_id") == 6, "X").otherwise(F.col("gender")))  # conflicts with earlier records
    landing = fresh_workspace(spark, "test-landing")
    for batch in (5, 6, 7):
        for kind, rows in (("patients", patients), ("visits", visits)):
            rows.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(f"{landing}/{kind}")
    stopping = CheckedLoads(StopOnce(spark, warehouse.root), landing, LAYOUT)
    with pytest.raises(Exception):
        stopping.run(read_batch_stream(spark, landing)).awaitTermination()
        stopping.load_complete(read_batch_stream(spark, landing).schema, closed=True)
    loads = CheckedLoads(warehouse, landing, LAYOUT)
    loads.run(read_batch_stream(spark, landing)).awaitTermination()
    loads.load_complete(read_batch_stream(spark, landing).schema, closed=True)
    found = sorted(tuple(r) for r in loads.checks().collect())
    assert found == [
        (5, "not_null", 1, "fail"), (5, "unique", 0, "pass"), (6, "not_null", 1, "fail"), (6, "unique", 1, "fail"),
        (7, "not_null", 1, "fail"), (7, "unique", 1, "fail"),
    ]
    mart = warehouse.table("t_analytics", LAYOUT.summary)
    assert Counter(tuple(r) for r in mart.collect()) == full_rebuild(warehouse)
    assert warehouse.table("t_raw", "raw_visits").count() == 4 + 6
