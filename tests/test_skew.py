"""Results stay exact when adaptive execution splits a hot key's partitions.

The test tables hold a placeholder patient with about a tenth of all visits.
They are copied into several files each (so a shuffle has several map
outputs to split by), broadcasts are turned off and the skew thresholds
lowered, so that sort-merge joins run and the hot key's partitions are split.
"""

import tempfile

import pytest

from medstrata.plans import jobs, reports
from medstrata.plans.sql import expected_sql
from medstrata.sources.files import read_table
from tests.compare import diff_summary, duckdb_rows, spark_rows, table_views
from tests.conftest import scale_dir

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture
def skew_splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def split_copy(spark):
    folder = tempfile.mkdtemp(prefix="medstrata-skew-")
    for table in ("raw_patients", "raw_visits", "patient_inserts", "visit_inserts", "source_columns"):
        spark.read.parquet(f"{scale_dir('sf0.01')}/{table}.parquet").repartition(8).write.parquet(f"{folder}/{table}.parquet")
    return folder


def visits_quality(spark, folder):
    return reports.visits_quality(read_table(spark, folder, "raw_patients"), read_table(spark, folder, "raw_visits"))


@pytest.mark.parametrize("job", [jobs.patient_visit_left_join_job, jobs.orphan_visits_job, visits_quality])
def test_hot_key_partition_is_split(spark, skew_splitting, split_copy, capsys, job):
    df = job(spark, split_copy)
    df.collect()
    capsys.readouterr()
    df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name,job",
    [
        ("patient_visit_left_join", jobs.patient_visit_left_join_job),
        ("orphan_visits", jobs.orphan_visits_job),
        ("orphans_resolved_by_load", jobs.orphans_resolved_by_load_job),
        ("heavy_patients", jobs.heavy_patients_job),
        ("mart_change_report", jobs.mart_change_report_job),
        ("pending_visit_overlap", jobs.pending_visit_overlap_job),
    ],
)
def test_exact_under_skew_splitting(spark, skew_splitting, split_copy, name, job):
    folder = split_copy
    names, expected = duckdb_rows(expected_sql(name), table_views(folder))
    got = spark_rows(job(spark, folder))
    assert got == expected, diff_summary(got, expected)


def test_mart_exact_under_skew_splitting(spark, skew_splitting, split_copy):
    from medstrata.plans import models

    folder = split_copy
    mart = models.patient_summary_from_raw(read_table(spark, folder, "raw_patients"), read_table(spark, folder, "raw_visits"))
    _, expected = duckdb_rows(expected_sql("fct_patient_summary"), table_views(folder))
    assert spark_rows(mart) == expected
