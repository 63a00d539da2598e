"""Declared-source checks and scans against the stored tables."""

import tempfile

import duckdb
import pytest

from medstrata.plans import jobs
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sources_pass_with_exact_counts(spark, scale):
    folder = scale_dir(scale)
    got = {r["table_name"]: r for r in jobs.check_sources_job(spark, folder).collect()}
    con = duckdb.connect()
    for table in ("raw_patients", "raw_visits"):
        n = con.execute(f"SELECT COUNT(*) FROM read_parquet('{folder}/{table}.parquet')").fetchone()[0]
        row = got[table]
        assert (row["source_name"], row["readable"], row["schema_ok"], row["row_count"], row["status"]) == (
            "raw_data", True, True, n, "pass",
        )


def test_wrong_type_and_missing_table_fail(spark):
    # A made-up broken source folder: amounts stored as double, patients table absent.
    folder = tempfile.mkdtemp(prefix="medstrata-sources-")
    declared = spark.read.parquet(f"{scale_dir('sf0.001')}/source_columns.parquet")
    declared.write.parquet(f"{folder}/source_columns.parquet")
    visits = spark.read.parquet(f"{scale_dir('sf0.001')}/raw_visits.parquet")
    visits.withColumn("total_amount", visits["total_amount"].cast("double")).write.parquet(f"{folder}/raw_visits.parquet")
    got = {r["table_name"]: r for r in jobs.check_sources_job(spark, folder).collect()}
    assert (got["raw_visits"]["readable"], got["raw_visits"]["schema_ok"], got["raw_visits"]["status"]) == (True, False, "fail")
    assert got["raw_visits"]["row_count"] == visits.count()
    assert (got["raw_patients"]["readable"], got["raw_patients"]["schema_ok"], got["raw_patients"]["row_count"]) == (False, False, None)
    with pytest.raises(ValueError, match="raw_visits"):
        jobs.source_scan_visits_job(spark, folder)
