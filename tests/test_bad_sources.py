"""A missing or unreadable raw table is reported, and nothing is written."""

import pytest

from medstrata.plans.build_jobs import checked_refresh_job
from medstrata.plans.jobs import check_sources_job
from tests.conftest import scale_dir


@pytest.mark.parametrize("corrupt", [False, True])
def test_bad_visits_are_reported(spark, tmp_path, corrupt):
    for table in ("raw_patients", "source_columns"):
        spark.read.parquet(f"{scale_dir('sf0.001')}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    if corrupt:  # made up for the test: not a Parquet file
        (tmp_path / "raw_visits.parquet").write_bytes(b"no table")
    before = {(d.name, t.name) for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)}
    found = {r["table_name"]: r for r in check_sources_job(spark, str(tmp_path)).collect()}
    assert found["raw_patients"]["status"] == "pass"
    assert (found["raw_visits"]["readable"], found["raw_visits"]["status"]) == (False, "fail")
    report = [(r["check_name"], r["failures"], r["status"]) for r in checked_refresh_job(spark, str(tmp_path)).collect()]
    assert report == [("sources", 1, "fail"), ("unique", None, "skipped"), ("not_null", None, "skipped")]
    after = {(d.name, t.name) for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)}
    assert after == before
