"""Estimates stay within their stated error against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from medstrata.functions.dates import strict_date
from medstrata.plans import jobs
from tests.conftest import scale_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


def _visits(spark, folder):
    return spark.read.parquet(f"{folder}/raw_visits.parquet")


def test_distinct_patients_within_five_percent(spark, folder):
    est = {r["month"]: r for r in jobs.approx_distinct_patients_by_month_job(spark, folder).collect()}
    v = _visits(spark, folder).withColumn("month", F.trunc(strict_date("visit_date"), "month")).where("month IS NOT NULL")
    exact = v.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("patient_id").alias("n")).collect()
    assert set(est) == {r["month"] for r in exact}
    for r in exact:
        e = est[r["month"]]
        assert e["visit_rows"] == r["rows"]
        assert abs(e["patients_estimate"] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_rank_error(spark, folder):
    est = {r["month"]: r for r in jobs.approx_amount_quantiles_by_month_job(spark, folder).collect()}
    v = (
        _visits(spark, folder)
        .withColumn("month", F.trunc(strict_date("visit_date"), "month"))
        .where("month IS NOT NULL AND total_amount IS NOT NULL")
        .groupBy("month")
        .agg(F.sort_array(F.collect_list(F.col("total_amount").cast("double"))).alias("xs"))
        .collect()
    )
    assert set(est) == {r["month"] for r in v}
    for r in v:
        xs, n, e = r["xs"], len(r["xs"]), est[r["month"]]
        assert e["n_amounts"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = e[name]
            lo = sum(1 for x in xs if x < value)
            hi = sum(1 for x in xs if x <= value)
            target = q * n
            assert value in xs
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["month"], name)


def test_top_codes_bounds(spark, folder):
    est = {r["diagnosis_code"]: r["count_estimate"] for r in jobs.approx_top_diagnosis_codes_job(spark, folder).collect()}
    v = _visits(spark, folder).where("diagnosis_code IS NOT NULL")
    n = v.count()
    exact = {r[0]: r[1] for r in v.groupBy("diagnosis_code").count().collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in est
        if c < 0.005 * n:
            assert code not in est
    for code, c in est.items():
        assert abs(c - exact[code]) <= 0.001 * n
