"""Physical plans keep their scale properties: few exchanges, pushdown, pruning."""

import re

import pytest

from medstrata.plans import jobs, models
from medstrata.sources.files import read_table
from tests.conftest import scale_dir


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_mart_shuffles_twice_and_aggregates_visits_before_the_join(spark, capsys, no_broadcast):
    folder = scale_dir("sf0.01")
    mart = models.patient_summary_from_raw(read_table(spark, folder, "raw_patients"), read_table(spark, folder, "raw_visits"))
    text = plan_text(mart, capsys)
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 2
    assert "SortMergeJoin LeftOuter" in tree
    assert "partial_count(visit_id" in text
    visits_scan = [b for b in text.split("\n\n") if "raw_visits.parquet" in b][0]
    assert "PushedFilters: [IsNotNull(patient_id)]" in visits_scan
    read_schema = re.search(r"ReadSchema: (.*)", visits_scan).group(1)
    assert "diagnosis_code" not in read_schema and "created_at" not in read_schema


def test_as_of_cut_reaches_the_scan(spark, capsys):
    text = plan_text(jobs.fct_patient_summary_as_of_job(spark, scale_dir("sf0.01")), capsys)
    scans = [b for b in text.split("\n\n") if "PushedFilters" in b]
    assert len(scans) == 2
    assert all("LessThanOrEqual(created_at" in b for b in scans)


def test_reports_read_only_their_columns(spark, capsys):
    text = plan_text(jobs.latest_visit_per_patient_job(spark, scale_dir("sf0.01")), capsys)
    read_schema = re.search(r"ReadSchema: (.*)", text).group(1)
    assert read_schema == "struct<patient_id:string,visit_date:string>"


def test_staging_runs_without_a_shuffle(spark, capsys):
    folder = scale_dir("sf0.01")
    text = plan_text(models.stg_visits(read_table(spark, folder, "raw_visits")), capsys)
    assert "Exchange" not in text
