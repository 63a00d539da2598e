"""The staging models and the mart on hand-made tables with known results."""

from collections import Counter

from pyspark.sql import functions as F

from medstrata.operators.checks import not_null_violations, unique_violations
from medstrata.plans import models
from medstrata.sources import schemas
from tests import fixtures as fx


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_golden_summary(spark):
    mart = models.patient_summary_from_raw(
        fx.patients_df(spark, fx.GOLDEN_PATIENTS), fx.visits_df(spark, fx.GOLDEN_VISITS)
    )
    assert [(f.name, f.dataType) for f in mart.schema] == [(f.name, f.dataType) for f in schemas.PATIENT_SUMMARY]
    assert rows(mart) == Counter(fx.GOLDEN_SUMMARY)
    assert unique_violations(mart, "patient_id").count() == 0
    assert not_null_violations(mart, "patient_id").count() == 0


def test_edge_summary_rules(spark):
    mart = models.patient_summary_from_raw(
        fx.patients_df(spark, fx.EDGE_PATIENTS), fx.visits_df(spark, fx.EDGE_VISITS)
    )
    assert rows(mart) == Counter(fx.EDGE_SUMMARY)
    assert [tuple(r) for r in unique_violations(mart, "patient_id").collect()] == [("E5", 2)]
    nulls = not_null_violations(mart, "patient_id").collect()
    assert [r["full_name"] for r in nulls] == ["FAY ORR"]


def test_staging_keeps_every_row_and_column_types(spark):
    p = fx.patients_df(spark, fx.EDGE_PATIENTS)
    v = fx.visits_df(spark, fx.EDGE_VISITS)
    sp, sv = models.stg_patients(p), models.stg_visits(v)
    assert sp.count() == p.count() and sv.count() == v.count()
    assert [(f.name, f.dataType) for f in sp.schema] == [(f.name, f.dataType) for f in schemas.STG_PATIENTS]
    assert [(f.name, f.dataType) for f in sv.schema] == [(f.name, f.dataType) for f in schemas.STG_VISITS]
    names = {r["first_name"] for r in sp.collect()}
    assert " GIL" in names and "DI" in names


def test_staging_sql_text_matches_dataframe_projection(spark):
    p = fx.patients_df(spark, fx.EDGE_PATIENTS)
    p.createOrReplaceTempView("edge_patients")
    via_sql = spark.sql(models.stg_patients_sql("edge_patients"))
    assert rows(via_sql) == rows(models.stg_patients(p))


def test_eager_aggregation_equals_join_first(spark):
    p = fx.patients_df(spark, fx.EDGE_PATIENTS * 3)
    v = fx.visits_df(spark, fx.EDGE_VISITS * 2)
    sp, sv = models.stg_patients(p), models.stg_visits(v)
    direct = (
        sp.selectExpr("patient_id", "concat(first_name, ' ', last_name) AS full_name", "gender", "birth_date")
        .join(sv, "patient_id", "left")
        .groupBy("patient_id", "full_name", "gender", "birth_date")
        .agg(
            F.count("visit_id").alias("total_visits"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
            F.max("visit_date").alias("latest_visit_date"),
        )
    )
    assert rows(models.fct_patient_summary(sp, sv)) == rows(direct)
