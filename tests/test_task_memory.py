"""Plans that keep what one task holds small, however many rows it reads. All rows are made up."""

from datetime import datetime

from pyspark import TaskContext
from pyspark.sql import functions as F

from medstrata.operators import spread
from medstrata.operators.profile import column_profile
from medstrata.operators.quality import OPEN_WRITERS, store_split
from medstrata.plans.history import marts_at
from medstrata.plans.patterns import episodes_of_care
from medstrata.sources.files import fresh_workspace
from medstrata.streaming.visits import tag_visits
from tests.fixtures import GOLDEN_PATIENTS, patients_df


def test_split_rows_are_written_without_a_sort(spark):
    setting = F.udf(lambda _: TaskContext.get().getLocalProperty(OPEN_WRITERS))
    before = spark.conf.get(OPEN_WRITERS)
    rows = spark.createDataFrame([(1, "ok"), (2, "bad"), (3, "ok")], "id int, reason string").withColumn("writers", setting("reason"))
    stored = store_split(rows, fresh_workspace(spark, "test-split"))
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "ok", "2"), (2, "bad", "2"), (3, "ok", "2")]
    assert spark.conf.get(OPEN_WRITERS) == before


def test_profile_counts_one_column_at_a_time(spark):
    rows = spark.createDataFrame([("a", 1), (" ", None), (None, 1), ("a", 2)], "`x.y` string, n int")
    profile = column_profile(rows, "t")
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in profile.collect()) == [("t", "n", 4, 1, 0, 2), ("t", "x.y", 4, 1, 1, 2)]
    assert [tuple(r) for r in column_profile(rows.limit(0), "t").collect()] == [("t", "x.y", 0, 0, 0, 0), ("t", "n", 0, 0, 0, 0)]


def visits(spark, patients: int):
    """Made-up visits, 400 in all, of so many patients."""
    return spark.range(400).selectExpr(
        "concat('V', id) AS visit_id", f"concat('P', id % {patients}) AS patient_id", "date_add(DATE'2025-01-01', int(id % 90)) AS visit_date",
        "'A' AS diagnosis_code", "cast(1 AS decimal(10,2)) AS total_amount", "TIMESTAMP_NTZ'2025-05-01 00:00:00' AS created_at",
    )


def test_more_visits_make_more_tasks_for_episodes(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    assert episodes_of_care(visits(spark, 100)).rdd.getNumPartitions() == 40


def test_more_rows_make_more_tasks_for_past_marts(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    staged = visits(spark, 100).withColumn("visit_date", F.col("visit_date").cast("string"))
    marts = marts_at(patients_df(spark, GOLDEN_PATIENTS * 10), staged, [datetime(2025, 6, 1), datetime(2030, 1, 1)])
    assert marts.rdd.getNumPartitions() == (400 + 10 * len(GOLDEN_PATIENTS) + 9) // 10


def test_one_patients_rows_are_dealt_out(spark):
    dealt = spread.dealt_in_parts(visits(spark, 1), 40, ["patient_id"], ["visit_id"])
    assert dealt.select(F.spark_partition_id()).distinct().count() > 4


def test_known_patients_are_not_held_by_every_task(spark):
    tagged = tag_visits(visits(spark, 100).withColumn("visit_date", F.lit("2025-01-01")), patients_df(spark, GOLDEN_PATIENTS))
    assert tagged.count() == 400
    assert "BroadcastHashJoin" not in tagged._jdf.queryExecution().executedPlan().toString()
