"""Whether the values of pending batches are distributed like those already loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medstrata.functions.dates import strict_date
from medstrata.plans.batches import typed_visit_batch

#: Distance that two samples of one distribution exceed once in a thousand times, before scaling by their sizes.
DRIFT_LIMIT = 1.95


def _value(name: str, text: Column | None = None, number: Column | None = None) -> Column:
    """A value of a checked column, ordered by its number or else its text; NULL comes first."""
    return F.struct(
        F.lit(name).alias("column_name"), (F.lit(None) if number is None else number).cast("decimal(12,2)").alias("number"),
        (F.lit(None) if text is None else text).cast("string").alias("text"),
    )


def _patient_values() -> Column:
    return F.array(_value("gender", text=F.col("gender")), _value("birth_date", number=F.unix_date(strict_date("dob"))))


def _visit_values() -> Column:
    return F.array(_value("diagnosis_code", text=F.col("diagnosis_code")), _value("total_amount", number=F.col("total_amount")))


def load_drift(raw_patients: DataFrame, raw_visits: DataFrame, patient_inserts: DataFrame, visit_inserts: DataFrame) -> DataFrame:
    """Per batch and checked column: the largest difference between its cumulative distribution and the raw table's.

    ``drifted`` says whether that is more than chance explains for tables of these sizes. Both are
    NULL while the raw table is empty.
    """
    sides = [
        (raw_patients, _patient_values(), True), (raw_visits, _visit_values(), True),
        (patient_inserts, _patient_values(), False), (typed_visit_batch(visit_inserts), _visit_values(), False),
    ]
    values = None
    for rows, checked, loaded in sides:
        batch = F.lit(None).cast("bigint") if loaded else F.col("batch_id")
        side = rows.select(batch.alias("batch_id"), F.lit(loaded).alias("loaded"), F.inline(checked))
        values = side if values is None else values.union(side)
    return largest_differences(values)


def largest_differences(values: DataFrame) -> DataFrame:
    """Distance of each batch to the loaded rows, from ``batch_id, loaded, column_name, number, text``.

    Equal values are counted together and laid out in order over the tasks. Running totals
    within a task start from the totals of the tasks before it, so no task holds a whole column.
    """
    value = ["column_name", "number", "text"]
    counts = values.groupBy("batch_id", "loaded", *value).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.repartitionByRange(*value).withColumn("part", F.spark_partition_id()).checkpoint()
    n_loaded = F.sum(F.when(F.col("loaded"), F.col("n")).otherwise(0))

    earlier_loaded = Window.partitionBy("column_name").orderBy("part")
    loaded_parts = placed.groupBy("part", "column_name").agg(n_loaded.alias("here")).select(
        "part", "column_name", (F.sum("here").over(earlier_loaded) - F.col("here")).alias("loaded_before"),
        F.sum("here").over(Window.partitionBy("column_name")).alias("loaded_rows"),
    )
    earlier = Window.partitionBy("batch_id", "column_name").orderBy("part")
    batch_parts = placed.where("not loaded").groupBy("part", "batch_id", "column_name").agg(F.sum("n").alias("here")).select(
        "part", "batch_id", "column_name", (F.sum("here").over(earlier) - F.col("here")).alias("batch_before"),
        F.sum("here").over(Window.partitionBy("batch_id", "column_name")).alias("batch_rows"),
    )
    in_order = Window.partitionBy("part", "column_name").orderBy("number", "text")
    same_value = Window.partitionBy("part", "column_name", "number", "text")
    in_batch = Window.partitionBy("part", "column_name", "batch_id", "loaded").orderBy("number", "text")
    running = placed.select(
        "*", n_loaded.over(in_order).alias("loaded_up_to"), n_loaded.over(same_value).alias("loaded_same"), F.sum("n").over(in_batch).alias("batch_up_to")
    ).where("not loaded").join(loaded_parts, ["part", "column_name"]).join(batch_parts, ["part", "batch_id", "column_name"])

    of_batch = F.col("batch_before") + F.col("batch_up_to")
    of_loaded = F.col("loaded_before") + F.col("loaded_up_to")
    m = F.nullif("loaded_rows", F.lit(0))
    at_value = F.abs(of_batch / F.col("batch_rows") - of_loaded / m)
    below_value = F.abs((of_batch - F.col("n")) / F.col("batch_rows") - (of_loaded - F.col("loaded_same")) / m)
    by_chance = DRIFT_LIMIT * F.sqrt(1 / F.col("batch_rows") + 1 / F.nullif("loaded_rows", F.lit(0)))
    found = running.withColumn("difference", F.greatest(at_value, below_value)).groupBy("batch_id", "column_name", "batch_rows", "loaded_rows")
    return found.agg(F.max("difference").alias("distance")).select(
        "batch_id", "column_name", "batch_rows", "distance", (F.col("distance") > by_chance).alias("drifted")
    )
