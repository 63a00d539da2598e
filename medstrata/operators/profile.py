"""Load-health profile of table columns: NULL, blank and distinct counts.

Each column's values are counted first, with map-side partial aggregation, and the
profile follows from these counts. A scan of one column reads only that column, and
a task holds the different values of one column at a time. The distinct counts
are exact, and values keep their own types and are never turned into text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_null, n_blank, n_distinct) per column."""
    return reduce(DataFrame.unionByName, (_profile(df, table_name, field) for field in df.schema.fields))


def _profile(df: DataFrame, table_name: str, field: StructField) -> DataFrame:
    value = F.col("value")
    blank = F.trim(value) == "" if isinstance(field.dataType, StringType) else F.lit(False)

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        rows(F.lit(True)).alias("n_rows"), rows(value.isNull()).alias("n_null"), rows(blank).alias("n_blank"),
        F.count(value).alias("n_distinct"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "n_rows", "n_null", "n_blank", "n_distinct")
