"""Data tests as DataFrames of violations.

A test passes when its DataFrame is empty; its failure count is the number
of rows. ``unique`` is a grouped count with map-side combine, so a hot value
costs one partial row per task; ``not_null`` is a plain filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """One row per non-NULL value held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL, all columns unchanged."""
    return df.where(F.col(column).isNull())


def failure_count(violations: DataFrame) -> DataFrame:
    """Single-row DataFrame with the number of violations as ``failures``."""
    return violations.select(F.count(F.lit(1)).alias("failures"))
