"""Routing rows to clean output or quarantine by the first rule they break."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN = "ok"
OUTCOME = "outcome"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
log = logging.getLogger(__name__)


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Reason of the first rule whose condition holds, else 'ok'."""
    expr = F.lit(CLEAN)
    for reason, broken in reversed(rules):
        expr = F.when(F.coalesce(broken, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def split_by_reason(tagged: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a DataFrame tagged with a reason column."""
    return tagged.where(F.col(reason) == CLEAN), tagged.where(F.col(reason) != CLEAN)


def reason_counts(tagged: DataFrame, reason: str = "reason") -> DataFrame:
    return tagged.groupBy(reason).agg(F.count(F.lit(1)).alias("n_rows"))


def store_split(tagged: DataFrame, path: str, reason: str = "reason") -> DataFrame:
    """Write clean and quarantined rows in one pass; returns both, read back.

    Rows land under ``<path>/outcome=clean`` and ``<path>/outcome=quarantine``,
    so each sink is its own folder while the rows are computed once. A task keeps
    the files of both open, as it would otherwise sort its rows by outcome first. The
    counts per reason are logged from the stored rows.
    """
    conf = tagged.sparkSession.conf
    before = conf.get(OPEN_WRITERS)
    outcome = F.when(F.col(reason) == CLEAN, "clean").otherwise("quarantine")
    conf.set(OPEN_WRITERS, 2)
    try:
        tagged.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(path)
    finally:
        conf.set(OPEN_WRITERS, before)
    stored = tagged.sparkSession.read.parquet(path)
    for row in reason_counts(stored, reason).collect():
        log.info("%s: %s rows with reason %s", path, row["n_rows"], row[reason])
    return stored.drop(OUTCOME)
