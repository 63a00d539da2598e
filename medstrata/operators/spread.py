"""Dealing rows out over as many tasks as their number needs.

What a task holds while it groups rows grows with the rows it is given. With these fixed numbers of rows a
larger table has more tasks, not larger ones. A key with very many rows is dealt out in several parts, which are
grouped first and brought together then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task groups, about.
TASK_ROWS = 250_000
#: Parts of one key's rows.
PARTS = 16
PART = "part"


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks the tables' rows need together; for stored tables, counting reads the files' footers only."""
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def dealt_in_parts(rows: DataFrame, tasks: int, keys: list[str], by: list[str]) -> DataFrame:
    """The rows with their key's ``part``, told by the columns ``by``; rows of one key and part are in one task."""
    return rows.withColumn(PART, F.pmod(F.xxhash64(*by), F.lit(PARTS))).repartition(tasks, *keys, PART)
