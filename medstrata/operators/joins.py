"""Join forms that stay balanced when one key holds a large share of rows.

A left outer join cannot split a skewed right-side partition (splitting would
repeat unmatched left rows), so a key that holds a third of the right side
would land in one task. ``left_join_balanced`` expresses the same result as
an inner join, which adaptive execution may split on either side, plus the
left rows whose key has no match, found with an anti join against the
distinct right keys (one row per key after map-side deduplication).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_balanced(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left LEFT JOIN right USING (key)``, in that column order."""
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right, key, "inner").select(*left.columns, *right_cols)
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti").select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
    )
    return matched.unionByName(unmatched)


def mark_known_balanced(df: DataFrame, key: str, known_keys: DataFrame, flag: str = "known") -> DataFrame:
    """``mark_known`` for batch tables, as a semi and an anti join against the keys as stored.

    Without an aggregate above the shuffle, adaptive execution can split a hot key.
    """
    keys = known_keys.select(key)
    known = df.join(keys, key, "left_semi").withColumn(flag, F.lit(True))
    return known.unionByName(df.join(keys, key, "left_anti").withColumn(flag, F.lit(False)))


def mark_known(df: DataFrame, key: str, known_keys: DataFrame, flag: str = "known") -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` equals some value of ``known_keys[key]``.

    ``known_keys`` is reduced to distinct non-NULL keys first, so each row of
    ``df`` meets at most one match and the row count is unchanged.
    """
    keys = known_keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
