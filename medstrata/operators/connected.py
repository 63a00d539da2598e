"""Which keys belong together when they share groups, directly or through other keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_keys(members: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key it is connected to, from rows of ``key`` and ``group``.

    Only keys that share a group with another one are returned; any other key stands alone.
    Each round gives every key the smallest root known in its groups and then that root's own
    root, which shortens chains as they grow. Rounds go on until no root changes.
    """
    members = members.distinct()
    shared = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = members.join(shared, "group", "left_semi").checkpoint()
    roots = members.select("key", F.col("key").alias("root")).distinct()
    while True:
        smallest = members.join(roots, "key").groupBy("group").agg(F.min("root").alias("root"))
        nearer = members.join(smallest, "group").groupBy("key").agg(F.min("root").alias("near")).checkpoint()
        onward = nearer.select(F.col("key").alias("near"), F.col("near").alias("far"))
        moved = nearer.join(onward, "near").join(roots, "key").select("key", F.col("far").alias("root"), (F.col("far") < F.col("root")).alias("changed")).checkpoint()
        roots = moved.select("key", "root")
        if moved.where("changed").isEmpty():
            return roots
