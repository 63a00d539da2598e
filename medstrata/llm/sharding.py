"""Uniform shuffle of rows into shards of exact sizes.

A uniform random permutation cut into shards can be drawn without sorting all
rows in one place. How many rows of each source partition land in each cell
of the output follows a multivariate hypergeometric law; this matrix of
counts is drawn first, from the partitions' row counts alone. Each partition
is then permuted locally and dealt out by its row of the matrix, and each
cell is permuted again after the exchange. A cell is a consecutive run of a
shard's slots, so a shard larger than one task's share spreads over several.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medstrata.llm.rows import documents

#: Aimed rows per source partition and per cell, and the most of either.
ROWS_PER_PART = 20_000
MOST_PARTS = 1024


def draw_hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` balls are good, without replacement.

    Inverts the distribution function over 12 standard deviations around the
    mode (mass beyond is under 1e-30), with probabilities relative to the mode, so
    populations of any size work.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    variance = drawn * (good / total) * (bad / total) * ((total - drawn) / max(1, total - 1))
    reach = int(12 * math.sqrt(variance)) + 12
    first, last = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.cumsum(np.exp(logs - logs[mode - first]))
    return first + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(parts: list[int], cells: list[int], seed: int) -> list[list[int]]:
    """Rows sent from each part to each cell: row sums are ``parts``, column sums ``cells``."""
    rng = np.random.default_rng(seed)
    left, matrix = list(cells), []
    for size in parts:
        others, todo, row = sum(left), size, []
        for k, room in enumerate(left):
            others -= room
            sent = draw_hypergeometric(room, others, todo, rng)
            row.append(sent)
            left[k] -= sent
            todo -= sent
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, key: list[str], shards: int = 24, seed: int = 17) -> DataFrame:
    """All rows with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most, and every assignment of rows to
    shards and slots is equally likely. ``key`` names columns that tell rows
    apart; rows equal in all of them are interchangeable. The same rows, key
    and seed give the same result. An empty table gives no rows. NULLs are values
    like any other, and columns already named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rand = [F.xxhash64(F.lit(seed + i), *(F.col(c) for c in key)) for i in range(3)]
    packed = rows.select(F.struct(*kept).alias("row"), *(r.alias(f"r{i}") for i, r in enumerate(rand)))
    total = rows.count()
    n_parts = min(MOST_PARTS, max(64, total // ROWS_PER_PART))
    packed = packed.withColumn("part", F.pmod("r0", F.lit(n_parts)).cast("int"))
    found = {r["part"]: r["count"] for r in packed.groupBy("part").count().collect()}
    total = sum(found.values())

    per_shard = max(1, min(MOST_PARTS // shards, total // (shards * ROWS_PER_PART)))
    cells, begins, owners = [], [], []
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        for c in range(per_shard):
            begin, end = size * c // per_shard, size * (c + 1) // per_shard
            cells.append(end - begin)
            begins.append(begin)
            owners.append(shard)
    matrix = communication_matrix([found.get(p, 0) for p in range(n_parts)], cells, seed)
    plan = spark.createDataFrame(
        [(p, np.cumsum(row).tolist()) for p, row in enumerate(matrix)], "part int, ends array<bigint>"
    )

    local = Window.partitionBy("part").orderBy("r1", "r2", "r0")
    dealt = (
        packed.withColumn("place", F.row_number().over(local))
        .join(F.broadcast(plan), "part")  # at most MOST_PARTS rows of as many counts
        .withColumn("cell", F.size(F.filter("ends", lambda end: end < F.col("place"))))
        .select("row", "cell", "r0", "r1", "r2")
    )
    again = Window.partitionBy("cell").orderBy("r2", "r1", "r0")
    at = F.col("cell") + 1
    return dealt.withColumn("nth", F.row_number().over(again)).select(
        "row.*",
        F.element_at(F.lit(owners), at).cast("int").alias("shard"),
        (F.element_at(F.lit(begins), at).cast("long") + F.col("nth") - 1).alias("slot"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    docs = documents(spark, folder)
    text = F.coalesce("text", F.lit(""))
    light = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = shuffle_into_shards(light, ["doc_id", "text_crc32", "size"])
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
