"""Exact deduplication against an index of texts already kept.

The index is a minimal perfect hash over the distinct digests of kept texts,
cut into buckets. Each slot holds a full digest, the doc_id that stays and how often the
text occurred. A digest maps to one slot, whose bytes are compared, so
a text that was never seen can't be taken for a repeat; such texts are grouped among
themselves. Only distinct digests are looked up, so copies by the million cost
one lookup per task at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm.rows import documents, restore_id, text_bytes

DIGESTS_PER_BUCKET = 20_000
LEAST_BUCKETS = 32


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text, A-Z lower-cased; NULL counts as empty."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hashlib.sha256((body or b"").lower()).digest() for body in batch["body"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": found})

    return restore_id(text_bytes(docs, "doc_id").mapInPandas(of_batches, "doc_id string, digest binary"), docs)


class PerfectHash:
    """A minimal perfect hash of distinct digests (rows of four 64-bit words).

    On each level a digest takes a place in a bit array; places wanted by one digest
    only are set, and the others try the next level. A digest's slot is the number
    of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, rest = [], keys
        while len(rest):
            size = 2 * len(rest)
            place = self.place(rest, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(alone)
            rest = rest[~alone[place]]
        self.before = np.cumsum([0] + [int(level.sum()) for level in self.levels])
        self.ranks = [np.cumsum(level) - 1 for level in self.levels]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, level % 4] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; keys that no level holds get -1, others unknown get any slot."""
        slots, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, alone in enumerate(self.levels):
            place = self.place(keys[rest], level, len(alone))
            here = alone[place]
            slots[rest[here]] = self.before[level] + self.ranks[level][place[here]]
            rest = rest[~here]
        return slots


def as_words(found: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(found), np.uint64).reshape(-1, 4)


def look_up(kept: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """Groups of one bucket: ``digest``, ``keep_id`` and ``n``, repeats joined with the kept text's group."""
    if not len(kept):
        return new[["digest", "keep_id", "n"]]
    keys = as_words(kept["digest"])
    index = PerfectHash(keys)
    order = np.argsort(index.slots(keys))
    held, winners, sizes = keys[order], kept["keep_id"].to_numpy()[order], kept["n"].to_numpy()[order].copy()
    wanted = as_words(new["digest"])
    slots = index.slots(wanted)
    known = (slots >= 0) & (held[slots] == wanted).all(axis=1)
    sizes[slots[known]] += new["n"].to_numpy()[known]
    stored = pd.DataFrame({"digest": [row.tobytes() for row in held], "keep_id": winners, "n": sizes})
    return pd.concat([stored, new.loc[~known, ["digest", "keep_id", "n"]]])


def groups_of_texts(kept: DataFrame, new: DataFrame) -> DataFrame:
    """``digest``, ``keep_id``, ``n`` per distinct text of both tables of digests.

    A text in ``kept`` stays under its largest doc_id there; a text only in ``new``
    under its largest doc_id in ``new``. Either table may be empty.
    """

    def distinct(rows: DataFrame) -> DataFrame:
        # a new column on each side: when both come from one table, Spark else loses the second one's
        return rows.groupBy(F.col("digest").alias("digest")).agg(F.max("doc_id").cast("string").alias("keep_id"), F.count("*").alias("n"))

    stored, asked = distinct(kept).checkpoint(), distinct(new)
    buckets = max(LEAST_BUCKETS, stored.count() // DIGESTS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")
    both = stored.groupBy(bucket).cogroup(asked.groupBy(bucket))
    groups = both.applyInPandas(look_up, "digest binary, keep_id string, n long")
    return groups.withColumn("keep_id", F.col("keep_id").cast(kept.schema["doc_id"].dataType))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the doc_id that stays for its text, the largest of the group.

    The upper half of the id range is taken as kept already, and the older half is
    checked against it, so the larger id always wins. Rows without a doc_id are
    grouped but never stay before one that has an id.
    """
    return one_of_each_text(documents(spark, folder))


def one_of_each_text(docs: DataFrame) -> DataFrame:
    """Every row with its group's ``keep_id`` and size; exactly one row of each group is ``kept``.

    Where rows are repeated, or none of a text has a doc_id, any one of the equal rows is kept.
    """
    found = digests(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    middle = found.agg((F.min("doc_id") + (F.max("doc_id") - F.min("doc_id")) / 2).cast("long")).first()[0] or 0
    recent = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    groups = groups_of_texts(found.where(recent), found.where(~recent)).checkpoint()
    best = found.join(groups.select("digest", "keep_id"), "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    groups = groups.join(best.groupBy("digest").agg(F.min("row").alias("kept_row")), "digest").checkpoint()
    return found.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), (F.col("row") == F.col("kept_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
