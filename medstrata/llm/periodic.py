"""Periodic runs of words: stretches that repeat the same few words over and over.

Suffixes are grouped as in the first phase of Baier's suffix sorter (CPM 2016): groups are
taken from the highest down, and each lengthens the common beginning of the suffixes before
its members. What each suffix ends up with is the longest Lyndon word beginning there. Every run has
such a word as its period under one of the two orders of the words (Bannai et al., "The runs
theorem"), so comparing on both sides of these words finds all runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4

Run = tuple[int, int, int]


def lyndon_lengths(ranks: list[int], distinct: int) -> list[int]:
    """Length of the longest Lyndon word beginning at each position; ``ranks`` uses all of 0 to ``distinct`` - 1.

    The positions of groups not yet taken form a linked list, so the nearest earlier
    suffix of a lower group is the neighbour on the left.
    """
    n = len(ranks)
    length, group = [1] * n, list(ranks)
    members: list[list[int]] = [[] for _ in range(distinct)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]  # place n, also reached as -1, is both ends
    lower, higher = list(range(-1, distinct)), [*range(1, distinct + 1), 0]
    higher[distinct - 1] = -1
    del lower[distinct], higher[distinct]
    taken = distinct - 1
    while taken >= 0:
        found: dict[int, int] = {}
        for i in members[taken]:
            if group[i] != taken:
                continue
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            if before >= 0:
                length[before] = i + length[i] - before
                found[before] = found.get(before, 0) + 1
        if len(found) == 1:
            (place,) = found
            moved = {(1, group[place]): [place]} if len(members[group[place]]) > 1 else {}
        else:
            moved = {}
            for place, copies in found.items():
                moved.setdefault((copies, group[place]), []).append(place)
        for copies, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, above = len(members), higher[old]
            members.append(moved[copies, old])
            for place in members[new]:
                group[place] = new
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
        taken = lower[taken]
    return length


def find_runs(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[Run]:
    """(start, length, period) of every maximal run, by start, then period."""
    numbers: dict = {}
    ranks = [numbers.setdefault(word, len(numbers)) for word in words]
    n, distinct, found = len(ranks), len(numbers), set()
    if n < least_words or n - distinct < least_periods - 1:
        return []
    own = np.array(ranks)
    for order in (ranks, [distinct - 1 - rank for rank in ranks]):
        length = np.array(lyndon_lengths(order, distinct))
        again = np.minimum(np.arange(n) + length, n - 1)
        twice = (length[again] == length) | (least_periods < 3)  # three periods hold the word twice
        roots = np.flatnonzero(twice & (own[again] == own) & (again > np.arange(n)))
        reached: dict[int, int] = {}
        for i, period in zip(roots.tolist(), length[roots].tolist()):
            if i + 2 * period <= reached.get(period, 0):
                continue  # lies in the run of this period found last
            end, start = i + period, i
            while end < n and ranks[end] == ranks[end - period]:
                end += 1
            while start and ranks[start - 1] == ranks[start - 1 + period]:
                start -= 1
            reached[period] = end
            if end - start >= max(least_words, least_periods * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without what repeats the first period of a run, joined by spaces."""
    repeats = bytearray(len(words))
    for start, length, period in runs:
        repeats[start + period : start + length] = b"\1" * (length - period)
    return b" ".join(word for word, gone in zip(words, repeats) if not gone)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (array of start, length, period in words) and ``text`` with every run cut to one period.

    Every row gives one row. NULL and empty texts have no runs and become empty.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()  # at space and 0x09 to 0x0D
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(collapse(words, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary())], names=["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text binary"
    found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(convert, schema)
    return found.withColumn("text", F.col("text").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of all runs and of the collapsed text."""

    def stronger_first(a, b):
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return F.when((more > less) | ((more == less) & earlier), -1).otherwise(1)

    found = collapse_runs(docs)
    best = F.get(F.array_sort("runs", stronger_first), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "runs", "text", best.alias("best")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
