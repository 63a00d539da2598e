"""Removing passages of 200 bytes that occur more than once, by sparse suffix sorting.

Sorting every suffix of a corpus would move each byte hundreds of times.
Instead each window of 200 bytes names one suffix inside it, the one whose next
bytes hash lowest; equal windows name the same one. These suffixes, about one in 70 bytes, are
sorted in a distributed merge sort:

1. Suffixes whose first bytes occur once in the corpus can't be in a repeat
   and are dropped. Those whose whole surroundings recur are repeats.
2. The others are sorted in runs, front-coded and exchanged by key range. A
   loser tree merges the runs, and neighbours sharing their beginning form groups.
3. Within a group, the windows around each suffix are compared.

Equal rows are settled where they arise: a task sends two of them at most, and the
others are known to be repeats. A beginning with very many different surroundings isn't gathered
in one group: its windows are spread by their own hashes.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm.lcp_merge import front_code, merge_runs
from medstrata.llm.rows import documents, restore_id, text_bytes

PASSAGE = 200
#: A window names one of its first CHOICE positions, by the hash of GRAM bytes there.
CHOICE, GRAM = 144, 16
#: Bytes that suffixes named by equal windows share at least, and the surroundings of a suffix.
PREFIX = PASSAGE - CHOICE
BEFORE = CHOICE - 1
BLOCK_BYTES = 10_000_000
LEAST_BLOCKS = 24
_PIECE = 1 << 20

#: Different surroundings of one beginning that are compared in one group, at most.
MOST_AROUND = 10_000

#: Bits of a flag: the suffix lies in a repeat; it is sent to be compared; its windows are spread.
REPEATED, SENT, SPREAD = 1, 2, 4
_NAMED = np.dtype([("key", "<i8"), ("at", "<i4"), ("start", "<u8"), ("around", "<u8")])
_FLAG = np.dtype([("key", "<i8"), ("at", "<i4"), ("kind", "u1")])
_BASE = 0x9E3779B97F4A7C15
_UP = np.full(_PIECE + BEFORE + PASSAGE + CHOICE, _BASE, np.uint64)
_DOWN = np.full(len(_UP), pow(_BASE, -1, 1 << 64), np.uint64)
for _table in (_UP, _DOWN):
    _table[0] = 1
    np.multiply.accumulate(_table, out=_table)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def named_suffixes(body: bytes) -> tuple[np.ndarray, ...]:
    """Suffixes that windows of a text name: position, first and last window, hashes of start and surroundings.

    Long texts are read in overlapping pieces. Windows on both sides of a border may name
    one suffix, which is returned once, with all its windows.
    """
    found = []
    windows = len(body) - PASSAGE + 1
    for first in range(0, windows, _PIECE):
        last = min(first + _PIECE, windows)
        low = max(0, first - BEFORE)
        piece = np.frombuffer(body, np.uint8, min(len(body), last + PASSAGE + CHOICE) - low, low)
        sums = np.concatenate(([np.uint64(0)], np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _UP[: len(piece)])))

        def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((sums[end] - sums[begin]) * _DOWN[begin] + (end - begin).astype(np.uint64))

        n = last - first
        grams = np.arange(first - low, first - low + n + CHOICE - 1)
        order = (hashed(grams, grams + GRAM) & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        padded = np.full(-(-len(order) // CHOICE) * CHOICE, np.uint64(2**64 - 1))
        padded[: len(order)] = order
        rows = padded.reshape(-1, CHOICE)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        choice = np.minimum(back[:n], ahead[CHOICE - 1 : CHOICE - 1 + n]) & np.uint64(0xFFFFFF)
        begins = np.flatnonzero(np.concatenate(([True], choice[1:] != choice[:-1])))
        ends = np.concatenate((begins[1:], [n])) - 1
        at = choice[begins].astype(np.int64) + first - low
        whole = len(body) - low
        around = hashed(np.maximum(at - BEFORE, 0), np.minimum(at + PASSAGE, min(whole, len(piece))))
        around = mix(around + np.minimum(at + low, BEFORE).astype(np.uint64))
        found.append((at + low, begins + first, ends + first, hashed(at, at + PREFIX), around))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    at, begins, ends, start, around = (np.concatenate(columns) for columns in zip(*found))
    new = np.concatenate(([True], at[1:] != at[:-1]))
    final = np.concatenate((new[1:], [True]))
    return at[new], begins[new], ends[final], start[new], around[new]


def part_of(starts: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of the key order, which begins with the hash of a suffix's first bytes."""
    return ((starts >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)


def by_part(rows: np.ndarray, where: np.ndarray, parts: int) -> list[np.ndarray]:
    order = np.argsort(where, kind="stable")
    return np.split(rows[order], np.searchsorted(where[order], np.arange(1, parts)))


def settle_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two of each set of equal suffixes, in key order, and flags that call the others repeated."""
    rows = rows[np.lexsort((rows["around"], rows["start"]))]
    same = np.concatenate(([False], (rows["start"][1:] == rows["start"][:-1]) & (rows["around"][1:] == rows["around"][:-1])))[: len(rows)]
    third = same & np.concatenate(([False], same))[: len(rows)]
    return rows[~third], flags_for(rows[third], REPEATED)


def flags_for(rows: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
    flags = np.zeros(len(rows), _FLAG)
    flags["key"], flags["at"], flags["kind"] = rows["key"], rows["at"], kind
    return flags


def judge(rows: np.ndarray, most_around: int = MOST_AROUND) -> np.ndarray:
    """Flags of the suffixes that occur again or may do so; ``rows`` holds all with the same beginnings."""
    rows = rows[np.lexsort((rows["around"], rows["start"]))]
    new_start = np.concatenate(([True], rows["start"][1:] != rows["start"][:-1]))[: len(rows)]
    new_around = new_start | np.concatenate(([True], rows["around"][1:] != rows["around"][:-1]))[: len(rows)]
    group, ring = np.cumsum(new_start) - 1, np.cumsum(new_around) - 1
    copies, kinds = np.bincount(ring)[ring], np.bincount(group[new_around], minlength=len(new_start))[group]
    sent = new_around & (kinds > 1)
    flags = flags_for(rows, REPEATED * (copies > 1) + SENT * sent + SPREAD * (sent & (kinds > most_around)))
    return flags[flags["kind"] > 0]


def joined(blobs: pd.Series, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(b, kind) for b in blobs if b is not None)])


def flag_repeats(texts: DataFrame, blocks: int, parts: int, most_around: int) -> DataFrame:
    """Per block of texts: suffixes that may or must lie in a repeat."""

    def name(batches):
        for batch in batches:
            rows = []
            for key, body in zip(batch["key"], batch["body"]):
                at, _, _, start, around = named_suffixes(body or b"")
                named = np.empty(len(at), _NAMED)
                named["key"], named["at"], named["start"], named["around"] = key, at, start, around
                rows.append(named)
            rows, settled = settle_copies(np.concatenate([np.zeros(0, _NAMED), *rows]))
            split = by_part(rows, part_of(rows["start"], parts), parts)
            known = by_part(settled, settled["key"] % parts, parts)
            yield pd.DataFrame({"part": range(parts), "named": [s.tobytes() for s in split], "settled": [s.tobytes() for s in known]})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        flags = np.concatenate([judge(joined(part["named"], _NAMED), most_around), joined(part["settled"], _FLAG)])
        split = by_part(flags, flags["key"] % blocks, blocks)
        return pd.DataFrame([(b, s.tobytes()) for b, s in enumerate(split) if len(s)], columns=["block", "flags"])

    named = texts.select("key", "body").mapInPandas(name, "part int, named binary, settled binary")
    return named.groupBy("part").applyInPandas(compare, "block int, flags binary")


def flagged(texts: pd.DataFrame, flags: pd.DataFrame, column: str, kind: np.dtype) -> dict[int, np.ndarray]:
    """The block's flags by text key."""
    rows = joined(flags[column], kind)
    rows = rows[np.lexsort((rows["at"], rows["key"]))]
    edges = np.flatnonzero(np.concatenate(([True], rows["key"][1:] != rows["key"][:-1])))[: len(rows)]
    return {int(part["key"][0]): part for part in np.split(rows, edges[1:])} if len(rows) else {}


def sorted_runs(texts: pd.DataFrame, flags: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Per key range, a front-coded run of the block's undecided suffixes, and windows that are spread."""
    entries, spread, known, done = [], [np.zeros(0, _NAMED)], flagged(texts, flags, "flags", _FLAG), set()
    for key, body in zip(texts["key"], texts["body"]):
        asked = known.get(key)
        if asked is None or key in done:
            continue
        done.add(key)
        many = asked["at"][asked["kind"] & SPREAD > 0]
        asked = asked["at"][asked["kind"] & SENT > 0]
        at, first, last, start, _ = named_suffixes(body)
        many = np.isin(at, many)
        spread.extend(own_windows(body, key, int(first[i]), int(last[i])) for i in np.flatnonzero(many))
        for i in np.flatnonzero(np.isin(at, asked) & ~many).tolist():
            p = int(at[i])
            sort_key = int(start[i]).to_bytes(8, "big") + body[p : p + PASSAGE]
            entries.append((sort_key, body[max(0, p - BEFORE) : p], key, p, p - int(last[i]), p - int(first[i])))
    entries.sort()
    where = part_of(np.array([int.from_bytes(e[0][:8], "big") for e in entries], np.uint64), parts)
    rows = []
    for part in np.unique(where).tolist():
        run = entries[slice(*np.searchsorted(where, [part, part + 1]))]
        rows.append((part, pickle.dumps((front_code([e[0] for e in run]), [e[1:] for e in run])), None, None))
    windows, settled = settle_copies(np.concatenate(spread))
    split, sure = by_part(windows, part_of(windows["start"], parts), parts), by_part(settled, settled["key"] % parts, parts)
    rows.extend((p, None, w.tobytes(), s.tobytes()) for p, (w, s) in enumerate(zip(split, sure)) if len(w) or len(s))
    return pd.DataFrame(rows, columns=["part", "run", "windows", "settled"])


def own_windows(body: bytes, key: int, first: int, last: int) -> np.ndarray:
    """The windows that begin at ``first`` to ``last``, each under the hash of its bytes."""
    text = np.frombuffer(body, np.uint8, last + PASSAGE - first, first).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(text * _UP[: len(text)])))
    rows = np.zeros(last - first + 1, _NAMED)
    rows["key"], rows["at"] = key, np.arange(first, last + 1)
    rows["start"] = mix((sums[PASSAGE:] - sums[:-PASSAGE]) * _DOWN[: len(rows)])
    return rows


_ANSWER = np.dtype([("key", "<i8"), ("at", "<i4"), ("again", "u1", (CHOICE // 8,))])


def merged_groups(part: pd.DataFrame, blocks: int) -> pd.DataFrame:
    """For each suffix of a key range, which windows around it occur again: bit a is the one a bytes before it."""
    runs = [pickle.loads(run) for run in part["run"] if run is not None]
    answers, group, groups = [], [], 0
    for run, place, shared, text in merge_runs([r[0] for r in runs]):
        if shared < 8 + PREFIX and group:
            groups += 1
            if len(group) >= 2000:
                answers.append(compare_windows(group))
                group = []
        group.append((groups, text[8:], *runs[run][1][place]))
    if group:
        answers.append(compare_windows(group))
    again = np.concatenate([judge(joined(part["windows"], _NAMED)), joined(part["settled"], _FLAG)])
    windows = np.zeros(len(again), _ANSWER)
    windows["key"], windows["at"], windows["again"][:, 0] = again["key"], again["at"], 1
    rows = np.concatenate([windows, *answers])
    split = by_part(rows, rows["key"] % blocks, blocks)
    return pd.DataFrame([(b, s.tobytes()) for b, s in enumerate(split) if len(s)], columns=["block", "answers"])


def compare_windows(entries: list[tuple]) -> np.ndarray:
    """Marks windows that two suffixes of one group share."""
    ring = b"".join(before.rjust(BEFORE, b"\0") + text.ljust(PASSAGE, b"\0") for _, text, before, *_ in entries)
    ring = np.frombuffer(ring, np.uint8).reshape(len(entries), -1).astype(np.uint64) + np.uint64(1)
    sums = np.zeros((len(entries), ring.shape[1] + 1), np.uint64)
    np.cumsum(ring * _UP[: ring.shape[1]], axis=1, out=sums[:, 1:])
    begins = BEFORE - np.arange(CHOICE)
    hashes = (sums[:, begins + PASSAGE] - sums[:, begins]) * _DOWN[begins]
    group = np.array([e[0] for e in entries], np.uint64)[:, None]
    hashes = mix(hashes) ^ mix(group * np.uint64(CHOICE) + np.arange(CHOICE, dtype=np.uint64))
    nearest, farthest = (np.array([e[i] for e in entries])[:, None] for i in (5, 6))
    own = (np.arange(CHOICE) >= nearest) & (np.arange(CHOICE) <= farthest)
    _, place, counts = np.unique(hashes[own], return_inverse=True, return_counts=True)
    again = np.zeros(own.shape, bool)
    again[own] = counts[place] > 1
    rows = np.zeros(len(entries), _ANSWER)
    rows["key"], rows["at"] = [e[3] for e in entries], [e[4] for e in entries]
    rows["again"] = np.packbits(again, axis=1, bitorder="little")
    return rows


def repeated_bytes(body: bytes, flags: np.ndarray | None, answers: np.ndarray | None) -> np.ndarray:
    """Begins and ends of the runs of bytes that repeated windows cover."""
    if flags is None:
        return np.zeros((0, 2), np.int64)
    at, first, last, _, _ = named_suffixes(body)
    edges = np.zeros(len(body) + 1, np.int32)
    sure = np.isin(at, flags["at"][flags["kind"] & REPEATED > 0])
    np.add.at(edges, first[sure], 1)
    np.add.at(edges, last[sure] + PASSAGE, -1)
    if answers is not None:
        row, before = np.nonzero(np.unpackbits(answers["again"], axis=1, bitorder="little"))
        starts = answers["at"][row] - before
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + PASSAGE, -1)
    inside = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def repeated_passages(docs: DataFrame, most_around: int = MOST_AROUND) -> DataFrame:
    """Every document with ``spans``, the byte ranges (begin, end) that 200-byte repeats cover, and what is left.

    A string counts as repeated if it starts at any other place, in the same
    text included; matches never cross texts. Columns: doc_id, n_bytes, spans (array of
    begin and end), kept (the remaining bytes). NULL texts count as empty; texts under
    200 bytes have no spans. ``most_around`` bounds the groups compared in one place, not the result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = parts = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    texts = text_bytes(docs, "doc_id").withColumn("key", F.xxhash64("doc_id", "body"))
    texts = texts.withColumn("block", F.pmod("key", F.lit(blocks)).cast("int"))
    flags = flag_repeats(texts, blocks, parts, most_around).checkpoint()

    def send(block: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        return sorted_runs(block, marks, parts)

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        return merged_groups(part, blocks)

    def remove(block: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        known = flagged(block, marks[marks["flags"].notna()], "flags", _FLAG)
        answers = flagged(block, marks[marks["answers"].notna()], "answers", _ANSWER)
        rows = []
        for doc_id, key, body in zip(block["doc_id"], block["key"], block["body"]):
            body = body or b""
            spans = repeated_bytes(body, known.get(key), answers.get(key)).tolist()
            edges = [0, *(edge for span in spans for edge in span), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc_id, len(body), spans, kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    runs = texts.groupBy("block").cogroup(flags.groupBy("block")).applyInPandas(send, "part int, run binary, windows binary, settled binary")
    answers = runs.groupBy("part").applyInPandas(merge, "block int, answers binary").checkpoint()
    marks = flags.withColumn("answers", F.lit(None).cast("binary")).unionByName(answers.withColumn("flags", F.lit(None).cast("binary")))
    schema = "doc_id string, n_bytes long, spans array<array<long>>, kept binary"
    return restore_id(texts.groupBy("block").cogroup(marks.groupBy("block")).applyInPandas(remove, schema), docs)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 200-byte passages takes from each document."""
    found = repeated_passages(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
