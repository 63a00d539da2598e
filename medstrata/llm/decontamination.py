"""Finding benchmark items inside documents with SimHash windows.

A window as long as the item slides over every document, word by word. Window and
item fingerprints are compared through a multi-index: the 64 bits are cut
into four blocks, and fingerprints within the radius differ by at most a quarter of it
in some block, so looking up each block among the near values of the items' blocks
misses none. Candidates count only if their weighted shingle
similarity (a shingle weighs as often as it occurs) is high enough.

Fingerprints of windows come from running sums of the shingles' bits. A window
that shares no shingle with any item has similarity 0, so only stretches of text
around shared shingles are fingerprinted; this loses nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm.rows import documents, drop_rows, restore_id, text_bytes
from medstrata.sources.files import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 4
#: Items compared in one pass over the documents; larger benchmarks take several.
ITEMS_AT_ONCE = 10_000
WINDOWS_AT_ONCE = 1 << 14
WORDS_AT_ONCE = 1 << 18

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def word_hashes(body: bytes | None) -> np.ndarray:
    """A hash per word, without case and punctuation."""
    words = (body or b"").translate(_LOWER, _MARKS).split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash per five consecutive words; fewer words make one shingle."""
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for i, odd in enumerate(_ODD[: len(words)]):
        mixed += words[i : i + n] * odd
    for shift, odd in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(odd)
    return mixed ^ (mixed >> np.uint64(31))


def bit_rows(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(hashes: np.ndarray) -> np.ndarray:
    return pack(bit_rows(hashes).sum(axis=0, dtype=np.int64)[None, :] * 2 > len(hashes))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    one, other = Counter(a.tolist()), Counter(b.tolist())
    return (one & other).total() / (one | other).total()


class Items:
    """The items of one length in shingles, with a lookup of near values for each block of bits."""

    def __init__(self, ids: list, hashes: list[np.ndarray]):
        self.ids, self.hashes = ids, hashes
        self.prints = np.concatenate([simhash(h) for h in hashes])
        width = 64 // BLOCKS
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(width), n)]
        self.near = np.zeros((BLOCKS, 1 << width), bool)
        for block, values in enumerate(self.prints.view(np.uint16).reshape(-1, BLOCKS).T):
            self.near[block, (values[:, None] ^ np.array(flips, np.uint16)).ravel()] = True

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (window, item) of all fingerprints within the radius."""
        parts = prints.view(np.uint16).reshape(-1, BLOCKS)
        hit = self.near[0][parts[:, 0]]
        for block in range(1, BLOCKS):
            hit |= self.near[block][parts[:, block]]
        at = np.flatnonzero(hit)
        window, item = np.nonzero(np.bitwise_count(prints[at, None] ^ self.prints) <= RADIUS)
        return at[window], item


def index_items(items: list[tuple[object, bytes | None]]) -> dict[int, Items]:
    """Items by their number of shingles; items without words can't be found and are left out."""
    sized: dict[int, list] = {}
    for item_id, body in items:
        words = word_hashes(body)
        if len(words):
            hashes = shingle_hashes(words)
            sized.setdefault(len(hashes), []).append((item_id, hashes))
    return {n: Items([i for i, _ in found], [h for _, h in found]) for n, found in sized.items()}


def stretches(hashes: np.ndarray, wanted: np.ndarray, reach: int) -> np.ndarray:
    """Positions less than ``reach`` away from a hash that is among the sorted ``wanted``."""
    maybe = np.zeros(1 << 22, bool)
    low = np.uint64(len(maybe) - 1)
    maybe[wanted & low] = True
    hits = np.flatnonzero(maybe[hashes & low])
    at = np.minimum(np.searchsorted(wanted, hashes[hits]), len(wanted) - 1)
    hits = hits[wanted[at] == hashes[hits]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, np.maximum(hits - reach + 1, 0), 1)
    np.add.at(edges, np.minimum(hits + reach, len(hashes)), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def search(bodies: list[bytes | None], index: dict[int, Items]) -> dict[tuple[int, object], tuple]:
    """Best match by (text's position, item id): similarity, differing bits, first word, words."""
    words = [word_hashes(b) for b in bodies]
    best: dict[tuple[int, object], tuple] = {}

    def verify(text: int, first: int, hashes: np.ndarray, prints: np.uint64, items: Items, item: int) -> None:
        sure = similarity(hashes, items.hashes[item])
        key = (text, items.ids[item])
        if sure >= SIMILARITY and sure > best.get(key, (0.0,))[0]:
            bits = int(np.bitwise_count(prints ^ items.prints[item]))
            best[key] = (sure, bits, first, min(len(words[text]), len(hashes) + SHINGLE_WORDS - 1))

    longest = max(index, default=0)
    for text, own in enumerate(words):  # texts shorter than an item are one window
        if 0 < len(own) < longest + SHINGLE_WORDS - 1:
            hashes = shingle_hashes(own)
            prints = simhash(hashes)
            for n, items in index.items():
                if SIMILARITY * n <= len(hashes) < n or len(own) < SHINGLE_WORDS and n == 1:
                    for _, item in zip(*items.candidates(prints)):
                        verify(text, 0, hashes, prints[0], items, item)

    long = [i for i, own in enumerate(words) if len(own) >= SHINGLE_WORDS]
    if not long or not index:
        return best
    lengths = np.array([len(words[i]) for i in long])
    begins = np.cumsum(lengths) - lengths
    every = shingle_hashes(np.concatenate([words[i] for i in long]))
    place = stretches(every, np.unique(np.concatenate([h for items in index.values() for h in items.hashes])), longest)
    owner = np.searchsorted(begins, place, side="right") - 1
    hashes = every[place]
    count = np.uint8 if longest < 256 else np.int32
    for at in range(0, len(hashes), WINDOWS_AT_ONCE):
        bits = bit_rows(hashes[at : at + WINDOWS_AT_ONCE + longest])
        sums = np.zeros((len(bits) + 1, 64), count)
        np.cumsum(bits, axis=0, dtype=count, out=sums[1:])  # wraps around; differences are right
        for n, items in index.items():
            many = min(WINDOWS_AT_ONCE, len(bits) - n + 1)
            if many <= 0:
                continue
            prints = pack(sums[n : n + many] - sums[:many] > n // 2)
            for window, item in zip(*items.candidates(prints)):
                first = at + int(window)
                own, begin = int(owner[first]), int(place[first])
                end = begin + n + SHINGLE_WORDS - 1
                if place[first + n - 1] == begin + n - 1 and end <= begins[own] + lengths[own]:
                    verify(long[own], begin - int(begins[own]), hashes[first : first + n], prints[window], items, item)
    return best


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which items occur in which documents: the best passage of each pair.

    Columns: ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the
    passage, ``similarity`` (0.8 or more) and ``differing_bits``. Documents without
    any item have no row. NULL and empty texts, of documents or items, match nothing;
    items of under five words match only documents that consist of them.
    """
    spark = docs.sparkSession
    schema = "doc_id string, item_id string, first_word long, n_words int, similarity double, differing_bits int"
    passes = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for k in range(passes):
        items = [tuple(r) for r in text_bytes(benchmark.where(part == k), "item_id").collect()]
        index = spark.sparkContext.broadcast(index_items([(i, b and bytes(b)) for i, b in items]))

        def of_batches(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part in by_size(batch):
                    hits = search(part["body"].tolist(), index.value)
                    ids = part["doc_id"].tolist()
                    rows = [(ids[t], item, first, n, sure, bits) for (t, item), (sure, bits, first, n) in hits.items()]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "n_words", "similarity", "differing_bits"])

        hits = text_bytes(docs, "doc_id").mapInPandas(of_batches, schema)
        found = hits if found is None else found.union(hits)
    return restore_id(restore_id(found, docs), benchmark, "item_id")


def by_size(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of rows with about as many words together as are searched at once."""
    sizes = batch["body"].str.len().fillna(0).to_numpy() // 6
    run = (np.cumsum(sizes) // WORDS_AT_ONCE).astype(int)
    for _, part in batch.groupby(run, sort=False):
        yield part


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs."""
    return drop_rows(docs, lambda texts: find_items(texts, benchmark))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place of its best match."""
    return find_items(documents(spark, folder), read_table(spark, folder, "benchmark"))
