"""SimHash near-duplicates: bit-sliced comparison and connected components.

Every text gets a 64-bit fingerprint, and fingerprints that differ in few bits
are linked. Two fingerprints within ``max_bits`` of each other agree on whole
blocks of bits, so each is filed under every such choice of blocks and compared only
within its bucket. There the fingerprints are stored as vertical bit planes:
one word operation compares a bit of 64 targets at once, carry-save counters
add the differences, and queries are abandoned once all their targets are
beyond the radius. Buckets give a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm.rows import documents, restore_id, row_key, text_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Buckets are packed to about this many fingerprints before they are compared.
PACK_ROWS = 512
#: A bucket larger than this is compared in tiles of this size by separate tasks.
TILE_ROWS = 4096
#: Finer buckets are chosen until a fingerprint meets fewer others than this.
MOST_MET = 20_000
_EVERY_BIT = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(body: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: the bits set in over half of their XXH64 values.

    A-Z are lower-cased; shingles are joined by a space and count as often as they
    occur. Fewer words than a shingle hash as one; no words give 0.
    """
    found = (body or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(found) - words)
    spans = map(slice, starts[: last + 1].tolist(), ends[min(words, len(found)) - 1 :].tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42))
    hashes = np.fromiter(hashes, np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (64 bits in a long) of every text."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(b, words) for b in batch["body"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps})

    return restore_id(text_bytes(docs, "doc_id").mapInPandas(of_batches, "doc_id string, fp long"), docs)


def block_keys(distinct: int, max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree on all bits of one mask at least.

    64 bits in max_bits + k blocks: k blocks are free of differences. The smallest k is
    taken with which a fingerprint meets few enough others.
    """
    for k in range(1, 5):
        n = max_bits + k
        edges = [64 * i // n for i in range(n + 1)]
        blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(blocks, k)]
        if len(masks) * distinct / 2 ** (64 * k / n) < MOST_MET:
            break
    return masks


def close_pairs(queries: np.ndarray, targets: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[int, np.ndarray]]:
    """For each query with targets within ``max_bits``: its index and theirs.

    ``same``: both are one array, and a query meets only the targets before it.
    """
    n, words = len(targets), -(-len(targets) // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:n] = targets
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)  # 64 x words
    digits = max_bits.bit_length()
    step = max(1, (1 << 15) // words)
    for at in range(0, len(queries), step):
        live = np.arange(at, min(at + step, len(queries)))
        valid = np.arange(words * 64) < (live[:, None] if same else n)
        over = ~np.packbits(valid, axis=1, bitorder="little").view(np.uint64)
        counts = [np.zeros_like(over) for _ in range(digits)]
        for bit in range(64):
            query_bit = (queries[live] >> np.uint64(bit) & np.uint64(1)) * _EVERY_BIT
            carry = planes[bit] ^ query_bit[:, None]
            for count in counts:  # carry-save addition of one bit to 64 counters a word
                carry, _ = count & carry, np.bitwise_xor(count, carry, out=count)
            over |= carry
            if bit >= 15 and bit % 8 == 7:
                keep = (over | beyond(counts, max_bits)) != _EVERY_BIT
                keep = keep.any(axis=1)
                if not keep.all():
                    live, over, counts = live[keep], over[keep], [c[keep] for c in counts]
                if not len(live):
                    break
        if len(live):
            near = ~(over | beyond(counts, max_bits))
            for i, row in zip(live.tolist(), near):
                hits = np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))
                if len(hits):
                    yield i, hits


def beyond(counts: list[np.ndarray], limit: int) -> np.ndarray:
    """Bit set of the counters that are greater than ``limit``."""
    more, equal = np.zeros_like(counts[0]), np.full_like(counts[0], _EVERY_BIT)
    for digit in reversed(range(len(counts))):
        if limit >> digit & 1:
            equal &= counts[digit]
        else:
            more |= equal & counts[digit]
            equal &= ~counts[digit]
    return more


def forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that join what is connected among these fingerprints, and no more."""
    label, links = np.arange(len(fps)), []
    for i, hits in close_pairs(fps, fps, max_bits, True):
        others = np.unique(label[hits[label[hits] != label[i]]])
        if len(others):
            for other in others.tolist():
                links.append((i, int(hits[label[hits] == other][0])))
            label[np.isin(label, others)] = label[i]
    return links


def links(nodes: DataFrame, max_bits: int, distinct: int) -> DataFrame:
    """Pairs ``u``, ``v`` of node ids that connect all fingerprints within ``max_bits`` of each other."""
    masks = block_keys(distinct, max_bits)
    filed = nodes.select(
        "node", "fp",
        F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("part")) for i, m in enumerate(masks)))).alias("key"),
    ).select("node", "fp", F.xxhash64("key.mask", "key.part").alias("bucket"))
    sizes = filed.groupBy("bucket").count().where(F.col("count") > TILE_ROWS)
    large = sizes.select("bucket", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles")).checkpoint()
    # every tile of a large bucket meets every other and itself in one group
    tile = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    other = F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1)))
    met = (
        filed.join(large, "bucket", "left").withColumn("tile", F.coalesce(tile, F.lit(0))).withColumn("other", other)
        .select("node", "fp", F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other")).alias("bucket"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in packed(batches):
            node, fps = group["node"].to_numpy(), group["fp"].to_numpy().view(np.uint64)
            found = np.array(forest(fps, max_bits), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"u": node[found[:, 0]], "v": node[found[:, 1]]})

    return met.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compare, "u long, v long")


def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole buckets of rows sorted by ``bucket``, several small ones together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < PACK_ROWS:
            continue
        rows = pd.concat(held)
        keys = rows["bucket"].to_numpy()
        begins = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        start = 0
        for begin in begins[1:].tolist():  # the last bucket may go on in the next batch
            if begin - start >= PACK_ROWS or begin == begins[-1]:
                yield rows.iloc[start:begin]
                start = begin
        held = [rows.iloc[start:]]
    if held:
        yield pd.concat(held)


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges``.

    Alternates the large-star and small-star steps: neighbours are hooked to the smallest
    one until every component is a star. Each step is written to the checkpoint folder.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct().checkpoint()
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        after = small.where("u <> v").distinct().checkpoint()
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = after


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest doc_id reachable over links.

    Links join fingerprints at ``max_bits`` or fewer differing bits. NULL and empty
    texts have fingerprint 0 and are linked like any other. Rows without a doc_id link
    others too, and get NULL only if no row of their component has an id. An id given to
    several texts doesn't link them. An empty table gives no rows.
    """
    prints = fingerprints(docs, words).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fp")).checkpoint()
    roots = components(links(nodes.select("node", "fp"), max_bits, nodes.count()))
    rooted = nodes.join(roots, "node", "left").select("fp", "first", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    named = named.checkpoint()  # a plain side lets Spark split the fingerprint that many copies share
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest doc_id, or any if none has one."""
    keyed = docs.withColumn("__row", row_key())
    prints = fingerprints(keyed.select(F.col("__row").alias("doc_id"), "text"), SHINGLE_WORDS)
    own_id = F.when(F.length("doc_id") > 33, F.expr("substr(doc_id, 34)")).cast(docs.schema["doc_id"].dataType)
    rank = F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), F.col("doc_id").alias("row"))
    nodes = prints.groupBy("fp").agg(F.min(rank).alias("first")).withColumn("node", F.col("fp")).checkpoint()
    roots = components(links(nodes.select("node", "fp"), MAX_BITS, nodes.count()))
    kept = nodes.join(roots, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.row").alias("__kept"))
    return keyed.join(kept, F.col("__row") == F.col("__kept"), "left_semi").dropDuplicates(["__row"]).drop("__row")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicates(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
