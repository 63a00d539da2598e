"""Log-likelihood of documents under a recurrent language model and a unigram model.

Word counts cover every training document. Documents are dealt into blocks;
each block sends its distinct words to be counted with those of all others and gets back the
counts it needs, so no task holds the whole vocabulary. Frequent words are
predicted one by one by the recurrent network, and rare ones by a class of alike
spelling, within which they share by their counts.
"""

from __future__ import annotations

import re
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm import recurrent
from medstrata.llm.recurrent import HEAD, TAILS
from medstrata.llm.rows import documents, is_held_out, restore_id, text_bytes

BLOCK_BYTES = 10_000_000
LEAST_BLOCKS = 24
#: Documents that the network is first fitted on, at most, and passes over them; one over all documents follows.
FIT_DOCUMENTS = 6_000
FIT_PARTS, FIT_ROUNDS = 6, 4
#: Sequences that one part trains on at once, at most, and tokens that each has at least.
MOST_LANES, LANE_TOKENS = 256, 200
SMOOTHING = 0.1

#: The token after the last word of a text; words use shapes below ``TAILS``.
END = np.uint64(127 << 57)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 16  # bytes whose hashes fit the processor's cache
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_TABLES: list[np.ndarray] = []


def word_ids(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit id per word, and where it begins; the top 7 bits tell its spelling class.

    ``joined`` ends in white space. The id hashes all bytes of the word.
    """
    ids, places, at = [], [], 0
    while at < len(joined):
        end = _BLANK.search(joined, min(at + _PIECE, len(joined)) - 1).end()  # never within a word
        piece = np.frombuffer(joined, np.uint8, end - at, at)
        if not _TABLES or len(piece) > len(_TABLES[0]):
            _TABLES[:] = (powers(base, max(2 * _PIECE, len(piece))) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        up, down = _TABLES
        blank = (piece == 32) | ((piece >= 9) & (piece <= 13))
        after = np.concatenate(([True], blank))
        begins = np.flatnonzero(~blank & after[:-1])
        ends = np.flatnonzero(np.concatenate((blank, [True])) & ~after)
        sums = np.concatenate(([np.uint64(0)], np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)])))
        hashed = (sums[ends] - sums[begins]) * down[begins]
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        final = piece[ends - 1].astype(np.uint64)
        mark = np.where((final < 128) & (final != 32) & ~((final >= 97) & (final <= 122)), final, 0)
        shape = (piece[begins] * np.uint64(37) + piece[np.minimum(begins + 1, ends - 1)] * np.uint64(11) + mark * np.uint64(53)) % np.uint64(TAILS)
        ids.append((shape << np.uint64(57)) | (hashed >> np.uint64(7)))
        places.append(begins + at)
        at += len(piece)
    return np.concatenate(ids), np.concatenate(places)


def tokens(bodies: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``END``, and the number of tokens of each text."""
    if not bodies:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    bodies = [body or b"" for body in bodies]
    ids, places = word_ids((b"\n".join(bodies) + b"\n").translate(_LOWER))
    ends = np.searchsorted(places, np.cumsum([len(body) + 1 for body in bodies]))
    return np.insert(ids, ends, END), np.diff(ends, prepend=0) + 1


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in order, and the place of each id among them; only the different ones are sorted."""
    codes, own = pd.factorize(ids)
    order = np.argsort(own)
    rank = np.empty(len(own), np.int64)
    rank[order] = np.arange(len(own))
    return own[order], rank[codes]


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    return (ids & np.uint64(0xFFFFFFFF)) % np.uint64(parts)


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Per block and part of the vocabulary: training counts of the block's distinct tokens, in their order.

    Rows with block -1 hold the part's totals and its most frequent tokens instead.
    """

    def distinct_tokens(block: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = tokens(block["body"].tolist())
        own, place = distinct(ids)
        learnt = np.repeat(~block["held_out"].to_numpy(bool), sizes)
        counts = np.bincount(place[learnt], minlength=len(own))
        where = part_of(own, parts)
        rows = [(block["block"].iloc[0], p, own[where == p].tobytes(), counts[where == p].tobytes()) for p in range(parts)]
        return pd.DataFrame(rows, columns=["block", "part", "ids", "counts"])

    def together(part: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(i, np.uint64) for i in part["ids"]]
        known, place = distinct(np.concatenate(ids))
        counts = np.bincount(place, np.concatenate([np.frombuffer(c, np.int64) for c in part["counts"]]), len(known)).astype(np.int64)
        ends = np.cumsum([len(i) for i in ids])
        rows = [(b, part["part"].iloc[0], counts[place[e - len(i) : e]].tobytes(), b"") for b, i, e in zip(part["block"], ids, ends)]
        seen = counts > 0
        shape = (known >> np.uint64(57)).astype(int)
        totals = np.stack([np.bincount(shape, counts, 128), np.bincount(shape[seen], minlength=128)]).astype(np.int64)
        top = np.argsort(-counts, kind="stable")[: HEAD + 1]
        top = top[counts[top] > 0]
        frequent = np.stack([known[top].view(np.int64), counts[top]])
        rows.append((-1, part["part"].iloc[0], totals.tobytes(), frequent.tobytes()))
        return pd.DataFrame(rows, columns=["block", "part", "counts", "frequent"])

    sent = blocks.groupBy("block").applyInPandas(distinct_tokens, "block int, part int, ids binary, counts binary")
    return sent.groupBy("part").applyInPandas(together, "block int, part int, counts binary, frequent binary")


class Symbols:
    """Maps tokens to the network's symbols and knows how rare tokens share their class."""

    def __init__(self, rows: list):
        totals = sum((np.frombuffer(r["counts"], np.int64).reshape(2, 128) for r in rows), np.zeros((2, 128), np.int64))
        self.total, self.distinct = int(totals[0].sum()), int(totals[1].sum())
        pairs = np.concatenate([np.frombuffer(r["frequent"], np.int64).reshape(2, -1) for r in rows] or [np.zeros((2, 0), np.int64)], axis=1)
        ids, counts = pairs[0].view(np.uint64), pairs[1]
        order = np.lexsort((ids, -counts, ids != END))[:HEAD]  # the end token is always among them
        order = order[np.lexsort((ids[order], -counts[order]))]
        self.ids = ids[order]
        self.places = pd.Index(self.ids)
        head = np.zeros((2, 128), np.int64)
        np.add.at(head, (slice(None), (self.ids >> np.uint64(57)).astype(int)), np.stack([counts[order], np.ones(len(order), np.int64)]))
        rest = totals - head
        self.mass = rest[0] + SMOOTHING * (rest[1] + 1)  # one more for tokens never seen

    def of(self, ids: np.ndarray) -> np.ndarray:
        shape = (ids >> np.uint64(57)).astype(np.int64)
        at = self.places.get_indexer(ids)
        return np.where(at >= 0, at, HEAD + np.minimum(shape, TAILS - 1))


def fit(docs: DataFrame, symbols: Symbols, seed: int = 7) -> recurrent.Weights:
    """The network, fitted on every training document.

    Several passes over a bounded sample give the weights that all blocks start from. Equal rows count once
    there. Then one pass learns from every word of every document. Parts train side by side and their weights are averaged.
    """
    keyed = docs.where("not held_out").select("body", F.xxhash64(F.lit(seed), "doc_id", "body").alias("key"))
    last = keyed.select("key").distinct().orderBy("key").limit(FIT_DOCUMENTS).agg(F.max("key")).first()[0]
    chosen = keyed.where(F.col("key") <= F.lit(last)).dropDuplicates(["key"])
    texts = chosen.select("body", F.pmod("key", F.lit(FIT_PARTS)).alias("part")).repartition(FIT_PARTS, "part").checkpoint()
    weights = recurrent.new_weights()
    for turn in range(FIT_ROUNDS):
        weights = train_side_by_side(texts, symbols, weights, 0.006 / (1 + turn), 48)
    every = docs.where("not held_out").select("body", F.col("block").alias("part"))
    return train_side_by_side(every, symbols, weights, 0.006 / (1 + FIT_ROUNDS), MOST_LANES)


def training_stream(ids: np.ndarray, most_lanes: int) -> tuple[np.ndarray, int]:
    """All tokens, to be cut into lanes of one length, and the number of lanes; begins again to fill the last lane."""
    lanes = min(most_lanes, len(ids) // LANE_TOKENS + 1)
    return np.resize(ids, -(-len(ids) // lanes) * lanes), lanes


def train_side_by_side(texts: DataFrame, symbols: Symbols, weights: recurrent.Weights, rate: float, most_lanes: int) -> recurrent.Weights:
    """One pass over each part from the same weights; the results are averaged by tokens seen.

    Teams of parts are averaged first, so that only about the root of their number reaches the driver.
    """

    def pass_over(part: pd.DataFrame) -> pd.DataFrame:
        ids, _ = tokens(part["body"].tolist())
        stream, lanes = training_stream(symbols.of(ids), most_lanes)
        after = recurrent.train(weights, stream, lanes, rate)
        return pd.DataFrame([[isqrt(int(part["part"].iloc[0])), len(ids), *(w.tobytes() for w in after.values())]], columns=["team", "n", *after])

    def average(team: pd.DataFrame) -> pd.DataFrame:
        mean = mean_weights(team.to_dict("records"), weights)
        return pd.DataFrame([[team["n"].sum(), *(w.tobytes() for w in mean.values())]], columns=["n", *mean])

    schema = "n long, " + ", ".join(f"{name} binary" for name in weights)
    trained = texts.groupBy("part").applyInPandas(pass_over, f"team int, {schema}")
    return mean_weights(trained.groupBy("team").applyInPandas(average, schema).collect(), weights)


def mean_weights(trained: list, start: recurrent.Weights) -> recurrent.Weights:
    """The mean of the rows' weights by tokens seen; ``start`` if there are none."""
    total = sum(r["n"] for r in trained)
    if not total:
        return start
    return {
        name: sum(np.frombuffer(r[name], np.float32).reshape(old.shape) * np.float32(r["n"] / total) for r in trained)
        for name, old in start.items()
    }


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, token counts and log10 probabilities of every whole text.

    ``docs`` has ``held_out``, true for rows not to be learnt from. NULL and empty
    texts consist of the end token. Columns: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (unigram), score (recurrent model). Without training rows the
    network keeps its first weights, and an empty table gives no rows.
    """
    texts = text_bytes(docs, "doc_id", "held_out")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    parts = max(LEAST_BLOCKS, blocks // 4)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "body"), F.lit(blocks)).cast("int"))
    counted = count_words(texts, parts).checkpoint()
    symbols = Symbols(counted.where("block = -1").collect())
    shared = docs.sparkSession.sparkContext.broadcast((symbols, fit(texts, symbols)))

    def score_block(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        known, weights = shared.value
        ids, sizes = tokens(block["body"].tolist())
        own, place = distinct(ids)
        where, found = part_of(own, parts), np.zeros(len(own), np.int64)
        for part, blob in zip(counts["part"], counts["counts"]):
            found[where == part] = np.frombuffer(blob, np.int64)
        base = np.log10((found + SMOOTHING) / (known.total + SMOOTHING * (known.distinct + 1)))
        mapped = known.of(own)
        shape = np.minimum((own >> np.uint64(57)).astype(int), 127)
        within = np.where(mapped >= HEAD, np.log10((found + SMOOTHING) / known.mass[shape]), 0.0)
        start = int(known.of(np.array([END]))[0])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        per_text = lambda values: np.bincount(owner, values[place], len(sizes))
        recurrent_part = recurrent.log_likelihoods(weights, mapped[place], sizes, start) / np.log(10)
        return pd.DataFrame({
            "doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": sizes, "n_known": per_text(found > 0).astype(np.int64),
            "train_tokens": known.total, "base_score": per_text(base), "score": recurrent_part + per_text(within),
        })

    schema = "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = texts.groupBy("block").cogroup(counted.where("block >= 0").groupBy("block")).applyInPandas(score_block, schema)
    return restore_id(scored, docs)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learnt from nine tenths of them."""
    docs = documents(spark, folder)
    return score_texts(docs.select("doc_id", "text", is_held_out(F.col("doc_id"), 10, 0).alias("held_out")))
