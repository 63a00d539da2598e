"""Toxicity scores from a learnt lexicon, fuzzy matching and quotation context.

Word beginnings that stand out in texts labelled toxic form the lexicon. Its
trie is intersected with Levenshtein automata, so misspelled terms are found in
one walk over a word; the intersection is made deterministic as far as words need it.
A term inside a quotation speaks less against a text than one addressed to the reader, so
direct, misspelled and quoted terms are separate inputs of the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm.rows import documents, is_held_out, restore_id, text_bytes
from medstrata.sources.files import read_table

#: Labelled texts of each class that the lexicon and the score are fitted on, at most.
TEXTS_PER_CLASS = 8_000
SHORTEST_TERM, LONGEST_TERM = 4, 12
#: Words on either side of a term that are searched for quotation marks.
CONTEXT_WORDS = 12
PREDICT_FROM = 0.7
#: Share of toxic texts among all that use a term, at least.
LEAST_SHARE = 0.9
#: What the score weighs before it has seen examples: bias, direct, misspelled and quoted terms.
PRIOR = np.array([-4.0, 1.5, 0.8, 0.3])

_WORD = re.compile(r"[^\W_]+")
_OPENING, _CLOSING, _EITHER = "“«„", "”»", '"'


def words_of(text: str) -> set[bytes]:
    return {word.lower().encode("utf-8", "replace") for word in set(_WORD.findall(text))}


def errors_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class Lexicon:
    """Terms with weights, and the automaton that finds words beginning with one, misspelled or not."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.child: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.room = [0]
        for term in sorted(weights):
            node = 0
            for letter in term:
                self.room[node] = max(self.room[node], errors_allowed(term))
                if letter not in self.child[node]:
                    self.child[node][letter] = len(self.child)
                    self.child.append({})
                    self.term.append(None)
                    self.room.append(0)
                node = self.child[node][letter]
            self.term[node] = term
            self.room[node] = max(self.room[node], errors_allowed(term))
        self.ids: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.found: list[tuple[int, str] | None] = []
        self.moves: list[dict[str, int]] = []
        self.dead = self.state({})
        self.start = self.state({0: 0})
        self.memo: dict[bytes, tuple[int, str] | None] = {}

    def state(self, nodes: dict[int, int]) -> int:
        """The state for trie nodes reached with so many errors, letters left out of the word included."""
        todo = list(nodes.items())
        while todo:
            node, errors = todo.pop()
            for below in self.child[node].values() if errors < self.room[node] else ():
                if errors + 1 <= self.room[below] and errors + 1 < nodes.get(below, 9):
                    nodes[below] = errors + 1
                    todo.append((below, errors + 1))
        key = frozenset(nodes.items())
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(key)
            ends = [(e, self.term[n]) for n, e in key if self.term[n] and e <= errors_allowed(self.term[n])]
            self.found.append(min(ends, default=None))
            self.moves.append({})
        return self.ids[key]

    def move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, errors in self.sets[state]:
            steps = [(below, errors + (key != letter)) for key, below in self.child[node].items()]
            for below, e in [*steps, (node, errors + 1)]:
                if e <= self.room[below] and e < reached.get(below, 9):
                    reached[below] = e
        self.moves[state][letter] = after = self.state(reached)
        return after

    def match(self, word: bytes) -> tuple[int, str] | None:
        """Errors and term of the closest term that the word begins with."""
        if word in self.memo:
            return self.memo[word]
        state, best = self.start, None
        for letter in word.decode("utf-8", "replace")[: LONGEST_TERM + 2]:
            after = self.moves[state].get(letter)
            state = self.move(state, letter) if after is None else after
            if state == self.dead:
                break
            if self.found[state] and (best is None or self.found[state] < best):
                best = self.found[state]
        if len(self.memo) > 500_000:
            self.memo.clear()
        self.memo[word] = best
        return best


def quoted(text: str, begin: int, end: int) -> bool:
    """True if the words around a term open a quotation before it and close it after."""
    before = " ".join(text[max(0, begin - 40 * CONTEXT_WORDS) : begin].rsplit("\n", 1)[-1].split(" ")[-CONTEXT_WORDS - 1 :])
    after = " ".join(text[end : end + 40 * CONTEXT_WORDS].split("\n", 1)[0].split(" ")[: CONTEXT_WORDS + 1])
    opened = max(map(before.rfind, _OPENING)) > max(map(before.rfind, _CLOSING))
    if opened and any(mark in after for mark in _CLOSING + "“"):
        return True
    return before.count(_EITHER) % 2 == 1 and _EITHER in after


def features(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """1 and the damped weights of direct, misspelled and quoted terms."""
    sums = np.zeros(4)
    sums[0] = 1
    hits = {w: hit for w in words_of(text or "") if (hit := lexicon.match(w))}
    if hits:
        direct = dict.fromkeys(hits, False)
        for found in _WORD.finditer(text):
            word = found[0].lower().encode("utf-8", "replace")
            if word in direct and not direct[word]:
                direct[word] = not quoted(text, found.start(), found.end())
        for word, (errors, term) in hits.items():
            sums[(2 if errors else 1) if direct[word] else 3] += lexicon.weights[term]
    sums[1:] = np.minimum(sums[1:], 12)
    return sums


def term_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and clean texts some word begins with a term."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = (Counter(), Counter())
            for body, toxic in zip(batch["body"], batch["toxic"]):
                words = [w.decode("utf-8", "replace")[:LONGEST_TERM] for w in words_of(body.decode("utf-8", "replace"))]
                counts[int(toxic)].update({w[:n] for w in words for n in range(SHORTEST_TERM, len(w) + 1)})
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})

    counted = texts.mapInPandas(of_batches, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_terms(texts: DataFrame) -> dict[str, float]:
    """Terms whose share of toxic texts is beyond chance among all terms tried, with their log odds."""
    size = {bool(r["toxic"]): r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = size.get(True, 0), size.get(False, 0)
    if not toxic or not clean:
        return {}
    base = toxic / (toxic + clean)
    n, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    surprise = n * (share * F.log(share / base) + rest)  # Chernoff bound on a chance share this high
    chosen = term_counts(texts).where((share >= LEAST_SHARE) & (share > base) & (surprise > math.log(1e6)))
    found = {r["term"]: (r["toxic"], r["clean"]) for r in chosen.collect()}
    widest = Counter()  # most toxic texts among a term's continuations by one letter
    for term, (bad, _) in found.items():
        widest[term[:-1]] = max(widest[term[:-1]], bad)
    terms: dict[str, float] = {}
    for term in sorted(found, key=len):
        bad, good = found[term]
        begun = any(term[:k] in terms for k in range(SHORTEST_TERM, len(term)))
        if not begun and widest[term] < 0.95 * bad:
            terms[term] = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
    return terms


def fit(rows: np.ndarray, labels: np.ndarray, strength: float = 5.0) -> np.ndarray:
    """Logistic regression drawn towards ``PRIOR``, by Newton's method with halved steps where needed."""

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, rows @ weights * (1 - 2 * labels)).sum() + strength / 2 * ((weights - PRIOR) ** 2).sum()

    weights = PRIOR.copy()
    for _ in range(50):
        sure = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
        slope = rows.T @ (sure - labels) + strength * (weights - PRIOR)
        curve = (rows * (sure * (1 - sure))[:, None]).T @ rows + strength * np.eye(len(PRIOR))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return weights


def learn(docs: DataFrame, labels: DataFrame, seed: int = 3) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from a bounded, seeded sample of labelled texts, copies counted once."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sample = known.where("toxic").orderBy(order).limit(TEXTS_PER_CLASS).union(
        known.where("not toxic").orderBy(order).limit(TEXTS_PER_CLASS)
    ).withColumn("doc_id", F.col("doc_id").cast("string"))
    texts = (
        text_bytes(docs.where("text is not null"), "doc_id").join(F.broadcast(sample), "doc_id")  # two numbers a sampled text
        .groupBy(F.xxhash64("body").alias("copy")).agg(F.first("body").alias("body"), F.max("toxic").alias("toxic"))
        .checkpoint()
    )
    lexicon = Lexicon(learn_terms(texts))

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(b.decode("utf-8", "replace"), lexicon).tolist() for b in batch["body"]]
            yield pd.DataFrame({"row": rows, "toxic": batch["toxic"]})

    fitted = texts.mapInPandas(of_batches, "row array<double>, toxic boolean").collect()
    if not fitted:
        return lexicon, PRIOR
    return lexicon, fit(np.array([r["row"] for r in fitted]), np.array([r["toxic"] for r in fitted], float))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL and empty texts score as texts without terms."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, weights))  # bounded by the sample

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, factors = shared.value
        for batch in batches:
            rows = np.array([features(b and b.decode("utf-8", "replace"), known) for b in batch["body"]]).reshape(-1, 4)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-rows @ factors))})

    return restore_id(text_bytes(docs, "doc_id").mapInPandas(of_batches, "doc_id string, score double"), docs)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = is_held_out(F.col("doc_id"), 3, 1)
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(docs, *learn(docs.where(~held_out), labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")
    )
