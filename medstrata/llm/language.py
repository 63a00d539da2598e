"""Language identification by cross-parsing entropy.

A bounded sample of labelled text per language is turned into a suffix
automaton, which knows every substring of the sample. A text is cut greedily into the
longest phrases that the sample contains; text of the sample's own language
needs few, long phrases. The language needing the fewest per letter wins.

Texts are parsed in lockstep: pieces of many texts advance one letter a step
through the automata of all languages at once, as numpy lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.llm.rows import documents, drop_rows, is_held_out, restore_id, text_bytes

#: Letters of labelled text that each language's automaton is built from, and the most one text gives.
SAMPLE_LETTERS = 60_000
LETTERS_PER_TEXT = 600
#: Letters known to the automata by their rank; the rest share one symbol.
ALPHABET = 62
PIECE = 1024
LETTERS_AT_ONCE = 4_000_000
UNKNOWN = "und"


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, every run of non-letters as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(IS_LETTER[codes], codes, 32)
    blank = codes == 32
    return codes[~(blank & np.concatenate(([True], blank[:-1])))] if len(codes) else codes


def _letter_table() -> np.ndarray:
    """True for code points that are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


IS_LETTER = _letter_table()


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the smallest automaton that reads every substring; 0 means none, state 1 starts."""
    step: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for symbol in symbols:
        step.append({})
        length.append(length[last] + 1)
        link.append(1)
        new, at = len(step) - 1, last
        while at and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                copy = len(step) - 1
                while at and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(step), width), np.int32)
    for state, moves in enumerate(step):
        for symbol, target in moves.items():
            table[state, symbol] = target
    return table


class Parser:
    """Automata of all languages, and the cross-parsing of texts with them."""

    def __init__(self, samples: dict[str, str]):
        """``samples``: labelled text by language, made equally long for fair phrase lengths."""
        self.names = sorted(samples)
        coded = [letters(samples[name]) for name in self.names]
        known, counts = np.unique(np.concatenate(coded), return_counts=True) if coded else (np.zeros(0, np.uint32),) * 2
        known = np.sort(known[np.argsort(-counts, kind="stable")[:ALPHABET]])
        self.known, self.width = known, len(known) + 1
        self.short = min((len(c) for c in coded), default=0)
        tables, self.starts, base = [], [], 0
        for codes in coded:
            table = suffix_automaton(self.symbols(codes).tolist(), self.width)
            tables.append(np.where(table > 0, table + base, 0))
            self.starts.append(base + 1)
            base += len(table)
        self.moves = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)
        self.scale = np.log([max(len(c), 2) for c in coded])

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return np.where(self.known[at] == codes, at, len(self.known))

    def costs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases times the log of the sample's length, per letter: one row a text, one column a language."""
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + first * PIECE
        size = np.minimum(PIECE, np.repeat(sizes, pieces) - first * PIECE)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        flat = self.symbols(np.concatenate(texts))
        roots = np.array(self.starts, np.int32)
        state = np.tile(roots, (len(owner), 1))
        phrases = np.zeros(state.shape, np.int32)
        live = len(owner) - np.searchsorted(size[::-1], np.arange(PIECE), side="right")
        for k in range(int(size[0])):
            n = int(live[k])  # pieces longer than k come first
            symbol = flat[begin[:n] + k][:, None]
            after = self.moves[state[:n] * self.width + symbol]
            ended = after == 0
            phrases[:n] += ended
            again = self.moves[roots * self.width + symbol]
            state[:n] = np.where(ended, np.where(again > 0, again, roots), after)
        total = np.zeros((len(texts), len(roots)))
        np.add.at(total, owner, phrases)
        return (total + 1) * self.scale / sizes[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 for texts without letters."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            codes = letters(text) if text and self.names else np.zeros(0, np.uint32)
            if len(codes) and (codes != 32).any():
                held.append((i, codes))
                size += len(codes)
            if size > LETTERS_AT_ONCE:
                self._settle(held, names, scores)
                held, size = [], 0
        if held:
            self._settle(held, names, scores)
        return names, scores

    def _settle(self, held: list[tuple[int, np.ndarray]], names: list[str], scores: np.ndarray) -> None:
        costs = self.costs([codes for _, codes in held])
        sizes = np.array([len(codes) for _, codes in held])
        weight = np.exp((costs.min(axis=1, keepdims=True) - costs) * np.sqrt(sizes)[:, None])
        sure = weight.max(axis=1) / weight.sum(axis=1)
        for (i, _), best, score in zip(held, costs.argmin(axis=1), sure):
            names[i], scores[i] = self.names[best], score


def learn(labelled: DataFrame, seed: int = 5) -> Parser:
    """Automata from a bounded sample: per language, seeded excerpts of seeded random texts.

    At most ``SAMPLE_LETTERS`` letters per language reach the driver, however many rows there are.
    Copies of a text count once.
    """
    texts = SAMPLE_LETTERS // LETTERS_PER_TEXT * 2
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("order"))
    plain = F.regexp_replace("text", r"[^\p{L}]+", " ")
    begin = F.pmod(F.xxhash64("order"), F.greatest(F.length("plain") - LETTERS_PER_TEXT, F.lit(0)) + 1) + 1
    excerpt = F.col("plain").substr(begin.cast("int"), F.lit(LETTERS_PER_TEXT))
    drawn = (
        usable.join(F.broadcast(thinning(usable, texts)), "lang")  # a row per language
        .where(F.pmod("order", F.lit(1_000_000)) < F.col("share"))
        .select("lang", "order", plain.alias("plain"))
        .select("lang", F.struct("order", excerpt.alias("text")).alias("drawn"), F.pmod(F.xxhash64("order"), F.lit(64)).alias("salt"))
        .groupBy("lang", "salt").agg(F.slice(F.sort_array(F.collect_set("drawn")), 1, texts).alias("some"))
        .groupBy("lang").agg(F.slice(F.sort_array(F.flatten(F.collect_list("some"))), 1, texts).alias("some"))
    )
    samples = {}
    for row in drawn.collect():
        parts, size = [], 0
        for _, text in row["some"]:
            codes = letters(text)[:LETTERS_PER_TEXT]
            if size + len(codes) <= SAMPLE_LETTERS and (codes != 32).any():
                parts.append(codes.astype("<u4").tobytes().decode("utf-32-le", "replace"))
                size += len(codes)
        if parts:
            samples[row["lang"]] = " ".join(parts)
    return Parser(samples)


def thinning(usable: DataFrame, texts: int) -> DataFrame:
    """Per language, how many in a million of its different texts to draw from (``share``), with ample left."""
    different = F.approx_count_distinct("order")
    return usable.groupBy("lang").agg((F.lit(8_000_000 * texts) / F.greatest(different, F.lit(1)) + 1).alias("share"))


def identify(docs: DataFrame, parser: Parser) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text, read whole.

    NULL texts and texts without letters are ``und`` with score 0. An empty
    table gives no rows; without labelled text every prediction is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)  # bounded by the sample's size

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                names, scores = shared.value.predict([b and b.decode("utf-8", "replace") for b in part["body"]])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": names, "score": scores})

    return restore_id(text_bytes(docs, "doc_id").mapInPandas(of_batches, "doc_id string, lang_pred string, score double"), docs)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text has a language; those without letters go."""
    parser = learn(docs)
    return drop_rows(docs, lambda texts: identify(texts, parser).where(F.col("lang_pred") == UNKNOWN))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = is_held_out(F.col("doc_id"), 3, 1)
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
