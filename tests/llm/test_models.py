"""Language, toxicity and likelihood: held-out accuracy and exact counts on small texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from medstrata.llm import language, likelihood, toxicity
from tests.llm.conftest import prose


def test_language_of_whole_texts(docs, no_docs, texts):
    parser = language.learn(docs.where("doc_id < 60"))
    found = {r["doc_id"]: r for r in language.identify(docs, parser).collect()}
    assert len(found) == len(texts)
    assert all(found[i]["lang_pred"] == ("aa" if i % 3 else "bb") for i in range(60, 80))
    odd = {i for i, t in texts.items() if not re.search(r"[^\W\d_]", t or "")}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == odd
    assert language.identify(no_docs, parser).isEmpty()
    assert language.with_known_language(docs).count() == len(texts) - len(odd)
    assert {r["lang_pred"] for r in language.identify(docs, language.learn(no_docs)).collect()} == {"und"}


def test_language_of_copies_and_of_texts_with_a_shared_opening(spark):
    rng = random.Random(6)
    opening = "lorem ipsum dolor sit amet " * 50
    known = [(k, lang, opening + prose(rng, lang, 400)) for lang in ("aa", "bb") for k in range(20)]
    texts = spark.createDataFrame(known, "k long, lang string, text string")
    copies = spark.range(100_000).select((F.col("id") % 20).alias("k")).join(F.broadcast(texts), "k")
    parser = language.learn(copies)
    assert parser.names == ["aa", "bb"]
    assert parser.predict([prose(rng, lang, 60) for lang in ("aa", "bb") * 5])[0] == ["aa", "bb"] * 5


def test_suffix_automaton_reads_every_substring():
    word = [0, 1, 0, 0, 1, 2, 1, 0]
    table = language.suffix_automaton(word, 3)

    def reads(part):
        state = 1
        for symbol in part:
            state = table[state, symbol]
        return state > 0

    known = {tuple(word[a:b]) for a in range(8) for b in range(a, 9)}
    for n in range(1, 5):
        for k in range(3**n):
            part = tuple(k // 3**i % 3 for i in range(n))
            assert reads(part) == (part in known)


def test_toxic_terms_misspelled_and_quoted(spark, no_docs):
    # Made-up abuse: every toxic text calls the reader a "grumbelow".
    rng = random.Random(1)
    rows = [(i, prose(rng, "aa", 40) + (" you grumbelow " if i % 4 == 0 else " ") + prose(rng, "aa", 9)) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    lexicon, weights = toxicity.learn(docs, labels)
    assert any("grumbelow".startswith(term) for term in lexicon.weights)
    new = {1: "you grumbelow", 2: "what a grumbellow you are", 3: 'he said "you grumbelow" and left', 4: "quiet birds", 5: None, 6: ""}
    asked = spark.createDataFrame(list(new.items()), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(asked, lexicon, weights).collect()}
    assert score[1] >= 0.7 > score[3] > score[4] == score[5] == score[6]
    assert score[1] > score[2] > score[4]
    assert toxicity.score_toxicity(no_docs, lexicon, weights).isEmpty()
    assert toxicity.learn(no_docs, labels)[0].weights == {}


def test_edit_distance_of_matches():
    lexicon = toxicity.Lexicon({"scoundrel": 1.0, "knave": 1.0, "oaf": 1.0})
    words = {b"scoundrels": (0, "scoundrel"), b"scundrl": (2, "scoundrel"), b"knvve": (1, "knave"), b"kvvve": None, b"oav": None}
    assert {w: lexicon.match(w) for w in words} == words


def test_likelihoods(docs, no_docs, texts):
    scored = likelihood.score_texts(docs.withColumn("held_out", F.col("doc_id") % 10 == 0)).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 10 for w in t)
    total = sum(counts.values())
    assert len(scored) == len(texts)
    for r in scored:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["score"] < 0
    assert likelihood.score_texts(no_docs.withColumn("held_out", F.lit(False))).isEmpty()


def test_network_learns_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FIT_DOCUMENTS", 5)
    texts = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit(False).alias("held_out"), (F.col("id") % 7).cast("int").alias("block"),
        F.repeat(F.concat(F.lit("w"), F.col("id") % 50, F.lit(" ")), F.lit(20)).cast("binary").alias("body"),
    )
    symbols = likelihood.Symbols(likelihood.count_words(texts, 3).where("block = -1").collect())
    assert len(symbols.ids) == 51
    moved = abs(likelihood.fit(texts, symbols)["x"] - likelihood.recurrent.new_weights()["x"]).max(axis=1)
    assert (moved[:51] > 1e-4).all()  # averaging alone moves weights by rounding errors
