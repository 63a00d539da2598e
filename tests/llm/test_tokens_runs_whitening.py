"""Byte-pair encoding, periodic runs and whitening against other libraries and brute force."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from medstrata.llm import byte_pairs, periodic, whitening


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_encode_like_another_library(ranks, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "EMIT_AFTER", 40)  # so that tokens are settled within pieces
    rng, encoder = random.Random(8), byte_pairs.Transducer(byte_pairs.Merges(ranks))
    known = list(ranks)
    for turn in range(4000):
        kind = turn % 4
        piece = b"".join(rng.choice(known) for _ in range(rng.randint(1, 6))) if kind == 0 else bytes(
            rng.choice(b"abcdeinorst ") if kind == 1 else rng.randrange(256) for _ in range(rng.randint(1, 60))
        ) if kind < 3 else rng.choice([b"a", b" ", b"=", b"ab"]) * rng.randint(1, 400) + b"s"
        assert encoder.encode(piece) == reference._core_bpe.encode_single_piece(piece)


def test_texts_pass_through_ids_and_back(docs, texts, ranks, reference):
    encoded = byte_pairs.encode_texts(docs.select("doc_id", "text", "row"), ranks, byte_pairs.SPLIT_PATTERN).checkpoint()
    assert encoded.columns == ["doc_id", "row", "ids"]
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: reference.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r["doc_id"]: r["text"] for r in byte_pairs.decode_ids(encoded, ranks).collect()} == {i: t or "" for i, t in texts.items()}


def test_stream_of_bytes_decodes_like_python():
    rng = random.Random(1)
    for _ in range(3000):
        data = [rng.choice([65, 0xC3, 0xA9, 0xE2, 0x82, 0xAC, 0xF0, 0x9F, 0x98, 0x80, 0xED, 0xA0, 0xF4, 0x90, 0xFF]) for _ in range(rng.randint(0, 9))]
        stream = byte_pairs.TextStream({i: bytes([i]) for i in range(256)})
        parts = [stream.feed([byte]) for byte in data] + [stream.end()]
        assert "".join(parts) == bytes(data).decode("utf-8", "replace")


def every_run(words, least_words, least_periods):
    """All maximal runs, found by trying each start and period."""
    found, n = [], len(words)
    for start in range(n):
        for period in range(1, n // least_periods + 1):
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start < max(least_words, least_periods * period) or (start and words[start - 1] == words[start - 1 + period]):
                continue
            smaller = any(all(words[k] == words[k + q] for k in range(start, end - q)) for q in range(1, period))
            if not smaller:
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for turn in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 26))]
        if turn % 3 == 0:
            words = (words[: rng.randint(1, 5)] * 26)[: len(words)]
        assert periodic.find_runs(words) == every_run(words, 6, 4)
        assert periodic.find_runs(words[:14], 2, 2) == every_run(words[:14], 2, 2)


def test_runs_of_documents_are_cut_to_one_period(spark):
    rows = [(1, "go " + "a b " * 5 + "end"), (1, None), (None, ""), (2**62 + 1, "x " * 6), (3, "x x x x x")]
    found = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"], [tuple(run) for run in r["runs"]]) for r in found) == [
        (0, "", []), (1, "", []), (1, "go a b end", [(1, 10, 2)]), (3, "x x x x x", []), (2**62 + 1, "x", [(0, 6, 1)])
    ]
    report = {r["doc_id"]: r for r in periodic.run_report(spark.createDataFrame(rows[3:] + [(4, "a b a b a b a b c c c c c c")], "doc_id long, text string")).collect()}
    assert [report[4][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 8, 6, 1, 6000]


def test_leading_eigenpairs():
    rng = np.random.default_rng(4)
    for turn in range(60):
        size = int(rng.integers(1, 14))
        half = rng.standard_normal((30, size))
        matrix = half.T @ half if turn % 3 else np.diag(rng.integers(0, 4, size).astype(float))
        values, vectors = whitening.leading_eigenpairs(matrix, 4)
        expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
        assert len(values) == min(4, np.linalg.matrix_rank(matrix)) and np.allclose(values, expected)
        assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(len(values)))
        assert whitening.eigenvalues_below(matrix, 1.5) == (np.linalg.eigvalsh(matrix) < 1.5).sum()


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(v) for v in rng.standard_normal(6)] for _ in range(40)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "extra") for i, v in enumerate(vectors + vectors[:1] * 30 + odd)] + [(None, vectors[2], "extra"), (3, vectors[3], "extra")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(table).collect()
    whole = np.floor(np.array(vectors) * 256).astype(int)
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 40)
    assert len(found) == 72 * 4 and {r["n"] for r in found} == {40}
    for r in found:
        own = 0 if r["vec_id"] is not None and r["vec_id"] >= 40 else 2 if r["vec_id"] is None else r["vec_id"]
        k = -r["component"]
        assert abs(abs(r["whitened"]) - abs(centred[own] @ directions[:, k] / values[k] ** 0.5)) < 1e-9
        assert r["deviation"] == ((40 * whole[own] - whole.sum(axis=0)) ** 2).sum() and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-9
    assert whitening.whiten(table.limit(0)).collect() == []
    assert whitening.whiten(table.where(F.col("vec_id") >= 40)).collect() == []  # all usable vectors are equal
