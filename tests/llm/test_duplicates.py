"""Exact copies, near copies and repeated passages, against brute force."""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medstrata.llm.exact import digests, groups_of_texts
from medstrata.llm.lcp_merge import front_code, merge_runs
from medstrata.llm.passages import repeated_passages
from medstrata.llm.simhash import fingerprint, near_duplicates, one_of_each_group


def test_exact_groups(spark, docs, no_docs, texts):
    found = digests(docs).checkpoint()
    groups = {bytes(r["digest"]): (r["keep_id"], r["n"]) for r in groups_of_texts(found.where("doc_id >= 50"), found.where("doc_id < 50")).collect()}
    expected = defaultdict(list)
    for i, text in texts.items():
        expected[hashlib.sha256((text or "").encode().lower()).digest()].append(i)
    assert groups == {k: (max(v), len(v)) for k, v in expected.items()}
    alone = groups_of_texts(digests(no_docs), found)
    assert alone.count() == len(expected)


def test_near_duplicate_components(docs, no_docs, texts):
    got = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()}
    prints = {i: fingerprint(t and t.encode()) for i, t in texts.items()}
    component = {i: i for i in texts}
    for i in texts:  # smallest ids first, so merging into the smaller one is enough
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = {k: new if c == old else c for k, c in component.items()}
    assert got == {i: (prints[i], component[i]) for i in texts}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(component.values())
    assert near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize("most_around", [10_000, 1])
def test_repeated_passages(docs, no_docs, texts, most_around):
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in bodies.values() for k in range(len(b) - 199))
    for row in repeated_passages(docs, most_around).collect():
        body = bodies[row["doc_id"]]
        covered = {p for k in range(len(body) - 199) if seen[body[k : k + 200]] > 1 for p in range(k, k + 200)}
        assert {p for a, b in row["spans"] for p in range(a, b)} == covered
        assert bytes(row["kept"]) == bytes(c for p, c in enumerate(body) if p not in covered)
    assert repeated_passages(no_docs).isEmpty()


def test_repeated_passages_of_a_long_text(spark):
    text = random.Random(3).randbytes(1_150_000).hex()
    text += text[2**20 - 150 : 2**20 + 250]  # a passage that lies across the border of two pieces
    body = text.encode()
    windows = np.fromiter((hash(body[k : k + 200]) for k in range(len(body) - 199)), np.int64)
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(body), bool)
    for k in np.flatnonzero(counts[place] > 1):
        covered[k : k + 200] = True
    found = repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [p for a, b in found["spans"] for p in range(a, b)] == np.flatnonzero(covered).tolist()
    unique = body[: 2**20 + 5000]
    assert repeated_passages(spark.createDataFrame([(1, unique.decode())], "doc_id long, text string")).first()["spans"] == []


@given(st.lists(st.lists(st.text("ab", max_size=6).map(str.encode)), max_size=6))
def test_merging_front_coded_runs(runs):
    merged = list(merge_runs([front_code(sorted(run)) for run in runs]))
    assert [text for *_, text in merged] == sorted(text for run in runs for text in run)
    for (*_, before), (_, _, shared, text) in zip(merged, merged[1:]):
        assert shared == len(commonprefix((before, text)))


def test_hot_fingerprints_are_compared_in_tiles(spark, monkeypatch):
    from medstrata.llm import simhash

    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    nodes = spark.range(40).select(F.col("id").alias("node"), F.expr("shiftleft(1L, int(id))").alias("fp"))
    roots = simhash.components(simhash.links(nodes, 4, 40)).collect()
    assert {(r["node"], r["root"]) for r in roots} == {(i, 0) for i in range(1, 40)}
