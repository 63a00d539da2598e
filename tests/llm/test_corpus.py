"""Decontamination, mixing, sharding, revisits and the pipeline."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from medstrata.llm.decontamination import find_items, without_items
from medstrata.llm.language import with_known_language
from medstrata.llm.mixing import mix_sources
from medstrata.llm.revisits import canonical_url, resolve_revisits
from medstrata.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from medstrata.llm.simhash import one_of_each_group
from tests.llm.conftest import prose


def test_items_are_found_where_they_were_put(spark, docs, no_docs):
    rng = random.Random(8)
    items = {k: prose(rng, "aa", 20 + 5 * k) for k in range(4)}
    planted = {1000 + k: f"{prose(rng, 'aa', 50)} {text.upper()}! {prose(rng, 'aa', 50)}" for k, text in items.items()}
    planted[1010] = items[3].rsplit(" ", 2)[0]  # cut short, still close enough
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "")], "item_id long, text string")
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(planted.items()), "doc_id long, text string"))
    found = {(r["doc_id"], r["item_id"]): r for r in find_items(more, benchmark).collect()}
    assert set(found) == {(1000, 0), (1001, 1), (1002, 2), (1003, 3), (1010, 3)}
    assert all(r["similarity"] == 1 and r["first_word"] == 50 for (d, _), r in found.items() if d < 1010)
    assert without_items(more, benchmark).count() == docs.count()
    assert find_items(no_docs, benchmark).isEmpty() and find_items(docs, benchmark.where("false")).isEmpty()


def test_mix_meets_targets(docs, no_docs):
    rows = mix_sources(docs, block_words=8).select("row.doc_id", "row.source", "size", "source_size", "target", "taken", "shard_words").collect()
    sizes = {r["source"]: r["source_size"] for r in rows}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:  # the excess of capped sources is shared again until none is above its cap
        level = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in sizes if s not in capped and weight[s] * level > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source in order:
        own = [r for r in rows if r["source"] == source]
        target = 3 * sizes[source] if source in capped else weight[source] * level
        assert abs(own[0]["target"] - target) < 1e-6
        assert abs(sum(r["taken"] for r in own) - target) <= 2 * 8
    assert all(r["taken"] == sum(r["shard_words"]) <= 3 * r["size"] for r in rows)
    assert mix_sources(no_docs).isEmpty()


def test_shards_are_exact_and_whole(docs, no_docs):
    placed = shuffle_into_shards(docs.union(docs), ["doc_id", "text"], shards=7)
    rows = placed.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(2 * [r["doc_id"] for r in docs.collect()])
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shuffle_into_shards(no_docs, ["doc_id"]).isEmpty()


def test_communication_matrix_sums_and_law():
    matrix = communication_matrix([5, 0, 9, 6], [7, 7, 6], seed=1)
    assert [sum(row) for row in matrix] == [5, 0, 9, 6]
    assert [sum(column) for column in zip(*matrix)] == [7, 7, 6]
    import numpy as np

    rng = np.random.default_rng(2)
    drawn = np.bincount([draw_hypergeometric(4, 6, 5, rng) for _ in range(20_000)], minlength=5) / 20_000
    assert np.abs(drawn - np.array([6, 60, 120, 60, 6]) / 252).max() < 0.015


def test_revisits(spark, no_docs):
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, etag string, last_modified string, headers map<string,string>, body string"
    day = "2024-01-0{}".format
    # Made-up captures of two pages.
    rows = [
        (1, "HTTP://A.org:80/x#top", day(1), False, '"a"', None, {"date": "1", "content-length": "3"}, "old"),
        (2, "http://a.org/x", day(2), True, 'W/"a"', None, {"date": "2", "content-length": "0"}, None),
        (3, "http://a.org/x", day(3), False, '"b"', None, {}, "new"),
        (4, "http://a.org/x", day(3), True, '"a"', None, {}, None),
        (5, "http://a.org/x", day(4), True, '"a"', None, {}, None),
        (6, "http://a.org/x", day(4), True, None, None, None, None),
        (7, "http://b.org", day(1), True, '"a"', None, {}, None),
        (8, None, day(1), True, '"a"', None, {}, None),
    ]
    captures = spark.createDataFrame(rows, schema.replace("captured_at timestamp", "captured_at string")).withColumn("captured_at", F.to_timestamp("captured_at"))
    found = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {k: (r["outcome"], r["source_id"], r["body"]) for k, r in found.items()} == {
        2: ("resolved", 1, "old"), 4: ("resolved", 1, "old"), 5: ("changed", None, None), 6: ("unverified", None, None),
        7: ("missing", None, None), 8: ("missing", None, None),
    }
    assert found[2]["headers"] == {"date": "2", "content-length": "3"}
    assert resolve_revisits(captures.where("false")).isEmpty()
    urls = spark.createDataFrame([("https://A.b:443",), ("http://a.b?Q=1#f",)], "u string")
    assert [r[0] for r in urls.select(canonical_url(F.col("u"))).collect()] == ["https://a.b/", "http://a.b/?Q=1"]


def test_pipeline_keeps_columns_until_sharding(spark, docs, no_docs, tmp_path):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for name, rows in (("some", docs), ("none", no_docs)):
        rows.select(columns).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, "no such text anywhere")], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    result = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert result.columns == [*columns, "shard", "slot"] and result.count() > 20
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()


def test_stages_decide_row_by_row(spark):
    rng = random.Random(12)
    one, two, item = (prose(rng, "aa", 60) for _ in range(3))
    rows = [(1, one)] * 5 + [(None, one)] * 2 + [(2, two), (2, "123"), (None, "456"), (3, item), (None, item), (2, item)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in rows], "doc_id long, text string, lang string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    key = lambda row: (row[0] or 0, row[1])
    found = lambda df: sorted((tuple(r) for r in df.select("doc_id", "text").collect()), key=key)
    assert found(with_known_language(docs)) == sorted((r for r in rows if r[1] not in ("123", "456")), key=key)
    assert found(without_items(docs, benchmark)) == sorted((r for r in rows if r[1] != item), key=key)
    assert found(one_of_each_group(docs.where("length(text) > 3"))) == sorted([(1, one), (2, two), (2, item)], key=key)
