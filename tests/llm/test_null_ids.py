"""Rows without an id, and other odd keys, pass through every text operator."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medstrata.llm import decontamination, exact, language, likelihood, mixing, passages, revisits, sharding, simhash, toxicity


@pytest.fixture(scope="module")
def odd(spark, docs):
    """Texts with and without an id, an id too large for a float, and a row given twice."""
    nulls = docs.where("doc_id in (3, 6, 81, 95, 96)").withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit(None).cast("string")})
    large = docs.where("doc_id = 7").withColumn("doc_id", F.lit(2**62 + 1))
    twice = docs.where("doc_id = 9")
    return docs.union(nulls).union(large).union(twice).coalesce(2).checkpoint()


def ids(found, column="doc_id"):
    return sorted((r[0] is None, r[0] or 0) for r in found.select(column).collect())


def test_operators_return_every_row(spark, odd):
    expected = ids(odd)
    labels = odd.select("doc_id", F.when(F.col("doc_id") % 5 > 0, (F.col("doc_id") % 2).cast("int")).alias("toxic"))
    assert ids(toxicity.score_toxicity(odd, *toxicity.learn(odd, labels))) == expected
    assert ids(likelihood.score_texts(odd.withColumn("held_out", F.lit(False)))) == expected
    assert ids(language.identify(odd, language.learn(odd))) == expected
    assert ids(simhash.near_duplicates(odd)) == expected
    assert ids(passages.repeated_passages(odd)) == expected
    assert ids(sharding.shuffle_into_shards(odd, ["doc_id", "text"], shards=5)) == expected
    assert ids(mixing.mix_sources(odd), "row.doc_id") == expected


def test_groups_of_rows_without_ids(odd):
    found = exact.digests(odd)
    groups = exact.groups_of_texts(found.where("doc_id > 50"), found.where("doc_id is null or doc_id <= 50")).collect()
    assert sum(r["n"] for r in groups) == odd.count()
    assert 2**62 + 1 in {r["keep_id"] for r in groups}


def test_items_and_captures_without_ids(spark, odd):
    items = odd.where("doc_id is null and length(text) > 200").select(F.col("doc_id").alias("item_id"), "text")
    found = decontamination.find_items(odd, items)
    assert {r["item_id"] for r in found.collect()} == {None}
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, etag string, last_modified string, headers map<string,string>, body string"
    captures = spark.createDataFrame([(None,) * 8, (1,) + (None,) * 7, (None, None, None, True, None, None, None, None)], schema)
    assert [r["outcome"] for r in revisits.resolve_revisits(captures).collect()] == ["missing"]


def test_stages_take_rows_without_ids(spark, odd, tmp_path):
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, str(tmp_path)).count() > 0
