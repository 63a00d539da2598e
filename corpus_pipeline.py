"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medstrata.llm.decontamination import without_items
from medstrata.llm.language import with_known_language
from medstrata.llm.mixing import mixed_documents
from medstrata.llm.rows import documents
from medstrata.llm.sharding import shuffle_into_shards
from medstrata.llm.simhash import one_of_each_group
from medstrata.sources.files import fresh_workspace, read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text is in no language."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_items(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives every document a shard and a slot in it."""
    return shuffle_into_shards(docs, ["doc_id", "text"])


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result is read from the last stage's files."""
    workspace = fresh_workspace(spark, "corpus")
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{workspace}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
