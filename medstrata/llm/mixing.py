"""Mixing sources to target weights by highest-quotient (Sainte-Laguë) apportionment.

The mix is as long as the corpus. Its words are handed out in equal blocks: each
next block goes to the source with the highest quotient target / (2 * blocks so
far + 1). Consecutive runs of this sequence fill the output shards, so every
shard has an exact length and a whole number of blocks of each source, close to the target
shares. Within a source, documents stand in a seeded random order and the
blocks are read off that line, starting over when it ends.

No step enumerates blocks: the number a source gets is a rounding at a common
divisor, corrected by the few highest quotients next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medstrata.llm.rows import documents, word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARDS = 8
#: Documents of a source are laid out in this many independently ordered stretches.
STRETCHES = 256

SOURCE_KEY = ["no_source", "source_text"]


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words each source should give, from ``source_size`` per source key.

    Sources in code point order, NULL last, weigh 5, 2, 1, repeating. A target
    stops at three times the source's size; the rest is shared by weight among
    the others, which is water-filling: target = min(3 * size, weight * level).
    """
    everything = Window.orderBy("no_source", "source_text")
    weight = F.element_at(F.lit(list(WEIGHTS)), (F.row_number().over(everything) - 1) % len(WEIGHTS) + 1)
    by_ratio = Window.orderBy("ratio", "no_source", "source_text")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * float(MOST_REPEATS))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("level", F.first(F.when(F.col("ratio") >= F.col("level"), F.col("level")), True).over(whole))
        .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
        .select(*SOURCE_KEY, "source_size", "target", "total")
    )


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """Per source ``blocks_to``: for each shard, blocks of the source in it and all shards before.

    Rounding every target at a divisor slightly above the fair one gives no
    source a block that the highest quotients would not; the blocks still
    free go to the highest quotients after those.
    """
    house = Window.partitionBy("shard")
    ranked = Window.partitionBy("shard").orderBy(F.desc("quotient"), *SOURCE_KEY)
    share = F.col("target") / F.col("total")
    seats = (
        targets.where("total > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("house", F.round(F.col("total") / block_words * F.col("shard") / shards).cast("long"))
        .withColumn("parties", F.count("*").over(house))
        .withColumn("surely", F.greatest(F.col("house") - F.col("parties") / 2.0, F.lit(0.0)))
        .withColumn("seats", F.when(F.col("surely") > 0, F.floor(share * F.col("surely") + 0.5)).otherwise(0))
        .withColumn("free", F.col("house") - F.sum("seats").over(house))
    )
    # between the two divisors a source gains at most its share of all sources, and one
    more = F.ceil(share * F.col("parties")) + 1
    extra = (
        seats.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), more.cast("long"))))
        .withColumn("quotient", F.col("target") / (2 * (F.col("seats") + F.col("k")) + 1))
        .withColumn("rank", F.row_number().over(ranked))
        .groupBy("shard", *SOURCE_KEY)
        .agg(F.first("seats").alias("seats"), F.count_if(F.col("rank") <= F.col("free")).alias("won"))
    )
    return extra.groupBy(*SOURCE_KEY).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("shard", (F.col("seats") + F.col("won")).alias("blocks")))),
            lambda x: x["blocks"],
        ).alias("blocks_to")
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 29) -> DataFrame:
    """Each row as ``row`` with ``size``, ``source_size``, ``target``, ``taken`` and ``shard_words``.

    ``taken`` counts the words the mix takes from the document, repeats
    included, never over three times its size; ``shard_words`` splits them by
    output shard. NULL texts and texts without words have size 0 and give
    nothing. An empty table gives no rows. Reruns give the same result.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_text"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
    ).withColumn("stretch", F.pmod("order", F.lit(STRETCHES)))

    stretch_key = [*SOURCE_KEY, "stretch"]
    along = Window.partitionBy(*SOURCE_KEY).orderBy("stretch")
    stretches = rows.groupBy(*stretch_key).agg(F.sum("size").alias("words"))
    begins = stretches.withColumn("begin", F.sum("words").over(along) - F.col("words")).drop("words")
    sizes = stretches.groupBy(*SOURCE_KEY).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes)
    plan = targets.join(block_quotas(targets, block_words, shards), SOURCE_KEY, "left")
    plan = begins.join(plan, SOURCE_KEY).checkpoint()  # one row per source and stretch

    in_stretch = Window.partitionBy(*stretch_key).orderBy("order", "size", F.xxhash64("row"))
    placed = rows.withColumn("end", F.sum("size").over(in_stretch.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(plan, stretch_key)
    start = F.col("begin") + F.col("end") - F.col("size")

    def words_within(read: F.Column) -> F.Column:
        """The document's words among the first ``read`` words of its source's endless line."""
        rounds = F.floor(read / F.col("source_size"))
        within = read - rounds * F.col("source_size") - start
        return rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), within))

    most = F.col("source_size") * MOST_REPEATS
    reads = F.transform("blocks_to", lambda b: F.least(b * block_words, most))
    upto = F.when(F.col("size") > 0, F.transform(reads, lambda r: words_within(r).cast("long")))
    upto = F.coalesce(upto, F.array_repeat(F.lit(0).cast("long"), shards))
    return (
        placed.withColumn("upto", upto)
        .withColumn(
            "shard_words",
            F.transform("upto", lambda w, i: w - F.when(i > 0, F.get("upto", i - 1)).otherwise(F.lit(0))),
        )
        .select(
            "row", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
            F.element_at("upto", -1).alias("taken"), "shard_words",
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each as often as the mix takes it, to the nearest whole copy."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    mixed = mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return mixed.select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of all sources takes from it."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "shard_words")
