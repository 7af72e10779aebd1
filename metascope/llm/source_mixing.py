"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source gets a target number of words from its weight, at most `MAX_REPEATS` times its own size.
Its documents lie in shards of bounded size. Equal blocks of words are then allocated to the shards
like seats to parties: a shard with k blocks bids target / (2k + 1) for the next, and the highest bids
win. Within a shard, documents follow each other in a seeded order, and its quota of blocks is taken
from the start, going round again when the shard is used up. Only sums per source and shard are
shuffled; null texts have size 0 and documents without a source form a source of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.sources.workspace import checkpointed

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 8
SHARD_WORDS = 32_768


def _numbered(sources: DataFrame) -> DataFrame:
    """Adds `place`, the position of each source by code point, null last, without sorting in one task."""
    ordered = sources.repartitionByRange(F.col("source").isNull(), F.col("source"))
    parts = checkpointed(ordered.withColumn("part", F.spark_partition_id()))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = parts.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    return parts.join(before, "part").select("source", "source_size", (F.col("before") + within - 1).alias("place"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target: shares of all words by weight, none above `max_repeats` times its source.

    What a full source can't take is shared among the others again, until none is above its limit.
    """
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = checkpointed(sources.select("source", "source_size", weight.alias("weight"), (max_repeats * F.col("source_size")).alias("most")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * share > F.col("most")
        now = sources.agg(F.sum(above.cast("long")), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        if now[0] in (None, full) or not now[2]:
            break
        share, full = (total - (now[1] or 0)) / now[2], now[0]
    return sources.select("source", "source_size", F.least("most", F.col("weight") * F.lit(float(share))).cast("double").alias("target"))


def apportion(shards: DataFrame, block_words: int, at_once: int = 30) -> DataFrame:
    """Adds `blocks`: the quota of each shard when blocks for all votes go to the highest bids.

    The quotas are votes / divisor, rounded, for a divisor at which they add up to all blocks. Each pass over the
    shards adds them up for `at_once` divisors and goes on between the two that enclose the right one. Only
    where equal bids compete for the last blocks does no divisor fit; a hash then chooses among them.
    """
    shards = checkpointed(shards)
    count, votes, most = shards.agg(F.count("*"), F.sum("votes"), F.max("votes")).first()
    wanted = round((votes or 0) / block_words)
    if not wanted:
        return shards.withColumn("blocks", F.lit(0).cast("long"))

    def rounded(divisor: float) -> Column:
        return F.floor(F.col("votes") / F.lit(divisor) + 0.5)

    low, high, given = votes / (wanted + count), 2.0 * most + 1, 0
    while given < wanted and high - low > 1e-13 * high:
        divisors = [low * (high / low) ** (k / at_once) for k in range(at_once)] + [high]
        sums = shards.agg(*(F.sum(rounded(divisor)).alias(str(k)) for k, divisor in enumerate(divisors))).first()
        first = next(k for k, total in enumerate(sums) if total <= wanted)
        low, high, given = divisors[max(first - 1, 0)], divisors[first], sums[first]
    shards = shards.withColumn("blocks", rounded(high))
    if given == wanted:
        return shards
    bids = shards.orderBy((F.col("votes") / (2 * F.col("blocks") + 1)).desc(), F.xxhash64("source", "shard")).limit(wanted - given)
    won = bids.select(F.col("source").alias("s"), F.col("shard").alias("h"), F.lit(1).alias("won"))
    joined = shards.join(won, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")), "left")
    return joined.select(*shards.drop("blocks").columns, (F.col("blocks") + F.coalesce("won", F.lit(0))).alias("blocks"))


def _laid_out(documents: DataFrame, seed: int, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each document with its source, its shard, the words `wanted` from that shard, and its places there.

    start: words before it in the seeded order; place: its number by size.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = checkpointed(documents.select(F.col("doc_id").cast("long"), "source", words.alias("size")))
    targets = source_targets(sized)
    placed = sized.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
    shard = F.expr(f"pmod(xxhash64({seed}, doc_id), greatest(1, ceil(source_size / {shard_words})))")
    placed = placed.select("doc_id", "size", "source", "source_size", "target", shard.alias("shard"))
    shards = placed.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("shard_size"))
    shards = shards.withColumn("votes", F.coalesce(F.col("target") * F.col("shard_size") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    quotas = apportion(shards.drop("source_size", "target"), block_words).select(F.col("source").alias("s"), F.col("shard").alias("h"), "shard_size", "blocks")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    laid = placed.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    by_size = Window.partitionBy("source", "shard").orderBy("size", F.xxhash64(F.lit(seed + 2), "doc_id"), "doc_id")
    laid = laid.withColumn("place", F.row_number().over(by_size).cast("long"))
    laid = laid.join(quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")))
    return laid.withColumn("wanted", F.least(F.col("blocks") * block_words, MAX_REPEATS * F.col("shard_size")).cast("long"))


def mix_documents(documents: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """doc_id, size, source_size, target and taken (words that the mix takes, repeats counted) of each document."""
    laid = _laid_out(documents, seed, block_words, shard_words)
    rounds = F.coalesce(F.expr("wanted div nullif(shard_size, 0)"), F.lit(0))
    rest = F.greatest(F.lit(0), F.least("size", F.col("wanted") - F.col("rounds") * F.col("shard_size") - F.col("start")))
    laid = laid.withColumn("rounds", rounds)
    return laid.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("rounds") + rest).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each in whole copies.

    The wanted share of a shard's words is the rate at which every document of it enters, long or short.
    Going through a shard by size from a seeded start, a document gets a copy whenever the sum of rates
    passes a whole number, so documents of all sizes are drawn evenly. Rows that share a doc_id, or have
    none, share their copies by a hash of the text. Copies of a row follow each other.
    """
    laid = _laid_out(documents, seed).where("size > 0")
    laid = laid.withColumn("begin", F.expr(f"pmod(xxhash64({seed + 3}, source, shard), shard_size)"))
    copies = F.expr("(place * wanted + begin) div shard_size - ((place - 1) * wanted + begin) div shard_size")
    taken = laid.groupBy("doc_id").agg(F.sum(copies).alias("copies"), F.count("*").alias("sharing")).where("copies > 0")
    taken = taken.select(F.struct("doc_id").alias("which"), "copies", "sharing")
    rows = documents.select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("which"), F.struct("*").alias("row"))
    draw = F.when(F.col("sharing") > 1, F.pmod(F.xxhash64(F.lit(seed + 4), "row.text"), F.col("sharing"))).otherwise(0)
    times = F.when(F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D]")) > 0, F.floor((F.col("copies") + draw) / F.col("sharing"))).otherwise(0)
    drawn = rows.join(taken, "which").select("row", times.cast("int").alias("times")).where("times > 0")
    return drawn.select("row", F.explode(F.expr("sequence(1, times)"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes into a mix of all documents."""
    return mix_documents(read_corpus(spark, tables_dir, "documents"))
