"""Exact duplicates through an extendible-hash index on shared files.

Each distinct text has one index entry under its 64-bit key. Entries are found by grouping on key and
text, so texts that only collide in their key are told apart byte by byte and follow each other in the
bucket. A directory over the first bits of the keys says which bucket an entry lies in: it starts with
one bucket and doubles, splitting the buckets that hold more than `capacity` entries. Index files hold
the entries by range of buckets.

A document is looked up the same way: the first bits of its key name a slot of the directory, the slot its
bucket, and there the entry in the chain of its key whose text has the same digest. Everything runs on
DataFrame functions. Copies are combined before they are shuffled, so a text that fills a third of a table
costs no single task. A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.sources.workspace import run_folder, scratch_path

#: Entries that a bucket holds before it splits, and how often the directory may double.
CAPACITY = 100_000
MAX_DEPTH = 14


@dataclass
class TextIndex:
    """directory: slot, bucket; entries: bucket, key, text_sha256, keep_id (the largest doc_id of the text) and group_size."""

    directory: DataFrame
    entries: DataFrame


def _slot(key: Column) -> Column:
    """The slot of the directory that a key belongs to: its first bits."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("key"))


def bucket_directory(entries: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """slot, bucket: for each value of the first `max_depth` bits in use, the bucket it points to.

    A bucket at depth d is shared by all slots with the same d bits; it is the shallowest one that
    does not hold more than `capacity` entries. The directory has at most 2**max_depth rows.
    """
    slots = entries.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("slot")).agg(F.count("*").alias("n")).coalesce(1)
    depths = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    depths = depths.withColumn("bits", F.expr(f"shiftright(slot, {max_depth} - depth)"))
    full = depths.groupBy("depth", "bits").agg(F.sum("n").alias("held"))
    fitting = full.where((F.col("held") <= capacity) | (F.col("depth") == max_depth))
    found = depths.join(fitting, ["depth", "bits"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return found.select("slot", F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)").alias("bucket"))


def build_index(documents: DataFrame, path: str, capacity: int = CAPACITY) -> TextIndex:
    """Write the index of all distinct texts to `path`, a new folder, and return it."""
    spark = documents.sparkSession
    chains = _keyed(documents).groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = chains.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    entries.write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    bucket_directory(entries, capacity).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")
    placed = entries.withColumn("slot", _slot(F.col("key"))).join(F.broadcast(directory), "slot").drop("slot")
    placed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(f"{path}/buckets")
    return TextIndex(directory, spark.read.parquet(f"{path}/buckets"))


def _looked_up(rows: DataFrame, index: TextIndex, condition: Column | bool = True) -> DataFrame:
    """Rows with the entry of their text, where it meets the condition. `text` is a struct of key and text_sha256."""
    slots = rows.withColumn("slot", _slot(F.col("text.key"))).join(F.broadcast(index.directory), "slot").drop("slot")
    same = (F.col("text.key") == F.col("key")) & (F.col("text.text_sha256") == F.col("text_sha256"))
    return slots.withColumnRenamed("bucket", "place").join(index.entries, (F.col("place") == F.col("bucket")) & same & condition)


def find_duplicates(documents: DataFrame, index: TextIndex) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of each document."""
    probes = _keyed(documents).select("doc_id", F.struct("key", F.sha2("text", 256).alias("text_sha256")).alias("text"))
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return _looked_up(probes, index).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One row of each text, that with the largest doc_id, with all columns. Of rows that repeat, one stays."""
    index = build_index(documents, run_folder(scratch_path(documents.sparkSession, "exact_dedup")))
    text = F.coalesce("text", F.lit(""))
    which = F.struct(F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), which.alias("text"), F.struct("*").alias("row"))
    kept = _looked_up(rows, index, F.col("id").eqNullSafe(F.col("keep_id")))
    return kept.dropDuplicates(["key", "text_sha256"]).select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    documents = read_corpus(spark, tables_dir, "documents")
    return find_duplicates(documents, build_index(documents, run_folder(scratch_path(spark, "exact_dedup"))))
