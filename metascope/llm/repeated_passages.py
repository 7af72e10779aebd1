"""Passages that documents repeat from earlier ones, found by seeds that are extended both ways.

Every run of `width` words has an anchor: the smallest hash among the short runs of `SEED` words in it.
Neighbouring runs mostly share theirs, so a text needs only one seed for each stretch of about twenty words.
Equal runs have equal anchors, wherever they stand; so a passage that two documents share shows up as
equal seeds, and nothing else has to be compared.

Where the whole stretch around a seed is the same in several documents, one row of the smallest doc_id
speaks for all of them. Where one seed stands in different stretches, each of these is extended word by
word, once for all documents that hold it: its runs are looked up among those of the other stretches. Work
so grows with the number of different stretches, never with the pairs of documents that share them.
Overlapping matches join into maximal repeats of at least `width` words.

A document is a doc_id with its text. Null texts count as empty. Rows without an id keep all their words,
and others don't repeat them; rows that repeat an id don't repeat each other's text. Columns other than
doc_id and text play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.llm.textarrays import NOT_BLANK, Texts, running_sums, slices, span_hashes, window_hashes, word_spans
from metascope.sources.workspace import checkpointed, run_folder, scratch_path

WIDTH = 50
SEED = 8
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values, by doubling the stretch looked at."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words end to end, and the number of words of each text."""
    starts, ends = word_spans(texts, NOT_BLANK)
    return span_hashes(texts.prefix_hashes(), starts, ends), texts.count(starts)


def text_seeds(texts: Texts, width: int = WIDTH) -> tuple[np.ndarray, ...]:
    """anchor, stretch, owner, first, runs: for each stretch of runs with one anchor, its anchor, the hash of all
    its words, the number of its text, that of its first word and how many runs of `width` words it has."""
    words, counts = _word_hashes(texts)
    if len(words) < width:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    seeds = np.zeros(len(words) - SEED + 1, np.uint64)
    hashes, at = window_hashes(words, counts, SEED)
    seeds[at] = hashes
    anchors = _smallest(seeds, width - SEED + 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    whole = np.flatnonzero(owner[: len(anchors)] == owner[width - 1 :])
    anchors = anchors[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[whole[1:]] != owner[whole[:-1]])
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(whole)))
    start = whole[first]
    stretch = span_hashes(running_sums(words), start, start + runs + width - 1)
    return anchors[first], stretch, owner[start], start - (np.cumsum(counts) - counts)[owner[start]], runs


def _by_slice(cut: Callable[[pa.RecordBatch, Texts], list], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow that calls `cut` for each run of texts of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(cut(batch.slice(texts.first, len(texts)), texts), names)

    return run


def _seeds(documents: DataFrame, width: int) -> DataFrame:
    def cut(rows: pa.RecordBatch, texts: Texts) -> list:
        anchor, stretch, owner, first, runs = text_seeds(texts, width)
        own = rows.select(["doc_id", "text_key"]).take(pa.array(owner))
        return [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), *own.columns, pa.array(first, pa.int32()), pa.array(runs, pa.int32())]

    names = ["anchor", "stretch", "doc_id", "text_key", "first", "runs"]
    return documents.where("doc_id IS NOT NULL").mapInArrow(_by_slice(cut, names), "anchor long, stretch long, doc_id long, text_key long, first int, runs int")


def _extended(stretches: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """anchor, run (its hash), doc_id, text_key, first: every run of `width` words in the given stretches of documents."""

    def cut(rows: pa.RecordBatch, texts: Texts) -> list:
        words, counts = _word_hashes(texts)
        lists = rows["stretches"]
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
        anchor, first, runs = (column.to_numpy(zero_copy_only=False) for column in lists.flatten().flatten())
        each = np.repeat(np.arange(len(runs)), runs)
        within = np.arange(len(each)) - np.repeat(np.cumsum(runs) - runs, runs)
        place = first[each] + within
        start = (np.cumsum(counts) - counts)[owner[each]] + place
        run = span_hashes(running_sums(words), start, start + width)
        own = rows.select(["doc_id", "text_key"]).take(pa.array(owner[each]))
        return [pa.array(anchor[each]), pa.array(run.view(np.int64)), *own.columns, pa.array(place, pa.int32())]

    wanted = stretches.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("anchor", "first", "runs")).alias("stretches"))
    names = ["anchor", "run", "doc_id", "text_key", "first"]
    schema = "anchor long, run long, doc_id long, text_key long, first int"
    return documents.join(wanted, ["doc_id", "text_key"]).mapInArrow(_by_slice(cut, names), schema)


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    """The smallest doc_id of each group that several documents share."""
    found = rows.groupBy(*keys).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    return checkpointed(found.where("earliest < latest").drop("latest"))


def _matches(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, text_key, first, runs: runs of `width` words that also stand in a document with a smaller doc_id."""
    spark = documents.sparkSession
    path = run_folder(scratch_path(spark, "repeated_passages"))
    _seeds(documents, width).write.parquet(f"{path}/seeds")
    seeds = spark.read.parquet(f"{path}/seeds")
    anchors = seeds.groupBy("anchor").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), (F.min("stretch") != F.max("stretch")).alias("varied")
    )
    anchors = checkpointed(anchors.where("earliest < latest").drop("latest"))
    seeds.join(anchors, "anchor").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    varied = shared.where("varied").drop("earliest")
    stretches = varied.join(_earliest(varied, "anchor", "stretch"), ["anchor", "stretch"], "left")
    later = F.col("doc_id") > F.col("earliest")
    _extended(stretches.where(~F.coalesce(later, F.lit(False))), documents, width).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    extended = runs.join(_earliest(runs, "anchor", "run"), ["anchor", "run"]).withColumn("runs", F.lit(1))
    columns = ["doc_id", "text_key", "first", "runs"]
    return shared.where(~F.col("varied") & later).select(columns).union(stretches.where(later).select(columns)).union(extended.where(later).select(columns))


def _merged(found: pa.ListScalar, width: int) -> list[dict[str, int]]:
    """Matches of one document as stretches of words that neither overlap nor touch."""
    if not found.is_valid or not len(found.values):
        return []
    first, runs = (column.to_numpy() for column in found.values.flatten())
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate((first + runs + width - 1)[order])
    new = np.append(True, first[1:] > end[:-1])
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(first[new], end[np.append(new[1:], True)], strict=True)]


def cut_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_words, passages (first and last word of each, from 0) and kept of each document.

    passages: its longest stretches of words in which every run of `width` also stands in a document with a
    smaller doc_id, merged where they overlap or touch. kept: all other words, joined by one space.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    found = _matches(documents, width).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "runs")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, passages, kept = [], [], []
            for text, own in zip(batch["text"].cast(pa.binary()), batch["found"], strict=True):
                words = text.as_py().split()
                counts.append(len(words))
                passages.append(_merged(own, width))
                for passage in reversed(passages[-1]):
                    del words[passage["first"] : passage["last"] + 1]
                kept.append(b" ".join(words))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(passages, SPANS), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "passages", "kept"])

    schema = "doc_id long, n_words long, passages array<struct<first: int, last: int>>, kept string"
    return documents.join(found, ["doc_id", "text_key"], "left").select("doc_id", "text", "found").mapInArrow(cut, schema)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    cut = cut_repeats(read_corpus(spark, tables_dir, "documents"))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda total, one: total + one["last"] - one["first"] + 1)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
