"""Spelling variants: words of a corpus that are one edit apart, and the form that most texts use.

Letters are hashed to a few symbols, so that a word's neighbourhood, all words one edit away from it,
stays small whatever the alphabet. Words hand out the keys of the forms one edit away from their reduced
form; the vocabulary is joined on its own reduced key, and each pair found is verified on the words as they
stand. Neighbourhoods are mutual: what one word reaches by an insertion, the other reaches by a deletion. So
each pair of forms is handed out from one side only, which leaves a third of the keys and still covers the
full neighbourhoods. A key is a 64-bit polynomial hash, from which the keys of all neighbours follow with a
few operations each, however long the word; equal keys of different forms only add candidates.

Null texts hold no words. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metascope.llm.textarrays import BASE, BASE_INVERSE, mix, power_table
from metascope.sources.workspace import checkpointed, run_folder, scratch_path

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
#: Symbols that letters are hashed to. More of them mean more keys for a word, and fewer false candidates.
SYMBOLS = 8
KEY_BYTES = 1 << 22


def letter_runs(documents: DataFrame) -> DataFrame:
    """doc_id and run: every longest run of letters in every text, with A-Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    runs = documents.select(F.col("doc_id").cast("long"), run.alias("run"))
    return runs.withColumn("run", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run")))


def frequent_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its number of rows, for words of at least `min_length` characters and `min_count` rows."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def neighbour_keys(codes: np.ndarray, sizes: np.ndarray, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of each word's reduced form; further keys and the number of the word that hands each out.

    codes: code points of words end to end; sizes: the length of each word. The further keys are those of all
    forms with one symbol deleted, or replaced by a later one; a word hands out no form twice.
    """
    alphabet = mix(np.arange(1, symbols + 1, dtype=np.uint64))
    reduced = (mix(codes.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    power = power_table(BASE, int(sizes.max(initial=0)) + 1)[np.arange(len(codes)) - (ends - sizes)[owner]]
    terms = alphabet[reduced] * power
    sums = np.append(np.uint64(0), np.cumsum(terms))
    whole = sums[ends] - sums[ends - sizes]
    behind = sums[ends][owner] - sums[1:]

    following = np.append(reduced[1:], -1)
    following[ends - 1] = -1
    last = following != reduced  # Of equal neighbours, only the last is deleted.
    keys, owners = [(whole[owner] - terms - behind + behind * np.uint64(BASE_INVERSE))[last]], [owner[last]]
    lengths = [sizes[owner[last]] - 1]
    for symbol in range(1, symbols):
        earlier = reduced < symbol
        keys.append((whole[owner] - terms + alphabet[symbol] * power)[earlier])
        owners.append(owner[earlier])
        lengths.append(sizes[owner[earlier]])

    def salted(key: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix(key + mix(length.astype(np.uint64)))

    return salted(whole, sizes), salted(np.concatenate(keys), np.concatenate(lengths)), np.concatenate(owners)


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """word, n, near, near_n: all pairs of words that differ by one inserted, deleted or replaced character, both ways round."""

    def keyed(batches: Iterator[pa.RecordBatch], neighbours: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            ends = np.cumsum([len(word) for word in words]) * symbols * 8
            for rows in np.split(np.arange(len(words)), np.flatnonzero(np.diff(ends // KEY_BYTES)) + 1):
                if len(rows):
                    some = words[rows[0] : rows[-1] + 1]
                    codes = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32)
                    own, further, owners = neighbour_keys(codes, np.array([len(word) for word in some]), symbols)
                    is_own = np.arange(len(own) + len(further) * neighbours) < len(own)
                    keys = np.append(own, further)[: len(is_own)]
                    taken = batch.slice(rows[0], len(rows)).take(pa.array(np.append(np.arange(len(own)), owners)[: len(is_own)]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(is_own), *taken.columns], ["key", "own", "word", "n"])

    schema = "key long, own boolean, word string, n long"
    asked = vocabulary.select("word", "n").mapInArrow(lambda batches: keyed(batches, True), schema)
    held = vocabulary.select("word", "n").mapInArrow(lambda batches: keyed(batches, False), schema)
    pairs = asked.join(held.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
    once = ~F.col("own") | (F.col("word") < F.col("near"))  # Words with the same reduced form find each other twice.
    pairs = pairs.where(once & (F.levenshtein("word", "near", 1) == 1))
    here, there = F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(here, there)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last word reached from it by going from form to form.

    Every round doubles the distance looked ahead. A form is at least twice as frequent as its word, so
    that chains are short and can't be loops.
    """
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(further, "root", "left")
        links = checkpointed(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def group_variants(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """word, n, form, form_n, root and n_near of each word of a vocabulary with distinct words and counts.

    form: the most frequent word one edit away, if at least twice as frequent; of equals, the first in the order
    of code points. root: the last form on the way from form to form, or the word itself.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    found = near_words(vocabulary, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = checkpointed(found.select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))
    words = vocabulary.select("word", "n").join(found, "word", "left")
    common = F.col("form_n") >= 2 * F.col("n")
    words = checkpointed(words.select(
        "word", "n", F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near")
    ))
    roots = follow_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """`group_variants` of the frequent words among `words`, one row for each time that a text has one."""
    path = run_folder(scratch_path(words.sparkSession, "spelling_variants"))
    frequent_words(words, min_length, min_count).write.parquet(path)
    return group_variants(words.sparkSession.read.parquet(path)).select("word", "form", "root", "n", "n_near", "form_n")
