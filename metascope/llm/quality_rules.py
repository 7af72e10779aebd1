"""Quality rules: boosted trees over the statistics of a document, after two fixed rules.

Statistics come from whole texts. A model learns from labelled documents which statistics go with
poor text; more symbols, repeated words or repeated lines can only make its verdict worse. Null
texts count as empty. Documents without words fail the fixed rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.boosted_trees import Trees, fit_trees
from metascope.llm.textarrays import NOT_BLANK, Texts, look_up, mix, repeated, slices, span_hashes, window_hashes, word_spans
from metascope.llm.corpus import read_corpus

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, with the direction in which each may move the chance of poor text.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": 1,
    "repeated_words": 1,
    "repeated_lines": 1,
    "upper_share": 1,
    "mark_share": 0,
    "digit_share": 0,
    "words_per_line": 0,
    "distinct_words": 0,
}

_CODE = np.arange(256)
_SYMBOLS = np.isin(_CODE, list(b"#*$%&|<>"))
_UPPER = (_CODE >= 0x41) & (_CODE <= 0x5A)
_DIGITS = (_CODE >= 0x30) & (_CODE <= 0x39)
_MARKS = NOT_BLANK & (_CODE > 0x20) & (_CODE < 0x7F) & ~_UPPER & ~_DIGITS & ~((_CODE >= 0x61) & (_CODE <= 0x7A))
_CONTINUES = (_CODE & 0xC0) == 0x80


def text_statistics(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS (texts, 5) as whole numbers and FEATURES (texts, 10) of each text."""
    data, size = texts.data, len(texts)
    starts, ends = word_spans(texts, NOT_BLANK)
    words = texts.count(starts)
    owner = np.repeat(np.arange(size), words)
    sums = texts.prefix_hashes()
    hashes = span_hashes(sums, starts, ends)

    def places(marks: np.ndarray) -> np.ndarray:
        return texts.count(np.flatnonzero(look_up(marks, data)))

    chars = np.bincount(owner, ends - starts, size).astype(np.int64) - places(_CONTINUES)
    salts = mix(np.arange(size, dtype=np.uint64) + np.uint64(1))

    windows, first = window_hashes(hashes, words, WINDOW)
    again = repeated(windows ^ salts[owner[first]], first_too=True)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + WINDOW, -1)
    covered = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=size)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_owner = np.repeat(np.arange(size), texts.count(breaks) + 1)
    line_ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = line_owner[filled]
    lines = span_hashes(sums, line_starts[filled], line_ends[filled]) ^ salts[line_owner]
    dup_lines = np.bincount(line_owner[repeated(lines)], minlength=size)
    n_lines = np.bincount(line_owner, minlength=size)

    symbols = places(_SYMBOLS)
    new_words = np.bincount(owner[~repeated(hashes ^ salts[owner])], minlength=size)
    some_words, some_chars = np.maximum(words, 1), np.maximum(chars, 1)
    features = [
        np.log1p(words),
        chars / some_words,
        symbols / some_words,
        covered / some_words,
        dup_lines / np.maximum(n_lines, 1),
        places(_UPPER) / some_chars,
        places(_MARKS) / some_chars,
        places(_DIGITS) / some_chars,
        words / np.maximum(n_lines, 1),
        new_words / np.sqrt(some_words),
    ]
    return np.stack([words, chars, symbols, dup_lines, covered], 1), np.stack(features, 1)


def _batch_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [text_statistics(texts) for texts in slices(column)]
    if not parts:
        return np.zeros((0, len(COUNTS)), np.int64), np.zeros((0, len(FEATURES)))
    counts, features = zip(*parts, strict=True)
    return np.concatenate(counts), np.concatenate(features)


def fails_fixed_rules(counts: np.ndarray) -> np.ndarray:
    words, covered = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * covered > MAX_REPEATED_PERCENT * words)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Learn which statistics go with label quality = 0.

    Reads at most `max_rows` labelled documents, chosen by a hash of their id; only their numbers
    reach the driver. Without labels of both kinds the model passes every document.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .select("doc_id", (F.col("quality") == 0).cast("int").alias("poor"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _batch_statistics(batch["text"])[1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["poor"], *map(pa.array, features.T)], ["doc_id", "poor", *FEATURES])

    schema = "doc_id long, poor int, " + ", ".join(f"{name} double" for name in FEATURES)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = labelled.mapInArrow(statistics, schema).toPandas().sort_values(["doc_id", "poor"])
    return fit_trees(table[list(FEATURES)].to_numpy(float), table["poor"].to_numpy(float), np.array([*FEATURES.values()]))


def judge_documents(documents: DataFrame, model: Trees, max_poor: float = 0.5) -> DataFrame:
    """doc_id, the counts, base_failed, kept and poor_score of each document, in one pass without a shuffle.

    kept is false where a fixed rule fails or the model gives poor text more than `max_poor`.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _batch_statistics(batch["text"])
            failed, poor = fails_fixed_rules(counts), model.probability(features)
            columns = [batch["doc_id"], *map(pa.array, counts.T), pa.array(failed), pa.array(~failed & (poor <= max_poor)), pa.array(poor)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "poor_score"])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean, poor_score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def keep_good_documents(documents: DataFrame, model: Trees, max_poor: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _batch_statistics(batch["text"])
            yield batch.filter(pa.array(~fails_fixed_rules(counts) & (model.probability(features) <= max_poor)))

    return documents.mapInArrow(keep, documents.schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and counts of every document, by a model that learns from the labels table."""
    documents, labels = read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")
    return judge_documents(documents, train_quality_model(documents, labels))
