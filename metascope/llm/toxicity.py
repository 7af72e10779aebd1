"""Toxicity by compression distance: which of two zstandard dictionaries makes a window shorter.

Both dictionaries hold the words that all texts use; one adds what is typical of toxic texts, the other
what is typical of ordinary ones. Every word of a text is a window: it is compressed with both, and its
gain is the number of bytes by which the toxic dictionary is better. Inflected and misspelt words that it
knows nearly whole count too, if the gain is large; a window that merely shares syllables with a toxic word
gains nothing. Each window is followed by a tail that both dictionaries know, since zstandard looks for
nothing in the last bytes of its input.

Thresholds on the gains of a document are calibrated on labelled documents that trained neither
dictionary, as boosted trees whose score only rises with the gains. Windows see the text alone; a null or
empty text has no gain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.boosted_trees import Trees, fit_trees
from metascope.llm.corpus import read_corpus
from metascope.llm.textarrays import LOWER, mix, slices, span_hashes, window_hashes, word_spans
from metascope.sources.workspace import checkpointed

#: Labelled documents that training reads at most, of each label, and words whose counts it looks at.
MAX_ROWS, MAX_WORDS = 3_000, 100_000
#: Bytes of the words that both dictionaries share, and of those typical of one side.
SHARED_BYTES, TYPICAL_BYTES = 48_000, 8_000
#: Log of how many times more often a typical word stands in texts of its side.
MIN_ODDS = 2.5
#: Texts that have a typical word at least, near-copies counted once, and the least log of how much likelier its
#: counts are if it belongs to one side than by chance: among a hundred thousand words, hardly one gets there by chance.
MIN_TEXTS, MIN_EVIDENCE = 4, 8
#: Bytes that a word known nearly whole may take beyond one known whole, and its least gain.
NEARLY, LEAST_GAIN = 2, 4
#: Neighbouring words whose smallest hash tells near-copies.
SHINGLE = 5
LEVEL = 3
TAIL = b"0123456789~!@#$%^&*()_+=0123456789~!@#$%"
#: Gains in bytes whose number of windows is counted.
GAINS = (1, 2, 3, 4, 5, 6)

_CODE = np.arange(256)
#: Windows hold letters; punctuation and digits part them.
_LETTERS = ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (_CODE >= 0x80)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    thresholds: Trees


class _Gains:
    """Compressed lengths of windows with both dictionaries; each distinct window is compressed once."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        kinds = [zstandard.ZstdCompressionDict(d + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (toxic, ordinary)]
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, window_log=17, hash_log=17, chain_log=17, search_log=10, min_match=4, strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
        for kind in kinds:
            kind.precompute_compress(compression_params=settings)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(dict_data=d, compression_params=settings).compress for d in kinds)
        #: Compressed length of a word that the toxic dictionary has as a whole.
        self.whole = np.median([len(self.toxic(_window(word))) for word in toxic.split()[-100:]] or [0])

    def __call__(self, words: list[bytes]) -> np.ndarray:
        lengths = np.array([(len(self.ordinary(w)), len(self.toxic(w))) for w in map(_window, words)], np.int64).reshape(-1, 2)
        gain = lengths[:, 0] - lengths[:, 1]
        nearly = (lengths[:, 1] <= self.whole + NEARLY) & (gain >= LEAST_GAIN)
        return np.where((lengths[:, 1] <= self.whole) | nearly, gain, 0)


def _window(word: bytes) -> bytes:
    return b" " + word + b" " + TAIL


def _features(column: pa.Array, gains: _Gains) -> np.ndarray:
    """For each text: how many windows gain at least each of GAINS, the same per window, and the largest gain."""
    result = []
    for texts in slices(column):
        texts = texts.lower_case()
        starts, ends = word_spans(texts, _LETTERS)
        keys = span_hashes(texts.prefix_hashes(), starts, ends)
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        data = texts.data.tobytes()
        gain = gains([data[a:b] for a, b in zip(starts[first], ends[first], strict=True)])[same]
        counts = texts.count(starts)
        owner = np.repeat(np.arange(len(texts)), counts)
        reached = np.stack([np.bincount(owner[gain >= g], minlength=len(texts)) for g in GAINS], 1)
        most = np.zeros(len(texts))
        np.maximum.at(most, owner, gain)
        result.append(np.column_stack([reached, reached / np.maximum(counts, 1)[:, None], most]))
    return np.concatenate(result) if result else np.zeros((0, 2 * len(GAINS) + 1))


def _word_counts(rows: DataFrame) -> tuple[Counter, Counter]:
    """In how many toxic and ordinary texts each of the most frequent windows stands, near-copies counted once.

    Texts count as one if their smallest hash of neighbouring words is the same, as in most near-copies.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for texts in slices(batch["text"]):
                texts = texts.lower_case()
                starts, ends = word_spans(texts, _LETTERS)
                keys = span_hashes(texts.prefix_hashes(), starts, ends)
                counts = texts.count(starts)
                owner = np.repeat(np.arange(len(texts)), counts)
                shingles, at = window_hashes(keys, counts, min(SHINGLE, max(1, len(keys))))
                origin = np.full(len(texts), 2**64 - 1, np.uint64)
                np.minimum.at(origin, owner[at], shingles)
                _, first = np.unique(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
                data = texts.data.tobytes()
                found = [data[a:b] for a, b in zip(starts[first], ends[first], strict=True)]
                columns = [pa.array(found, pa.binary()), pa.array(toxic[texts.first + owner[first]]), pa.array(origin[owner[first]].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "origin"])

    found = rows.mapInArrow(words, "word binary, toxic int, origin long").groupBy("word")
    found = found.agg(*(F.countDistinct(F.when(F.col("toxic") == kind, F.col("origin"))).alias(name) for kind, name in ((1, "toxic"), (0, "ordinary"))))
    table = found.orderBy((F.col("toxic") + F.col("ordinary")).desc(), "word").limit(MAX_WORDS).toPandas()
    counts = [Counter({bytes(word): n for word, n in zip(table.word, table[side], strict=True) if n}) for side in ("toxic", "ordinary")]
    return counts[0], counts[1]


def _dictionaries(toxic: Counter, ordinary: Counter, toxic_size: int, ordinary_size: int) -> tuple[bytes, bytes]:
    """The content of both dictionaries; the best words come last, where references to them are shortest."""

    def packed(words: list[bytes], most: int) -> bytes:
        fitting = np.searchsorted(np.cumsum([len(word) + 1 for word in words]), most, side="right")
        return b" " + b" ".join(reversed(words[:fitting])) + b" "

    def typical(own: Counter, other: Counter, own_size: int, other_size: int) -> list[bytes]:
        share, odds = (own_size + 1) / (own_size + other_size + 2), {}
        for w, n in own.items():
            evidence = n * np.log(n / (n + other[w]) / share) + other[w] * np.log(max(other[w], 1) / (n + other[w]) / (1 - share))
            if n >= MIN_TEXTS and evidence >= MIN_EVIDENCE:
                odds[w] = np.log((n + 0.5) / (own_size + 1) / ((other[w] + 0.5) / (other_size + 1)))
        return sorted((w for w in odds if odds[w] > MIN_ODDS), key=lambda w: (-own[w] * odds[w], w))

    sides = typical(toxic, ordinary, toxic_size, ordinary_size), typical(ordinary, toxic, ordinary_size, toxic_size)
    special = set(sides[0]) | set(sides[1])
    everywhere = sorted((w for w in toxic.keys() | ordinary.keys() if w not in special), key=lambda w: (-toxic[w] - ordinary[w], w))
    shared = packed(everywhere, SHARED_BYTES)
    return shared + packed(sides[0], TYPICAL_BYTES), shared + packed(sides[1], TYPICAL_BYTES)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Train on at most `max_rows` documents of each label, chosen by a hash of their id.

    Two thirds train the dictionaries, the rest the thresholds. Their texts stay on the executors; only counts of
    words and gains reach the driver. Without both labels every score is the share of toxic documents among the labels.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("toxic = 1").orderBy(*order).limit(max_rows).union(known.where("toxic = 0").orderBy(*order).limit(max_rows))
    part = F.expr("pmod(xxhash64(1, doc_id), 3)").alias("part")
    rows = checkpointed(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part).join(F.broadcast(sample), "doc_id"))
    sizes = {row["toxic"]: row["count"] for row in rows.where("part != 0").groupBy("toxic").count().collect()}
    contents = _dictionaries(*_word_counts(rows.where("part != 0")), sizes.get(1, 0), sizes.get(0, 0))
    names = [f"gain_{k}" for k in range(2 * len(GAINS) + 1)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = _Gains(*contents)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *map(pa.array, _features(batch["text"], gains).T)], ["doc_id", "toxic", *names])

    schema = "doc_id long, toxic int, " + ", ".join(f"{name} double" for name in names)
    rest = rows.where("part = 0").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text").mapInArrow(measured, schema)
    table = rest.toPandas().sort_values(["doc_id", "toxic", *names])
    return ToxicityModel(*contents, fit_trees(table[names].to_numpy(float), table.toxic.to_numpy(float), np.ones(len(names)), depth=2))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *extra: Column) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) of each document, after them the columns `extra`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = _Gains(model.toxic, model.ordinary)
        for batch in batches:
            chance = model.thresholds.probability(_features(batch["text"], gains))
            columns = [batch[0], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
    schema = rows.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), *rows.columns[2:]).schema
    return rows.mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; held_out marks the other fifth."""
    documents, labels = read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(documents, train_toxicity_model(documents, labels.where(~held_out)), held_out.alias("held_out"))
    return scored.select("doc_id", "held_out", "score", "predicted")
