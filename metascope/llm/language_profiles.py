"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, in order. A document's own
most frequent n-grams are compared with each profile: every n-gram adds how far it is out of place, or
the profile's length if it is not in it. The language with the smallest sum wins.

Letters are lower-case a-z and the bytes of other characters; anything else is a blank. An n-gram may
begin or end with a blank but not have one inside. Documents are ranked by the n-grams that occur in any
profile. A text that is null or has no letter gets `UNKNOWN`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.llm.textarrays import LOWER, Texts, look_up, slices

UNKNOWN = "und"
PROFILE = 400
DOCUMENT_PROFILE = 300

_CODE = np.arange(256)
_BLANK = 1
#: 0: no letter, 1: blank, 2 to 27: a-z, then bytes above 0x7F.
_LETTER = np.where(_CODE >= 0x80, _CODE - 0x80 + 28, np.where((LOWER >= 0x61) & (LOWER <= 0x7A), LOWER.astype(int) - 0x61 + 2, _BLANK)).astype(np.uint8)
_BASE = 156


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of all n-grams of one length, and the byte at which each starts."""
    letters = look_up(_LETTER, texts.data).astype(np.int32)
    filled = letters != _BLANK
    last = np.zeros(len(letters), bool)
    last[texts.bounds[1:][texts.bounds[1:] > 0] - 1] = True
    at = np.flatnonzero(filled)
    yield letters[at], at
    if len(letters) > 1:
        at = np.flatnonzero((filled[:-1] | filled[1:]) & ~last[:-1])
        yield letters[at] * _BASE + letters[at + 1], at
    if len(letters) > 2:
        at = np.flatnonzero(filled[1:-1] & ~last[:-2] & ~last[1:-1])
        yield (letters[at] * _BASE + letters[at + 1]) * _BASE + letters[at + 2], at


def learn_profiles(documents: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """For each language of the column `lang`, the codes of its most frequent n-grams in all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(langs):
                total = np.zeros(_BASE**3, np.int64)
                for texts in slices(batch["text"].filter(pa.array(langs == lang)), 1 << 22, 1 << 22):
                    for codes, _ in _grams(texts):
                        total += np.bincount(codes, minlength=len(total))
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "gram", "n"])

    known = documents.where(F.col("lang").isNotNull()).select("lang", "text")
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    for keys in (["lang", F.col("gram") % 16], ["lang"]):
        totals = totals.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "gram"))).where(F.col("place") <= size)
    table = totals.toPandas().sort_values(["lang", "place"])
    return {str(lang): rows["gram"].to_numpy() for lang, rows in table.groupby("lang")}


def _without_letters(texts: Texts) -> np.ndarray:
    letters = look_up(_LETTER, texts.data)
    plain = texts.count(np.flatnonzero((letters > _BLANK) & (letters < 28)))
    return np.array([not n and not any(map(str.isalpha, texts.data[a:b].tobytes().decode("utf-8", "replace"))) for n, a, b in zip(plain, texts.bounds, texts.bounds[1:])], bool)


def gram_places(profiles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each n-gram of any profile, by code, else -1; and (languages, numbers): its place, else -1."""
    vocabulary = np.unique(np.concatenate(profiles)) if profiles else np.zeros(0, np.int64)
    index = np.full(_BASE**3, -1, np.int32)
    index[vocabulary] = np.arange(len(vocabulary))
    places = np.full((len(profiles), len(vocabulary)), -1)
    for own, profile in zip(places, profiles, strict=True):
        own[index[profile]] = np.arange(len(profile))
    return index, places


def distances(texts: Texts, index: np.ndarray, places: np.ndarray, size: int = DOCUMENT_PROFILE) -> np.ndarray:
    """(texts, languages): mean out-of-place distance, from 0 to 1."""
    width = places.shape[1]
    counts = np.zeros(len(texts) * width, np.int64)
    for codes, at in _grams(texts):
        gram = index[codes]
        owner = np.repeat(np.arange(len(texts)), texts.count(at))
        counts += np.bincount(owner[gram >= 0] * width + gram[gram >= 0], minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    order = np.argsort(-counts, axis=1, kind="stable")[:, :size]
    used = np.take_along_axis(counts, order, 1) > 0
    rank = np.arange(order.shape[1])
    result = []
    for place in places:
        own = place[order]
        apart = np.where(own >= 0, np.minimum(np.abs(own - rank), PROFILE), PROFILE)
        result.append((apart * used).sum(1) / np.maximum(used.sum(1), 1) / PROFILE)
    return np.stack(result, 1)


def predict_languages(documents: DataFrame, profiles: dict[str, np.ndarray], *extra: Column) -> DataFrame:
    """doc_id, lang_pred and score of each document, after them the columns `extra`.

    score compares the best language with the second: 0.5 for a tie, up to 1; 0 for `UNKNOWN`.
    """
    names, ranked = list(profiles), list(profiles.values())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, places = gram_places(ranked)
        for batch in batches:
            langs, scores = [], []
            for texts in slices(batch["text"]):
                silent = _without_letters(texts) | (not names)
                away = distances(texts, index, places) if names else np.zeros((len(texts), 1))
                best = away.argmin(1)
                near = np.sort(np.column_stack([away, np.ones(len(texts))]), 1)
                scores.append(np.where(silent, 0.0, near[:, 1] / np.maximum(near[:, 0] + near[:, 1], 1e-9)))
                langs += [UNKNOWN if none else names[k] for none, k in zip(silent, best, strict=True)]
            columns = [batch[0], pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
    schema = rows.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), *rows.columns[2:]).schema
    return rows.mapInArrow(predict, schema)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; held_out marks the others."""
    documents = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_languages(documents, learn_profiles(documents.where(~held_out)), held_out.alias("held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
