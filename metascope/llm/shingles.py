"""Sets of word shingles of many texts at once.

A text is lower-cased (A-Z) and cut into words at blanks. Its set holds the distinct runs of five
words; a shorter text is one run as a whole, and one without words has an empty set. A shingle is a
53-bit hash, so that it shares a 64-bit integer with the number of its text while sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from metascope.llm.textarrays import NOT_BLANK, Texts, mix, slices, span_hashes, window_hashes, word_spans

WIDTH = 5
BITS = 53


def text_shingles(texts: Texts, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """All sets end to end, each in ascending order, and the size of each."""
    texts = texts.lower_case()
    starts, ends = word_spans(texts, NOT_BLANK)
    counts = texts.count(starts)
    words = span_hashes(texts.prefix_hashes(), starts, ends)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    hashes, first = window_hashes(words, counts, width)
    keys = [owner[first] << np.uint64(BITS) | hashes >> np.uint64(64 - BITS)]
    for few in range(1, width):
        own = counts == few
        if own.any():
            mine = np.repeat(own, counts)
            hashes, _ = window_hashes(words[mine], counts[own], few)
            keys.append(np.flatnonzero(own).astype(np.uint64) << np.uint64(BITS) | mix(hashes + np.uint64(few)) >> np.uint64(64 - BITS))
    keys = np.sort(np.concatenate(keys))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> np.uint64(BITS)).astype(np.int64), minlength=len(texts))
    return keys & np.uint64(2**BITS - 1), sizes


def set_hashes(shingles: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One hash for each set, equal for equal sets; empty sets get one of their id, so no two are equal."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
    ends = np.cumsum(sizes)
    keys = mix((sums[ends] - sums[ends - sizes]) + sizes.astype(np.uint64))
    keys[sizes == 0] = mix(ids[sizes == 0].astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    return keys.view(np.int64)


def batch_shingles(column: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets end to end, their sizes and their hashes, for a column of texts."""
    parts = [text_shingles(texts) for texts in slices(column)] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    shingles, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return shingles, sizes, set_hashes(shingles, sizes, ids)
