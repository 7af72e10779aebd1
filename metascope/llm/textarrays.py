"""Words, lines and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A column of texts arrives as Arrow batches. `slices` cuts a batch into runs of whole texts of
about a megabyte, and the functions here find word borders and hash words for a whole run with a
few array operations, so that no Python code runs per word.

Hashes are polynomials over random byte values modulo 2**64, mixed afterwards. Equal bytes have
equal hashes everywhere; different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

_ASCII = np.arange(256)
#: Bytes that belong to a word when words end at blanks: all but space, tab and line breaks.
NOT_BLANK = ~((_ASCII == 0x20) | ((_ASCII >= 0x09) & (_ASCII <= 0x0D)))
#: A-Z to a-z; other bytes stay.
LOWER = np.where((_ASCII >= 0x41) & (_ASCII <= 0x5A), _ASCII + 32, _ASCII).astype(np.uint8)


def look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """table[data] for a table of 256 one-byte values, several times faster than indexing."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def power_table(base: int, size: int) -> np.ndarray:
    """base**0 to base**(size - 1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


@dataclass
class Texts:
    """Whole texts, end to end: text i is data[bounds[i]:bounds[i + 1]], row first + i of its batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower_case(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, look_up(LOWER, self.data), self.bounds)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of these ascending byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def prefix_hashes(self) -> np.ndarray:
        """Hash sums up to each byte, from which `span_hashes` takes the hash of any span."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power_table(BASE, len(self.data)), out=sums[1:])
        return sums


def running_sums(values: np.ndarray) -> np.ndarray:
    """Hash sums up to each value, from which `span_hashes` takes the hash of any run of values."""
    return np.append(np.uint64(0), np.cumsum(values * power_table(BASE, len(values))))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * power_table(BASE_INVERSE, len(sums))[starts])


def slices(column: pa.Array, size: int = SLICE_BYTES, rows: int = 2048) -> Iterator[Texts]:
    """The texts of an Arrow column in runs of at most `rows` texts and about `size` bytes.

    A longer text has a run of its own. Null is empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        last = min(last, first + rows, len(column))
        yield Texts(first, everything[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def word_spans(texts: Texts, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a longest run, within one text, of bytes that `word_bytes` marks."""
    inside = look_up(word_bytes, texts.data)
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    borders = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(inside))]
    before[borders] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[borders - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `width` words within a text, and the index of each one's first word.

    words: word hashes of texts end to end; counts: the number of words of each text.
    """
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : k + len(total)]
    whole = np.ones(len(words) + 1, bool)
    ends = np.cumsum(counts)
    for k in range(1, width):
        whole[(ends - k)[ends >= k]] = False
    first = np.flatnonzero(whole[: len(total)])
    return mix(total[first]), first


def repeated(keys: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Marks keys that occur more than once: all their places, or all but one of them."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.flatnonzero(ordered[1:] == ordered[:-1])
    marks = np.zeros(len(keys), bool)
    marks[order[same + 1]] = True
    if first_too:
        marks[order[same]] = True
    return marks
