"""SentencePiece encoding with seeded merge-dropout, and decoding without loss.

A text is cut before each space that follows another character; no merge of a byte-pair model crosses
such a border. In each segment the best-ranked merge of two neighbours is applied again and again. With
dropout, each merge about to be applied is skipped with a fixed chance, by a hash of the seed, the document,
its copy and the segment's place. So one seed gives one segmentation on every machine and run, and a word
splits anew wherever it stands. Characters
that the model lacks, and its own mark for spaces, become byte pieces; so decoding returns every text.

Work is shared without limiting the outcomes. Equal segments of a batch are one state, which is merged once for
all of them; where some skip a merge that others apply, the state parts in two. States with equally many
symbols are merged side by side, the longest first.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.llm.textarrays import mix

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Segments up to this many symbols are merged side by side; longer ones one by one with a heap.
SHORT = 20
SLICE_CHARS = 1 << 21
_SPACE_MARK = "▁"
_NONE = np.int64(2**62)
_MASK = 2**64 - 1
_STEP = 0x9E3779B97F4A7C15


@dataclass
class PieceModel:
    """A byte-pair model as arrays.

    symbols: id of the piece for each character, or -1; bytes_at: id of the piece of byte 0.
    pairs: left * size + right of each possible merge, ascending; ranks, merged: its rank and new piece.
    chars, edges: the text of piece i is chars[edges[i]:edges[i + 1]], in UTF-8, with real spaces.
    """

    size: int
    symbols: np.ndarray
    bytes_at: int
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    chars: np.ndarray
    edges: np.ndarray


def load_model(path: str) -> PieceModel:
    """Read a byte-pair model with byte pieces; others are refused."""
    from sentencepiece import SentencePieceProcessor

    reader = SentencePieceProcessor(model_file=path)
    size = reader.vocab_size()
    pieces = [reader.id_to_piece(i) for i in range(size)]
    plain = {p: i for i, p in enumerate(pieces) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))}
    if "<0x00>" not in pieces or any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in plain):
        raise ValueError(f"{path}: not a byte-pair model with byte pieces that splits at spaces")
    symbols = np.full(0x110000, -1, np.int32)
    merges = []
    for piece, i in plain.items():
        if len(piece) == 1:
            symbols[ord(piece)] = i
        for cut in range(1, len(piece)):
            if piece[:cut] in plain and piece[cut:] in plain:
                merges.append((plain[piece[:cut]] * size + plain[piece[cut:]], -reader.get_score(i), i))
    symbols[ord(" ")], symbols[ord(_SPACE_MARK)] = symbols[ord(_SPACE_MARK)], -1
    pairs, ranks, merged = (np.array(x, np.int64) for x in zip(*sorted(merges), strict=True))
    texts = [bytes([int(p[3:5], 16)]) if reader.is_byte(i) else p.replace(_SPACE_MARK, " ").encode() if p in plain else b"" for i, p in enumerate(pieces)]
    edges = np.append(0, np.cumsum([len(t) for t in texts]))
    return PieceModel(size, symbols, pieces.index("<0x00>"), pairs, ranks, merged, np.frombuffer(b"".join(texts), np.uint8), edges)


def _candidates(model: PieceModel, left, right):
    """Rank and new piece of merging left and right; the rank is _NONE where they can't."""
    pair = left * model.size + right
    at = np.minimum(np.searchsorted(model.pairs, pair), len(model.pairs) - 1)
    known = (model.pairs[at] == pair) & (left >= 0) & (right >= 0)
    return np.where(known, model.ranks[at], _NONE), model.merged[at]


def _without_column(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """All rows without one item each."""
    stays = np.ones(table.shape, bool)
    stays[np.arange(len(table)), column] = False
    return table[stays].reshape(len(table), table.shape[1] - 1)


def _merge_short(model: PieceModel, tables: dict[int, np.ndarray], state: np.ndarray, width: np.ndarray, salt: np.ndarray, dropout: float):
    """Merge many short segments at once.

    tables: for each number of symbols, the different segments (rows) that have so many; segment i is row
    state[i] of tables[width[i]]. Returns pieces, end to end for each outcome, their number in each, and the
    outcome of each segment.
    """
    outcome, skips, turn = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    skip = _next_skip(turn, salt, skips, dropout)
    pieces, sizes, found = [], [], 0
    ids, rank, new, arrived = np.zeros((0, SHORT + 1), np.int64), *(np.zeros((0, SHORT), np.int64),) * 2, np.zeros(0, np.int64)
    for symbols in range(max(tables, default=0), 0, -1):
        fresh = tables.get(symbols, np.zeros((0, symbols), np.int64))
        ranks, news = _candidates(model, fresh[:, :-1], fresh[:, 1:])
        mine = np.flatnonzero(width == symbols)
        state[mine] += len(ids)
        mine = np.concatenate([arrived, mine])
        if len(ids):
            ids, rank, new = np.concatenate([ids, fresh]), np.concatenate([rank, ranks]), np.concatenate([new, news])
        else:
            ids, rank, new = fresh, ranks, news
        shorter, arrived, count = [], [], 0
        while len(ids):
            rows = np.arange(len(ids))
            best = rank.argmin(1) if symbols > 1 else np.zeros(len(ids), np.int64)
            open_ = rank[rows, best] < _NONE if symbols > 1 else np.zeros(len(ids), bool)
            # A state without merges left is the outcome of all its segments.
            number = np.cumsum(~open_) - 1 + found
            pieces.append(ids[~open_].ravel())
            sizes.append(np.full(len(ids) - open_.sum(), symbols))
            found += len(sizes[-1])
            own = state[mine]
            going = open_[own]
            outcome[mine[~going]] = number[own[~going]]
            if not open_.any():
                break
            mine, own = mine[going], own[going]
            skipping = skip[mine] == turn[mine]
            turn[mine] += 1

            on, onto = np.zeros(len(ids), bool), mine[~skipping]
            on[own[~skipping]] = True
            state[onto] = (np.cumsum(on) - 1 + count)[own[~skipping]]
            arrived.append(onto)
            shorter.append(_merged(model, ids[on], rank[on], new[on], best[on]))
            count += len(shorter[-1][0])

            stay = np.zeros(len(ids), bool)
            stay[own[skipping]] = True
            mine = mine[skipping]
            state[mine] = (np.cumsum(stay) - 1)[own[skipping]]
            skips[mine] += 1
            skip[mine] = _next_skip(turn[mine], salt[mine], skips[mine], dropout)
            ids, rank, new, best = ids[stay], rank[stay], new[stay], best[stay]
            rank[np.arange(len(ids)), best] = _NONE
        ids = ids[:0]
        if shorter:
            ids, rank, new = (np.concatenate(x) for x in zip(*shorter, strict=True))
        arrived = np.concatenate(arrived) if arrived else np.zeros(0, np.int64)
    return pieces, sizes, outcome


def _merged(model: PieceModel, ids: np.ndarray, rank: np.ndarray, new: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ids after merging the pair at `best`, and the candidates that they then have."""
    rows = np.arange(len(ids))
    ids[rows, best] = new[rows, best]
    ids = _without_column(ids, best + 1)
    rank, new = _without_column(rank, best), _without_column(new, best)
    for at in (best - 1, best):
        row = np.flatnonzero((at >= 0) & (at < rank.shape[1]))
        spot = at[row]
        rank[row, spot], new[row, spot] = _candidates(model, ids[row, spot], ids[row, spot + 1])
    return ids, rank, new


@lru_cache(maxsize=1)
def _merges(pairs: bytes, ranks: bytes, merged: bytes) -> dict[int, tuple[int, int]]:
    read = [np.frombuffer(x, np.int64).tolist() for x in (pairs, ranks, merged)]
    return dict(zip(read[0], zip(*read[1:], strict=True), strict=True))


def _mix_one(value: int) -> int:
    """`mix` for a single number, without the cost of an array."""
    value &= _MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & _MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & _MASK
    return value ^ value >> 31


def _merge_long(model: PieceModel, ids: np.ndarray, segment: np.uint64, limit: np.uint64) -> np.ndarray:
    """The same for one long segment: an agenda of candidates, the best and leftmost first."""
    merges = _merges(model.pairs.tobytes(), model.ranks.tobytes(), model.merged.tobytes())
    ids, segment, limit, size = ids.tolist(), int(segment), int(limit), len(ids)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def consider(left: int) -> None:
        a, b = ids[left], ids[after[left]]
        pair = a * model.size + b
        found = merges.get(pair)
        if found:
            heapq.heappush(agenda, (found[0], left, a, b, found[1]))

    for left in range(size - 1):
        consider(left)
    turn = 0
    while agenda:
        _, left, old_left, old_right, piece = heapq.heappop(agenda)
        right = after[left]
        if ids[left] != old_left or right >= size or ids[right] != old_right:
            continue
        turn += 1
        if _mix_one(segment + turn * _STEP) < limit:
            continue
        ids[left], ids[right], after[left] = piece, -2, after[right]
        if after[left] < size:
            before[after[left]] = left
            consider(left)
        if before[left] >= 0:
            consider(before[left])
    return np.array([piece for piece in ids if piece >= 0], np.int64)


def _gather(edges: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all items of the chosen lists, end to end, and the length of each list."""
    length = edges[chosen + 1] - edges[chosen]
    return np.repeat(edges[chosen] - np.cumsum(length) + length, length) + np.arange(length.sum()), length


def _next_skip(after: np.ndarray, salt: np.ndarray, skips: np.ndarray, dropout: float) -> np.ndarray:
    """Number of the next merge that is skipped, from `after` on, when each is with the chance `dropout`.

    skips: how many were skipped before.
    """
    if not dropout:
        return np.full(len(after), -1)
    chance = ((mix(salt + (skips + 1).astype(np.uint64) * np.uint64(_STEP)) >> np.uint64(11)).astype(np.float64) + 1) / 2**53
    with np.errstate(divide="ignore"):
        return after + np.minimum(np.log(chance) / np.log1p(-dropout), 64).astype(np.int64)


def encode_texts(model: PieceModel, texts: list[str], salts: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts end to end, and the number of each. salts: a number for each text that makes its dropout its own."""
    chars = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(t) + 1 for t in texts])
    if not len(texts):
        return np.zeros(0, np.int64), sizes
    text_starts = np.cumsum(sizes) - sizes
    space = chars == 0x20
    border = space.copy()
    border[1:] &= ~space[:-1]
    border[text_starts] = True
    ids = model.symbols[chars].astype(np.int64)
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled = np.frombuffer(chars[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)
        code = chars[unknown]
        count = np.ones(len(chars), np.int64)
        count[unknown] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        starts = np.cumsum(count) - count
        ids, by_byte = np.repeat(ids, count), np.repeat(ids < 0, count)
        ids[by_byte] = spelled.astype(np.int64) + model.bytes_at
        first = starts[np.flatnonzero(border)]
        text_first = starts[text_starts]
    else:
        first, text_first = np.flatnonzero(border), text_starts
    length = np.diff(np.append(first, len(ids)))
    segments = np.diff(np.searchsorted(first, np.append(text_first, len(ids))))

    powers = np.multiply.accumulate(np.full(length.max() + 1, _STEP, np.uint64))
    within = np.arange(len(ids)) - np.repeat(first, length)
    keys = mix(np.add.reduceat(mix(ids.astype(np.uint64) + np.uint64(7)) * powers[within], first) + mix(length.astype(np.uint64)))
    number = np.arange(len(first)) - np.repeat(np.cumsum(segments) - segments, segments)
    own = mix(salts.astype(np.uint64) ^ mix(np.full(len(texts), seed % 2**64, np.uint64) + np.uint64(_STEP)))
    salt = mix(np.repeat(own, segments) + number.astype(np.uint64) * np.uint64(_STEP))

    outcome = np.zeros(len(first), np.int64)
    short = np.flatnonzero(length <= SHORT)
    _, at, same = np.unique(keys[short], return_index=True, return_inverse=True)
    at, tables, state = short[at], {}, np.zeros(len(at), np.int64)
    for width in np.unique(length[at]).tolist():
        mine = np.flatnonzero(length[at] == width)
        state[mine] = np.arange(len(mine))
        tables[width] = ids[first[at[mine], None] + np.arange(width)]
    pieces, sizes, outcome[short] = _merge_short(model, tables, state[same], length[short], salt[short], dropout)
    found = sum(map(len, sizes))

    limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
    long = np.flatnonzero(length > SHORT)
    _, at, same = np.unique(salt[long] if dropout else keys[long], return_index=True, return_inverse=True)
    for one in long[at]:
        pieces.append(_merge_long(model, ids[first[one] : first[one] + length[one]], salt[one], limit))
        sizes.append(np.array([len(pieces[-1])]))
    outcome[long] = found + same
    edges = np.append(0, np.cumsum(np.concatenate(sizes)))
    rows, counts = _gather(edges, outcome)
    return np.concatenate(pieces)[rows], np.add.reduceat(counts, np.cumsum(segments) - segments)


def decode_pieces(model: PieceModel, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts from which `encode_texts` made these pieces, with any seed and dropout."""
    rows, length = _gather(model.edges, pieces)
    data = model.chars[rows].tobytes()
    ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts))]
    return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_documents(documents: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and lossless (decoding them gives the text) of each document.

    A null or empty text has the one piece of the space that the model puts before every text. The
    driver reads the model; its tables, a few megabytes, go to the tasks. Rows of one doc_id that follow each
    other are copies of a document, each of which is split in its own way.
    """
    model = documents.sparkSession.sparkContext.broadcast(load_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, copy = None, 0
        for batch in batches:
            numbers = []
            for doc_id in batch["doc_id"].to_pylist():
                last, copy = doc_id, copy + 1 if doc_id == last else 0
                numbers.append(copy)
            salts = batch["salt"].to_numpy(zero_copy_only=False).astype(np.uint64) + np.array(numbers, np.uint64) * np.uint64(_STEP)
            texts = [text or "" for text in batch["text"].to_pylist()]
            ends = np.cumsum([len(text) + 1 for text in texts])
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // SLICE_CHARS)) + 1):
                if len(rows):
                    part = texts[rows[0] : rows[-1] + 1]
                    pieces, counts = encode_texts(model.value, part, salts[rows], dropout, seed)
                    same = [a == b for a, b in zip(part, decode_pieces(model.value, pieces, counts), strict=True)]
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(pieces, pa.int32()))
                    columns = [batch["doc_id"][rows[0] : rows[-1] + 1], pa.array(counts, pa.int64()), lists, pa.array(same)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "pieces", "lossless"])

    schema = "doc_id long, n_pieces long, pieces array<int>, lossless boolean"
    salt = F.xxhash64(F.col("doc_id").cast("long"), F.lit(1))
    return documents.select(F.col("doc_id").cast("long"), "text", salt.alias("salt")).mapInArrow(encode, schema)


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document."""
    return encode_documents(read_corpus(spark, tables_dir, "documents"), default_model())
