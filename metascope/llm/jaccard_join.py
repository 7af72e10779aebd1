"""All links between documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

The join works on distinct sets, so copies of a text cost nothing beyond the first:

1. Every shingle is sent to the group that owns its range of hashes, packed by batch, and counted.
   One that only a single set has can't be common to two; only the others go on. The number of ranges
   follows from the number of shingles. Shingles in a thousandth of all documents or more are known from
   partial counts of the first pass, so each of their sets goes to a group of its own choice instead.
2. Each set orders its shingles by rising frequency. Two sets can only be similar if they share one
   of their first |set| - ceil(0.8 |set|) + 1 shingles. A set whose single shingles fill that prefix
   has no partner and leaves; as a rule that is all but the real near-copies.
3. Sets that share a prefix shingle are candidates if their sizes, the positions of that shingle and
   the counts in coarse parts of both sets allow enough common shingles. Each such pair is verified
   at most once, by the exact size of the intersection.

Candidates are compared where their group lies: all sets that prefix shingles connect. Small groups
share a task; a large one is cut into blocks, and each pair of blocks is a task of its own, so that no
task holds a whole group. The result is which sets belong together, so a pair that earlier links have
joined needs no look, and a group of k near-copies yields k - 1 links instead of k * k / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.components import connected_components
from metascope.llm.corpus import read_corpus
from metascope.llm.shingles import BITS, batch_shingles
from metascope.llm.textarrays import mix
from metascope.sources.workspace import checkpointed

#: Two sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Coarse parts of a set whose counts bound an intersection.
PARTS = 16
#: Shingles of a block. A group has at most MOST_SMALL_BLOCKS small ones, then as many large ones as it needs.
SMALL_BLOCK, LARGE_BLOCK, MOST_SMALL_BLOCKS = 16_384, 2_000_000, 16
_LOW_BITS = 48
#: Shingles, repeats included, that a range of hashes holds on average, and the most tasks that share the ranges.
RANGE_SHINGLES, MOST_TASKS = 2_000_000, 50_000
#: A shingle is hot if one in so many documents has it. There are at most HOT times as many as a document has on average.
HOT = 1000


@dataclass
class Ranges:
    """How shingles are dealt to groups: cold ones by `number` ranges of their hash, hot ones by hash and set."""

    number: int
    hot: np.ndarray  # ascending hashes
    hot_times: np.ndarray

    @property
    def width(self) -> int:
        return -(-(2**BITS) // self.number)

    def place(self, shingles: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each shingle, and its number within the group's range or among the hot ones."""
        part = (shingles // np.uint64(self.width)).astype(np.int64)
        number = shingles - part.astype(np.uint64) * np.uint64(self.width)
        if len(self.hot):
            at = np.minimum(np.searchsorted(self.hot, shingles), len(self.hot) - 1)
            hot = np.flatnonzero(self.hot[at] == shingles)
            part[hot] = self.number + (mix(shingles[hot] ^ sets[hot].view(np.uint64)) % np.uint64(self.number)).astype(np.int64)
            number[hot] = at[hot]
        return part, number


def _frequent(shingles: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that at least 4 sets of a batch and one in HOT of its rows have, and how many do."""
    ordered = np.sort(shingles)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(ordered)))
    often = times >= max(4, rows / HOT)
    return ordered[first[often]], times[often]


def _distinct_sets(shingles: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    new = np.zeros(len(ids), bool)
    new[np.unique(ids, return_index=True)[1]] = True
    return shingles[np.repeat(new, sizes)], sizes[new], ids[new]


def documents_with_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of each document; equal sets have equal set_ids.

    The first row of each batch also lists the batch's frequent shingles, with the number of sets that have each.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes, ids = batch_shingles(batch["text"], batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False))
            often, times = _frequent(_distinct_sets(shingles, sizes, ids)[0], len(ids))
            ends = pa.array(np.where(np.arange(len(ids) + 1) > 0, len(often), 0), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (often, times)]
            names = ["doc_id", "n_shingles", "set_id", "frequent", "times"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(ids), *lists], names)

    schema = "doc_id long, n_shingles long, set_id long, frequent array<long>, times array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


def choose_ranges(measured: DataFrame) -> Ranges:
    """Ranges for the shingles of `documents_with_sets`. Only hot shingles, whose number is bounded, reach the driver."""
    tasks = int(measured.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, shingles = measured.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    pairs = measured.where(F.size("frequent") > 0).select(F.explode(F.arrays_zip("frequent", "times")).alias("x"))
    counts = pairs.groupBy(F.col("x.frequent").alias("shingle")).agg(F.sum("x.times").alias("n"))
    hot = counts.where(F.col("n") * HOT >= rows).toArrow().sort_by("shingle")
    number = max(2 ** (BITS - _LOW_BITS), tasks, -(-shingles // RANGE_SHINGLES))
    return Ranges(number, hot["shingle"].to_numpy().astype(np.uint64), hot["n"].to_numpy())


def _dealt(packed: DataFrame, key: str, ranges: Ranges) -> DataFrame:
    """Rows by key, with as many keys in each task; hashing the keys would put several into some tasks and none in others."""
    return packed.repartitionById(min(ranges.number, MOST_TASKS), F.col(key))


def _packed_shingles(documents: DataFrame, ranges: Ranges) -> DataFrame:
    """For each batch and group: the sets, their sizes, how many shingles each has there, and those."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes, ids = batch_shingles(batch["text"], batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False))
            shingles, sizes, ids = _distinct_sets(shingles, sizes, ids)
            part, low = ranges.place(shingles, np.repeat(ids, sizes))
            order = np.argsort(part.astype(np.uint16) if ranges.number <= 2**15 else part, kind="stable")
            owner = np.repeat(np.arange(len(ids)), sizes)[order]
            low, part = low[order], part[order]
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, np.int64)
            rows = []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                own, k = slice(start, end), part[start]
                sets, counts = np.unique(owner[own], return_counts=True)
                rows.append((int(k), ids[sets].tobytes(), sizes[sets].astype(np.uint32).tobytes(), counts.astype(np.uint32).tobytes(), (low[own] & np.uint64(2**32 - 1)).astype(np.uint32).tobytes(), (low[own] >> np.uint64(32)).astype(np.uint16).tobytes()))
            names = ["part", "sets", "sizes", "counts", "low", "high"]
            types = [pa.int32(), *[pa.binary()] * 5]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    schema = "part int, sets binary, sizes binary, counts binary, low binary, high binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_shingles(packed: DataFrame, ranges: Ranges) -> DataFrame:
    """The shingles that two or more sets have, with that number, packed by the home of their sets.

    Hot shingles come with their number from the partial counts, which is the same for all sets.
    """

    def count(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        counts = _joined(table["counts"], np.uint32)
        sets, sizes = np.repeat(_joined(table["sets"], np.int64), counts), np.repeat(_joined(table["sizes"], np.uint32), counts)
        shingles = _joined(table["low"], np.uint32).astype(np.int64) + (_joined(table["high"], np.uint16).astype(np.int64) << 32)
        order = np.lexsort((sets, shingles))
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        new = np.ones(len(sets), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])  # batches may repeat a set
        shingles, sets, sizes = shingles[new], sets[new], sizes[new]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        times = np.diff(np.append(first, len(shingles)))
        times = np.repeat(times, times)
        if part < ranges.number:
            more = times > 1
            shingles, sets, sizes, times = shingles[more] + part * ranges.width, sets[more], sizes[more], times[more]
        else:
            shingles, times = ranges.hot[shingles].astype(np.int64), np.minimum(ranges.hot_times[shingles], 2**32 - 1)
        home = sets % ranges.number
        order = np.lexsort((sets, home))
        home = home[order]
        edges = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1], [True]])) if len(home) else np.zeros(1, np.int64)
        rows = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            own, k = order[start:end], home[start]
            rows.append((int(k), sets[own].tobytes(), sizes[own].astype(np.uint32).tobytes(), times[own].astype(np.uint32).tobytes(), shingles[own].tobytes()))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = [pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["home", "sets", "sizes", "times", "shingles"])

    return _dealt(packed, "part", ranges).groupBy("part").applyInArrow(count, "home int, sets binary, sizes binary, times binary, shingles binary")


def _candidate_sets(shared: DataFrame, ranges: Ranges, percent: int) -> DataFrame:
    """Sets that may have a partner: set_id, size, single (shingles no other set has), shared (rare first), in_prefix."""
    names = ["set_id", "size", "single", "shared", "in_prefix"]

    def select(table: pa.Table) -> pa.Table:
        sets, sizes = _joined(table["sets"], np.int64), _joined(table["sizes"], np.uint32).astype(np.int64)
        times, shingles = _joined(table["times"], np.uint32), _joined(table["shingles"], np.int64)
        order = np.lexsort((shingles, times, sets))
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        first = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]]))
        common = np.diff(np.append(first, len(sets)))
        size = sizes[first]
        prefix = size - -(-size * percent // 100) + 1
        in_prefix = np.minimum(prefix - (size - common), common)
        may = in_prefix > 0
        mine = np.repeat(may, common)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(common[may])), pa.int32()), pa.array(shingles[mine]))
        columns = [*map(pa.array, (sets[first][may], size[may], (size - common)[may])), lists, pa.array(in_prefix[may])]
        return pa.table(columns, names=names)

    return _dealt(shared, "home", ranges).groupBy("home").applyInArrow(select, "set_id long, size long, single long, shared array<long>, in_prefix long")


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of one task: from the smallest set_id of each component to its others."""
    table = table.sort_by([("size", "ascending"), ("set_id", "ascending")]).combine_chunks()
    ids, size, single, block = (table[name].to_numpy() for name in ("set_id", "size", "single", "block"))
    shared = table["shared"].combine_chunks()
    shared = shared.chunk(0) if isinstance(shared, pa.ChunkedArray) else shared
    edges = shared.offsets.to_numpy()
    tokens = np.unique(shared.values.to_numpy()[edges[0] : edges[-1]], return_inverse=True)[1]
    edges = edges - edges[0]
    parts = np.bincount(np.repeat(np.arange(len(ids)), np.diff(edges)) * PARTS + tokens % PARTS, minlength=len(ids) * PARTS)
    parts = parts.reshape(-1, PARTS)
    apart = len(np.unique(block)) > 1  # pairs within a block belong to another task

    in_prefix = table["in_prefix"].to_numpy()
    owner = np.repeat(np.arange(len(ids)), in_prefix)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(in_prefix) - in_prefix, in_prefix)
    prefix = tokens[edges[:-1][owner] + place]
    order = np.argsort(prefix, kind="stable")
    holders, at = owner[order], (single[owner] + place)[order]
    pointer = np.searchsorted(prefix[order], np.arange(tokens.max() + 2))

    component, marked = np.arange(len(ids)), np.zeros(tokens.max() + 1, np.int64)
    members = [[x] for x in range(len(ids))]
    for x, mine in enumerate(np.split(prefix, np.cumsum(in_prefix)[:-1])):
        low, count = pointer[mine], pointer[mine + 1] - pointer[mine]
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at_x = np.repeat(single[x] + np.arange(len(mine)), count)
        y, at_y = holders[rows], at[rows]
        needed = -(-percent * (size[x] + size[y]) // (100 + percent))
        reach = np.minimum(at_x, at_y) + np.minimum(size[x] - at_x, size[y] - at_y)
        fits = (y < x) & (100 * size[y] >= percent * size[x]) & (reach >= needed) & (component[y] != component[x])
        if apart:
            fits &= block[y] != block[x]
        y = np.unique(y[fits])
        y = y[np.minimum(parts[y], parts[x]).sum(1) >= -(-percent * (size[x] + size[y]) // (100 + percent))]
        own = tokens[edges[x] : edges[x + 1]]
        marked[own] = 1
        while len(y):
            now, y = y[:64], y[64:]
            length = edges[now + 1] - edges[now]
            inner = np.repeat(edges[now] - np.cumsum(length) + length, length) + np.arange(length.sum())
            common = np.add.reduceat(marked[tokens[inner]], np.cumsum(length) - length)
            for z in now[100 * common >= percent * (size[x] + size[now] - common)]:
                few, many = sorted((component[x], component[z]), key=lambda c: len(members[c]))
                if few != many:  # the smaller component takes the other's name
                    component[members[few]] = many
                    members[many] += members[few]
                    members[few] = []
            y = y[component[y] != component[x]]
        marked[own] = 0
    order = np.lexsort((ids, component))
    heads = np.concatenate([[True], component[order][1:] != component[order][:-1]])
    head = ids[order][np.maximum.accumulate(np.where(heads, np.arange(len(ids)), 0))]
    return pa.table({"a": head[~heads], "b": ids[order][~heads]})


def linked_sets(documents: DataFrame, ranges: Ranges, percent: int = PERCENT) -> DataFrame:
    """set_id, root: each set with a link, and the smallest set_id that links reach from it."""
    sets = checkpointed(_candidate_sets(_shared_shingles(_packed_shingles(documents, ranges), ranges), ranges, percent))
    prefixes = sets.select("set_id", F.explode(F.expr("slice(shared, 1, int(in_prefix))")).alias("shingle"))
    leaders = prefixes.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(prefixes.join(leaders, "shingle").select("set_id", "leader"), "set_id", "leader")

    grouped = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id")
    weights = sets.select("set_id", F.size("shared").alias("n")).join(groups.withColumnRenamed("node", "set_id"), "set_id").groupBy("root").agg(F.sum("n").alias("weight"))
    blocks = F.greatest(F.least(F.ceil(F.col("weight") / SMALL_BLOCK), F.lit(MOST_SMALL_BLOCKS)), F.ceil(F.col("weight") / LARGE_BLOCK)).cast("int")
    placed = grouped.join(weights.select("root", blocks.alias("blocks")), "root").withColumn("block", F.expr("int(pmod(xxhash64(set_id), blocks))"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("sequence(0, blocks - 1)")))
    placed = placed.withColumn("other", other)
    task = F.struct(
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.expr(f"pmod(xxhash64(root), {4 * ranges.number})")).alias("group"),
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
        (F.col("blocks") > 1).alias("cut"),
    )
    rows = placed.select(task.alias("task"), "set_id", "size", "single", "shared", "in_prefix", "block")
    links = rows.groupBy("task").applyInArrow(lambda table: _compare(table, percent), "a long, b long")
    return connected_components(links).withColumnRenamed("node", "set_id")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, of each document.

    A null or wordless text has no shingles and is its own component. Repeated rows are copies.
    """
    measured = checkpointed(documents_with_sets(documents))
    roots = linked_sets(documents, choose_ranges(measured), percent)
    heads = measured.groupBy("set_id").agg(F.min("doc_id").alias("head"))
    grouped = heads.join(roots, "set_id", "left").select("set_id", "head", F.coalesce("root", "set_id").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("head").alias("component_id"))
    components = grouped.join(lowest, "root").select("set_id", "component_id")
    return measured.join(components, "set_id").select("doc_id", "n_shingles", "component_id")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near-copies, with all columns.

    Rows without a doc_id stay, and so do all rows of a doc_id that has a text to keep.
    """
    groups = near_duplicate_groups(documents).groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copies"))
    others = groups.where("copies").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among the documents table."""
    return near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
