"""Folder tree of the ETL repository: lookups, full paths and audits.

The tree is an adjacency list (``id_directory`` → ``id_directory_parent``);
parent 0 means top level and the root has no row. Links may be missing or
form cycles, so every walk here is bounded and exact:

* Fixed-depth lookups (the classic six levels) are computed per *folder*:
  five left joins of the small folder table, instead of six chained joins
  of the much larger transformation table. Transformations then join the
  per-folder result once.
* Full paths of any depth also use doubling: each round joins pending folders
  with the state of the folder ``2^k`` levels up, so ``log2(depth)`` rounds
  resolve every chain. A round that resolves no new chain proves that all
  still-pending folders lead into a cycle (a finite chain of length ``> 2^k``
  always contains a folder of depth exactly in ``(2^(k-1), 2^k]``).
* Cycle membership doubles over the pending folders only.
* Sub-trees use doubling too, with the start folder as the end of each chain.

Iterative plans are cut with reliable ``checkpoint()`` into the session's
shared checkpoint folder after each round, so lineage stays short and a
lost executor only recomputes one round.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metascope.sources.workspace import checkpointed

TOP_LEVEL = 0


_checkpoint = checkpointed


def _existing_folders(directories: DataFrame) -> DataFrame:
    """Folder rows a walk may step onto; id 0 stands for the row-less root."""
    return directories.where(F.col("id_directory").isNotNull() & (F.col("id_directory") != TOP_LEVEL))


def folder_ancestors(directories: DataFrame, levels: int = 6, starts: DataFrame | None = None) -> DataFrame:
    """``(id_directory, names)``: names of the folder and its ``levels - 1`` nearest ancestors.

    ``names[0]`` is the folder's own name. A level whose folder does not
    exist (parent NULL, 0 or absent) is NULL, as are all higher ones; a NULL
    name is NULL at its level while the chain goes on. Cycles repeat.
    Each level is one left join of the narrow ``(id, parent, name)``
    projection of the folder table, which Spark broadcasts when its measured
    size allows, so the whole lookup usually runs as one pipelined stage.
    ``starts`` restricts the result to the folders whose ids it holds.
    """
    base = _existing_folders(directories).select(
        F.col("id_directory").alias("up_id"),
        F.when(F.col("id_directory_parent") != TOP_LEVEL, F.col("id_directory_parent")).alias("up_next"),
        F.col("directory_name").alias("up_name"),
    )
    state = directories.where(F.col("id_directory").isNotNull()).select(
        "id_directory",
        F.when(F.col("id_directory_parent") != TOP_LEVEL, F.col("id_directory_parent")).alias("next"),
        F.array("directory_name").alias("names"),
    )
    if starts is not None:
        state = state.join(starts.select("id_directory").distinct(), "id_directory", "left_semi")
    for _ in range(levels - 1):
        state = state.join(base, F.col("next") == F.col("up_id"), "left").select(
            "id_directory",
            F.col("up_next").alias("next"),
            F.concat("names", F.array("up_name")).alias("names"),
        )
    return state.select("id_directory", "names")


def directory_ancestors(directories: DataFrame, levels: int = 6) -> DataFrame:
    """Per folder: ``dir_0`` (own name) to ``dir_{levels-1}``, highest level first."""
    anc = folder_ancestors(directories, levels)
    cols = [F.col("names")[k].alias(f"dir_{k}") for k in reversed(range(levels))]
    return anc.select("id_directory", *cols)


def transformation_paths(
    transformations: DataFrame,
    directories: DataFrame,
    levels: int = 6,
    carry: tuple[str, ...] = (),
    starts: DataFrame | None = None,
) -> DataFrame:
    """Six-level folder lookup of each transformation row given.

    ``names`` is the transformation's name and ``loc`` its folder id, both
    kept even when no folder exists. ``carry`` columns are passed through in
    front. One left join against the per-folder ancestors; a hot folder is
    handled by broadcast or skew splitting. ``starts``, if given, holds the
    ``id_directory`` values of the rows, so that no other folder is looked up.
    """
    anc = folder_ancestors(_existing_folders(directories), levels, starts).withColumnRenamed("id_directory", "anc_id")
    t = transformations.select(*carry, "id_transformation", "name", "id_directory")
    joined = t.join(anc, t["id_directory"] == anc["anc_id"], "left")
    dirs = [F.col("names")[k].alias(f"dir_{k}") for k in reversed(range(levels))]
    return joined.select(
        *carry, "id_transformation", *dirs, F.col("name").alias("names"), F.col("id_directory").alias("loc")
    )


def parse_ids(ids: list[str | int]) -> list[int]:
    """IDs given as text or numbers; anything that is not an integer is an error."""
    out = []
    for raw in ids:
        if isinstance(raw, bool):
            raise ValueError(f"not an integer id: {raw!r}")
        if isinstance(raw, int):
            out.append(raw)
            continue
        text = str(raw).strip()
        digits = text[1:] if text[:1] in "+-" else text
        if not digits or not (digits.isascii() and digits.isdigit()):
            raise ValueError(f"not an integer id: {raw!r}")
        out.append(int(text))
    for value in out:
        if not -(2**63) <= value < 2**63:
            raise ValueError(f"id out of the bigint range: {value}")
    return out


def directory_path_lookup(
    transformations: DataFrame, directories: DataFrame, ids: list[str | int], levels: int = 6
) -> DataFrame:
    """Six-level lookup for chosen transformation ids; the ``IN`` list reaches the scan."""
    chosen = transformations.where(F.col("id_transformation").isin(parse_ids(ids)))
    return transformation_paths(chosen, directories, levels, starts=chosen.select("id_directory"))


def _chain_state(directories: DataFrame, with_paths: bool = True) -> DataFrame:
    """Resolve every folder's chain to the top by pointer doubling.

    Returns ``(id_directory, status, depth, path)`` where status is
    ``complete`` (ends at parent 0), ``broken`` (NULL or missing parent) or
    ``cycle``. ``path`` lists names top-down, a NULL name being an empty
    segment; without ``with_paths`` only status and depth are computed.
    """
    part = F.coalesce("directory_name", F.lit("")) if with_paths else F.lit(None).cast("string")
    nodes = directories.where(F.col("id_directory").isNotNull()).select("id_directory", "id_directory_parent", part.alias("part"))
    targets = _existing_folders(directories).select(F.col("id_directory").alias("pid"))
    parent = F.col("id_directory_parent")
    state = nodes.join(targets, parent == F.col("pid"), "left").select(
        "id_directory",
        F.when(parent == TOP_LEVEL, F.lit("complete"))
        .when(parent.isNull() | F.col("pid").isNull(), F.lit("broken"))
        .alias("status"),
        F.when((parent != TOP_LEVEL) & F.col("pid").isNotNull(), parent).alias("anc"),
        "part",
        F.lit(1).alias("steps"),
    )
    stepped, resolved = _checkpoint(state), []
    while True:
        resolved.append(stepped.where(F.col("status").isNotNull()))
        pending = stepped.where(F.col("status").isNull())
        left, done = stepped.agg(F.count(F.when(F.col("status").isNull(), 1)), F.count("status")).first()
        if not left or not done:
            break
        up = reduce(DataFrame.unionByName, resolved, pending).select(
            F.col("id_directory").alias("up_id"),
            F.col("status").alias("up_status"),
            F.col("anc").alias("up_anc"),
            F.col("part").alias("up_part"),
            F.col("steps").alias("up_steps"),
        )
        stepped = _checkpoint(
            pending.join(up, F.col("anc") == F.col("up_id"), "inner").select(
                "id_directory",
                F.col("up_status").alias("status"),
                F.col("up_anc").alias("anc"),
                F.concat("up_part", F.lit("/"), "part").alias("part"),
                (F.col("steps") + F.col("up_steps")).alias("steps"),
            )
        )
    ends = F.col("status").isNotNull()
    return reduce(DataFrame.unionByName, resolved, pending).select(
        "id_directory",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(ends, F.col("steps")).cast("int").alias("depth"),
        F.when(ends, F.concat(F.lit("/"), "part")).alias("path"),
    )


def directory_full_paths(directories: DataFrame) -> DataFrame:
    """Complete path of every folder at any depth, with broken links and cycles marked."""
    return _chain_state(directories).select("id_directory", "path", "depth", "status")


def transformation_full_paths(transformations: DataFrame, directories: DataFrame) -> DataFrame:
    """Complete folder path of every transformation; ``root`` for folder 0, ``no_folder`` if absent."""
    chains = _chain_state(directories).withColumnRenamed("id_directory", "chain_id")
    t = transformations.select("id_transformation", "name", "id_directory")
    j = t.join(chains, t["id_directory"] == chains["chain_id"], "left")
    at_root = F.col("id_directory") == TOP_LEVEL
    return j.select(
        "id_transformation",
        "name",
        "id_directory",
        F.when(at_root, F.lit("/")).otherwise(F.col("path")).alias("path"),
        F.when(at_root, F.lit(0)).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.when(at_root, F.lit("root")).otherwise(F.coalesce("status", F.lit("no_folder"))).alias("status"),
    )


def truncated_directory_paths(transformations: DataFrame, directories: DataFrame, levels: int = 6) -> DataFrame:
    """Transformations whose chain is longer than ``levels`` folders (cycles included)."""
    chains = _chain_state(_existing_folders(directories), with_paths=False).withColumnRenamed("id_directory", "chain_id")
    t = transformations.select("id_transformation", "id_directory")
    j = t.join(chains, t["id_directory"] == chains["chain_id"], "inner")
    deep = (F.col("status") == "cycle") | (F.col("depth") > levels)
    return j.where(deep).select(
        "id_transformation",
        "id_directory",
        F.when(F.col("status") != "cycle", F.col("depth")).cast("int").alias("full_depth"),
    )


def directory_cycles(directories: DataFrame) -> DataFrame:
    """Folders on a parent-link loop, with the loop's smallest id and its length.

    Only folders whose chain never ends are examined. Doubling over them
    computes, for a window of ``w >= |pending|`` steps, the folder ``w`` steps
    up and the smallest id inside the window. Folders reached after ``w``
    steps are exactly the loop members, and a loop member's window covers its
    whole loop, so the window minimum is the loop id.
    """
    chains = _chain_state(directories, with_paths=False)
    basin = chains.where(F.col("status") == "cycle").select("id_directory")
    edges = _existing_folders(directories).join(basin, "id_directory", "left_semi")
    state = _checkpoint(
        edges.select(
            "id_directory",
            F.col("id_directory_parent").alias("anc"),
            F.col("id_directory").alias("low"),
        )
    )
    n = state.count()
    if n == 0:
        return state.select(
            "id_directory", F.col("low").alias("cycle_id"), F.lit(0).alias("cycle_length")
        )
    for _ in range(max(0, math.ceil(math.log2(n)))):
        up = state.select(
            F.col("id_directory").alias("up_id"), F.col("anc").alias("up_anc"), F.col("low").alias("up_low")
        )
        state = _checkpoint(
            state.join(up, F.col("anc") == F.col("up_id"), "inner").select(
                "id_directory", F.col("up_anc").alias("anc"), F.least("low", "up_low").alias("low")
            )
        )
    members = state.select(F.col("anc").alias("id_directory")).distinct()
    loops = state.join(members, "id_directory", "left_semi").select(
        "id_directory", F.col("low").alias("cycle_id")
    )
    sizes = loops.groupBy("cycle_id").agg(F.count("*").cast("int").alias("cycle_length"))
    return loops.join(sizes, "cycle_id").select("id_directory", "cycle_id", "cycle_length")


def transformations_in_subtree(transformations: DataFrame, directories: DataFrame, folder_id: int) -> DataFrame:
    """Transformations in ``folder_id`` or below it, with the folder's distance to it.

    Pointer doubling with the start folder as the end of every chain: a round
    joins each folder still on its way with the state of the folder it has
    reached, and drops those whose chain ends elsewhere. After ``k`` rounds all
    folders up to ``2^k`` levels below the start have arrived. A round in which
    none arrives ends the search, also when the rest goes round in loops.
    """
    start = int(folder_id)
    links = directories.where(F.col("id_directory").isNotNull() & F.col("id_directory_parent").isNotNull())
    links = links.where((F.col("id_directory") != start) & (F.col("id_directory") != TOP_LEVEL))
    stepped = _checkpoint(links.select("id_directory", F.col("id_directory_parent").alias("anc"), F.lit(1).alias("level")))
    here = directories.sparkSession.range(1).select(F.lit(start).cast("long").alias("id_directory"), F.lit(start).cast("long").alias("anc"), F.lit(0).alias("level"))
    arrived = [here]
    while not stepped.where(F.col("anc") == start).isEmpty():
        arrived.append(stepped.where(F.col("anc") == start))
        pending = stepped.where(F.col("anc") != start)
        up = reduce(DataFrame.unionByName, arrived[1:], pending).select(
            F.col("id_directory").alias("up_id"), F.col("anc").alias("up_anc"), F.col("level").alias("up_level")
        )
        stepped = _checkpoint(
            pending.join(up, F.col("anc") == F.col("up_id"), "inner").select(
                "id_directory", F.col("up_anc").alias("anc"), (F.col("level") + F.col("up_level")).alias("level")
            )
        )
    found = reduce(DataFrame.unionByName, arrived).drop("anc")
    t = transformations.select("id_transformation", "name", "id_directory")
    return t.join(found, "id_directory", "inner").select("id_transformation", "name", "id_directory", "level")


def directory_rollup(directories: DataFrame, transformations: DataFrame) -> DataFrame:
    """For every folder, the transformations in it, those in it or below it, and the day of their last change.

    Loops of folders count as one folder, which leaves a forest. There each folder adds its total to the
    folder ``2^k`` levels above it in round ``k``: a total that covers ``2^k`` levels grows to twice as many, so
    every depth is done in ``log2(depth)`` rounds without a row for each folder and ancestor.
    """
    folders = _existing_folders(directories)
    loops = _checkpoint(directory_cycles(directories).select("id_directory", "cycle_id"))
    parents = loops.select(F.col("id_directory").alias("id_directory_parent"), F.col("cycle_id").alias("parent_cycle"))
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(modified_date) / 86400000000) AS int))")  # In UTC, whatever the session's zone.
    own = transformations.groupBy("id_directory").agg(F.count("*").alias("own_count"), F.max(day).alias("own_change"))
    placed = folders.join(own, "id_directory", "left").join(loops, "id_directory", "left").join(parents, "id_directory_parent", "left")
    placed = _checkpoint(placed.select(
        "id_directory",
        "directory_name",
        F.coalesce("own_count", F.lit(0)).alias("own_count"),
        "own_change",
        F.coalesce("cycle_id", "id_directory").alias("node"),
        F.when(F.col("cycle_id").isNull(), F.coalesce("parent_cycle", "id_directory_parent")).alias("above"),
    ))
    state = placed.groupBy("node").agg(F.max("above").alias("above"), F.sum("own_count").alias("total"), F.max("own_change").alias("last_change"))
    state = _checkpoint(state)
    while not state.where("above IS NOT NULL").isEmpty():
        below = state.where("above IS NOT NULL").groupBy("above").agg(F.sum("total").alias("more"), F.max("last_change").alias("later"))
        higher = state.select(F.col("node").alias("above"), F.col("above").alias("next"))
        joined = state.join(higher, "above", "left").join(below.withColumnRenamed("above", "node"), "node", "left")
        state = _checkpoint(joined.select(
            "node", F.col("next").alias("above"), (F.col("total") + F.coalesce("more", F.lit(0))).alias("total"), F.greatest("last_change", "later").alias("last_change")
        ))
    return placed.join(state.drop("above"), "node").select("id_directory", "directory_name", "own_count", F.col("total").alias("total_count"), "last_change")


def orphan_transformations(transformations: DataFrame, directories: DataFrame) -> DataFrame:
    """Transformations with no folder id, or one naming no folder (0, the root, is present)."""
    t = transformations.select("id_transformation", "name", "id_directory")
    missing = t.where(F.col("id_directory").isNotNull() & (F.col("id_directory") != TOP_LEVEL)).join(
        directories.select("id_directory"), "id_directory", "left_anti"
    )
    no_folder = t.where(F.col("id_directory").isNull())
    return no_folder.withColumn("reason", F.lit("no_folder")).unionByName(
        missing.withColumn("reason", F.lit("missing_folder"))
    ).select("id_transformation", "name", "id_directory", "reason")


def dangling_directories(directories: DataFrame) -> DataFrame:
    """Folders whose parent link is NULL or names no folder (0 means top level)."""
    d = directories.select("id_directory", "id_directory_parent", "directory_name")
    null_parent = d.where(F.col("id_directory_parent").isNull()).withColumn("reason", F.lit("null_parent"))
    ids = directories.select(F.col("id_directory").alias("pid"))
    linked = d.where(F.col("id_directory_parent").isNotNull() & (F.col("id_directory_parent") != TOP_LEVEL))
    missing = linked.join(ids, linked["id_directory_parent"] == ids["pid"], "left_anti").withColumn(
        "reason", F.lit("missing_parent")
    )
    return null_parent.unionByName(missing)


# DuckDB statements of the same results.
# Walks every chain one step at a time, carrying the visited ids to stop at a revisit.
_CHAINS_SQL = """
WITH RECURSIVE d AS (SELECT * FROM directories WHERE id_directory <> 0),
walk(start_id, cur_id, parent_id, path, depth, seen) AS (
  SELECT id_directory, id_directory, id_directory_parent, coalesce(directory_name, ''), 1,
         [id_directory]
  FROM d
  UNION ALL
  SELECT w.start_id, p.id_directory, p.id_directory_parent,
         coalesce(p.directory_name, '') || '/' || w.path, w.depth + 1,
         list_append(w.seen, p.id_directory)
  FROM walk w JOIN d p ON w.parent_id = p.id_directory
  WHERE NOT list_contains(w.seen, w.parent_id)
),
last AS (
  SELECT w.*, (SELECT count(*) FROM d x WHERE x.id_directory = w.parent_id) AS parent_rows
  FROM walk w
  WHERE w.parent_id IS NULL OR w.parent_id = 0 OR list_contains(w.seen, w.parent_id)
     OR NOT EXISTS (SELECT 1 FROM d x WHERE x.id_directory = w.parent_id)
),
chains AS (
  SELECT start_id AS id_directory,
         CASE WHEN parent_id = 0 THEN 'complete'
              WHEN parent_id IS NULL OR parent_rows = 0 THEN 'broken'
              ELSE 'cycle' END AS status,
         CASE WHEN parent_id = 0 OR parent_id IS NULL OR parent_rows = 0 THEN '/' || path END AS path,
         CASE WHEN parent_id = 0 OR parent_id IS NULL OR parent_rows = 0 THEN depth END AS depth
  FROM last
)
"""

DIRECTORY_FULL_PATHS_SQL = _CHAINS_SQL + """
SELECT id_directory, path, CAST(depth AS INTEGER) AS depth, status FROM chains
"""

TRANSFORMATION_FULL_PATHS_SQL = _CHAINS_SQL + """
SELECT t.id_transformation, t.name, t.id_directory,
       CASE WHEN t.id_directory = 0 THEN '/' ELSE c.path END AS path,
       CAST(CASE WHEN t.id_directory = 0 THEN 0 ELSE c.depth END AS INTEGER) AS depth,
       CASE WHEN t.id_directory = 0 THEN 'root' ELSE coalesce(c.status, 'no_folder') END AS status
FROM transformations t LEFT JOIN chains c ON t.id_directory = c.id_directory
"""

TRUNCATED_DIRECTORY_PATHS_SQL = _CHAINS_SQL + """
SELECT t.id_transformation, t.id_directory,
       CAST(CASE WHEN c.status <> 'cycle' THEN c.depth END AS INTEGER) AS full_depth
FROM transformations t JOIN chains c ON t.id_directory = c.id_directory
WHERE c.status = 'cycle' OR c.depth > 6
"""

DIRECTORY_CYCLES_SQL = """
WITH RECURSIVE d AS (SELECT * FROM directories WHERE id_directory <> 0),
walk(start_id, cur_id, steps, seen) AS (
  SELECT id_directory, id_directory_parent, 1, [id_directory] FROM d
  UNION ALL
  SELECT w.start_id, p.id_directory_parent, w.steps + 1, list_append(w.seen, w.cur_id)
  FROM walk w JOIN d p ON w.cur_id = p.id_directory
  WHERE w.cur_id <> w.start_id AND NOT list_contains(w.seen, w.cur_id)
),
on_loop AS (SELECT start_id AS id_directory, seen FROM walk WHERE cur_id = start_id)
SELECT id_directory, list_min(seen) AS cycle_id, CAST(len(seen) AS INTEGER) AS cycle_length FROM on_loop
"""

TRANSFORMATIONS_IN_SUBTREE_SQL = """
WITH RECURSIVE d AS (SELECT * FROM directories WHERE id_directory <> 0),
down(id_directory, level, seen) AS (
  SELECT CAST({folder_id} AS BIGINT), 0, [CAST({folder_id} AS BIGINT)]
  UNION ALL
  SELECT c.id_directory, down.level + 1, list_append(down.seen, c.id_directory)
  FROM down JOIN d c ON c.id_directory_parent = down.id_directory
  WHERE NOT list_contains(down.seen, c.id_directory)
)
SELECT t.id_transformation, t.name, t.id_directory, CAST(min(down.level) AS INTEGER) AS level
FROM transformations t JOIN down ON t.id_directory = down.id_directory
GROUP BY ALL
"""

ORPHAN_TRANSFORMATIONS_SQL = """
SELECT id_transformation, name, id_directory,
       CASE WHEN id_directory IS NULL THEN 'no_folder' ELSE 'missing_folder' END AS reason
FROM transformations t
WHERE id_directory IS NULL
   OR (id_directory <> 0 AND NOT EXISTS (SELECT 1 FROM directories d WHERE d.id_directory = t.id_directory))
"""

DANGLING_DIRECTORIES_SQL = """
SELECT id_directory, id_directory_parent, directory_name,
       CASE WHEN id_directory_parent IS NULL THEN 'null_parent' ELSE 'missing_parent' END AS reason
FROM directories c
WHERE id_directory_parent IS NULL
   OR (id_directory_parent <> 0
       AND NOT EXISTS (SELECT 1 FROM directories p WHERE p.id_directory = c.id_directory_parent))
"""
