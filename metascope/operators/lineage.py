"""How transformations depend on each other through the tables that their steps read and write.

Steps of type ``input`` and ``lookup`` read a table, ``output`` steps write one. Names are compared
without schema, double quotes, surrounding white space and case. Links between transformations are never
written out: a table with many writers and readers stays one row per writer and reader.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.text import upper_text
from metascope.sources.workspace import checkpointed, run_folder, scratch_path


#: Links that are few enough to be ordered by one task, so that a long chain doesn't take a round for each member.
FEW_LINKS = 10_000


def table_key(name: Column) -> Column:
    """The form in which table names are compared."""
    bare = F.regexp_replace(F.substring_index(name, ".", -1), '"', "")
    return upper_text(F.btrim(bare, F.lit(" \t\r\n")))


def table_access(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is read and what is written: distinct ``(id_transformation, table)``, checkpointed."""
    named = steps.select("id_transformation", "step_type", table_key(F.col("table_name")).alias("table")).where("table != ''")
    reads = named.where(F.col("step_type").isin("input", "lookup"))
    writes = named.where(F.col("step_type") == "output")
    return tuple(checkpointed(side.select("id_transformation", "table").distinct()) for side in (reads, writes))


def table_change_impact(steps: DataFrame, transformations: DataFrame, table: str) -> DataFrame:
    """Transformations that a change to ``table`` reaches, and over how many transformations at least.

    Each round adds the readers of the tables that the last round's transformations write; tables and
    transformations already reached are left out, so loops end.
    """
    reads, writes = table_access(steps)
    session = steps.sparkSession
    changed = session.range(1).select(table_key(F.lit(table)).alias("table"))
    seen, affected = changed, None
    distance = 0
    while True:
        distance += 1
        found = reads.join(changed, "table", "left_semi").select("id_transformation").distinct()
        if affected is not None:
            found = found.join(affected, "id_transformation", "left_anti")
        found = checkpointed(found.withColumn("distance", F.lit(distance)))
        affected = found if affected is None else affected.union(found)
        if found.isEmpty():
            break
        written = writes.join(found, "id_transformation", "left_semi").select("table").distinct()
        changed = checkpointed(written.join(seen, "table", "left_anti"))
        seen = seen.union(changed)
    named = transformations.select("id_transformation", "name", "id_directory")
    return affected.join(named, "id_transformation", "left").select("id_transformation", "name", "id_directory", "distance")


def _last_levels(links: pd.DataFrame) -> pd.DataFrame:
    """Levels of the last few transformations; links: id_transformation, table, reads (or else writes it)."""
    reads, readers, writes, writers = (defaultdict(set) for _ in range(4))
    for one, table, is_read in links[["id_transformation", "table", "reads"]].itertuples(index=False):
        (reads if is_read else writes)[one].add(table)
        (readers if is_read else writers)[table].add(one)
    levels: dict[int, int] = {}
    maybe, level = set(reads) | set(writes), 0
    while ready := [one for one in maybe if one not in levels and all(writers[table] <= {one} for table in reads[one])]:
        levels |= dict.fromkeys(ready, level)
        for one in ready:
            for table in writes[one]:
                writers[table].discard(one)
        maybe, level = {reader for one in ready for table in writes[one] for reader in readers[table]}, level + 1
    return pd.DataFrame({"id_transformation": list(levels), "run_level": list(levels.values())}, dtype="int64")


def run_levels(reads: DataFrame, writes: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """``(id_transformation, run_level)``: 0, or 1 more than the highest level among those it waits for.

    Each round takes the transformations that wait for no other open one, and keeps only links between those
    that are still open. Once at most ``few_links`` are left, a single task orders the rest. Transformations on
    a loop or behind one get no row.
    """
    levels, waiting = [], checkpointed(reads.union(writes).select("id_transformation").distinct())
    while not waiting.isEmpty() and reads.count() + writes.count() > few_links:
        writers = writes.groupBy("table").agg(F.min("id_transformation").alias("low"), F.max("id_transformation").alias("high"))
        others = (F.col("low") != F.col("id_transformation")) | (F.col("high") != F.col("id_transformation"))
        reads = checkpointed(reads.join(writers, "table").where(others).select("id_transformation", "table"))
        still = checkpointed(reads.select("id_transformation").distinct())
        levels.append(checkpointed(waiting.join(still, "id_transformation", "left_anti").withColumn("run_level", F.lit(len(levels)).cast("long"))))
        if levels[-1].isEmpty():
            return reduce(DataFrame.union, levels)
        writes, waiting = checkpointed(writes.join(still, "id_transformation", "left_semi")), still
    rest = waiting.select("id_transformation", F.lit(None).cast("string").alias("table"), F.lit(True).alias("reads"))
    links = rest.union(reads.withColumn("reads", F.lit(True))).union(writes.select("id_transformation", "table").withColumn("reads", F.lit(False)))
    last = links.withColumn("rest", F.lit(0)).groupBy("rest").applyInPandas(_last_levels, "id_transformation long, run_level long")
    return reduce(DataFrame.union, [*levels, last.withColumn("run_level", F.col("run_level") + len(levels))])


def transformation_load_order(steps: DataFrame, transformations: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """The level at which each transformation can run, after all that write a table it reads; NULL on and behind loops."""
    reads, writes = table_access(steps)
    levels = run_levels(reads, writes, few_links)
    everyone = reads.union(writes).select("id_transformation").distinct().join(levels, "id_transformation", "left")
    named = everyone.join(transformations.select("id_transformation", "name"), "id_transformation", "left")
    return named.select("id_transformation", "name", F.col("run_level").cast("int"))


def _passed_on(colors: DataFrame, out: DataFrame, into: DataFrame) -> DataFrame:
    """The largest color that reaches each transformation over a table that `out` and `into` share."""
    tables = out.join(colors, "id_transformation").groupBy("table").agg(F.max("color").alias("color"))
    return into.join(tables, "table").groupBy("id_transformation").agg(F.max("color").alias("passed"))


def _loop_members(reads: DataFrame, writes: DataFrame) -> DataFrame:
    """``(id_transformation, color)``: transformations that reach each other have the same color.

    The largest id that reaches a transformation is its color. Those that in turn reach the one with that id,
    within its color, form its group. Groups are set aside and the rest is colored anew.
    """
    waiting = checkpointed(reads.select("id_transformation").intersect(writes.select("id_transformation")))
    groups = [waiting.select("id_transformation", F.lit(0).cast("long").alias("color")).limit(0)]
    while not waiting.isEmpty():
        colors = waiting.select("id_transformation", F.col("id_transformation").alias("color"), F.lit(True).alias("changed"))
        while not colors.where("changed").isEmpty():
            joined = colors.join(_passed_on(colors, writes, reads), "id_transformation", "left")
            larger = F.coalesce(F.col("passed") > F.col("color"), F.lit(False))
            colors = checkpointed(joined.select("id_transformation", F.when(larger, F.col("passed")).otherwise(F.col("color")).alias("color"), larger.alias("changed")))
        colors = colors.drop("changed")
        own_writes, own_reads = (side.join(colors, "id_transformation") for side in (writes, reads))
        group = new = checkpointed(colors.where("id_transformation = color"))
        while not new.isEmpty():
            tables = own_reads.join(new, ["id_transformation", "color"], "left_semi").select("table", "color").distinct()
            before = own_writes.join(tables, ["table", "color"], "left_semi").select("id_transformation", "color").distinct()
            new = checkpointed(before.join(group, "id_transformation", "left_anti"))
            group = group.union(new)
        groups.append(checkpointed(group))
        waiting = checkpointed(waiting.join(groups[-1], "id_transformation", "left_anti"))
    return reduce(DataFrame.union, groups)


def dependency_loops(steps: DataFrame, transformations: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """Groups of transformations that wait for each other, with the tables that tie each member to the others.

    Whatever can run before all loops, or only feeds nothing that lies on one, is taken off first by ordering
    the links forwards and backwards. ``tables`` are those that a member writes and another one reads.
    """
    reads, writes = table_access(steps)
    for _ in range(2):
        ordered = checkpointed(run_levels(reads, writes, few_links))
        writes, reads = (checkpointed(side.join(ordered, "id_transformation", "left_anti")) for side in (reads, writes))
    members = _loop_members(reads, writes)
    groups = members.groupBy("color").agg(F.min("id_transformation").alias("loop_id"), F.count("*").cast("int").alias("loop_size"))
    members = checkpointed(members.join(groups.where("loop_size > 1"), "color").drop("color"))
    readers = reads.join(members, "id_transformation").groupBy("loop_id", "table")
    readers = readers.agg(F.min("id_transformation").alias("low"), F.max("id_transformation").alias("high"))
    other = (F.col("low") != F.col("id_transformation")) | (F.col("high") != F.col("id_transformation"))
    ties = writes.join(members, "id_transformation").join(readers, ["loop_id", "table"]).where(other)
    ties = ties.groupBy("id_transformation", "loop_id", "loop_size").agg(F.array_sort(F.collect_set("table")).alias("tables"))
    return ties.join(transformations.select("id_transformation", "name"), "id_transformation", "left").select(
        "id_transformation", "name", "loop_id", "loop_size", "tables"
    )


def _turns(links: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """``(table, turn)``: a table's turn comes after those of all tables that ``links`` lead it to.

    In each round, tables that lead nowhere go to the front of the order, those that nothing leads to go to its
    end, and their links are dropped. What stays are loops and what lies between them: those tables share one
    turn, which is returned with their links.
    """
    sides, rounds, before, left = [], 0, None, links.count()
    while left and left != before:
        leading, led = (links.select(F.col(side).alias("table")).distinct() for side in ("table", "next"))
        sides += [leading.select("table", F.lit(1).alias("leads"), F.lit(0).alias("is_led")), led.select("table", F.lit(0), F.lit(1))]
        links = checkpointed(links.join(leading.withColumnRenamed("table", "next"), "next", "left_semi").join(led, "table", "left_semi"))
        rounds, before, left = rounds + 1, left, links.count()
    if not sides:
        return links.select("table", F.lit(0).alias("turn")), 0, links
    waited = reduce(DataFrame.union, sides).groupBy("table").agg(F.sum("leads").alias("leads"), F.sum("is_led").alias("is_led"))
    turn = F.when(F.col("leads") > F.col("is_led"), 2 * rounds - F.col("is_led")).otherwise(F.col("leads"))
    return checkpointed(waited.select("table", turn.cast("int").alias("turn"))), rounds, links


def _around_loops(first: DataFrame, links: DataFrame) -> DataFrame:
    """``(table, sketch)`` after sketches have gone around all loops: no estimate has grown in two rounds."""
    sketches, same = first.select("table", "sketch", F.hll_sketch_estimate("sketch").alias("reach")), 0
    while same < 2:
        further = links.join(sketches.select(F.col("table").alias("next"), "sketch"), "next").select("table", "sketch")
        joined = first.union(further).groupBy("table").agg(F.hll_union_agg("sketch").alias("sketch"))
        before = sketches.select("table", F.col("reach").alias("before"))
        joined = joined.join(before, "table").withColumn("reach", F.greatest(F.hll_sketch_estimate("sketch"), "before"))
        sketches = checkpointed(joined)
        same = same + 1 if sketches.where("reach > before").isEmpty() else 0
        sketches = sketches.drop("before")
    return sketches.select("table", "sketch")


def downstream_reach(steps: DataFrame, precision: int = 13) -> DataFrame:
    """For every table, its readers and about how many transformations a change to it reaches.

    Each table has a sketch of the transformations that it reaches: its readers, and those that the tables they
    write reach. Tables take turns, so that each passes its sketch on once, when it is whole; only on loops do
    sketches go around. The standard error is ``1.04 / sqrt(2 ** precision)``.
    """
    session = steps.sparkSession
    reads, writes = table_access(steps)
    written = writes.withColumnRenamed("table", "next")
    links = checkpointed(reads.join(written, "id_transformation").where("table != next").select("table", "next").distinct())
    turns, loop_turn, loops = _turns(links)
    links = checkpointed(links.join(turns, "table"))

    # What is passed to a table waits in the folder of its turn.
    passed = run_folder(scratch_path(session, "downstream_reach"))
    own = reads.groupBy("table").agg(F.hll_sketch_agg("id_transformation", F.lit(precision)).alias("sketch"))
    own.join(turns, "table", "left").withColumn("turn", F.coalesce("turn", F.lit(0))).write.partitionBy("turn").parquet(passed)
    every = session.read.schema("table string, sketch binary, turn int").parquet(passed)
    for turn in sorted(row["turn"] for row in every.select("turn").distinct().collect()):
        arrived = session.read.schema("table string, sketch binary").parquet(f"{passed}/turn={turn}")
        whole = arrived.groupBy("table").agg(F.hll_union_agg("sketch").alias("sketch"))
        if turn == loop_turn and not loops.isEmpty():
            whole = _around_loops(checkpointed(whole), loops)
            whole.withColumn("turn", F.lit(turn)).write.mode("append").partitionBy("turn").parquet(passed)
        further = links.where(F.col("turn") > turn).join(whole.withColumnRenamed("table", "next"), "next")
        further.select("table", "sketch", "turn").write.mode("append").partitionBy("turn").parquet(passed)
    every = session.read.schema("table string, sketch binary").parquet(passed)
    reach = every.groupBy("table").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"))
    readers = reads.groupBy("table").agg(F.count("*").alias("readers"))
    found = reads.union(writes).select("table").distinct().join(readers, "table", "left").join(reach, "table", "left")
    return found.select(F.col("table").alias("table_name"), F.coalesce("readers", F.lit(0)).alias("readers"), F.coalesce("reach", F.lit(0)).cast("double").alias("reach"))


def listed_table_sources(steps: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every table that listed ones are built from, how far away it is and which transformations write it.

    Each round goes from the tables found last to those that their writers read.
    """
    reads, writes = table_access(steps)
    listed = wanted.select(table_key(F.col("table_name")).alias("table")).where("table != ''").distinct()
    new = found = checkpointed(listed.withColumn("distance", F.lit(0)))
    distance = 0
    while not new.isEmpty():
        distance += 1
        builders = writes.join(new, "table", "left_semi").select("id_transformation").distinct()
        sources = reads.join(builders, "id_transformation", "left_semi").select("table").distinct()
        new = checkpointed(sources.join(found, "table", "left_anti").withColumn("distance", F.lit(distance)))
        found = found.union(new)
    writers = writes.groupBy("table").agg(F.array_sort(F.collect_set("id_transformation")).alias("writers"))
    none = F.array().cast("array<bigint>")
    return found.join(writers, "table", "left").select(F.col("table").alias("table_name"), "distance", F.coalesce("writers", none).alias("writers"))
