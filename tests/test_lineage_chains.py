"""Ordering and loops of transformations on invented steps, with few and with many rounds."""

from __future__ import annotations

import random

import pytest

from metascope.operators import lineage

STEPS = "id_step long, id_transformation long, step_type string, table_name string, sql_text string"


def steps_of(spark, links: list[tuple[int, str, str]]):
    return spark.createDataFrame([(n, t, kind, table, None) for n, (t, kind, table) in enumerate(links)], STEPS)


def named(spark):
    return spark.createDataFrame([(1, "first")], "id_transformation long, name string")


def test_long_chain(spark):
    links = [link for n in range(1, 701) for link in ((n, "input", f"t{n - 1}"), (n, "output", f"t{n}"))]
    found = {row["id_transformation"]: row["run_level"] for row in lineage.transformation_load_order(steps_of(spark, links), named(spark)).collect()}
    assert found == {n: n - 1 for n in range(1, 701)}


@pytest.mark.parametrize("few_links", [0, 15, 10_000])
def test_few_links_change_no_result(spark, few_links):
    rng = random.Random(6)
    links = [(rng.randrange(40), rng.choice(["input", "lookup", "output"]), f"t{rng.randrange(60)}") for _ in range(90)]
    links += [(100, "input", "a"), (100, "output", "b"), (101, "input", "b"), (101, "output", "a"), (102, "input", "b"), (103, "output", "a")]
    links += [(104, "input", "own"), (104, "output", "own"), (105, "input", None), (106, "script", "a")]
    reads = {(t, table) for t, kind, table in links if table and kind in ("input", "lookup")}
    writes = {(t, table) for t, kind, table in links if table and kind == "output"}
    needs = {t: {w for w, out in writes for r, into in reads if r == t and into == out} - {t} for t, _ in reads | writes}
    levels: dict[int, int] = {}
    while new := {t for t, own in needs.items() if t not in levels and own <= levels.keys()}:
        levels |= {t: 1 + max((levels[x] for x in needs[t]), default=-1) for t in new}
    steps = steps_of(spark, links)
    order = lineage.transformation_load_order(steps, named(spark), few_links).collect()
    assert {row["id_transformation"]: row["run_level"] for row in order} == {t: levels.get(t) for t in needs}

    before = {t: set(own) for t, own in needs.items()}
    for middle in needs:
        for t in needs:
            before[t] |= before[middle] if middle in before[t] else set()
    groups = {t: min(group) for t in needs if len(group := {x for x in before[t] if t in before[x]} | {t}) > 1}
    found = lineage.dependency_loops(steps, named(spark), few_links).collect()
    assert {row["id_transformation"]: row["loop_id"] for row in found} == groups
    assert {row["id_transformation"]: row["tables"] for row in found}[100] == ["B"]


def test_tables_take_turns_and_reach_is_near(spark):
    rng = random.Random(3)
    # Invented links that lead from lower to higher numbers, but for three loops.
    pairs = [(n, rng.randrange(80), rng.randrange(1, 12)) for n in range(150)]
    links = [link for n, m, step in pairs for link in ((n, "input", f"T{m}"), (n, "output", f"T{m + step}"))]
    links += [(200, "input", "T40"), (200, "output", "T38"), (201, "input", "T38"), (201, "output", "T40"), (202, "input", "T60"), (202, "output", "T60")]
    reads, writes = ({(t, table) for t, kind, table in links if kind == k} for k in ("input", "output"))
    leads = {(a, b) for t, a in reads for u, b in writes if t == u and a != b}
    turns, _, loops = lineage._turns(spark.createDataFrame(sorted(leads), "table string, next string"))
    turn, around = dict(turns.collect()), {tuple(row) for row in loops.select("table", "next").collect()}
    assert ("T40", "T38") in around and len(around) < len(leads) / 2
    assert all((turn[a] > turn.get(b, 0)) != ((a, b) in around) for a, b in leads)

    readers = {table: {t for t, read in reads if read == table} for _, table in reads | writes}
    reach = {table: set(own) for table, own in readers.items()}
    for _ in readers:
        for a, b in leads:
            reach[a] |= reach[b]
    found = {row["table_name"]: row for row in lineage.downstream_reach(steps_of(spark, links)).collect()}
    assert found.keys() == readers.keys()
    assert all(found[x]["readers"] == len(readers[x]) and abs(found[x]["reach"] - len(reach[x])) <= 0.1 * len(reach[x]) for x in readers)
