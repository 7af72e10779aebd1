"""Folder-tree operators against a plain Python walk, on random trees with loops and broken links."""

from __future__ import annotations

import random

import pytest

from metascope.operators import hierarchy

DIRS = "id_directory long, id_directory_parent long, directory_name string"
TRANS = "id_transformation long, id_directory long, name string"


def random_tree(seed: int, n: int = 40):
    rng = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        r = rng.random()
        if r < 0.15:
            parent = 0
        elif r < 0.2:
            parent = None
        elif r < 0.25:
            parent = 1000 + i
        else:
            parent = rng.randint(1, n)
        name = None if rng.random() < 0.1 else f"d{i}"
        rows.append((i, parent, name))
    trans = [(100 + k, rng.choice([None, 0, 999] + list(range(1, n + 1))), f"t{k}") for k in range(60)]
    return rows, trans


def walk(rows, start):
    """Chain of folder ids from ``start`` and how it ends."""
    parent = {i: p for i, p, _ in rows}
    chain, seen = [start], {start}
    while True:
        p = parent[chain[-1]]
        if p == 0:
            return chain, "complete"
        if p is None or p not in parent:
            return chain, "broken"
        if p in seen:
            return chain, "cycle"
        chain.append(p)
        seen.add(p)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_paths_cycles_and_lookups(spark, seed):
    rows, trans = random_tree(seed)
    names = {i: nm for i, _, nm in rows}
    parent = {i: p for i, p, _ in rows}
    dirs = spark.createDataFrame(rows, DIRS)
    tdf = spark.createDataFrame(trans, TRANS)

    want_full = {}
    for i, _, _ in rows:
        chain, status = walk(rows, i)
        if status == "cycle":
            want_full[i] = (None, None, "cycle")
        else:
            want_full[i] = ("/" + "/".join(names[c] or "" for c in reversed(chain)), len(chain), status)
    got_full = {r.id_directory: (r.path, r.depth, r.status) for r in hierarchy.directory_full_paths(dirs).collect()}
    assert got_full == want_full

    want_cycles = {}
    for i in parent:
        seen, cur = [i], parent[i]
        while cur in parent and cur not in seen:
            seen.append(cur)
            cur = parent[cur]
        if cur == i:
            want_cycles[i] = (min(seen), len(seen))
    got_cycles = {r.id_directory: (r.cycle_id, r.cycle_length) for r in hierarchy.directory_cycles(dirs).collect()}
    assert got_cycles == want_cycles

    def six(folder):
        out, cur = [], folder
        for _ in range(6):
            if cur is None or cur == 0 or cur not in parent:
                out.append(None)
                cur = None
                continue
            out.append(names[cur])
            cur = parent[cur]
        return tuple(reversed(out))

    got_paths = {r.id_transformation: tuple(r)[1:7] for r in hierarchy.transformation_paths(tdf, dirs).collect()}
    assert got_paths == {t: six(f) for t, f, _ in trans}

    target = rows[0][0]
    want_sub = {}
    for t, f, _ in trans:
        if f == target:
            want_sub[t] = 0
            continue
        if f is None or f not in parent:
            continue
        cur, steps, seen = f, 0, {f}
        while True:
            p = parent[cur]
            steps += 1
            if p == target:
                want_sub[t] = steps
                break
            if p is None or p not in parent or p in seen:
                break
            seen.add(p)
            cur = p
    got_sub = {r.id_transformation: r.level for r in hierarchy.transformations_in_subtree(tdf, dirs, target).collect()}
    assert got_sub == want_sub


def test_jobs_grow_with_the_logarithm_of_the_depth(spark):
    context, jobs = spark.sparkContext, []
    for depth in (16, 128):
        dirs = spark.createDataFrame([(i, i - 1, f"d{i}") for i in range(1, depth + 1)], DIRS)
        trans = spark.createDataFrame([(i, f"t{i}", i) for i in range(1, depth + 1)], "id_transformation long, name string, id_directory long")
        context.setJobGroup(f"depth {depth}", "walk down")
        found = hierarchy.transformations_in_subtree(trans, dirs, 1).collect()
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"depth {depth}")))
        assert {row.id_transformation: row.level for row in found} == {i: i - 1 for i in range(1, depth + 1)}
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < 2 * jobs[0]


def test_folder_with_the_id_of_the_top_level(spark):
    dirs = spark.createDataFrame([(0, 0, "top"), (1, 0, "a"), (2, 1, "b")], DIRS)
    assert {tuple(row)[::6] for row in hierarchy.directory_ancestors(dirs).collect()} == {(0, "top"), (1, "a"), (2, "b")}
    assert {(row.id_directory, row.path) for row in hierarchy.directory_full_paths(dirs).collect()} == {(0, "/top"), (1, "/a"), (2, "/a/b")}
