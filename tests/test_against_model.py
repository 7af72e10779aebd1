"""Jobs against plain-Python models of what they return, on the small and the odd tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow.parquet as pq
import pytest

from metascope.plans import jobs
from test_against_duckdb import _folders

SCHEMA, OTHER = jobs.DEFAULT_SCHEMA, jobs.DEFAULT_OTHER_SCHEMA


@lru_cache(maxsize=None)
def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def tables_of(folder: str) -> dict[tuple[str, str], list[dict]]:
    """Catalog rows by table, once each, in the order of their columns."""
    found: dict = defaultdict(dict)
    for row in rows(folder, "catalog_columns"):
        found[row["table_schema"], row["table_name"]][row["column_name"]] = row
    return {key: sorted(own.values(), key=lambda r: r["ordinal_position"]) for key, own in found.items()}


def kind(row: dict) -> str | None:
    size = row["character_maximum_length"]
    return None if row["data_type"] is None else row["data_type"] + (f"({size})" if size is not None else "")


def ending(row: dict) -> str:
    return " NOT NULL" if row["is_nullable"] == "NO" else ""


def fragments(own: list[dict]) -> list[str]:
    return [f"{row['column_name']} {kind(row)}{ending(row)}" for row in own if kind(row)]


def create(name: str, own: list[dict]) -> str | None:
    return f"CREATE TABLE {name} ({', '.join(fragments(own))});" if fragments(own) else None


def statements(folder: str) -> dict[tuple[str, str], str | None]:
    return {key: create(key[1], own) for key, own in tables_of(folder).items()}


def ddl(folder: str, keep) -> list[tuple]:
    return [(*key, text) for key, text in statements(folder).items() if keep(*key)]


def column_fragments(folder: str) -> list[tuple]:
    return [
        (*key, row["column_name"], row["ordinal_position"], (fragments([row]) or [None])[0])
        for key, own in tables_of(folder).items()
        for row in own
    ]


def schema_diff(folder: str) -> list[tuple]:
    sides = [{name: text for (schema, name), text in statements(folder).items() if schema == own} for own in (SCHEMA, OTHER)]
    result = []
    for name in sides[0].keys() | sides[1].keys():
        texts = [side.get(name) for side in sides]
        state = "only_a" if name not in sides[1] else "only_b" if name not in sides[0] else "different"
        if state != "different" or texts[0] != texts[1]:
            result.append((name, state, *texts))
    return result


def sync_script(folder: str) -> list[tuple]:
    ours, theirs = ({name: own for (schema, name), own in tables_of(folder).items() if schema == side} for side in (SCHEMA, OTHER))
    result = [(t, None, "create", create(t, ours[t])) for t in ours.keys() - theirs.keys() if fragments(ours[t])]
    result += [(t, None, "drop", f"DROP TABLE {t};") for t in theirs.keys() - ours.keys()]
    for t in ours.keys() & theirs.keys():
        a, b = ({row["column_name"]: row for row in side[t]} for side in (ours, theirs))
        for c in a.keys() | b.keys():
            if any(c in side and kind(side[c]) is None for side in (a, b)):
                continue
            if c not in b:
                changes = [("add", f"ADD COLUMN {c} {kind(a[c])}{ending(a[c])}")]
            elif c not in a:
                changes = [("remove", f"DROP COLUMN {c}")]
            else:
                changes = [("type", f"ALTER COLUMN {c} TYPE {kind(a[c])}")] if kind(a[c]) != kind(b[c]) else []
                if ending(a[c]) != ending(b[c]):
                    changes.append(("nullable", f"ALTER COLUMN {c} " + ("SET NOT NULL" if ending(a[c]) else "DROP NOT NULL")))
            result += [(t, c, action, f"ALTER TABLE {t} {text};") for action, text in changes]
    return result


def six_names(folder: str, start: int | None) -> tuple:
    """Names of a folder and its five nearest ancestors, the highest first."""
    folders = {row["id_directory"]: row for row in rows(folder, "directories")}
    names, at = [], start
    for _ in range(6):
        row = folders.get(at) if at else None
        names.append(row and row["directory_name"])
        at = row and row["id_directory_parent"]
    return tuple(reversed(names))


def paths(folder: str, keep) -> list[tuple]:
    return [
        (t["id_transformation"], *six_names(folder, t["id_directory"]), t["name"], t["id_directory"])
        for t in rows(folder, "transformations")
        if keep(t["id_transformation"])
    ]


def users(folder: str, test) -> set[int]:
    return {a["id_transformation"] for a in rows(folder, "step_attributes") if a["value_str"] is not None and test(a["value_str"].upper())}


def mentioned_ddl(folder: str) -> list[tuple]:
    values = {a["value_str"].upper() for a in rows(folder, "step_attributes") if a["id_transformation"] == jobs.DEFAULT_TRANSFORMATION and a["value_str"]}
    text = "\n\0\n".join(values)
    return ddl(folder, lambda _, name: re.search(rf"(?<!\w){re.escape(name.upper())}(?!\w)", text) is not None)


def orphans(folder: str) -> list[tuple]:
    known = {t["id_transformation"] for t in rows(folder, "transformations")}
    found = defaultdict(set)
    for a in rows(folder, "step_attributes"):
        if a["id_transformation"] not in known:
            found[a["id_transformation"]].add(a["id_step_attribute"])
    return [(key, len(own)) for key, own in found.items()]


def access(folder: str) -> tuple[dict, dict]:
    reads, writes = defaultdict(set), defaultdict(set)
    for step in rows(folder, "database_steps"):
        name = (step["table_name"] or "").rpartition(".")[2].replace('"', "").strip(" \t\r\n").upper()
        if name and step["step_type"] in ("input", "lookup", "output"):
            (writes if step["step_type"] == "output" else reads)[step["id_transformation"]].add(name)
    return reads, writes


def change_impact(folder: str) -> list[tuple]:
    reads, writes = access(folder)
    known = {t["id_transformation"]: (t["name"], t["id_directory"]) for t in rows(folder, "transformations")}
    distance, changed, level = {}, {jobs.DEFAULT_NAME}, 1
    while new := {t for t, names in reads.items() if t not in distance and names & changed}:
        distance |= dict.fromkeys(new, level)
        changed |= {name for t in new for name in writes.get(t, ())}
        level += 1
    return [(t, *known.get(t, (None, None)), d) for t, d in distance.items()]


def load_order(folder: str) -> list[tuple]:
    reads, writes = access(folder)
    names = {t["id_transformation"]: t["name"] for t in rows(folder, "transformations")}
    writers = defaultdict(set)
    for t, own in writes.items():
        for name in own:
            writers[name].add(t)
    needs = {t: {w for name in reads.get(t, ()) for w in writers[name]} - {t} for t in reads.keys() | writes.keys()}
    levels: dict = {}
    while new := {t for t, own in needs.items() if t not in levels and own <= levels.keys()}:
        levels |= {t: 1 + max((levels[x] for x in needs[t]), default=-1) for t in new}
    return [(t, names.get(t), levels.get(t)) for t in needs]


def waits_for(folder: str) -> dict[int, set[int]]:
    reads, writes = access(folder)
    writers = defaultdict(set)
    for t, own in writes.items():
        for name in own:
            writers[name].add(t)
    return {t: {w for name in reads.get(t, ()) for w in writers[name]} - {t} for t in reads.keys() | writes.keys()}


def reached(links: dict, start: set) -> set:
    """Everything that links lead to from `start`, which counts only if a link leads back to it."""
    found, new = set(), set(start)
    while new := {x for t in new for x in links.get(t, ())} - found:
        found |= new
    return found


def loops(folder: str) -> list[tuple]:
    reads, writes = access(folder)
    names = {t["id_transformation"]: t["name"] for t in rows(folder, "transformations")}
    needs = waits_for(folder)
    before = {t: reached(needs, {t}) for t in needs}
    result = []
    for t in needs:
        group = {x for x in before[t] if t in before[x]} | {t}
        if len(group) > 1:
            read = {name for x in group - {t} for name in reads.get(x, ())}
            result.append((t, names.get(t), min(group), len(group), tuple(sorted(writes[t] & read))))
    return result


def sources(folder: str) -> list[tuple]:
    reads, writes = access(folder)
    wanted = {(w["table_name"] or "").rpartition(".")[2].replace('"', "").strip(" \t\r\n").upper() for w in rows(folder, "wanted_tables")} - {""}
    distance, new, level = dict.fromkeys(wanted, 0), wanted, 0
    while new:
        level += 1
        new = {name for t, own in writes.items() if own & new for name in reads.get(t, ())} - distance.keys()
        distance |= dict.fromkeys(new, level)
    return [(name, d, tuple(sorted(t for t, own in writes.items() if name in own))) for name, d in distance.items()]


def rollup(folder: str) -> list[tuple]:
    folders = {row["id_directory"]: row for row in rows(folder, "directories")}
    own, below = defaultdict(list), defaultdict(set)
    for t in rows(folder, "transformations"):
        own[t["id_directory"]].append(t["modified_date"])
    for start in folders:
        at = start
        while at in folders and start not in below[at]:
            below[at].add(start)
            at = folders[at]["id_directory_parent"]
    result = []
    for key, row in folders.items():
        dates = [date for x in below[key] for date in own[x]]
        result.append((key, row["directory_name"], len(own[key]), len(dates), max((date.date() for date in dates if date), default=None)))
    return result


def copies(folder: str) -> list[tuple]:
    settings, steps = defaultdict(set), defaultdict(Counter)
    for a in rows(folder, "step_attributes"):
        settings[a["id_transformation"], a["id_step"]].add((a["nr"], a["code"], a["value_num"], a["value_str"]))
    for (t, _), own in settings.items():
        steps[t][frozenset(own)] += 1
    for t, _, *own in {(d["id_transformation"], d["id_step"], d["step_type"], d["table_name"], d["sql_text"]) for d in rows(folder, "database_steps")}:
        steps[t][tuple(own)] += 1
    groups = defaultdict(list)
    for t, own in steps.items():
        groups[frozenset(own.items())].append(t)
    known = {t["id_transformation"]: (t["name"], t["id_directory"]) for t in rows(folder, "transformations")}
    return [(t, *known.get(t, (None, None)), min(group), len(group), steps[t].total()) for group in groups.values() if len(group) > 1 for t in group]


def edits(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def name_suggestions(folder: str) -> list[tuple]:
    tables = {(row["table_schema"], row["table_name"]) for row in rows(folder, "catalog_columns")}
    result = []
    for name in {w["table_name"] for w in rows(folder, "wanted_tables")} - {name for _, name in tables}:
        own = name.strip(" \t\r\n").upper()
        near = [(edits(own, other), *key) for key in tables if abs(len(other := key[1].strip(" \t\r\n").upper()) - len(own)) <= 2]
        best = min((n for n, *_ in near), default=9)
        result += [(name, *key, n) for n, *key in near if n == best <= 2]
    return result


def listed_paths(folder: str) -> list[tuple]:
    values = defaultdict(set)
    for a in rows(folder, "step_attributes"):
        if a["value_str"] is not None:
            values[a["value_str"].upper()].add(a["id_transformation"])
    text, result = "\0".join(values), []
    for name in {w["table_name"] for w in rows(folder, "wanted_tables")}:
        # Under LIKE, an underscore is any character.
        pattern = re.compile("".join("[^\0]" if c == "_" else re.escape(c) for c in name.upper()))
        found = {value for value in (values if pattern.search(text) else ()) if pattern.search(value)}
        ids = {t for value in found for t in values[value]}
        result += [(name, *path) for path in paths(folder, ids.__contains__)]
    return result


def repointed(folder: str) -> list[tuple]:
    names = sorted({w["table_name"] for w in rows(folder, "wanted_tables")} - {None, ""}, key=len, reverse=True)
    listed = "|".join(re.escape(name) for name in names)
    mention = re.compile(rf'(?i)(?:(?<=")dwh(?="[ \t\r\n]*\.)|(?<!\w)dwh(?=[ \t\r\n]*\.))(?="?[ \t\r\n]*\.[ \t\r\n]*(?:"(?:{listed})"|(?:{listed})(?!\w)))')
    texts = {("attribute", a["id_step_attribute"], a["id_transformation"], a["value_str"]) for a in rows(folder, "step_attributes")}
    for kind, column in (("table", "table_name"), ("sql", "sql_text")):
        texts |= {(kind, d["id_step"], d["id_transformation"], d[column]) for d in rows(folder, "database_steps")}
    return [(*text, mention.sub("core", text[3])) for text in texts if text[3] and mention.search(text[3])]


MODELS = {
    "repoint_listed_tables": repointed,
    "dependency_loops": loops,
    "listed_table_sources": sources,
    "directory_rollup": rollup,
    "copied_transformations": copies,
    "missing_name_suggestions": name_suggestions,
    "listed_table_usage_paths": listed_paths,
    "ddl_all_schemas": lambda f: ddl(f, lambda schema, name: True),
    "ddl_schema_all_tables": lambda f: ddl(f, lambda schema, name: schema == SCHEMA),
    "ddl_single_table": lambda f: ddl(f, lambda *key: key == (SCHEMA, jobs.DEFAULT_TABLE)),
    "ddl_export": lambda f: ddl(f, lambda schema, name: schema == SCHEMA and name in {w["table_name"] for w in rows(f, "wanted_tables")}),
    "ddl_for_transformation_tables": mentioned_ddl,
    "column_ddl_fragments": column_fragments,
    "ddl_schema_diff": schema_diff,
    "schema_sync_script": sync_script,
    "directory_ancestors": lambda f: [(d["id_directory"], *six_names(f, d["id_directory"])) for d in rows(f, "directories")],
    "directory_path_all": lambda f: paths(f, lambda t: True),
    "directory_path_lookup": lambda f: paths(f, lambda t: str(t) in jobs.DEFAULT_IDS),
    "table_usage_lookup": lambda f: paths(f, users(f, lambda v: jobs.DEFAULT_NAME in v).__contains__),
    "table_usage_lookup_exact": lambda f: paths(f, users(f, lambda v: v == jobs.DEFAULT_NAME).__contains__),
    "orphan_attributes": orphans,
    "table_change_impact": change_impact,
    "transformation_load_order": load_order,
}


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(MODELS))
def test_matches_model(spark, name, folder):
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in getattr(jobs, name)(spark, folder).collect())
    assert got == Counter(MODELS[name](folder))


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_reach_is_near_the_true_number(spark, folder):
    reads, writes = access(folder)
    readers = defaultdict(set)
    for t, own in reads.items():
        for name in own:
            readers[name].add(t)
    after = {t: {x for name in own for x in readers[name]} for t, own in writes.items()}
    found = {row["table_name"]: (row["readers"], row["reach"]) for row in jobs.downstream_reach(spark, folder).collect()}
    assert found.keys() == {name for own in (*reads.values(), *writes.values()) for name in own}
    for name, (n, reach) in found.items():
        true = len(readers[name] | reached(after, readers[name]))
        assert n == len(readers[name]) and abs(reach - true) <= 0.1 * true
