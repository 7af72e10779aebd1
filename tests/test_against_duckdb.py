"""Every job against a DuckDB statement of the same result, on the small and the odd tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from conftest import data_root, duck_for
from metascope.operators import ddl, hierarchy, lookups, search, usage
from metascope.plans import jobs
from metascope.plans.sql import render

S = jobs.DEFAULT_SCHEMA

CASES = {
    "missing_listed_tables": (jobs.missing_listed_tables, render(ddl.MISSING_LISTED_TABLES_SQL, schema=S)),
    "missing_tables_elsewhere": (
        jobs.missing_tables_elsewhere,
        render(ddl.MISSING_TABLES_ELSEWHERE_SQL, schema=S),
    ),
    "listed_catalog_columns": (jobs.listed_catalog_columns, render(ddl.LISTED_CATALOG_COLUMNS_SQL, schema=S)),
    "table_column_lists": (jobs.table_column_lists, ddl.TABLE_COLUMN_LISTS_SQL),
    "table_columns_lookup": (
        jobs.table_columns_lookup,
        render(ddl.TABLE_COLUMNS_LOOKUP_SQL, schema=S, table=jobs.DEFAULT_LOOKUP_TABLE),
    ),
    "directory_full_paths": (jobs.directory_full_paths, hierarchy.DIRECTORY_FULL_PATHS_SQL),
    "transformation_full_paths": (jobs.transformation_full_paths, hierarchy.TRANSFORMATION_FULL_PATHS_SQL),
    "directory_cycles": (jobs.directory_cycles, hierarchy.DIRECTORY_CYCLES_SQL),
    "truncated_directory_paths": (jobs.truncated_directory_paths, hierarchy.TRUNCATED_DIRECTORY_PATHS_SQL),
    "orphan_transformations": (jobs.orphan_transformations, hierarchy.ORPHAN_TRANSFORMATIONS_SQL),
    "dangling_directories": (jobs.dangling_directories, hierarchy.DANGLING_DIRECTORIES_SQL),
    "transformations_in_subtree": (
        jobs.transformations_in_subtree,
        render(hierarchy.TRANSFORMATIONS_IN_SUBTREE_SQL, folder_id=jobs.DEFAULT_FOLDER),
    ),
    "attribute_search": (jobs.attribute_search, render(search.ATTRIBUTE_SEARCH_SQL, pattern=jobs.DEFAULT_PATTERN)),
    "attribute_search_exact": (
        jobs.attribute_search_exact,
        render(search.ATTRIBUTE_SEARCH_EXACT_SQL, name=jobs.DEFAULT_NAME),
    ),
    "attributes_with_directory": (jobs.attributes_with_directory, search.ATTRIBUTES_WITH_DIRECTORY_SQL),
    "attribute_search_fuzzy": (
        jobs.attribute_search_fuzzy,
        render(search.ATTRIBUTE_SEARCH_FUZZY_SQL, name=jobs.DEFAULT_NAME, max_distance=2),
    ),
    "attribute_search_stream": (
        jobs.attribute_search_stream,
        render(search.ATTRIBUTE_SEARCH_STREAM_SQL, pattern=jobs.DEFAULT_PATTERN),
    ),
    "output_table_lookup": (
        jobs.output_table_lookup,
        render(search.OUTPUT_TABLE_LOOKUP_SQL, name=jobs.DEFAULT_LOOKUP_TABLE),
    ),
    "orphan_attributes": (jobs.orphan_attributes, search.ORPHAN_ATTRIBUTES_SQL),
    "listed_table_search": (jobs.listed_table_search, lookups.LISTED_TABLE_SEARCH_SQL),
    "catalog_table_usage": (jobs.catalog_table_usage, usage.CATALOG_TABLE_USAGE_SQL),
    "unused_catalog_tables": (jobs.unused_catalog_tables, render(usage.UNUSED_CATALOG_TABLES_SQL, schema=S)),
    "schema_usage_summary": (jobs.schema_usage_summary, usage.SCHEMA_USAGE_SUMMARY_SQL),
}


def _norm(row) -> tuple:
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _folders() -> list[str]:
    root = data_root()
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(_norm(r) for r in df.collect())
    res = duck_for(folder).execute(sql)
    want = Counter(_norm(r) for r in res.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert got == want
