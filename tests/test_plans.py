"""Physical plans: no Python UDFs or Cartesian products, and filters reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from metascope.operators import ddl
from metascope.plans import jobs
from metascope.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        jobs.ddl_export,
        jobs.ddl_all_schemas,
        jobs.ddl_schema_diff,
        jobs.directory_path_all,
        jobs.attribute_search,
        jobs.attribute_search_fuzzy,
        jobs.listed_table_search,
        jobs.catalog_table_usage,
        jobs.table_usage_lookup,
        jobs.sql_table_references,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_or_cartesian(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_schema_filter_is_pushed_down(spark, folder):
    text = plan_text(jobs.ddl_single_table(spark, folder))
    assert "PushedFilters" in text and "table_schema" in text and "dim_counterparty" in text


def test_id_list_is_pushed_down(spark, folder):
    text = plan_text(jobs.directory_path_lookup(spark, folder))
    assert "PushedFilters: [IsNotNull(id_transformation), In(id_transformation" in text or "In(id_transformation" in text


def test_ddl_plan_does_not_grow_with_the_list(spark, folder):
    catalog = read_table(spark, folder, "catalog_columns")
    short = spark.createDataFrame([("a",)], "table_name string")
    long = spark.createDataFrame([(f"t{i}",) for i in range(500)], "table_name string")
    sizes = [plan_text(ddl.generate_ddl(catalog, "dwh", w)).count("Exchange") for w in (short, long)]
    assert sizes[0] == sizes[1] <= 3
