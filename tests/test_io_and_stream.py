"""Text sink round trip, JDBC slicing, the DDL job's rerun, and streaming restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from metascope.operators import search
from metascope.operators.search import attribute_search
from metascope.plans import jobs
from metascope.sources.jdbc import jdbc_options, slice_predicates
from metascope.sources.tables import TABLE_SCHEMAS, read_table
from metascope.sources.text import write_text_lines
from metascope.streaming.search_stream import start_attribute_search_stream


def test_text_sink_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("CREATE TABLE a (x int);",), (None,), ("CREATE TABLE b (y text);",)], "ddl string")
    out = os.path.join(scratch_dir, "ddl")
    write_text_lines(df, "ddl", out)
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert back == ["CREATE TABLE a (x int);", "CREATE TABLE b (y text);"]
    with pytest.raises(Exception):
        write_text_lines(df, "ddl", out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == back


def test_slices_cover_every_position():
    preds = slice_predicates("ordinal_position", 4)
    assert preds == [f"MOD(ordinal_position, 4) = {i}" for i in range(4)]
    assert {p for p in range(1, 50) for i in range(4) if p % 4 == i} == set(range(1, 50))
    opts = jdbc_options("jdbc:postgresql://db/catalog", user="reader", password="made-up-for-test")
    assert opts["url"].startswith("jdbc:") and opts["fetchsize"] == "10000"


def test_ddl_export_rerun_is_stable(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    first = jobs.export_ddl(spark, folder, output_path=os.path.join(scratch_dir, "run"))
    again = jobs.export_ddl(spark, folder, output_path=os.path.join(scratch_dir, "run"))
    assert first.text_path != again.text_path
    stmts = sorted(r.ddl for r in first.statements.collect() if r.ddl is not None)
    for run in (first, again):
        assert sorted(r.value for r in spark.read.text(run.text_path).collect()) == stmts
    listed = {r.table_name for r in read_table(spark, folder, "wanted_tables").distinct().collect()}
    built = {r.table_name for r in again.statements.collect()}
    missing = {r.table_name for r in again.missing.collect()}
    assert built | missing == listed and not built & missing


def test_one_run_is_current(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    runs = [jobs.export_ddl(spark, folder, schema, scratch_dir) for schema in ("stage", "dwh")]
    os.mkdir(os.path.join(scratch_dir, "run-99999999T000000-unfinished"))
    current = jobs.last_ddl_export(spark, scratch_dir)
    assert current.text_path == runs[1].text_path
    assert current.missing.collect() == runs[1].missing.collect()
    written = jobs.attributes_with_directory(spark, folder)
    found = search.search_prepared(jobs.stored_attributes(spark, folder), jobs.DEFAULT_PATTERN)
    assert found.collect() == search.search_prepared(written, jobs.DEFAULT_PATTERN).collect() != []


def test_stream_restart_emits_each_row_once(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    attrs = read_table(spark, folder, "step_attributes")
    trans = read_table(spark, folder, "transformations")
    inbox = os.path.join(scratch_dir, "inbox")
    out = os.path.join(scratch_dir, "out")
    chk = os.path.join(scratch_dir, "chk")
    halves = attrs.withColumn("half", F.col("id_step_attribute") % 2)
    pattern = "%FACT_SHIPMENT_LINE%"
    for half in (0, 1):
        part = halves.where(F.col("half") == half).drop("half")
        part.unionByName(part.limit(5)).write.mode("append").parquet(inbox)
        q = start_attribute_search_stream(spark, inbox, trans, pattern, out, chk, max_files_per_trigger=1)
        q.awaitTermination()
    q = start_attribute_search_stream(spark, inbox, trans, pattern, out, chk)
    q.awaitTermination()
    got = [tuple(r) for r in spark.read.schema(jobs.search_output_schema()).parquet(out).collect()]
    want = [tuple(r) for r in attribute_search(attrs, trans, pattern).collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(want)
    assert set(TABLE_SCHEMAS["step_attributes"].fieldNames()) >= {"value_str", "id_transformation"}
