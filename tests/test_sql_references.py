"""Which tables invented SQL texts read and write."""

from __future__ import annotations

import pytest

from metascope.operators.usage import sql_table_references

CATALOG = "table_schema string, table_name string"
TABLES = [("dwh", "orders"), ("stage", "orders"), ("dwh", "line ledger 14"), ("dwh", "line"), ("dwh", "Rate")]

CASES = {
    "select * from dwh.orders o join dwh.line ledger 14 t0 on true": {("dwh", "orders", "read"), ("dwh", "line ledger 14", "read")},
    "DELETE FROM dwh.line x": {("dwh", "line", "write")},
    "drop TABLE IF EXISTS dwh.rate": {("dwh", "Rate", "write")},
    "insert into dwh.rate values (1) on conflict do update set a = 1": {("dwh", "Rate", "write")},
    "with orders as (select 1 from dwh.line) select * from orders": {("dwh", "line", "read")},
    "select 'from dwh.rate' -- from dwh.orders\n from /* from dwh.orders */ dwh.line": {("dwh", "line", "read")},
    'select * from "line ledger 14"': {("dwh", "line ledger 14", "read")},
    "select a, b from dwh.orders o, dwh.line as l,\n dwh.rate where a in (1, 2) order by a, b": {("dwh", "orders", "read"), ("dwh", "line", "read"), ("dwh", "Rate", "read")},
    "letters from orders": set(),
}


@pytest.mark.parametrize("text", CASES)
def test_references(spark, text):
    steps = spark.createDataFrame([(1, 2, None, text)], "id_transformation long, id_step long, code string, value_str string")
    found = sql_table_references(steps, spark.createDataFrame(TABLES, CATALOG)).collect()
    assert {(row["catalog_schema"], row["catalog_table"], row["access"]) for row in found} == CASES[text]


def test_long_text_with_many_references(spark):
    # The time may grow with the text, not with its length times its references.
    text = "with orders as (select 1) " + " union all ".join(f"select {'a + ' * 200}b from dwh.t{n}" for n in range(3_000))
    steps = spark.createDataFrame([(1, 2, "sql", text)], "id_transformation long, id_step long, code string, value_str string")
    found = sql_table_references(steps, spark.createDataFrame(TABLES, CATALOG)).collect()
    assert {row["referenced_table"] for row in found} == {f"t{n}" for n in range(3_000)}
