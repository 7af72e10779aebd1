"""Small hand-built catalogs, repositories and folder trees with known answers."""

from __future__ import annotations

import pytest

from metascope.operators import ddl, hierarchy, lookups, search, usage

CATALOG_SCHEMA = (
    "table_schema string, table_name string, column_name string, ordinal_position int, "
    "column_default string, is_nullable string, data_type string, character_maximum_length int, "
    "numeric_precision int, numeric_scale int"
)


def catalog(spark, rows):
    full = [(s, t, c, p, None, n, d, m, None, None) for s, t, c, p, d, m, n in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


@pytest.fixture
def app_catalog(spark):
    return catalog(
        spark,
        [
            ("app", "agent", "title", 2, "character varying", 80, "YES"),
            ("app", "agent", "id", 1, "integer", None, "NO"),
            ("app", "agent", "id", 1, "integer", None, "NO"),
            ("app", "agent", "iso", 10, "character", 2, "NO"),
            ("app", "fee", "amount", 1, "numeric", None, "YES"),
            ("app", "fee", "order", 2, "text", None, "no"),
            ("app", "fee", "broken", 3, None, None, "NO"),
            ("app", "blank", "broken", 1, None, None, "YES"),
            ("app", "unlisted", "id", 1, "integer", None, "NO"),
            ("other", "agent", "id", 1, "bigint", None, "NO"),
        ],
    )


def test_ddl_with_allow_list(spark, app_catalog):
    wanted = spark.createDataFrame([("agent",), ("agent",), ("fee",), ("blank",), ("ghost",)], "table_name string")
    got = {(r.table_schema, r.table_name): r.ddl for r in ddl.generate_ddl(app_catalog, "app", wanted).collect()}
    assert got == {
        ("app", "agent"): "CREATE TABLE agent (id integer NOT NULL, title character varying(80), iso character(2) NOT NULL);",
        ("app", "blank"): None,
        ("app", "fee"): "CREATE TABLE fee (amount numeric, order text);",
    }
    assert [r.table_name for r in ddl.missing_tables(wanted, app_catalog, "app").collect()] == ["ghost"]
    elsewhere = ddl.missing_tables_elsewhere(wanted, app_catalog, "app").collect()
    assert elsewhere == []


def test_missing_names_found_in_other_schemas(spark, app_catalog):
    wanted = spark.createDataFrame([("agent",), ("unlisted",)], "table_name string")
    rows = ddl.missing_tables_elsewhere(wanted, app_catalog, "other").collect()
    assert {(r.table_name, r.table_schema) for r in rows} == {("unlisted", "app")}


def test_schema_diff(spark, app_catalog):
    rows = {r.table_name: (r.state, r.ddl_a, r.ddl_b) for r in ddl.schema_diff(app_catalog, "app", "other").collect()}
    assert rows["agent"][0] == "different"
    assert rows["agent"][2] == "CREATE TABLE agent (id bigint NOT NULL);"
    assert rows["fee"] == ("only_a", "CREATE TABLE fee (amount numeric, order text);", None)
    assert rows["blank"] == ("only_a", None, None)
    same = ddl.schema_diff(app_catalog, "app", "app").collect()
    assert same == []


def test_column_lists_and_lookup(spark, app_catalog):
    lists = {(r.table_schema, r.table_name): (r.column_list, r.column_count) for r in ddl.table_column_lists(app_catalog).collect()}
    assert lists[("app", "agent")] == ("id, title, iso", 3)
    cols = ddl.table_columns(app_catalog, "app", "agent").collect()
    assert [c.column_name for c in cols] == ["id", "title", "iso"]


ATTRS = "id_step_attribute long, id_transformation long, id_step long, nr long, code string, value_num long, value_str string"
TRANS = "id_transformation long, id_directory long, name string"


@pytest.fixture
def repo(spark):
    attrs = spark.createDataFrame(
        [
            (1, 1, 1, 0, "table", None, "Invoice_Lines"),
            (1, 1, 1, 0, "table", None, "Invoice_Lines"),
            (2, 1, 1, 0, None, None, "invoice_lines_old"),
            (3, 2, 2, 0, "sql", None, "select *\nfrom dwh.INVOICE_LINES"),
            (4, 3, 3, 0, "note", None, "invoice lines"),
            (5, 4, 4, 0, "table", None, None),
            (6, 4, 4, 0, "table", None, "payments"),
            (7, 99, 9, 0, "table", None, "invoice_lines"),
        ],
        ATTRS,
    )
    trans = spark.createDataFrame(
        [(1, 2, "load_a"), (2, 6, "load_b"), (3, 7, "load_c"), (4, None, "load_d"), (5, 404, "load_e"), (6, 20, "load_f"), (7, 30, "load_g")],
        TRANS,
    )
    dirs = spark.createDataFrame(
        [(1, 0, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d"), (5, 4, "e"), (6, 5, "f"), (7, 6, "g"), (20, 21, "x"), (21, 20, "y"), (30, 2, None)],
        "id_directory long, id_directory_parent long, directory_name string",
    )
    return attrs, trans, dirs


def test_search_order_and_outer_join(repo):
    attrs, trans, _ = repo
    rows = [tuple(r) for r in search.attribute_search(attrs, trans, "%INVOICE_LINES%").collect()]
    assert rows == [
        (1, "table", "Invoice_Lines", 2),
        (1, None, "invoice_lines_old", 2),
        (2, "sql", "select *\nfrom dwh.INVOICE_LINES", 6),
        (3, "note", "invoice lines", 7),
        (99, "table", "invoice_lines", None),
    ]
    exact = [tuple(r) for r in search.attribute_search_exact(attrs, trans, "INVOICE_LINES").collect()]
    assert exact == [(1, "table", "Invoice_Lines", 2), (99, "table", "invoice_lines", None)]


def test_search_over_prepared_table(repo):
    attrs, trans, _ = repo
    prepared = search.attributes_with_directory(attrs, trans)
    assert prepared.count() == 7
    got = [tuple(r) for r in search.search_prepared(prepared, "%invoice_lines%").collect()]
    assert got == [tuple(r) for r in search.attribute_search(attrs, trans, "%INVOICE_LINES%").collect()]


def test_lower_case_pattern_and_line_breaks(repo):
    attrs, trans, _ = repo
    rows = search.attribute_search(attrs, trans, "select%from%").collect()
    assert [r.id_transformation for r in rows] == [2]


def test_fuzzy_search(repo):
    attrs, trans, _ = repo
    rows = {(r.id_transformation, r.value_str): r.distance for r in search.attribute_search_fuzzy(attrs, trans, "INVOICE_LINE", 2).collect()}
    assert rows[(1, "Invoice_Lines")] == 1
    assert (3, "invoice lines") not in rows
    assert (4, "payments") not in rows


def test_folder_lookup(repo):
    _, trans, dirs = repo
    got = {r.id_transformation: tuple(r)[1:] for r in hierarchy.directory_path_lookup(trans, dirs, [str(i) for i in range(1, 8)] + ["99"]).collect()}
    assert got == {
        1: (None, None, None, None, "a", "b", "load_a", 2),
        2: ("a", "b", "c", "d", "e", "f", "load_b", 6),
        3: ("b", "c", "d", "e", "f", "g", "load_c", 7),
        4: (None, None, None, None, None, None, "load_d", None),
        5: (None, None, None, None, None, None, "load_e", 404),
        6: ("y", "x", "y", "x", "y", "x", "load_f", 20),
        7: (None, None, None, "a", "b", None, "load_g", 30),
    }


def test_malformed_ids_are_rejected(repo):
    _, trans, dirs = repo
    for bad in (["1", "2x"], ["--3"], [""], ["1.0"], [str(2**63)]):
        with pytest.raises(ValueError):
            hierarchy.directory_path_lookup(trans, dirs, bad)
    assert hierarchy.parse_ids(["7", " 8 ", 9, "+10"]) == [7, 8, 9, 10]


def test_usage_lookup_chain(repo):
    attrs, trans, dirs = repo
    rows = lookups.table_usage_lookup(attrs, trans, dirs, "%INVOICE_LINES%").collect()
    assert sorted(r.id_transformation for r in rows) == [1, 2, 3]


def test_full_paths_cycles_and_subtree(spark, repo):
    _, trans, dirs = repo
    full = {r.id_directory: (r.path, r.depth, r.status) for r in hierarchy.directory_full_paths(dirs).collect()}
    assert full[7] == ("/a/b/c/d/e/f/g", 7, "complete")
    assert full[30] == ("/a/b/", 3, "complete")
    assert full[20] == (None, None, "cycle")
    cycles = {r.id_directory: (r.cycle_id, r.cycle_length) for r in hierarchy.directory_cycles(dirs).collect()}
    assert cycles == {20: (20, 2), 21: (20, 2)}
    deep = {r.id_transformation: r.full_depth for r in hierarchy.truncated_directory_paths(trans, dirs).collect()}
    assert deep == {3: 7, 6: None}
    sub = {r.id_transformation: r.level for r in hierarchy.transformations_in_subtree(trans, dirs, 2).collect()}
    assert sub == {1: 0, 2: 4, 3: 5, 7: 1}
    tfp = {r.id_transformation: r.status for r in hierarchy.transformation_full_paths(trans, dirs).collect()}
    assert tfp[4] == "no_folder" and tfp[5] == "no_folder" and tfp[6] == "cycle"


def test_self_loop_and_tail_into_cycle(spark):
    dirs = spark.createDataFrame(
        [(1, 1, "self"), (2, 3, "p"), (3, 4, "q"), (4, 2, "r"), (5, 2, "tail"), (6, 5, "tail2"), (7, None, "orphan"), (8, 77, "lost")],
        "id_directory long, id_directory_parent long, directory_name string",
    )
    cycles = {r.id_directory: (r.cycle_id, r.cycle_length) for r in hierarchy.directory_cycles(dirs).collect()}
    assert cycles == {1: (1, 1), 2: (2, 3), 3: (2, 3), 4: (2, 3)}
    full = {r.id_directory: r.status for r in hierarchy.directory_full_paths(dirs).collect()}
    assert full == {1: "cycle", 2: "cycle", 3: "cycle", 4: "cycle", 5: "cycle", 6: "cycle", 7: "broken", 8: "broken"}
    dangling = {r.id_directory: r.reason for r in hierarchy.dangling_directories(dirs).collect()}
    assert dangling == {7: "null_parent", 8: "missing_parent"}


def test_mentions_respect_word_boundaries(spark):
    cat = catalog(
        spark,
        [
            ("dwh", "fact_sale", "id", 1, "integer", None, "NO"),
            ("raw", "fact_sale", "id", 1, "integer", None, "NO"),
            ("dwh", "line ledger 14", "id", 1, "integer", None, "NO"),
            ("dwh", "заказ", "id", 1, "integer", None, "NO"),
            ("dwh", "never_used", "id", 1, "integer", None, "NO"),
            ("dwh", "-", "id", 1, "integer", None, "NO"),
        ],
    )
    attrs = spark.createDataFrame(
        [
            (1, 10, 1, 0, "sql", None, 'select * from dwh."FACT_SALE"'),
            (2, 11, 1, 0, "sql", None, "select * from fact_sale_old"),
            (3, 12, 1, 0, "table", None, "LINE LEDGER 14"),
            (4, 13, 1, 0, "table", None, "line ledger 145"),
            (5, 14, 1, 0, "table", None, "ЗАКАЗ"),
            (6, 15, 1, 0, "note", None, "a - b"),
            (7, 16, 1, 0, "note", None, "a-b"),
        ],
        ATTRS,
    )
    got = {(r.table_schema, r.table_name, r.id_transformation) for r in usage.catalog_table_usage(cat, attrs).collect()}
    assert got == {
        ("dwh", "fact_sale", 10),
        ("raw", "fact_sale", 10),
        ("dwh", "line ledger 14", 12),
        ("dwh", "заказ", 14),
        ("dwh", "-", 15),
    }
    unused = {r.table_name for r in usage.unused_catalog_tables(cat, attrs, "dwh").collect()}
    assert unused == {"never_used"}


def test_sql_table_references(spark):
    cat = catalog(
        spark,
        [
            ("dwh", "fact_sale", "id", 1, "integer", None, "NO"),
            ("stage", "fact_sale", "id", 1, "integer", None, "NO"),
            ("dwh", "dim_shop", "id", 1, "integer", None, "NO"),
        ],
    )
    # Made-up SQL settings for the test.
    sql = (
        'INSERT INTO dwh.fact_sale SELECT * FROM stage . "fact_sale" s\n'
        "JOIN Dim_Shop d ON d.id = s.shop_id WHERE s.load_dt >= '${DATE_FROM}'"
    )
    attrs = spark.createDataFrame([(1, 5, 50, 0, "sql", None, sql), (2, 5, 51, 0, "table", None, "from x")], ATTRS)
    rows = {
        (r.referenced_schema, r.referenced_table, r.access, r.catalog_schema)
        for r in usage.sql_table_references(attrs, cat).collect()
    }
    assert rows == {
        ("dwh", "fact_sale", "write", "dwh"),
        ("stage", "fact_sale", "read", "stage"),
        (None, "Dim_Shop", "read", "dwh"),
    }


def test_subtree_of_a_folder_on_a_loop(spark):
    dirs = spark.createDataFrame(
        [(1, 2, "a"), (2, 1, "b"), (3, 1, "c"), (4, 3, "d")],
        "id_directory long, id_directory_parent long, directory_name string",
    )
    trans = spark.createDataFrame([(10, 1, "t1"), (20, 2, "t2"), (40, 4, "t4")], TRANS)
    got = {r.id_transformation: r.level for r in hierarchy.transformations_in_subtree(trans, dirs, 1).collect()}
    assert got == {10: 0, 20: 1, 40: 2}
