"""LIKE translation, case folding and multi-pattern search against brute-force Python."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metascope.functions.text import like_to_regex, like_upper
from metascope.operators.multisearch import matching_value_keys
from metascope.operators.textindex import distinct_values


def brute_like(value: str, pattern: str) -> bool:
    """Brute-force LIKE: % any run, _ one character, backslash makes the next one literal."""
    i = 0
    out = ""
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out += re.escape(pattern[i + 1])
            i += 2
            continue
        out += ".*" if c == "%" else "." if c == "_" else re.escape(c)
        i += 1
    return re.fullmatch(out, value, flags=re.S) is not None


ALPHABET = "ab_%\\\n Ж"


def as_python_regex(java: str) -> str:
    """The translated regex in Python syntax: code point escapes become literal characters."""
    body = java[len("(?s)"):].replace("\\z", "\\Z")
    return re.sub(r"\\x\{([0-9A-F]+)\}", lambda m: re.escape(chr(int(m.group(1), 16))), body)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=8), st.text(alphabet=ALPHABET, max_size=6))
def test_regex_translation_agrees_with_brute_force(value, pattern):
    assert (re.search(as_python_regex(like_to_regex(pattern)), value, flags=re.S) is not None) == brute_like(
        value, pattern
    )


def test_translation_escapes_everything():
    assert like_to_regex("%a.b%") == "(?s)a\\x{2E}b"
    assert like_to_regex("a_b") == "(?s)^a.b\\z"
    assert like_to_regex("\\%x%") == "(?s)^\\x{25}x"
    assert like_to_regex("x\\") == "(?s)^x\\x{5C}\\z"


@pytest.mark.parametrize(
    "value,pattern,hit",
    [
        ("straße", "%STRASSE%", True),
        ("заказ_клиента", "%ЗАКАЗ%", True),
        ("first\nsecond", "first%second", True),
        ("first\n", "first", False),
        ("a\\b", "a\\\\b", True),
        ("ab", "a\\b", True),
        (None, "%", False),
    ],
)
def test_spark_like_upper(spark, value, pattern, hit):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(like_upper(df.v, pattern).alias("m")).first().m is hit


# Made-up attribute values and names for the test, including odd ones.
VALUES = [
    "select * from dwh.fact_shipment_line t",
    "FACT SHIPMENT LINE",
    "fact_shipment_lines_old",
    "dim_counterparty",
    "ab2",
    "x",
    "",
    "50% off",
    "a\\b",
    "line\nbreak_table",
    "Заказ_клиента",
]
NAMES = ["fact_shipment_line", "DIM_COUNTERPARTY", "ab", "x", "", "%", "0\\%", "\\b", "line%break", "заказ", "z"]


def test_many_patterns_against_brute_force(spark):
    values = spark.createDataFrame([(v,) for v in VALUES + VALUES[:3]], "value_str string")
    patterns = spark.createDataFrame([("%" + n + "%",) for n in NAMES], "pattern string")
    dv = distinct_values(values)
    got = {
        (r.value_str, r.pattern)
        for r in matching_value_keys(dv, patterns).join(dv, "vkey").select("value_str", "pattern").collect()
    }
    want = {
        (v, "%" + n + "%")
        for v in VALUES
        for n in NAMES
        if brute_like(v.upper(), ("%" + n + "%").upper())
    }
    assert got == want
    assert ("x", "%%") in got and ("", "%%") in got


def test_mentions_against_brute_force(spark):
    import random

    from metascope.operators.usage import catalog_table_usage

    rng = random.Random(7)
    # Made-up table names and attribute texts, including odd shapes.
    names = ["orders", "order", "user", "line ledger 14", "a.b", "-", "--", " x", "zz_top", "Ёлка", "o"]
    words = names + ["select", "from", "dwh.", "\n", " ", ",", '"', "_", "ORDERS_OLD", "x", "14", "ß"]
    values = ["".join(rng.choice(words) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    cat = spark.createDataFrame(
        [("s1", n, "c", 1, None, "YES", "text", None, None, None) for n in names]
        + [("s2", "orders", "c", 1, None, "YES", "text", None, None, None)],
        "table_schema string, table_name string, column_name string, ordinal_position int, column_default string, "
        "is_nullable string, data_type string, character_maximum_length int, numeric_precision int, numeric_scale int",
    )
    attrs = spark.createDataFrame(
        [(k, k % 40, k, 0, "sql", None, v) for k, v in enumerate(values)],
        "id_step_attribute long, id_transformation long, id_step long, nr long, code string, value_num long, "
        "value_str string",
    )
    got = {(r.table_schema, r.table_name, r.id_transformation) for r in catalog_table_usage(cat, attrs).collect()}

    def mentions(value: str, name: str) -> bool:
        rx = r"(?<![^\W])" + re.escape(name.upper()) + r"(?![^\W])"
        return re.search(rx, value.upper()) is not None

    want = {
        (s, n, k % 40)
        for k, v in enumerate(values)
        for s, n in [("s1", n) for n in names] + [("s2", "orders")]
        if mentions(v, n)
    }
    assert got == want


def test_patterns_without_word_characters_only(spark):
    values = spark.createDataFrame([("a-b",), ("--",), ("x",)], "value_str string")
    patterns = spark.createDataFrame([("%-%",), ("%__%",)], "pattern string")
    dv = distinct_values(values)
    got = {(r.value_str, r.pattern) for r in matching_value_keys(dv, patterns).join(dv, "vkey").collect()}
    assert got == {("a-b", "%-%"), ("--", "%-%"), ("a-b", "%__%"), ("--", "%__%")}


def test_names_meet_only_texts_that_hold_all_their_words(spark):
    from pyspark.sql import Row

    from metascope.operators.usage import _phrase_mentions, catalog_table_names, table_mentions

    # Made-up names that share their longest words.
    names = spark.createDataFrame([("s", f"stock district {n}") for n in range(60)], "table_schema string, table_name string")
    texts = spark.createDataFrame([(n, f"from stock district {n}, x stock\ndistrict {n}") for n in range(60)], "id_transformation long, value_str string")
    upper = texts.selectExpr("id_transformation", "upper(value_str) AS text")
    assert _phrase_mentions(upper, catalog_table_names(names), [Row(words=3, between=" ")]).count() == 60
    assert {(r.table_name, r.id_transformation) for r in table_mentions(texts, names, "id_transformation").collect()} == {(f"stock district {n}", n) for n in range(60)}


def test_usage_of_names_that_share_words(spark):
    from metascope.operators import usage

    # Made-up names and texts: even numbers are mentioned, transformation 7 mentions every tenth.
    row = "table_schema string, table_name string, column_name string, ordinal_position int, is_nullable string, data_type string, character_maximum_length int"
    catalog = spark.createDataFrame([(("s", "z")[n % 3 == 0], f"stock district {n}", "c", 1, "YES", "text", None) for n in range(60)], row)
    texts = [(7 if n % 10 == 0 else n % 4, f"select 1 from \"Stock District {n}\"") for n in range(0, 60, 2)] * 2
    attributes = spark.createDataFrame(texts, "id_transformation long, value_str string")
    summary = {tuple(r) for r in usage.schema_usage_summary(catalog, attributes).collect()}
    assert summary == {("s", 40, 20, 3), ("z", 20, 10, 3)}
    unused = {r.table_name for r in usage.unused_catalog_tables(catalog, attributes, "s").collect()}
    assert unused == {f"stock district {n}" for n in range(60) if n % 2 and n % 3}
    ddl = {r.table_name for r in usage.ddl_for_transformation_tables(catalog, attributes, 7).collect()}
    assert ddl == {f"stock district {n}" for n in range(0, 60, 10)}


def test_words_in_no_name_are_dropped_before_they_meet_names(spark):
    from metascope.operators.usage import _maybe_named

    # Made-up names, and words of which one in a hundred is a name.
    names = spark.range(100).selectExpr("concat('STOCK_', id * 100) AS phrase")
    words = spark.range(10_000).selectExpr("concat('STOCK_', id) AS phrase", "id % 7 AS id_transformation")
    left = _maybe_named(words, names)
    assert left.columns == ["phrase", "id_transformation"]
    assert left.join(names, "phrase").count() == 100
    assert left.count() < 110


def test_long_texts_of_one_file_are_cut_by_many_tasks(spark):
    from pyspark.sql import functions as F

    from metascope.operators.usage import dealt_texts

    # Made-up texts, each held by two rows.
    attributes = spark.range(400).selectExpr("id % 200 AS id_transformation", "concat('from stock_', id % 200) AS value_str").coalesce(1)
    for owner in ([], ["id_transformation"]):
        texts = dealt_texts(attributes, *owner)
        assert texts.count() == 200
        wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert texts.select(F.spark_partition_id()).distinct().count() > wanted // 2


def test_pieces_that_texts_share_are_searched_once(spark):
    from metascope.operators.usage import _pieces

    # Made-up texts that differ in one number.
    texts = spark.range(100).selectExpr("concat('FROM STOCK DISTRICT 7, A.B\nID=', id % 10, ';', id) AS text")
    pieces = {r.text for r in _pieces(texts, " ").collect()}
    assert pieces == {"FROM STOCK DISTRICT 7", " A", "B", "ID"} | {str(n) for n in range(100)}
