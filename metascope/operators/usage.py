"""Link the database catalog to the ETL repository: which transformations use which tables.

A step attribute *mentions* a catalog table when the upper-cased table name
occurs in the upper-cased value with no letter, digit or ``_`` touching it.
Rather than testing every table against every value, both sides are cut into
phrases and equi-joined:

* A name's phrase reaches from its first word character to its last one. A
  value's phrases are its word runs, and as many neighbouring ones with what
  stands between them as some name has. So a name like ``line ledger 14``
  meets only the values that hold all of it, however common its words are.
* Names that start or end with punctuation or blanks are verified against
  the value text with a lookaround regex.
* Names with no word character at all can only sit inside a run of
  separators that no word character touches; those runs are cut into
  slices of the names' lengths and equi-joined too.

Most words of a text are in no name. A bitmap of the names' hashes, small for
any number of names, drops them before the others are sent to the names. The
phrase join key is skewed (names such as ``order`` or ``user`` are also SQL
words); adaptive execution splits hot partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from metascope.functions.text import WORD_CLASS, mentions_word_col, upper_text
from metascope.operators.ddl import table_statements
from metascope.operators.textindex import value_key
from metascope.sources.workspace import checkpointed

_NON_WORD = WORD_CLASS.replace("[", "[^", 1)
# Separator runs, minus any character that touches a word character.
_INTERIOR_RUN = "(?s)(?<=^|%s)%s+(?=\\z|%s)" % (_NON_WORD, _NON_WORD, _NON_WORD)
# What stands before the first and after the last word character.
_OUTER = "^%s+|%s+\\z" % (_NON_WORD, _NON_WORD)
# Rows of the bitmap of phrases, with 64 bits each: about 10 MB at most, and few chance hits up to millions of names.
_BITMAP_ROWS = 1 << 18


def catalog_table_names(catalog: DataFrame) -> DataFrame:
    """Distinct ``(table_schema, table_name)`` with the upper-cased name and its phrase, empty if it has no word."""
    names = catalog.select("table_schema", "table_name").where("table_name IS NOT NULL").distinct()
    named = names.withColumn("name_upper", upper_text(F.col("table_name")))
    return named.withColumn("phrase", F.regexp_replace("name_upper", _OUTER, ""))


def dealt_texts(attributes: DataFrame, *owner: str) -> DataFrame:
    """Distinct ``(*owner, text)`` of all values, upper-cased.

    Cutting texts takes long for their size, so they are dealt to many tasks, however few files hold them.
    """
    texts = attributes.where("value_str IS NOT NULL").select(*owner, upper_text(F.col("value_str")).alias("text"))
    tasks = int(attributes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if owner:
        return texts.repartition(tasks, *owner, "text").distinct()
    # Very frequent texts shrink before they are dealt. By a hash, as Spark leaves out a shuffle by the column that
    # distinct() has just used, and then joins small tasks.
    return texts.distinct().repartition(tasks, F.xxhash64("text"))


def _phrases(text: Column, words: int, between: str, shortest: int = 1) -> Column:
    """Every run of ``words`` words of upper-cased text with only characters of ``between`` between them.

    Single words of fewer than ``shortest`` characters are left out.
    """
    if words == 1:
        return F.regexp_extract_all(text, F.lit("(?<!%s)%s{%d,}+" % (WORD_CLASS, WORD_CLASS, shortest)), 0)
    further = "(?:[%s]++%s++){%d}" % ("".join("\\x{%X}" % ord(c) for c in between), WORD_CLASS, words - 1)
    # Each match is the first character of a word; the group holds the phrase that starts there.
    return F.regexp_extract_all(text, F.lit("(?<!%s)(?=(%s++%s))%s" % (WORD_CLASS, WORD_CLASS, further, WORD_CLASS)), 1)


def _pieces(texts: DataFrame, between: str) -> DataFrame:
    """Distinct pieces of all texts, cut wherever neither a word nor a character of ``between`` stands.

    No phrase reaches over such a cut, and most pieces are repeats, so searching them is less work.
    """
    apart = _NON_WORD[:-1] + "".join("\\x{%X}" % ord(c) for c in sorted(set(between))) + "]+"
    return texts.select(F.explode(F.array_distinct(F.split("text", apart))).alias("text")).distinct()


def _maybe_named(found: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of ``found`` without most of those whose phrase no name has; none that a name has is lost."""
    place = F.xxhash64("phrase")
    row, bit = F.pmod(place, F.lit(_BITMAP_ROWS)).alias("row"), F.shiftrightunsigned(place, 58).cast("int").alias("bit")
    bitmap = names.select(row, bit).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    placed = found.select("*", row, bit)
    hit = (placed["row"] == bitmap["row"]) & (F.getbit(bitmap["bits"], placed["bit"]) == 1)
    return placed.join(F.broadcast(bitmap), hit, "left_semi").drop("row", "bit")


def _phrase_mentions(texts: DataFrame, names: DataFrame, kinds: list[Row], shortest: int = 1) -> DataFrame:
    """``names``, with the other columns of ``texts``, wherever a text holds the phrase of a name.

    No phrase of ``names`` has fewer than ``shortest`` characters.
    """
    between = {n: "".join(sorted({k["between"] for k in kinds if k["words"] == n} - {None})) for n in {k["words"] for k in kinds}}
    if texts.columns == ["text"]:
        texts = _pieces(texts, "".join(between.values()))
    phrases = F.array_distinct(F.flatten(F.array(*[_phrases(F.col("text"), n, between[n], shortest) for n in sorted(between)])))
    found = _maybe_named(texts.withColumn("phrase", F.explode(phrases)).drop("text"), names)
    # Without an owner, most phrases are repeats.
    return (found if len(found.columns) > 1 else found.distinct()).join(names, "phrase")


def _tokenless_mentions(texts: DataFrame, names: DataFrame, lengths: list[int]) -> DataFrame:
    """Mentions of names that hold no word character."""
    runs = texts.withColumn("run", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_INTERIOR_RUN), 0)))).drop("text")

    def slices(n: int) -> Column:
        return F.when(
            F.length("run") >= n,
            F.transform(F.sequence(F.lit(1), F.length("run") - n + 1), lambda i: F.substring("run", i, n)),
        ).otherwise(F.array().cast("array<string>"))

    pieces = runs.withColumn("name_upper", F.explode(F.array_distinct(F.flatten(F.array(*[slices(n) for n in lengths]))))).drop("run")
    return pieces.join(names, "name_upper")


def table_mentions(attributes: DataFrame, catalog: DataFrame, *owner: str) -> DataFrame:
    """Distinct ``(table_schema, table_name, *owner)`` for every mention; ``owner`` are columns of ``attributes``.

    The schema is ignored when matching, so a name held by two schemas yields
    both.
    """
    names = checkpointed(catalog_table_names(catalog))
    texts = dealt_texts(attributes, *owner)
    words = F.size(F.regexp_extract_all("phrase", F.lit(WORD_CLASS + "+"), 0))
    between = F.array_distinct(F.regexp_extract_all(F.regexp_replace("phrase", WORD_CLASS + "+", ""), F.lit("(?s)."), 0))
    edged = F.col("phrase") != F.col("name_upper")
    length = F.when(words == 0, F.length("name_upper"))
    kind = names.select(words.alias("words"), edged.alias("edged"), length.alias("length"), F.explode_outer(between).alias("between"), F.length("phrase").alias("size"))
    kinds = kind.groupBy("words", "edged", "length", "between").agg(F.min("size").alias("shortest")).collect()

    found = []
    if plain := [k for k in kinds if k["words"] and not k["edged"]]:
        found.append(_phrase_mentions(texts, names.where(~edged & (F.col("phrase") != "")), plain, min(k["shortest"] for k in plain)))
    if rest := [k for k in kinds if k["words"] and k["edged"]]:
        keyed = texts.withColumn("vkey", value_key("text"))
        near = _phrase_mentions(keyed, names.where(edged & (F.col("phrase") != "")), rest, min(k["shortest"] for k in rest))
        whole = keyed.select("vkey", "text").distinct()
        found.append(near.join(whole, "vkey").where(mentions_word_col(F.col("text"), F.col("name_upper"))))
    if lengths := sorted({k["length"] for k in kinds} - {None}):
        found.append(_tokenless_mentions(texts, names.where("phrase = ''"), lengths))
    columns = ["table_schema", "table_name", *owner]
    if not found:
        return names.crossJoin(texts).select(*columns).limit(0)
    return reduce(DataFrame.union, [part.select(*columns) for part in found]).distinct()


def catalog_table_usage(catalog: DataFrame, attributes: DataFrame) -> DataFrame:
    """Which transformations, existing or not, mention each catalog table."""
    return table_mentions(attributes, catalog, "id_transformation")


def unused_catalog_tables(catalog: DataFrame, attributes: DataFrame, schema: str) -> DataFrame:
    """Tables of ``schema`` that no step attribute mentions."""
    in_schema = catalog.where(F.col("table_schema") == F.lit(schema))
    tables = in_schema.select("table_schema", "table_name").distinct()
    used = table_mentions(attributes, in_schema)
    return tables.join(used, ["table_schema", "table_name"], "left_anti")


def schema_usage_summary(catalog: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per schema: its tables, how many some attribute mentions, and how many transformations mention any.

    One row per ``table_schema``. ``table_count`` counts distinct table
    names, ``used_table_count`` those mentioned at least once, and
    ``transformation_count`` the distinct transformation ids (existing or
    not) mentioning a table of the schema. The mentions are computed once;
    both distinct counts come from one aggregation, which Spark first keys
    by (schema, value), so a schema holding most tables is still spread.
    """
    sizes = catalog.select("table_schema", "table_name").distinct().groupBy("table_schema").agg(
        F.count("*").alias("table_count")
    )
    used = table_mentions(attributes, catalog, "id_transformation").groupBy("table_schema").agg(
        F.countDistinct("table_name").alias("used_table_count"),
        F.countDistinct("id_transformation").alias("transformation_count"),
    )
    return sizes.join(used, "table_schema", "left").select(
        "table_schema",
        "table_count",
        F.coalesce("used_table_count", F.lit(0)).cast("bigint").alias("used_table_count"),
        F.coalesce("transformation_count", F.lit(0)).cast("bigint").alias("transformation_count"),
    )


def ddl_for_transformation_tables(catalog: DataFrame, attributes: DataFrame, id_transformation: int) -> DataFrame:
    """Statements of every catalog table that one transformation's attributes mention."""
    own = attributes.where(F.col("id_transformation") == F.lit(int(id_transformation)))
    used = table_mentions(own, catalog)
    rows = catalog.join(used, ["table_schema", "table_name"], "left_semi")
    return table_statements(rows)


# Identifier as written in SQL: a bare word or a double-quoted name.
_IDENT = r'(?:"[^"]+"|[\p{L}_][\p{L}\p{N}_$]*)'
_EDGE = r"(?<![\p{L}\p{N}_$])"
# Comments and string literals, whose words are no references.
_SILENT = r"(?s)--[^\n]*|/\*.*?\*/|'(?:[^']|'')*'"
_SQL_TEXT = r"(?is)^\W*(?:WITH|SELECT|INSERT|UPDATE|DELETE|MERGE|TRUNCATE|CREATE|DROP|ALTER)\s.*" + _EDGE + r"(?:FROM|INTO|TABLE|SET|JOIN)\s"
_COMMON_TABLE = r"(?is)(?:" + _EDGE + r"WITH(?:\s+RECURSIVE)?|,)\s*(" + _IDENT + r")(?:\s*\([^()]*\))?\s+AS\s*\("
# Words that end a table's name and alias.
_NEXT = r"(?:FROM|JOIN|INTO|UPDATE|TABLE|USING|DELETE|LEFT|RIGHT|INNER|FULL|CROSS|NATURAL|ON|WHERE|SET|VALUES|SELECT|UNION|GROUP|ORDER)(?![\p{L}\p{N}_$])"
# Keyword, then a name, optionally schema-qualified, then up to six words that may belong to an unquoted
# name with blanks: groups 1 to 4.
_REFERENCE = (
    r"(?is)(?<!DO )" + _EDGE + r"(DELETE\s+FROM|FROM|JOIN|INTO|UPDATE|TABLE|USING)\s+(?:IF\s+(?:NOT\s+)?EXISTS\s+)?"
    r"(?!(?:SELECT|SET|LATERAL|VALUES|ONLY)\s)(" + _IDENT + r")(?:\s*\.\s*(" + _IDENT + r"))?((?: (?!" + _NEXT + r")[\p{L}\p{N}_$]+){0,6})"
)
# The comma after a table of a FROM list, before the next table; \G goes on where the last one was found.
_LIST_COMMA = (
    r"(?is)((?:" + _EDGE + r"FROM\s+|(?!^)\G)" + _IDENT + r"(?:\s*\.\s*" + _IDENT + r")?(?:\s+(?!" + _NEXT + r")[\p{L}\p{N}_$]+){0,7}\s*),\s*(?=" + _IDENT + r")"
)
_READ_KEYWORDS = ["FROM", "JOIN", "USING"]


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, '^"|"$', "")


def sql_table_references(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tables read or written by the SQL held in step attributes, linked to the catalog.

    One row per distinct ``(id_transformation, id_step, referenced_schema,
    referenced_table, access)``. A text counts as SQL by its setting's name or
    by how it reads. ``access`` is ``read`` after ``FROM``, ``JOIN`` or
    ``USING``, else ``write``, as after ``DELETE FROM``. Comments, literals and
    the names of common table expressions are left out. ``catalog_schema`` and
    ``catalog_table`` name each catalog table it resolves to, matching
    case-insensitively, and on the schema too when one is written; NULL when
    the catalog has none. An unquoted name with blanks is the longest catalog
    name that stands there. Extraction is by regular expressions, so names
    built at run time, and tables after a subquery in a comma list, are not seen.
    """
    texts = attributes.where((F.col("code") == "sql") | F.col("value_str").rlike(_SQL_TEXT)).select(
        "id_transformation", "id_step", F.regexp_replace(F.regexp_replace("value_str", _SILENT, " "), _LIST_COMMA, "$1 JOIN ").alias("text")
    )
    # Both patterns run once for each text, before its references become rows.
    searched = texts.select(
        "id_transformation",
        "id_step",
        F.transform(F.regexp_extract_all("text", F.lit(_COMMON_TABLE), 1), lambda x: F.upper(_unquote(x))).alias("common"),
        F.regexp_extract_all("text", F.lit(_REFERENCE), 0).alias("refs"),
    )
    found = searched.select("id_transformation", "id_step", "common", F.explode("refs").alias("ref"))
    keyword, first, second, rest = (F.regexp_extract("ref", _REFERENCE, k) for k in range(1, 5))
    name = _unquote(F.when(second != "", second).otherwise(first))
    named = found.select(
        "id_transformation",
        "id_step",
        F.when(second != "", _unquote(first)).alias("referenced_schema"),
        name.alias("word"),
        F.upper(F.concat(name, rest, F.lit(" "))).alias("written"),
        F.when(F.upper(keyword).isin(*_READ_KEYWORDS), F.lit("read")).otherwise(F.lit("write")).alias("access"),
        "common",
    ).where(F.col("referenced_schema").isNotNull() | ~F.array_contains("common", F.upper("word"))).drop("common").distinct()
    tables = catalog.select(
        F.col("table_schema").alias("catalog_schema"),
        F.col("table_name").alias("catalog_table"),
        F.upper(F.substring_index("table_name", " ", 1)).alias("table_key"),
    ).distinct()
    same_schema = F.col("referenced_schema").isNull() | (F.upper("referenced_schema") == F.upper("catalog_schema"))
    stands = F.col("written").startswith(F.concat(F.upper("catalog_table"), F.lit(" "))) | (F.upper("word") == F.upper("catalog_table"))
    joined = named.join(tables, (F.upper(F.substring_index("word", " ", 1)) == F.col("table_key")) & same_schema & stands, "left")
    reference = ["id_transformation", "id_step", "referenced_schema", "word", "written", "access"]
    longest = F.max(F.length("catalog_table")).over(Window.partitionBy(*reference))
    best = joined.withColumn("longest", longest).where(F.col("longest").isNull() | (F.length("catalog_table") == F.col("longest")))
    return best.select(
        "id_transformation",
        "id_step",
        "referenced_schema",
        F.when(F.upper("word") == F.upper("catalog_table"), F.col("word")).otherwise(F.coalesce("catalog_table", "word")).alias("referenced_table"),
        "access",
        "catalog_schema",
        "catalog_table",
    ).distinct()


# DuckDB statement of the mention rule (a brute-force pairing, for tests only).
_MENTIONS_SQL = r"""
mentions AS (
  WITH n AS MATERIALIZED (
         SELECT DISTINCT table_schema, table_name, upper(table_name) AS u FROM catalog_columns),
       v AS MATERIALIZED (
         SELECT DISTINCT id_transformation, upper(value_str) AS uv FROM step_attributes
         WHERE value_str IS NOT NULL),
       pairs AS MATERIALIZED (
         SELECT n.table_schema, n.table_name, n.u, v.id_transformation, v.uv
         FROM n JOIN v ON contains(v.uv, n.u))
  SELECT DISTINCT table_schema, table_name, id_transformation FROM pairs
  WHERE regexp_matches(uv, '(^|[^\p{L}\p{N}_])'
                           || regexp_replace(u, '([.^$|?*+()\[\]{}\\-])', '\\\1', 'g')
                           || '($|[^\p{L}\p{N}_])')
)"""

CATALOG_TABLE_USAGE_SQL = "WITH " + _MENTIONS_SQL + " SELECT * FROM mentions"

UNUSED_CATALOG_TABLES_SQL = (
    "WITH " + _MENTIONS_SQL + """
SELECT DISTINCT c.table_schema, c.table_name FROM catalog_columns c
WHERE c.table_schema = {schema}
  AND NOT EXISTS (SELECT 1 FROM mentions m
                  WHERE m.table_schema = c.table_schema AND m.table_name = c.table_name)
"""
)

SCHEMA_USAGE_SUMMARY_SQL = (
    "WITH "
    + _MENTIONS_SQL
    + """
SELECT t.table_schema,
       count(*) AS table_count,
       count(u.table_name) AS used_table_count,
       coalesce(max(x.n), 0) AS transformation_count
FROM (SELECT DISTINCT table_schema, table_name FROM catalog_columns) t
LEFT JOIN (SELECT DISTINCT table_schema, table_name FROM mentions) u
  ON t.table_schema = u.table_schema AND t.table_name = u.table_name
LEFT JOIN (SELECT table_schema, count(DISTINCT id_transformation) AS n FROM mentions GROUP BY table_schema) x
  ON t.table_schema = x.table_schema
GROUP BY t.table_schema
"""
)
