"""DDL generation and catalog reports over an exported column catalog.

Every statement is built in a single shuffle: catalog rows are grouped by
table, each group collects a *set* of ``(position, column, fragment)``
structs (which also drops the exact copies a catalog export can hold, with
map-side partial aggregation), and the set is sorted by position. A group is
one table's columns, which a relational database bounds (1,600 in
PostgreSQL), so no group grows with the data. Schema and name filters are
plain predicates and reach the Parquet scan.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the input tables; tests compare both engines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.ddl import column_fragment, statement

CATALOG_COLUMNS = [
    "table_schema",
    "table_name",
    "column_name",
    "ordinal_position",
    "column_default",
    "is_nullable",
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
]
COLUMN_KEY = ["table_schema", "table_name", "column_name"]


def _column_struct(*extra: str) -> Column:
    return F.struct(
        *[F.col(c) for c in extra],
        F.col("ordinal_position"),
        F.col("column_name"),
        column_fragment().alias("fragment"),
    )


def _ddl_from_set(table_name: Column, cols: Column) -> Column:
    ordered = F.array_sort(cols)
    return statement(table_name, F.transform(ordered, lambda c: c["fragment"]))


def table_statements(catalog: DataFrame) -> DataFrame:
    """``(table_schema, table_name, ddl)`` for every table in ``catalog``."""
    return (
        catalog.groupBy("table_schema", "table_name")
        .agg(F.collect_set(_column_struct()).alias("cols"))
        .select("table_schema", "table_name", _ddl_from_set(F.col("table_name"), F.col("cols")).alias("ddl"))
    )


def distinct_names(wanted: DataFrame) -> DataFrame:
    """The distinct entries of an allow-list of table names."""
    return wanted.select("table_name").distinct()


def generate_ddl(
    catalog: DataFrame, schema: str | None = None, wanted: DataFrame | None = None
) -> DataFrame:
    """One ``CREATE TABLE`` statement per table of ``schema`` (all schemas if None).

    With ``wanted``, only listed tables are built; names match exactly and
    case-sensitively, and repeated list entries count once (a semi-join).
    """
    rows = catalog
    if schema is not None:
        rows = rows.where(F.col("table_schema") == F.lit(schema))
    if wanted is not None:
        rows = rows.join(wanted.select("table_name"), "table_name", "left_semi")
    return table_statements(rows)


def single_table_ddl(catalog: DataFrame, schema: str, table: str) -> DataFrame:
    """The statement of one table; at most one row, none if the table is absent."""
    rows = catalog.where((F.col("table_schema") == F.lit(schema)) & (F.col("table_name") == F.lit(table)))
    return table_statements(rows)


def missing_tables(wanted: DataFrame, catalog: DataFrame, schema: str) -> DataFrame:
    """Distinct listed names with no catalog row in ``schema`` (exact comparison)."""
    present = catalog.where(F.col("table_schema") == F.lit(schema)).select("table_name")
    return distinct_names(wanted).join(present, "table_name", "left_anti")


def missing_tables_elsewhere(wanted: DataFrame, catalog: DataFrame, schema: str) -> DataFrame:
    """For names missing from ``schema``, each other schema that holds a table of that name."""
    holders = catalog.select("table_name", "table_schema").distinct()
    return missing_tables(wanted, catalog, schema).join(holders, "table_name", "inner").select(
        "table_name", "table_schema"
    )


def listed_catalog_columns(catalog: DataFrame, wanted: DataFrame, schema: str) -> DataFrame:
    """Catalog rows of ``schema`` for listed tables, one per column."""
    rows = catalog.where(F.col("table_schema") == F.lit(schema)).join(
        wanted.select("table_name"), "table_name", "left_semi"
    )
    return rows.dropDuplicates(COLUMN_KEY).select(*CATALOG_COLUMNS)


def column_fragments(catalog: DataFrame) -> DataFrame:
    """The DDL fragment of every distinct catalog column."""
    return catalog.dropDuplicates(COLUMN_KEY).select(
        *COLUMN_KEY[:3], "ordinal_position", column_fragment().alias("fragment")
    )


def table_column_lists(catalog: DataFrame) -> DataFrame:
    """Per table, its column names in position order joined by ``', '`` and their count."""
    agg = catalog.groupBy("table_schema", "table_name").agg(
        F.array_sort(F.collect_set(F.struct("ordinal_position", "column_name"))).alias("cols")
    )
    names = F.transform(F.col("cols"), lambda c: c["column_name"])
    return agg.select(
        "table_schema",
        "table_name",
        F.array_join(F.array_distinct(names), ", ").alias("column_list"),
        F.size(F.array_distinct(names)).cast("bigint").alias("column_count"),
    )


def table_columns(catalog: DataFrame, schema: str, table: str) -> DataFrame:
    """Columns of one table in position order (a sorted, small result)."""
    rows = catalog.where((F.col("table_schema") == F.lit(schema)) & (F.col("table_name") == F.lit(table)))
    return (
        rows.dropDuplicates(COLUMN_KEY)
        .select(
            "column_name",
            "ordinal_position",
            "data_type",
            "character_maximum_length",
            "is_nullable",
            "column_default",
        )
        .orderBy(F.asc_nulls_last("ordinal_position"), F.asc_nulls_last("column_name"))
    )


def schema_diff(catalog: DataFrame, schema_a: str, schema_b: str) -> DataFrame:
    """Tables found in only one of two schemas, or whose statements differ.

    Both schemas are aggregated in the same shuffle, grouped by table name,
    so no join between the two statement sets is needed.
    """
    rows = catalog.where(F.col("table_schema").isin(schema_a, schema_b))
    agg = rows.groupBy("table_name").agg(F.collect_set(_column_struct("table_schema")).alias("cols"))

    def side(name: str) -> tuple[Column, Column]:
        cols = F.filter(F.col("cols"), lambda c: c["table_schema"] == F.lit(name))
        return F.size(cols) > 0, _ddl_from_set(F.col("table_name"), cols)

    has_a, ddl_a = side(schema_a)
    has_b, ddl_b = side(schema_b)
    out = agg.select(
        "table_name",
        F.when(has_a & ~has_b, F.lit("only_a"))
        .when(has_b & ~has_a, F.lit("only_b"))
        .when(~ddl_a.eqNullSafe(ddl_b), F.lit("different"))
        .alias("state"),
        F.when(has_a, ddl_a).alias("ddl_a"),
        F.when(has_b, ddl_b).alias("ddl_b"),
    )
    return out.where(F.col("state").isNotNull())


# DuckDB statements of the same results; {schema}-style parameters are SQL literals.
MISSING_LISTED_TABLES_SQL = """
SELECT DISTINCT table_name FROM wanted_tables w
WHERE NOT EXISTS (SELECT 1 FROM catalog_columns c
                  WHERE c.table_schema = {schema} AND c.table_name = w.table_name)
"""

MISSING_TABLES_ELSEWHERE_SQL = """
SELECT DISTINCT w.table_name, c.table_schema
FROM wanted_tables w JOIN catalog_columns c ON c.table_name = w.table_name
WHERE NOT EXISTS (SELECT 1 FROM catalog_columns d
                  WHERE d.table_schema = {schema} AND d.table_name = w.table_name)
"""

LISTED_CATALOG_COLUMNS_SQL = """
SELECT DISTINCT * FROM catalog_columns
WHERE table_schema = {schema} AND table_name IN (SELECT table_name FROM wanted_tables)
"""

TABLE_COLUMN_LISTS_SQL = """
SELECT table_schema, table_name,
       string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_list,
       count(*) AS column_count
FROM (SELECT DISTINCT table_schema, table_name, column_name, ordinal_position FROM catalog_columns) c
GROUP BY table_schema, table_name
"""

TABLE_COLUMNS_LOOKUP_SQL = """
SELECT DISTINCT column_name, ordinal_position, data_type, character_maximum_length,
       is_nullable, column_default
FROM catalog_columns
WHERE table_schema = {schema} AND table_name = {table}
ORDER BY ordinal_position
"""
