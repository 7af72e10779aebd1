"""Statements that bring the tables of one schema in line with those of another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _columns(catalog: DataFrame, schema: str) -> DataFrame:
    """One row per column of the schema: its full type and its NOT NULL ending."""
    kind = F.concat("data_type", F.coalesce(F.concat(F.lit("("), F.col("character_maximum_length").cast("string"), F.lit(")")), F.lit("")))
    ending = F.when(F.col("is_nullable") == "NO", " NOT NULL").otherwise("")
    own = catalog.where(F.col("table_schema") == schema)
    return own.select("table_name", "column_name", "ordinal_position", F.when(F.col("data_type").isNotNull(), kind).alias("kind"), ending.alias("ending")).distinct()


def schema_sync_script(catalog: DataFrame, source: str, target: str) -> DataFrame:
    """``(table_name, column_name, action, statement)``: what to run on ``target`` to match ``source``.

    Tables are created, dropped or altered column by column. Columns without a type in either schema are
    left alone, and a table is only created if it has a column with a type.
    """
    ours, theirs = _columns(catalog, source), _columns(catalog, target)
    listed = F.array_sort(F.collect_set(F.when(F.col("kind").isNotNull(), F.struct("ordinal_position", F.concat("column_name", F.lit(" "), "kind", "ending").alias("text")))))
    new = ours.join(theirs, "table_name", "left_anti").groupBy("table_name").agg(listed.alias("parts")).where(F.size("parts") > 0)
    none = F.lit(None).cast("string").alias("column_name")
    create = new.select("table_name", none, F.lit("create").alias("action"), F.concat(F.lit("CREATE TABLE "), "table_name", F.lit(" ("), F.array_join("parts.text", ", "), F.lit(");")).alias("statement"))
    old = theirs.select("table_name").distinct().join(ours, "table_name", "left_anti")
    drop = old.select("table_name", none, F.lit("drop").alias("action"), F.concat(F.lit("DROP TABLE "), "table_name", F.lit(";")).alias("statement"))

    in_both = ours.select("table_name").distinct().join(theirs, "table_name", "left_semi")
    a = ours.select("table_name", "column_name", F.struct("kind", "ending").alias("a"))
    b = theirs.select("table_name", "column_name", F.struct("kind", "ending").alias("b"))
    pairs = a.join(b, ["table_name", "column_name"], "full").join(in_both, "table_name", "left_semi")
    pairs = pairs.where((F.col("a").isNull() | F.col("a.kind").isNotNull()) & (F.col("b").isNull() | F.col("b.kind").isNotNull()))

    def change(action: str, condition: Column, *text: Column | str) -> Column:
        return F.when(condition, F.struct(F.lit(action).alias("action"), F.concat(*(F.lit(t) if isinstance(t, str) else t for t in text)).alias("text")))

    column, both = F.col("column_name"), F.col("a").isNotNull() & F.col("b").isNotNull()
    null_text = F.when(F.col("a.ending") == "", F.lit(" DROP NOT NULL")).otherwise(F.lit(" SET NOT NULL"))
    changes = F.array(
        change("add", F.col("b").isNull(), "ADD COLUMN ", column, " ", F.col("a.kind"), F.col("a.ending")),
        change("remove", F.col("a").isNull(), "DROP COLUMN ", column),
        change("type", both & (F.col("a.kind") != F.col("b.kind")), "ALTER COLUMN ", column, " TYPE ", F.col("a.kind")),
        change("nullable", both & (F.col("a.ending") != F.col("b.ending")), "ALTER COLUMN ", column, null_text),
    )
    altered = pairs.select("table_name", "column_name", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("x"))
    alter = altered.select("table_name", "column_name", "x.action", F.concat(F.lit("ALTER TABLE "), "table_name", F.lit(" "), "x.text", F.lit(";")).alias("statement"))
    return create.union(drop).union(alter)
