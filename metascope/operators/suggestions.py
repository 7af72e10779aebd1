"""Catalog names that a mistyped table name may stand for.

Names within two edits of each other share a piece: of three pieces that a name is cut into, two edits
leave one whole, moved by two characters at most. So names meet on equal pieces instead of all pairs, and
only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.text import upper_text


def _compared(name: str) -> Column:
    return upper_text(F.btrim(F.col(name), F.lit(" \t\r\n")))


def _pieces(lengths: DataFrame, parts: int) -> DataFrame:
    """Adds `part`, and the `start` and `size` of that piece of a name with `length` characters."""
    base, longer = F.expr(f"length div {parts}"), F.expr(f"{parts} - length % {parts}")
    cut = lengths.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    start = F.col("part") * base + F.greatest(F.lit(0), F.col("part") - longer)
    return cut.withColumn("start", start.cast("int")).withColumn("size", (base + (F.col("part") >= longer).cast("int")).cast("int"))


def missing_name_suggestions(catalog: DataFrame, wanted: DataFrame, max_distance: int = 2) -> DataFrame:
    """For listed names that no schema holds, the catalog tables with the fewest edits between the names, ties included.

    Case and surrounding white space don't count as edits.
    """
    tables = catalog.select("table_schema", "table_name").distinct()
    missing = wanted.select("table_name").where("table_name IS NOT NULL").distinct().join(tables, "table_name", "left_anti")
    asked, held = missing.select(_compared("table_name").alias("name")).distinct(), tables.select(_compared("table_name").alias("other")).distinct()
    parts, reach = max_distance + 1, F.sequence(F.lit(-max_distance), F.lit(max_distance))

    index = _pieces(held.withColumn("length", F.length("other")), parts)
    index = index.select("other", "length", "part", F.expr("substring(other, start + 1, size)").alias("piece"))
    lengths = asked.withColumn("length", F.explode(F.transform(reach, lambda change: F.length("name") + change))).where("length >= 0")
    moved = _pieces(lengths, parts).withColumn("start", F.explode(F.transform(reach, lambda change: F.col("start") + change)))
    moved = moved.where("start >= 0 AND start + size <= length(name)")
    keys = moved.select("name", "length", "part", F.expr("substring(name, start + 1, size)").alias("piece")).distinct()

    pairs = keys.join(index, ["length", "part", "piece"]).select("name", "other").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name", "other", max_distance)).where("distance >= 0")
    closest = pairs.groupBy("name").agg(F.min("distance").alias("distance"))
    pairs = pairs.join(closest, ["name", "distance"])
    suggested = tables.select(F.col("table_schema").alias("suggested_schema"), F.col("table_name").alias("suggested_name"), _compared("table_name").alias("other"))
    return missing.withColumn("name", _compared("table_name")).join(pairs, "name").join(suggested, "other").select(
        "table_name", "suggested_schema", "suggested_name", "distance"
    )
