"""Chained lookups: from table names to the transformations using them and their folders.

These chain the attribute search into the six-level folder lookup in one
plan. Only qualifying transformation ids travel from the attribute side
(a distinct projection), and they meet the transformations table in a
semi-join, so the large attribute rows never reach the folder joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.text import equals_upper, like_upper
from metascope.operators.hierarchy import transformation_paths
from metascope.operators.multisearch import matching_value_keys
from metascope.operators.search import transformation_folders
from metascope.operators.textindex import distinct_values, keyed_attributes
from metascope.sources.workspace import checkpointed


def usage_paths_where(
    attributes: DataFrame, transformations: DataFrame, directories: DataFrame, predicate: Column, levels: int = 6
) -> DataFrame:
    """Folder paths of existing transformations with an attribute satisfying ``predicate``."""
    ids = attributes.where(predicate).select("id_transformation").distinct()
    chosen = transformations.join(ids, "id_transformation", "left_semi")
    return transformation_paths(chosen, directories, levels)


def table_usage_lookup(
    attributes: DataFrame, transformations: DataFrame, directories: DataFrame, pattern: str, levels: int = 6
) -> DataFrame:
    """Paths of transformations with an attribute matching the LIKE ``pattern`` (ignoring case)."""
    return usage_paths_where(attributes, transformations, directories, like_upper(F.col("value_str"), pattern), levels)


def table_usage_lookup_exact(
    attributes: DataFrame, transformations: DataFrame, directories: DataFrame, name: str, levels: int = 6
) -> DataFrame:
    """Paths of transformations with an attribute whose whole value equals ``name`` ignoring case."""
    return usage_paths_where(attributes, transformations, directories, equals_upper(F.col("value_str"), name), levels)


def listed_matches(attributes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(table_name, vkey)`` for every listed name and every distinct value containing it.

    Containment is ``upper(value) LIKE '%' || upper(name) || '%'``, so ``_``
    in a name matches any character and a backslash escapes. The distinct
    values are checkpointed once, since the vocabulary, the candidates and
    the final verification all read them.
    """
    names = wanted.select("table_name").where(F.col("table_name").isNotNull()).distinct()
    patterns = names.select("table_name", F.concat(F.lit("%"), "table_name", F.lit("%")).alias("pattern"))
    values = checkpointed(distinct_values(attributes))
    matched = matching_value_keys(values, patterns.select("pattern"))
    return matched.join(patterns, "pattern", "inner").select("table_name", "vkey")


def listed_table_search(attributes: DataFrame, transformations: DataFrame, wanted: DataFrame) -> DataFrame:
    """The attribute search run for every listed name at once, tagged with that name.

    Matches are found per distinct value, then spread back to the attribute
    rows holding that value, which are de-duplicated before the folder join.
    """
    matches = listed_matches(attributes, wanted)
    rows = (
        keyed_attributes(attributes)
        .join(matches, "vkey", "inner")
        .select("table_name", "id_transformation", "code", "value_str")
        .distinct()
    )
    return rows.join(transformation_folders(transformations), "id_transformation", "left").select(
        "table_name", "id_transformation", "code", "value_str", "id_directory"
    )


def listed_table_usage_paths(
    attributes: DataFrame, transformations: DataFrame, directories: DataFrame, wanted: DataFrame, levels: int = 6
) -> DataFrame:
    """For every listed name, the folder paths of existing transformations that mention it."""
    matches = listed_matches(attributes, wanted)
    pairs = (
        keyed_attributes(attributes)
        .select("id_transformation", "vkey")
        .join(matches, "vkey", "inner")
        .select("table_name", "id_transformation")
        .distinct()
    )
    chosen = pairs.join(
        transformations.select("id_transformation", "name", "id_directory"), "id_transformation", "inner"
    )
    return transformation_paths(chosen, directories, levels, carry=("table_name",))


LISTED_TABLE_SEARCH_SQL = """
SELECT DISTINCT w.table_name, a.id_transformation, a.code, a.value_str, t.id_directory
FROM (SELECT DISTINCT table_name FROM wanted_tables) w
JOIN step_attributes a ON upper(a.value_str) LIKE '%' || upper(w.table_name) || '%' ESCAPE '\\'
LEFT JOIN transformations t ON a.id_transformation = t.id_transformation
"""
