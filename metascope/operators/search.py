"""Search step attributes of the ETL repository for table names.

Every search follows the same plan: predicate on the attribute scan, project
``(id_transformation, code, value_str)``, de-duplicate, then a left join to
the transformation's folder id. De-duplicating before the join is exact
because ``id_transformation`` is unique in ``transformations``, and it keeps
the join's probe side small. The join key is skewed (one transformation can
hold a tenth of all attributes); Spark's adaptive execution either
broadcasts the folder-id projection when its measured size allows or splits
the hot partition of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.text import equals_upper, like_upper, word_tokens

SEARCH_KEY = ["id_transformation", "code", "value_str", "id_directory"]


def transformation_folders(transformations: DataFrame) -> DataFrame:
    """``(id_transformation, id_directory)``, the only columns a search needs."""
    return transformations.select("id_transformation", "id_directory")


def with_directory(attributes: DataFrame, transformations: DataFrame) -> DataFrame:
    """Distinct ``(id_transformation, code, value_str)`` with the folder id, NULL for orphans."""
    distinct_attrs = attributes.select("id_transformation", "code", "value_str").distinct()
    return distinct_attrs.join(transformation_folders(transformations), "id_transformation", "left").select(
        *SEARCH_KEY
    )


def sort_search(df: DataFrame) -> DataFrame:
    """Ascending on all four columns, NULLs last; strings compare by code point."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in SEARCH_KEY])


def search_where(attributes: DataFrame, transformations: DataFrame, predicate: Column) -> DataFrame:
    """Attributes satisfying ``predicate`` with their folder, de-duplicated and sorted."""
    return sort_search(with_directory(attributes.where(predicate), transformations))


def attribute_search(attributes: DataFrame, transformations: DataFrame, pattern: str) -> DataFrame:
    """Attributes whose upper-cased value matches the upper-cased LIKE ``pattern``."""
    return search_where(attributes, transformations, like_upper(F.col("value_str"), pattern))


def attribute_search_exact(attributes: DataFrame, transformations: DataFrame, name: str) -> DataFrame:
    """Attributes whose whole value equals ``name`` ignoring case."""
    return search_where(attributes, transformations, equals_upper(F.col("value_str"), name))


def attributes_with_directory(attributes: DataFrame, transformations: DataFrame) -> DataFrame:
    """Every distinct attribute value with its folder id, the input of repeated searches."""
    return with_directory(attributes, transformations)


def search_prepared(prepared: DataFrame, pattern: str) -> DataFrame:
    """The LIKE search over a stored ``attributes_with_directory`` table: no join, one filter.

    Gives the same rows as ``attribute_search`` on the tables it was built from.
    """
    return sort_search(prepared.where(like_upper(F.col("value_str"), pattern)).select(*SEARCH_KEY))


def token_distance(value: Column, name: str, max_distance: int) -> Column:
    """Smallest edit distance between ``upper(name)`` and a token of ``value``.

    NULL when no token is within ``max_distance``. Tokens whose length
    differs by more than ``max_distance`` cannot be close and are skipped
    before the distance is computed. Runs as JVM higher-order functions.
    """
    target = name.upper()
    n = len(target)
    close = F.filter(word_tokens(value), lambda t: F.abs(F.length(t) - F.lit(n)) <= max_distance)
    dists = F.transform(close, lambda t: F.levenshtein(t, F.lit(target), max_distance))
    return F.array_min(F.filter(dists, lambda d: d >= 0))


def attribute_search_fuzzy(
    attributes: DataFrame, transformations: DataFrame, name: str, max_distance: int = 2
) -> DataFrame:
    """Attributes with a token at most ``max_distance`` edits from ``name``."""
    scored = (
        attributes.where(F.col("value_str").isNotNull())
        .select("id_transformation", "code", "value_str")
        .distinct()
        .withColumn("distance", token_distance(F.col("value_str"), name, max_distance).cast("int"))
        .where(F.col("distance").isNotNull())
    )
    return scored.join(transformation_folders(transformations), "id_transformation", "left").select(
        *SEARCH_KEY, "distance"
    )


def output_table_lookup(attributes: DataFrame, transformations: DataFrame, name: str) -> DataFrame:
    """Transformations with a ``table`` setting equal to ``name`` ignoring case."""
    hits = (
        attributes.where((F.col("code") == F.lit("table")) & equals_upper(F.col("value_str"), name))
        .select("id_transformation")
        .distinct()
    )
    return hits.join(
        transformations.select("id_transformation", "name", "id_directory"), "id_transformation", "left"
    )


def orphan_attributes(attributes: DataFrame, transformations: DataFrame) -> DataFrame:
    """Transformation ids referenced by attributes but absent, with distinct attribute counts.

    Orphans are dealt out by ``(id_transformation, id_step_attribute)`` before
    they are counted, so the distinct attributes of a hot id are found by many
    tasks, which pass on one partial count each.
    """
    orphans = attributes.join(
        transformations.select("id_transformation"), "id_transformation", "left_anti"
    )
    single = orphans.select("id_transformation", "id_step_attribute").repartition("id_transformation", "id_step_attribute")
    return single.distinct().groupBy("id_transformation").agg(F.count("id_step_attribute").alias("attribute_count"))


_SEARCH_BASE_SQL = """
SELECT DISTINCT a.id_transformation, a.code, a.value_str, t.id_directory
FROM step_attributes a LEFT JOIN transformations t ON a.id_transformation = t.id_transformation
"""

ATTRIBUTE_SEARCH_SQL = (
    _SEARCH_BASE_SQL
    + " WHERE upper(a.value_str) LIKE upper({pattern}) ESCAPE '\\'"
    + " ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST"
)

ATTRIBUTE_SEARCH_EXACT_SQL = (
    _SEARCH_BASE_SQL
    + " WHERE upper(a.value_str) = upper({name})"
    + " ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST"
)

ATTRIBUTES_WITH_DIRECTORY_SQL = _SEARCH_BASE_SQL

OUTPUT_TABLE_LOOKUP_SQL = """
SELECT h.id_transformation, t.name, t.id_directory
FROM (SELECT DISTINCT id_transformation FROM step_attributes
      WHERE code = 'table' AND upper(value_str) = upper({name})) h
LEFT JOIN transformations t ON h.id_transformation = t.id_transformation
"""

ORPHAN_ATTRIBUTES_SQL = """
SELECT id_transformation, count(DISTINCT id_step_attribute) AS attribute_count
FROM step_attributes a
WHERE NOT EXISTS (SELECT 1 FROM transformations t WHERE t.id_transformation = a.id_transformation)
GROUP BY id_transformation
"""

ATTRIBUTE_SEARCH_STREAM_SQL = (
    _SEARCH_BASE_SQL + " WHERE upper(a.value_str) LIKE upper({pattern}) ESCAPE '\\'"
)

ATTRIBUTE_SEARCH_FUZZY_SQL = r"""
WITH d AS (SELECT DISTINCT id_transformation, code, value_str FROM step_attributes
           WHERE value_str IS NOT NULL),
tok AS (SELECT id_transformation, code, value_str,
               unnest(regexp_split_to_array(upper(value_str), '[^\p{L}\p{N}_]+')) AS t FROM d),
best AS (SELECT id_transformation, code, value_str, min(levenshtein(t, upper({name}))) AS distance
         FROM tok WHERE t <> '' GROUP BY ALL)
SELECT b.id_transformation, b.code, b.value_str, tr.id_directory, CAST(b.distance AS INTEGER) AS distance
FROM best b LEFT JOIN transformations tr ON b.id_transformation = tr.id_transformation
WHERE b.distance <= {max_distance}
"""
