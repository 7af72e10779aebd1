"""Transformations that are copies of each other by the settings of their steps.

Sets of rows are compared by fingerprints: sums of two 64-bit hashes of each row, which don't depend on
the rows' order or on how Spark groups them. So no list of settings is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hashes(*columns: str) -> list[Column]:
    """Two hashes of a row that tell NULL from every value and each column from the others."""
    marked = [part for c in columns for part in (F.col(c).isNull(), c)]
    return [F.xxhash64(F.lit(salt), *marked).alias(f"h{salt}") for salt in (1, 2)]


def _fingerprint(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of rows and sums of their hashes for each key."""
    sums = [F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("h1", "h2")]
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *sums)


def copied_transformations(attributes: DataFrame, steps: DataFrame, transformations: DataFrame) -> DataFrame:
    """Transformations with the same steps as another one, each as often; ids, order and repeated rows don't matter.

    A step is the set of its settings, or what a database step does to which table. ``group_id`` is the
    smallest id among the copies.
    """
    step = ["id_transformation", "id_step"]
    settings = attributes.select(*step, *_hashes("nr", "code", "value_num", "value_str")).distinct()
    settings = _fingerprint(settings, *step).withColumn("kind", F.lit("settings"))
    database = steps.select(*step, *_hashes("step_type", "table_name", "sql_text")).distinct()
    sums = [F.col(h).cast("decimal(38,0)").alias(h) for h in ("h1", "h2")]
    database = database.select(*step, F.lit(1).cast("long").alias("n"), *sums, F.lit("database").alias("kind"))
    every = settings.union(database).select("id_transformation", *_hashes("kind", "n", "h1", "h2"))
    whole = _fingerprint(every, "id_transformation")
    same = ["n", "h1", "h2"]
    groups = whole.groupBy(*same).agg(F.min("id_transformation").alias("group_id"), F.count("*").alias("group_size")).where("group_size > 1")
    named = transformations.select("id_transformation", "name", "id_directory")
    return whole.join(groups, same).join(named, "id_transformation", "left").select(
        "id_transformation", "name", "id_directory", "group_id", "group_size", F.col("n").alias("step_count")
    )
