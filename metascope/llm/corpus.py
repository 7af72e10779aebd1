"""Reading the tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metascope.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a corpus folder, with the columns that it has."""
    return spark.read.parquet(table_path(folder, name))
