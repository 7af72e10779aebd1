"""Declared schemas of the input tables and Parquet readers for them.

Tables are read with their declared schema rather than an inferred one, so a
file with a drifting physical type fails loudly instead of silently changing
a join key's type. Column pruning and filter pushdown still reach the Parquet
scan because the readers only build lazy plans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    # One row per column of a database table (an information_schema.columns export).
    "catalog_columns": _schema(
        ("table_schema", S),
        ("table_name", S),
        ("column_name", S),
        ("ordinal_position", I),
        ("column_default", S),
        ("is_nullable", S),
        ("data_type", S),
        ("character_maximum_length", I),
        ("numeric_precision", I),
        ("numeric_scale", I),
    ),
    # Table names whose DDL is wanted; entries may repeat.
    "wanted_tables": _schema(("table_name", S)),
    # Folder tree of the ETL repository as an adjacency list; parent 0 is the root.
    "directories": _schema(
        ("id_directory", L),
        ("id_directory_parent", L),
        ("directory_name", S),
    ),
    # ETL transformations and their containing folder.
    "transformations": _schema(
        ("id_transformation", L),
        ("id_directory", L),
        ("name", S),
        ("description", S),
        ("extended_description", S),
        ("trans_version", S),
        ("trans_status", I),
        ("created_user", S),
        ("created_date", TS),
        ("modified_user", S),
        ("modified_date", TS),
    ),
    # Settings of transformation steps, one (code, value) pair per row.
    "step_attributes": _schema(
        ("id_step_attribute", L),
        ("id_transformation", L),
        ("id_step", L),
        ("nr", L),
        ("code", S),
        ("value_num", L),
        ("value_str", S),
    ),
    # Steps that work on a database: input and lookup steps read a table, output steps write one.
    "database_steps": _schema(
        ("id_step", L),
        ("id_transformation", L),
        ("step_type", S),
        ("table_name", S),
        ("sql_text", S),
    ),
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RepositoryTables:
    """Lazy DataFrames of the tables; nothing is read until an action."""

    catalog_columns: DataFrame
    wanted_tables: DataFrame
    directories: DataFrame
    transformations: DataFrame
    step_attributes: DataFrame
    database_steps: DataFrame


def read_tables(spark: SparkSession, folder: str) -> RepositoryTables:
    """Lazily open all tables stored in ``folder``."""
    return RepositoryTables(**{n: read_table(spark, folder, n) for n in TABLE_SCHEMAS})
