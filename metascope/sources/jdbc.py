"""Read catalog tables straight from a relational database over JDBC.

A plain JDBC read is a single partition: one task pulls the whole table
through one connection. For catalogs of any size the reader instead issues
``num_slices`` disjoint queries in parallel, each restricted by a predicate on
``ordinal_position`` (never null in a column catalog, and spread evenly by
``MOD``), so the read scales with the number of executors and every stored row
lands in exactly one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.sources.tables import TABLE_SCHEMAS


def jdbc_options(
    url: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10_000,
    **extra: str,
) -> dict[str, str]:
    """Connection options for ``spark.read.format("jdbc")``.

    Credentials are passed by the caller (for example from a secret store);
    nothing here reads them from the environment.
    """
    opts = {"url": url, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def slice_predicates(column: str, num_slices: int) -> list[str]:
    """Disjoint WHERE clauses that together cover every row with a non-null ``column``."""
    if num_slices < 1:
        raise ValueError("num_slices must be at least 1")
    if num_slices == 1:
        return [f"{column} IS NOT NULL"]
    return [f"MOD({column}, {num_slices}) = {i}" for i in range(num_slices)]


def read_jdbc(
    spark: SparkSession,
    table: str,
    options: dict[str, str],
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``predicates`` each clause becomes one partition, read concurrently.
    """
    if predicates:
        props = {k: v for k, v in options.items() if k != "url"}
        return spark.read.jdbc(options["url"], table, predicates=predicates, properties=props)
    return spark.read.format("jdbc").options(**options).option("dbtable", table).load()


def read_catalog_jdbc(
    spark: SparkSession,
    options: dict[str, str],
    table: str = "information_schema.columns",
    num_slices: int = 8,
) -> DataFrame:
    """Read the column catalog over JDBC into the declared ``catalog_columns`` schema.

    Every stored row is returned once per stored copy; text is not altered.
    Columns are cast explicitly because databases report catalog numbers
    with their own types (``cardinal_number`` in PostgreSQL, for example).
    """
    schema = TABLE_SCHEMAS["catalog_columns"]
    cols = ", ".join(f.name for f in schema.fields)
    query = f"(SELECT {cols} FROM {table}) catalog_export"
    raw = read_jdbc(spark, query, options, slice_predicates("ordinal_position", num_slices))
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(lowered[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
