"""Column expressions that turn catalog rows into ``CREATE TABLE`` text.

The statement format is a readable description in the source database's
dialect: ``CREATE TABLE name (col type(len) NOT NULL, ...);`` with no schema
prefix, no quoting, and neither precision, defaults nor keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_fragment(
    column_name: str = "column_name",
    data_type: str = "data_type",
    max_length: str = "character_maximum_length",
    is_nullable: str = "is_nullable",
) -> Column:
    """``name type``, then ``(length)`` if declared, then `` NOT NULL`` if ``is_nullable`` is ``NO``.

    ``concat`` propagates NULL, so a NULL name or type gives a NULL fragment,
    which the statement then leaves out. Only the exact text ``NO`` means
    not-nullable.
    """
    length = F.when(
        F.col(max_length).isNotNull(),
        F.concat(F.lit("("), F.col(max_length).cast("string"), F.lit(")")),
    ).otherwise(F.lit(""))
    not_null = F.when(F.col(is_nullable) == "NO", F.lit(" NOT NULL")).otherwise(F.lit(""))
    return F.concat(F.col(column_name), F.lit(" "), F.col(data_type), length, not_null)


def statement(table_name: Column, fragments: Column) -> Column:
    """``CREATE TABLE`` text from an array of fragments in column order.

    NULL fragments are skipped; a table with none left gives NULL.
    """
    kept = F.filter(fragments, lambda f: f.isNotNull())
    return F.when(
        F.size(kept) > 0,
        F.concat(
            F.lit("CREATE TABLE "), table_name, F.lit(" ("), F.array_join(kept, ", "), F.lit(");")
        ),
    )
