"""Shared building blocks for searching many names in attribute text.

Step attribute values repeat heavily (the same SQL, table or field name is
stored by many steps), so text work runs once per *distinct* value. A value
is identified by a 96-bit fingerprint plus its length, which keeps the
rows that carry it small; at 10^12 distinct values the chance of any two
sharing a key stays below 10^-5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.text import upper_text, word_tokens


def value_key(col: str = "value_str") -> Column:
    """Fingerprint of a text value: two independent hashes and the length."""
    return F.struct(
        F.xxhash64(col).alias("h64"), F.hash(col).alias("h32"), F.length(col).alias("n")
    )


def keyed_attributes(attributes: DataFrame) -> DataFrame:
    """Attribute rows with a non-null value, plus the value's key as ``vkey``."""
    return attributes.where(F.col("value_str").isNotNull()).withColumn("vkey", value_key())


def distinct_values(attributes: DataFrame) -> DataFrame:
    """``(vkey, value_str, upper_value)``, one row per distinct non-null value."""
    return (
        attributes.select("value_str")
        .where(F.col("value_str").isNotNull())
        .distinct()
        .select(value_key().alias("vkey"), "value_str", upper_text(F.col("value_str")).alias("upper_value"))
    )


def value_tokens(values: DataFrame) -> DataFrame:
    """``(vkey, token)``: distinct upper-cased word tokens of each distinct value."""
    return values.select("vkey", F.explode(word_tokens(F.col("value_str"))).alias("token"))
