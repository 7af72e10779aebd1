"""Reusable column expressions (JVM-side, no Python UDFs)."""

from metascope.functions.ddl import column_fragment, statement
from metascope.functions.text import (
    equals_upper,
    like_regex_col,
    like_to_regex,
    like_upper,
    like_upper_col,
    mentions_word_col,
    quote_literal_col,
    upper_text,
    word_tokens,
)

__all__ = [
    "column_fragment",
    "equals_upper",
    "like_regex_col",
    "like_to_regex",
    "like_upper",
    "like_upper_col",
    "mentions_word_col",
    "quote_literal_col",
    "statement",
    "upper_text",
    "word_tokens",
]
