"""Column expressions for case-insensitive text matching.

All matching works on upper-cased text. Spark's ``upper`` applies Unicode's
full case mapping (``ß`` becomes ``SS``), so case never matters, Cyrillic
included.

LIKE patterns are translated to Java regular expressions instead of using
Spark's ``LIKE``: here a backslash makes *any* next character literal, which
Spark's ``LIKE`` rejects for ordinary characters. ``%`` and ``_`` also match
line breaks, which SQL text in step attributes is full of. Every literal
character becomes a ``\\x{...}`` code point escape, so no input can inject
regex syntax.

A "word" character is a Unicode letter, a Unicode digit or ``_``; names are
found "as a word" when no word character touches them on either side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form a word; everything else separates tokens.
WORD_CLASS = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def _quote_char(c: str) -> str:
    if c.isascii() and c.isalnum():
        return c
    return "\\x{%X}" % ord(c)


def like_to_regex(pattern: str) -> str:
    """Java regex equivalent to SQL ``LIKE pattern`` over the whole value.

    ``%`` is any run of characters, ``_`` exactly one character, and a
    backslash makes the next character literal (a trailing backslash is a
    literal backslash). The result is meant for ``rlike``, which searches,
    so leading and trailing ``%`` simply drop the anchors. The end anchor is
    the absolute end of input: Java's ``$`` also accepts a final line break.
    """
    parts: list[str] = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            parts.append(_quote_char(pattern[i + 1]))
            i += 2
            continue
        parts.append(".*" if c == "%" else "." if c == "_" else _quote_char(c))
        i += 1
    # Only an unescaped % yields ".*", so edge wildcards can replace the anchors.
    head = "^"
    tail = "\\z"
    while parts and parts[0] == ".*":
        parts.pop(0)
        head = ""
    while parts and parts[-1] == ".*":
        parts.pop()
        tail = ""
    return "(?s)" + head + "".join(parts) + tail


def _quote_char_col(c: Column) -> Column:
    return F.concat(F.lit("\\x{"), F.hex(F.ascii(c)), F.lit("}"))


def like_regex_col(pattern: Column) -> Column:
    """``like_to_regex`` for a pattern held in a column (one pattern per row)."""
    units = F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), 0)
    parts = F.transform(
        units,
        lambda u: F.when(u == "%", F.lit(".*"))
        .when(u == "_", F.lit("."))
        .when(F.length(u) == 2, _quote_char_col(F.substring(u, 2, 1)))
        .otherwise(_quote_char_col(u)),
    )
    return F.concat(F.lit("(?s)^"), F.array_join(parts, ""), F.lit("\\z"))


def upper_text(col: Column) -> Column:
    """Upper-case with Unicode's full mapping."""
    return F.upper(col)


def like_upper(col: Column, pattern: str) -> Column:
    """``upper(col)`` matches ``upper(pattern)`` under LIKE; NULL never matches."""
    return F.coalesce(upper_text(col).rlike(like_to_regex(pattern.upper())), F.lit(False))


def like_upper_col(col: Column, pattern: Column) -> Column:
    """Like ``like_upper`` with the pattern taken from a column."""
    return F.coalesce(
        F.regexp_like(upper_text(col), like_regex_col(upper_text(pattern))), F.lit(False)
    )


def equals_upper(col: Column, name: str) -> Column:
    """Whole value equals ``name`` ignoring case; no trimming; NULL never matches."""
    return F.coalesce(upper_text(col) == upper_text(F.lit(name)), F.lit(False))


def word_tokens(col: Column) -> Column:
    """Distinct upper-cased tokens: maximal runs of letters, digits and ``_``."""
    return F.array_distinct(
        F.filter(F.split(upper_text(col), NON_WORD_RUN), lambda t: F.length(t) > 0)
    )


def quote_literal_col(text: Column) -> Column:
    """A regex matching exactly the characters of ``text``."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_join(F.transform(chars, _quote_char_col), "")


def mentions_word_col(value: Column, name_upper: Column) -> Column:
    """``name_upper`` occurs in ``upper(value)`` with no word character touching it."""
    regex = F.concat(
        F.lit("(?s)(?<!" + WORD_CLASS + ")"),
        quote_literal_col(name_upper),
        F.lit("(?!" + WORD_CLASS + ")"),
    )
    return F.coalesce(F.regexp_like(upper_text(value), regex), F.lit(False))
