"""Search attribute values for many LIKE patterns at once, without pairing every value with every pattern.

Testing each of ``P`` listed names against each of ``V`` attribute values is
``P x V`` work. Instead each pattern is reduced to the literal pieces between
its wildcards, and to the runs of word characters (letters, digits, ``_``)
inside them. A matching value holds every run inside one of its word
tokens, so runs are looked up in the vocabulary of distinct tokens, which is
far smaller than the text:

1. Slice every vocabulary token into overlapping q-grams, equi-join them with
   the first q-gram of each run, and keep the tokens that really contain the
   run. Only these hits are stored.
2. Cost each run by how many values its tokens reach; each pattern follows
   only its cheapest run back to the values, which are cut into tokens a
   second time, and every candidate value is verified with the exact LIKE
   semantics.

Runs shorter than ``q`` meet many tokens, so they are used, with shorter
slices, only for patterns that have no longer run. Patterns
whose literal text holds no word character are sliced against the values
themselves, and patterns with no literal at all (only ``%`` and ``_``)
match on length alone: a value matches when it has at least as many
characters as the pattern has ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metascope.functions.text import NON_WORD_RUN, like_regex_col, upper_text
from metascope.operators.textindex import value_tokens
from metascope.sources.workspace import checkpointed

DEFAULT_Q = 3
_SEPARATOR = "\u0000"


def like_pieces(pattern: Column) -> Column:
    """Literal runs of a LIKE pattern between its wildcards (escapes resolved)."""
    units = F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), 0)
    mapped = F.transform(
        units,
        lambda u: F.when(u.isin("%", "_"), F.lit(_SEPARATOR))
        .when(F.length(u) == 2, F.substring(u, 2, 1))
        .otherwise(u),
    )
    return F.filter(F.split(F.array_join(mapped, ""), r"\x{0}"), lambda s: F.length(s) > 0)


def grams(text: Column, q: int) -> Column:
    """Distinct overlapping ``q``-character slices of ``text`` (linear time)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % q), 1))


def _piece_grams(pieces: Column, q: int) -> Column:
    long_pieces = F.filter(pieces, lambda p: F.length(p) >= q)
    return F.array_distinct(F.flatten(F.transform(long_pieces, lambda p: grams(p, q))))


def _anchored_matches(values: DataFrame, patterns: DataFrame, q: int) -> DataFrame:
    """``(vkey, pattern)`` candidates for patterns that all hold a piece of length ``>= q``."""
    pattern_grams = patterns.select("pattern", F.explode(_piece_grams(F.col("pieces"), q)).alias("gram"))
    wanted = pattern_grams.select("gram").distinct()
    value_grams = values.select("vkey", F.explode(grams(F.col("upper_value"), q)).alias("gram")).join(
        wanted, "gram", "left_semi"
    )
    freq = value_grams.groupBy("gram").agg(F.count("*").alias("n"))
    anchors = (
        pattern_grams.join(freq, "gram", "left")
        .groupBy("pattern")
        .agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), F.col("gram"))).alias("gram"))
    )
    return value_grams.join(anchors, "gram", "inner").select("vkey", "pattern")


def _wildcard_only_matches(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """Patterns made only of ``%`` and ``_``: a value matches when it is long enough.

    Each value is expanded to the underscore counts it can satisfy, capped by
    the largest count any such pattern has, and equi-joined with the patterns.
    """
    need = patterns.select(
        "pattern",
        F.size(F.filter(F.regexp_extract_all("pattern", F.lit("(?s)."), 0), lambda u: u == "_")).alias(
            "need"
        ),
    )
    top = need.agg(F.max("need")).first()[0]
    fits = values.select(
        "vkey", F.explode(F.sequence(F.lit(0), F.least(F.length("upper_value"), F.lit(top)))).alias("need")
    )
    return fits.join(need, "need", "inner").select("vkey", "pattern")


def _word_runs(pieces: Column, q: int) -> Column:
    """Maximal runs of word characters inside the literal pieces; those below ``q`` only if there are no others."""
    runs = F.array_distinct(
        F.flatten(F.transform(pieces, lambda p: F.filter(F.split(p, NON_WORD_RUN), lambda r: F.length(r) > 0)))
    )
    long_runs = F.filter(runs, lambda r: F.length(r) >= q)
    return F.when(F.size(long_runs) > 0, long_runs).otherwise(runs)


def _by_length_class(
    values: DataFrame, patterns: DataFrame, length_col: str, q: int
) -> list[DataFrame]:
    """Anchored candidates, with slices of ``q`` or of the anchor's length when shorter."""
    parts = [_anchored_matches(values, patterns.where(F.col(length_col) >= q), q)]
    short = patterns.where((F.col(length_col) > 0) & (F.col(length_col) < q))
    for k in sorted(r[0] for r in short.select(length_col).distinct().collect()):
        parts.append(_anchored_matches(values, short.where(F.col(length_col) == k), k))
    return parts


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _token_candidates(values: DataFrame, worded: DataFrame, q: int) -> DataFrame:
    """``(vkey, pattern)`` for values holding a token that contains the pattern's cheapest word run.

    Every word run of a pattern must sit inside some token of a matching
    value. Runs are found in the vocabulary through their first q-gram (or
    the whole run when shorter), each run's cost is the number of values its
    containing tokens reach, and each pattern follows only its cheapest run
    back to the values.
    """
    tokens = value_tokens(values)
    vocab = tokens.groupBy("token").agg(F.count("*").alias("reach"))
    runs = worded.select("pattern", F.explode("runs").alias("run"))
    keys = runs.select("run").distinct().select("run", F.substring("run", 1, q).alias("gram"))
    sizes = sorted(r[0] for r in keys.select(F.length("gram")).distinct().collect())
    if not sizes:
        return tokens.where(F.lit(False)).select("vkey", F.lit(None).cast("string").alias("pattern"))
    slices = F.array_distinct(F.flatten(F.array(*[grams(F.col("token"), k) for k in sizes])))
    vocab_grams = vocab.select("token", "reach", F.explode(slices).alias("gram"))
    hits = checkpointed(
        vocab_grams.join(keys, "gram").where(F.col("token").contains(F.col("run"))).select("run", "token", "reach")
    )
    cost = hits.groupBy("run").agg(F.sum("reach").alias("cost"))
    chosen = (
        runs.join(cost, "run", "left")
        .groupBy("pattern")
        .agg(F.min_by("run", F.struct(F.coalesce("cost", F.lit(0)), F.col("run"))).alias("run"))
    )
    return (
        hits.select("run", "token")
        .join(chosen, "run")
        .join(tokens, "token")
        .select("vkey", "pattern")
    )


def matching_value_keys(values: DataFrame, patterns: DataFrame, q: int = DEFAULT_Q) -> DataFrame:
    """``(vkey, pattern)`` for every distinct value (from ``distinct_values``) matching a pattern.

    ``patterns`` has a ``pattern`` column of LIKE patterns (repeats allowed).
    Both sides are upper-cased before matching. The small pattern table is
    read several times by the plan, so it is checkpointed once.
    """
    pats = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    pats = pats.withColumn("pieces", like_pieces(upper_text(F.col("pattern"))))
    pats = checkpointed(
        pats.withColumn(
            "longest", F.coalesce(F.array_max(F.transform("pieces", lambda p: F.length(p))), F.lit(0))
        )
        .withColumn("runs", _word_runs(F.col("pieces"), q))
        .withColumn("regex", like_regex_col(upper_text(F.col("pattern"))))
    )
    worded = pats.where(F.size("runs") > 0)
    parts = [_token_candidates(values, worded, q)]
    symbols = pats.where((F.size("runs") == 0) & (F.col("longest") > 0))
    bare = pats.where(F.col("longest") == 0)
    kinds = pats.agg(
        F.count(F.when((F.size("runs") == 0) & (F.col("longest") > 0), 1)).alias("symbols"),
        F.count(F.when(F.col("longest") == 0, 1)).alias("bare"),
    ).first()
    if kinds["symbols"]:
        parts.extend(_by_length_class(values, symbols, "longest", q))
    if kinds["bare"]:
        parts.append(_wildcard_only_matches(values, bare))

    verified = (
        _union(parts)
        .distinct()
        .join(pats.select("pattern", "regex"), "pattern")
        .join(values, "vkey")
        .where(F.regexp_like("upper_value", "regex"))
    )
    return verified.select("vkey", "pattern")
