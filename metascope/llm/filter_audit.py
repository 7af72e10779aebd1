"""How document filters overlap: what each removes in every order in which they can run.

A set of filters already applied is a state of a lattice with 2**n states; applying one more is an edge
between two states. How many documents survive a state is counted once, from the number of documents
with each combination of failures. What an edge removes is then the difference between its two states,
and every order is a path whose steps are read from these edges. The orders through an edge are those
that reach its first state times those that leave its second one; both are counted along the edges,
forwards and backwards. Removals weighted with them, added up over a filter's edges, are its Shapley
value times the number of orders, with no loop over orders.

Null texts count as empty. Rows with the same doc_id are copies of one document and don't fail the copy
filter for each other; rows without an id never fail it. Documents without labels, or with null ones,
count as neither good nor toxic. Any column beyond those named here is ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metascope.llm.corpus import read_corpus
from metascope.sources.workspace import checkpointed, run_folder, scratch_path

BLANKS = " \t\n\x0b\f\r"
#: Name of each filter, in the order of the bits that mark its failure.
FILTERS = {"A": "few words", "B": "few distinct words", "C": "many capitals", "D": "symbols", "E": "copy of an earlier document"}


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, part (the language, or an empty string), failed (bit k: fails the k-th filter), good and toxic (0 or 1).

    One pass over the texts writes a narrow row for each document; copies are found among those rows.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.split(F.btrim("text", F.lit(BLANKS)), r"[\x20\x09-\x0D]+"))
    rows = rows.withColumn("n_words", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [
        F.col("n_words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.col("n_words"),
        100 * capitals > 3 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))
    path = run_folder(scratch_path(spark, "filter_audit"))
    rows.select("doc_id", "part", bits.alias("failed"), F.sha2("text", 256).alias("copy_of")).write.parquet(path)
    rows = spark.read.parquet(path)

    firsts = rows.groupBy("copy_of").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = checkpointed(firsts.where("first < last").drop("last"))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    copies = F.when(F.col("doc_id") > F.col("first"), 1 << len(fails)).otherwise(0)
    return rows.join(firsts, "copy_of", "left").join(known, "doc_id", "left").select(
        "doc_id", "part", (F.col("failed") + copies).alias("failed"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )


def path_counts(n: int) -> list[int]:
    """For each state of a lattice over n filters, the number of ways from the empty state to it.

    By symmetry, `path_counts(n)[all ^ state]` is the number of ways from the state to the full one.
    """
    ways = [1] + [0] * (2**n - 1)
    for state in range(2**n):
        for k in range(n):
            if not state >> k & 1:
                ways[state | 1 << k] += ways[state]
    return ways


def audit_filters(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter removes at each step of each order, within each part.

    failures: one row per document as from `document_failures`; filters: a letter for each bit of `failed`.
    Returns part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost and
    shapley (removals added up over all orders), zeros included. Meant for up to eight filters or so, as
    the orders that it returns grow with the factorial of their number.
    """
    spark, n = failures.sparkSession, len(filters)
    everything = 2**n - 1
    ways = path_counts(n)
    lattice = [(s, k, s | 1 << k, ways[s] * ways[everything ^ (s | 1 << k)]) for s in range(2**n) for k in range(n) if not s >> k & 1]
    edges = spark.createDataFrame(lattice, "state int, filter int, next int, orders long")
    steps = []
    for order in permutations(range(n)):
        state = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, state, k))
            state |= 1 << k
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")

    sums = ["n", "good", "toxic"]
    counted = failures.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    states = counted.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(everything))))
    survives = F.col("state").bitwiseAND(F.col("failed")) == 0
    states = checkpointed(states.groupBy("part", "state").agg(*(F.sum(F.when(survives, F.col(c)).otherwise(0)).alias(c) for c in sums)))

    after = states.select("part", F.col("state").alias("next"), *(F.col(c).alias(f"{c}_after") for c in sums))
    removals = edges.join(states, "state").join(after, ["part", "next"]).select(
        "part", "state", "filter", "orders", F.col("n_after").alias("kept"), (F.col("n") - F.col("n_after")).alias("removed"),
        (F.col("good") - F.col("good_after")).alias("good_lost"), (F.col("toxic") - F.col("toxic_after")).alias("toxic_lost"),
    )
    others = F.lit(everything) - F.expr("shiftleft(1, filter)")
    totals = removals.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("state") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.when(F.col("state") == others, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("orders") * F.col("removed")).alias("shapley"),
    )
    return steps.join(removals, ["state", "filter"]).join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the five filters over all documents, by language."""
    failures = document_failures(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
    return audit_filters(failures, "".join(FILTERS))
