"""How text filters interact: what each one removes, repeats or costs in every possible order.

A document's failed filters are a set of bits. Once documents are counted by
these sets, the outcome of any order of the filters follows from the counts, so
all orders are judged without reading a text again.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FILTERS = "ABCDE"
ROWS_PER_SALT = 1000


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: A few words, B repeated words, C many capitals, D symbols of markup or code.

    The fifth filter, E, is `later_copies`: it compares documents.
    """
    words = F.array_remove(F.split(text, BLANK), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows (`id`, `hash`, `text`, ...) whose exact text also stands in a row with a smaller id, without the text.

    Hashes that occur once are dropped first, so only texts with a likely copy
    are shuffled. The other side of the semi-join holds just the smallest id of each
    text. A text with very many copies is dealt out over several groups.
    Null ids have no order: they neither are copies nor make others copies.
    """
    known = rows.where(F.col("id").isNotNull())
    often = stage_table(known.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "repeated_hashes")
    likely = known.join(often.select("hash", F.ceil(F.col("n") / ROWS_PER_SALT).alias("salts")), "hash")
    first = (
        likely.groupBy("hash", "text", "salts").agg(F.min("id").alias("first"))
        .select("hash", "text", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
    )
    dealt = likely.withColumn("salt", F.pmod(F.xxhash64("id"), "salts"))
    same = reduce(and_, [dealt[c] == first[c] for c in ("hash", "salt", "text")]) & (first["first"] < dealt["id"])
    return dealt.join(first, same, "left_semi").drop("text", "salts", "salt")


def failure_counts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Documents per `part` and set of failed filters: `part`, `failed` (one bit a filter), `n`, `good`, `toxic`.

    `labels` has `id_col`, `quality` and `toxic`; a document counts as good or
    toxic if any of its label rows says 1. Null texts count as empty, a null part as ''.
    Repeated rows count each time, and are no copies of each other.
    """
    part, text = F.coalesce(F.col(part_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), part.alias("part"), text.alias("text")).withColumn("hash", F.xxhash64("text"))
    tests = text_filters(F.col("text"))
    own = reduce(add, [F.when(failed, 1 << FILTERS.index(f)).otherwise(0) for f, failed in tests.items()])
    failures = rows.select("id", "hash", "part", own.alias("failed"), F.lit(1).alias("rows")).unionByName(
        later_copies(rows).select("id", "hash", "part", F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(0).alias("rows"))
    )
    documents = failures.groupBy("id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("n"))
    judged = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    total = lambda c: F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c)
    return documents.join(judged, "id", "left").groupBy("part", "failed").agg(F.sum("n").alias("n"), total("good"), total("toxic"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters, from `failure_counts`.

    One row per `part`, `filter_order` and `step`, with counts of documents:
    `kept` after the step, `removed` by it, `redundant` (fail it, but went before),
    `unique_fails` (fail nothing else), `good_lost` and `toxic_lost` among the
    removed, and `shapley`: what the filter removes, summed over all orders.
    Without documents there are no rows.
    """
    orders = ["".join(o) for o in permutations(FILTERS)]
    bits = lambda letters: reduce(add, [F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)])
    steps = (
        counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("before", bits(F.expr("left(filter_order, step - 1)")))
        .withColumn("bit", bits(F.expr("substr(filter_order, step, 1)")))
    )
    fails = F.col("failed").bitwiseAND(F.col("bit")) > 0
    gone = F.col("failed").bitwiseAND(F.col("before")) > 0
    count = lambda name, condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).alias(name)
    # Each failed filter of a document comes first among them in an equal share of the orders.
    share = F.col("n") * F.lit(len(orders)) / F.bit_count("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        count("kept", ~fails & ~gone),
        count("removed", fails & ~gone),
        count("redundant", fails & gone),
        count("unique_fails", F.col("failed") == F.col("bit")),
        count("good_lost", fails & ~gone, "good"),
        count("toxic_lost", fails & ~gone, "toxic"),
        F.round(F.sum(F.when(fails, share).otherwise(0))).cast("long").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all filter orders over all documents, by language."""
    return audit_orders(failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
