"""What each filter of a chain removes, in every order that the filters could have.

A document is described by the set of filters it fails.  In an order, the
first of these removes it.  All orders that begin with the same filters stand
next to each other when orders are ranked alphabetically, so the orders in
which a filter removes a document at a certain step are a few whole runs of
ranks.  A run is counted by adding at its start and subtracting after its end;
a running sum over the ranks then gives the totals of every order at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def removal_runs(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """(failed, step, first, orders) for every run of orders in which a document leaves at ``step``.

    ``failed`` is the set of filters that a document fails, as bits.  ``first`` is the rank of
    the run's first order and ``orders`` its length.
    """
    def after(passed: int, left: tuple[int, ...], first: int) -> Iterator[tuple[int, int, int, int]]:
        orders = factorial(len(left) - 1) if left else 0
        for place, chosen in enumerate(left):
            others = left[:place] + left[place + 1:]
            for subset in range(1 << len(others)):  # documents that fail this filter and none before it
                rest = sum(1 << other for i, other in enumerate(others) if subset >> i & 1)
                yield 1 << chosen | rest, passed + 1, first + place * orders, orders
            yield from after(passed + 1, others, first + place * orders)
    return after(0, tuple(range(filters)), 0)


def interactions(counts: DataFrame, filters: str, measures: list[str]) -> DataFrame:
    """Effect of each filter at each step of every order.

    ``counts`` has part, failed (bits of the filters that documents fail, the
    first letter of ``filters`` being bit 0), documents, and the columns
    ``measures`` with counts of special documents.  The result has one row per
    part, order and step: filter_order, step, kept, removed, redundant (fail
    this step's filter but left before), unique_fails (fail no other filter),
    ``measures`` among the removed, and shapley (removed by the filter, summed
    over all orders).  Rows of equal part and failed add up; an empty table
    gives an empty result.  Orders grow with the factorial of the number of
    filters, so this suits up to seven or so.
    """
    spark = counts.sparkSession
    orders = factorial(len(filters))
    sums = ["documents", *measures]
    runs = spark.createDataFrame(pa.table(
        list(map(pa.array, zip(*removal_runs(len(filters)), strict=True))), names=["failed", "step", "first", "orders"]))
    steps = spark.createDataFrame(pa.table(list(map(pa.array, zip(*(
        (rank, step, "".join(order), letter) for rank, order in enumerate(permutations(filters))
        for step, letter in enumerate(order, 1)), strict=True))), names=["rank", "step", "filter_order", "filter"]))

    counts = counts.groupBy("part", F.col("failed").cast("long").alias("failed")).agg(*(F.sum(c).alias(c) for c in sums))
    ends = F.inline(F.array(*(
        F.struct(rank.alias("rank"), *((F.col(c) * sign).alias(c) for c in sums))
        for rank, sign in ((F.col("first"), 1), (F.col("first") + F.col("orders"), -1)))))
    changes = counts.join(F.broadcast(runs), "failed").select("part", "step", ends, F.lit(0).alias("all"))
    every_step = (counts.groupBy("part").agg(F.sum("documents").alias("all"))
                  .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
                  .withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
                  .select("part", "step", "rank", *(F.lit(0).alias(c) for c in sums), "all"))
    running = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = (changes.unionByName(every_step).groupBy("part", "step", "rank")
               .agg(*(F.sum(c).alias(c) for c in sums), F.sum("all").alias("all"))
               .select("part", "step", "rank", "all", *(F.sum(c).over(running).alias(c) for c in sums))
               .join(F.broadcast(steps), ["rank", "step"]))
    gone = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("part", "filter")
    here = F.col("documents")
    return removed.select(
        "part", "filter_order", F.col("step").cast("int").alias("step"),
        (F.col("all") - F.sum(here).over(gone)).alias("kept"), here.alias("removed"),
        (F.max(here).over(same) - here).alias("redundant"),  # as first filter it removes all that fail it
        F.min(here).over(same).alias("unique_fails"),        # as last one, those that fail no other
        *measures, F.sum(here).over(same).alias("shapley"))


def _bits(failures: list[Column]) -> Column:
    bits = F.lit(0)
    for place, fails in enumerate(failures):
        bits = bits + F.when(fails, 1 << place).otherwise(0)
    return bits


def text_failures(text: str = "text") -> list[Column]:
    """Conditions under which a text is too short, too repetitive, too loud or holds code signs."""
    words = F.split(F.btrim(F.col(text), F.lit(SPACES)), f"[{SPACES}]+")
    count = F.when(F.btrim(F.col(text), F.lit(SPACES)) == "", 0).otherwise(F.size(words))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return [count < 100,
            100 * F.size(F.array_distinct(words)) < 80 * count,
            100 * capitals > 10 * F.char_length(text),
            F.col(text).rlike("[#$%&*|]")]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good_lost, toxic_lost) of documents by language and filters they fail.

    The filters are those of ``text_failures`` and, last, whether a document
    of smaller doc_id has the same text.  Of equal texts exactly one row
    passes that filter, also among rows of equal or missing doc_id.  A null
    text is empty, a null language an empty part, and a document without
    label is neither good nor toxic.  Other columns play no part.
    """
    failures = text_failures()
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                         F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _bits(failures).alias("failed"),
                     # spreads rows without id, which match no label
                     F.when(F.col("doc_id").isNull(), F.spark_partition_id()).otherwise(-1).alias("spread")))
    joined = texts.join(known.withColumn("spread", F.lit(-1)), ["doc_id", "spread"], "left")
    kinds = joined.groupBy("digest", "failed", "part", F.coalesce("good", F.lit(False)).alias("good"),
                           F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(
        F.count("*").alias("documents"), F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id")).alias("earliest"))
    # a text has at most one row per part and label here, however many documents hold it
    first = F.row_number().over(Window.partitionBy("digest").orderBy("earliest", "part", "good", "toxic")) == 1
    passing = F.when(first, 1).otherwise(0)
    both = F.inline(F.array(
        F.struct(F.col("failed"), F.col("passing").cast("long").alias("documents")),
        F.struct((F.col("failed") + (1 << len(failures))).alias("failed"), (F.col("documents") - F.col("passing")).alias("documents"))))
    return (kinds.withColumn("passing", passing).select("part", "good", "toxic", both).where("documents > 0")
            .groupBy("part", "failed").agg(
                F.sum("documents").alias("documents"),
                F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good_lost"),
                F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic_lost")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five document filters, named A to E, per language."""
    return interactions(failure_counts(docs, labels), "ABCDE", ["good_lost", "toxic_lost"])
