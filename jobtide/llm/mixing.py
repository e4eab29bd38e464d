"""Mixing of sources to target weights by a low-discrepancy schedule.

The mix is a row of equal-token slots.  Slot i belongs to the source into
whose share of the unit interval the i-th van der Corput point falls, so every
stretch of the mix, long or short, holds the sources in their proportions.  A
slot at the edge of a share is divided between the sources that meet there, so
a source gets its words however small it is beside a slot.
Each source's documents are shuffled by a hash and laid end to end, and its
slots take them in turn, each as many words as it has room for, starting again
at the front when the source is to be repeated.  Everything is DataFrame
operations; per-source order comes from hash buckets with running offsets, so a
source with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
SLOT_BITS = 16  # slots of the schedule
BUCKETS = 1024  # of a source's shuffled order


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for ``sizes(source, size)``; one small row per source.

    Sources in code point order, null last, take ``weights`` in turn and
    divide ``share`` times all words.  None gets more than ``most`` times its
    own words; what that leaves over goes to the others by weight.
    """
    # A rising level fills every source by its weight until it is full.  Each level below
    # takes the sources before as full; the true one is the highest of them.
    all_rows = Window.partitionBy(F.lit(0))
    by_fill = all_rows.orderBy(F.col("most") / F.col("weight"), "position")
    until_here = by_fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.row_number().over(all_rows.orderBy(F.asc_nulls_last("source")))
    wanted = F.sum("source_size").over(all_rows) * share
    level = (wanted - (F.sum("most").over(until_here) - F.col("most"))) / (
        F.sum("weight").over(all_rows) - F.sum("weight").over(until_here) + F.col("weight"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("position", turn)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               ((F.col("position") - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * float(most))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(all_rows))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _slots(targets: DataFrame, most: int) -> DataFrame:
    """(source, block, takes): which slots take which stretch of a source, for each slot-sized block of it.

    A stretch goes from ``low`` to ``high``, in slots from the front of the source.
    """
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    shares = (targets.withColumn("until", F.try_divide("running", "slot_words"))
              .withColumn("since", F.coalesce(F.lag("until").over(ordered), F.lit(0.0)))
              .where("until > since")
              .select("source", "since", "until", F.expr("source_size / slot_words").alias("lap"),
                      F.explode(F.expr("sequence(floor(since), ceil(until) - 1)")).alias("point")))
    # The first 2^n van der Corput points are the multiples of 2^-n, each reached at its mirrored bits.
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), SLOT_BITS, "0")), 2, 10).cast("int")
    in_turn = Window.partitionBy("source").orderBy("slot")
    return (shares.withColumn("slot", mirrored)
            .withColumn("end", F.sum(F.expr("least(until, point + 1) - greatest(since, point)")).over(in_turn))
            .withColumn("begin", F.coalesce(F.lag("end").over(in_turn), F.lit(0.0)))
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
            .select("source", "slot", "lap", F.expr("begin - turn * lap").alias("low"), F.expr("end - turn * lap").alias("high"))
            .where("high > 0 and low < lap")
            .withColumn("block", F.explode(F.expr("sequence(floor(greatest(low, 0)), floor(least(high, lap)))")))
            .groupBy("source", "block").agg(F.collect_list(F.struct("low", "high", "slot")).alias("takes")))


def _shuffled_starts(sizes: DataFrame) -> DataFrame:
    """Adds ``start``: words of the same source before each document, in shuffled order."""
    key = ["source", "bucket"]
    spread = sizes.withColumn("bucket", F.pmod("rank", F.lit(BUCKETS)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy(*key).agg(F.sum("size").alias("words"))
               .select(*key, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy(*key).orderBy("rank", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (spread.alias("d").join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source"))
                                   & (F.col("d.bucket") == F.col("o.bucket")))
            .select("d.*", "o.offset").withColumn("start", start))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, *,
        size: Column | None = None, shuffle_by: Column | None = None, seed: int = 7) -> DataFrame:
    """One row per row of ``docs(doc_id, source, text)`` with the slots of the mix that take it.

    Columns: doc_id, source, size (words, or the ``size`` expression),
    source_size, target (words the mix wants of its source) and slots (sorted
    positions; empty: not taken, several: repeated, never over ``most``, and
twice the same where one slot holds the source twice).  Every source gets its
target to within half a document.
    A null text has size 0, a null source is a source of its own, a document
    without words is never taken, repeated rows count each, other columns are
    ignored, and an empty table gives an empty result.  Documents are shuffled
    by a hash of doc_id, or of ``shuffle_by``, so the same rows give the same
    mix in any order or partitioning.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)) if size is None else size, F.lit(0)).cast("long")
    doc_id = F.col("doc_id").cast("long")
    rank = F.xxhash64(doc_id if shuffle_by is None else shuffle_by, F.lit(seed))
    sizes = saved(docs.select(doc_id.alias("doc_id"), F.col("source"), words.alias("size"), rank.alias("rank")),
                  "document-sizes")
    running = F.sum("target").over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source")))
    slot = F.max("running").over(Window.partitionBy(F.lit(0))) / (1 << SLOT_BITS)
    targets = saved(source_targets(sizes, weights, share, most).withColumn("running", running)
                    .withColumn("slot_words", slot), "source-targets")
    middle = F.try_divide(F.col("start") + F.col("size") / 2, F.col("slot_words"))
    placed = (_shuffled_starts(sizes).alias("d")
              .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("d.*", "source_size", "target", middle.alias("middle"), F.floor(middle).alias("block")))
    taken = F.expr("array_sort(transform(filter(takes, t -> t.low <= middle and middle < t.high), t -> t.slot))")
    return (placed.alias("d").join(_slots(targets, most).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                   & (F.col("d.block") == F.col("s.block")) & (F.col("size") > 0), "left")
            .select("doc_id", "d.source", "size", "source_size", "target",
                    F.coalesce(taken, F.array().cast("array<int>")).alias("slots")))
