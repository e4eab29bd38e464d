"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id of ``links(a, b)``; the component is its smallest id.

    Contraction: each id moves to the first id among itself and its
    neighbours, links follow, and ids that have met leave the table.  Rounds
    order ids by value, which folds stars at once, and by a fresh hash, which
    shortens chains of any shape by a constant share.  The moves, each table
    smaller than the one before, are composed at the end.  Links of null ids
    are ignored; an empty table gives an empty result.
    """
    links = saved(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                  .where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        turn = len(moves)
        order = F.xxhash64(F.col("b"), F.lit(turn)) if turn % 3 == 2 else F.col("b")
        both = links.union(links.select("b", "a"))
        move = saved(both.union(both.select("a", "a")).toDF("a", "b")
                     .groupBy("a").agg(F.min(F.struct(order.alias("rank"), F.col("b").alias("to"))).alias("first"))
                     .select("a", "first.to"), "component-moves")
        links = saved(links.join(move, "a").select(F.col("to").alias("a"), "b")
                      .join(move.select(F.col("a").alias("b"), F.col("to").alias("next")), "b")
                      .select(F.least("a", "next").alias("a"), F.greatest("a", "next").alias("b"))
                      .where("a <> b").distinct(), "links")
        moves.append(move)
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = moves.pop().select(F.col("a").alias("id"), F.col("to").alias("root"))
    while moves:
        found = (moves.pop().select(F.col("a").alias("id"), F.col("to").alias("via"))
                 .join(found.select(F.col("id").alias("via"), "root"), "via", "left")
                 .select("id", F.coalesce("root", "via").alias("root")))
    found = saved(found, "component-roots")
    smallest = found.groupBy("root").agg(F.min("id").alias("component_id"))
    return found.join(smallest, "root").select("id", "component_id")
