"""Connected components of a table of links, of any size and chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.sources.workspace import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): its component is the smallest id reachable.

    Two steps take turns until nothing changes.  First every id hands its
    larger neighbours to its smallest one, then it does the same with its
    smaller ones.  Chains get shorter by half each time, and in the end every
    id is linked with the smallest one alone.
    """
    def nearest(edges: DataFrame) -> DataFrame:
        """Each edge (a, b) with the smallest neighbour of ``a``, itself included."""
        least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return edges.join(least, "a")

    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        both = edges.union(edges.select("b", "a"))
        larger = nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = nearest(larger)
        edges = settled(smaller.select("a", "least").union(smaller.select("b", "least")).toDF("a", "b")
                        .where("a <> b").distinct(), "links")
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
