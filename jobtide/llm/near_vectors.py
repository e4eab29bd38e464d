"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at a random hyperplane near their
middle; vectors close to the plane spill over to both sides.  Vectors are
compared within leaves only, in double precision, and since close vectors
part in few trees, nearly every link shows up in some leaf.  The trees are
fitted on a bounded sample; where that gets too thin for a large table, leaves
are split on through their middle.  All vectors are sent down all trees.

Equal vectors are one from the start.  A leaf too full for one task, such as
one of many near-copies, is compared block by block.  A leaf never lists its
pairs: it returns per vector how many links no earlier leaf has counted, and
links enough to hold its groups together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.components import connected_components
from jobtide.llm.tables import saved

LEAST_COSINE = 0.9
TREES = 6
SAMPLE_VECTORS = 16_384  # to fit the trees
LEAF_VECTORS = 512       # wanted before spilling
SAMPLED_PER_LEAF = 8     # at least, to fit the plane of a node
BLOCK_VECTORS = 4_096    # compared in one task with as many others
ROUTED = "leaf int, id long, copies long, vector binary, leaves array<int>"


class Tree:
    """Nodes in breadth-first order; node i has the children 2i + 1 and 2i + 2.

    Below ``depth`` levels of them, ``further`` planes through the middle of
    each node's sample split it on; they are the same for all nodes, so a tree
    stays small however many leaves it has.
    """

    def __init__(self, sample: np.ndarray, depth: int, further: int, margin: float, random: np.random.Generator) -> None:
        self.depth, self.levels, self.margin = depth, depth + further, margin
        self.planes = random.standard_normal(((1 << depth) - 1, sample.shape[1]))
        self.planes /= np.linalg.norm(self.planes, axis=1, keepdims=True)
        self.cuts = np.zeros(len(self.planes))
        inside = {0: np.arange(len(sample))}
        for node, plane in enumerate(self.planes):
            own = inside.pop(node)
            heights = sample[own] @ plane
            self.cuts[node] = np.quantile(heights, random.uniform(0.4, 0.6)) if len(own) else 0
            right = heights > self.cuts[node]
            inside[2 * node + 1], inside[2 * node + 2] = own[~right], own[right]
        self.further = random.standard_normal((further, sample.shape[1]))
        self.further /= np.linalg.norm(self.further, axis=1, keepdims=True)
        self.middles = np.zeros((1 << depth, further))
        for node, own in inside.items() if further else ():
            self.middles[node - len(self.planes)] = np.median(sample[own] @ self.further.T, axis=0) if len(own) else 0

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) for every leaf that a vector reaches, numbered from 0."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            height = np.einsum("ij,ij->i", vectors[rows], self.planes[nodes]) - self.cuts[nodes]
            left, right = height <= self.margin, height > -self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        nodes -= len(self.planes)
        leaves = nodes
        for plane, middles in zip(self.further, self.middles.T, strict=True):
            height = vectors[rows] @ plane - middles[nodes]
            left, right = height <= self.margin, height > -self.margin
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([nodes[left], nodes[right]])
            leaves = np.concatenate([2 * leaves[left], 2 * leaves[right] + 1])
        return rows, leaves


def forest(sample: np.ndarray, count: int, trees: int, least: float, seed: int = 11) -> list[Tree]:
    """Trees for ``count`` unit vectors like those of ``sample``."""
    levels = int(np.log2(max(count // LEAF_VECTORS, 1)))
    depth = min(levels, int(np.log2(max(len(sample) // SAMPLED_PER_LEAF, 1))))
    # Half of what two vectors at the threshold typically differ by along a random direction.
    margin = 0.5 * np.sqrt((2 - 2 * least) / sample.shape[1])
    random = np.random.default_rng(seed)
    return [Tree(sample, depth, levels - depth, margin, random) for _ in range(trees)]


def _unit(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def _routed(batches: Iterator[pa.RecordBatch], trees: list[Tree], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2048):
            part = batch.slice(start, 2048)
            vectors = _unit([np.array(v) for v in part.column(2).to_pylist()], width)
            found = [tree.leaves(vectors) for tree in trees]
            rows = np.concatenate([rows for rows, _ in found])
            leaves = np.concatenate([leaf + (number << tree.levels)
                                     for number, (tree, (_, leaf)) in enumerate(zip(trees, found))])
            order = np.lexsort((leaves, rows))
            rows, leaves = rows[order], leaves[order]
            own = pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32),
                                           pa.array(leaves, pa.int32()))
            data = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaves, pa.int32()), *(c.take(pa.array(rows)) for c in (part.column(0), part.column(1), data, own))],
                ["leaf", "id", "copies", "vector", "leaves"])


def _spanning(links: np.ndarray) -> np.ndarray:
    """The first member of each row's group in a symmetric matrix of links."""
    group = np.full(len(links), -1)
    for row in range(len(links)):
        if group[row] < 0:
            reached = links[row].copy()
            reached[row] = True
            new = reached
            while new.any():
                wider = links[new].any(axis=0) & ~reached
                reached, new = reached | wider, wider
            group[reached] = row
    return group


def _compared(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """(id, first, links) of a leaf, or of two of its blocks: newly counted links and a member of the same group."""
    rows = rows.sort_values("id", ignore_index=True)
    leaf, apart = rows["leaf"][0], rows["low"][0] != rows["high"][0]
    vectors = np.frombuffer(b"".join(rows["vector"])).reshape(len(rows), -1)
    block, links = rows["block"].to_numpy(), np.empty((len(rows), len(rows)), bool)
    for start in range(0, len(rows), 1024):
        part = slice(start, start + 1024)
        links[part] = vectors[part] @ vectors.T >= least
        if apart:
            links[part] &= block[part, None] != block
    np.fill_diagonal(links, False)
    linked = np.flatnonzero(links.any(axis=1))
    links, rows = links[np.ix_(linked, linked)], rows.iloc[linked]
    # Two vectors that share an earlier leaf were linked there.
    owner = np.repeat(np.arange(len(rows)), rows["leaves"].map(len))
    leaves = np.concatenate([np.zeros(0, np.int64), *rows["leaves"]])
    earlier, column = np.unique(leaves[leaves < leaf], return_inverse=True)
    reaches = np.zeros((len(rows), len(earlier)), np.float32)
    reaches[owner[leaves < leaf], column] = 1
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    counted = [(links[i:i + 1024] & (reaches[i:i + 1024] @ reaches.T == 0)) @ copies for i in range(0, len(rows), 1024)]
    return pd.DataFrame({"id": ids, "first": ids[_spanning(links)],
                         "links": np.concatenate([np.zeros(0, np.int64), *counted])})


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, trees: int = TREES) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)``: vec_id, n_links, component_id and kept.

    Vectors of at least ``least`` cosine are linked; n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable,
    and that one is kept.  Vectors that are null, zero or hold null or
    non-finite components link with nothing; a shorter vector counts as
    padded with zeros.  A null vec_id has no links and is kept.  Repeated rows
    are copies of each other.  Other columns are ignored; an empty table gives
    an empty result.  No link below ``least`` is ever reported; a link right
    at it is found with a probability of well over 0.99.
    """
    usable = ("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    distinct = saved(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .select("id", "copies", "embedding"), "distinct-vectors")
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("embedding").toPandas()["embedding"]
    grown = forest(_unit(list(sample), width), count, trees, least)

    routed = saved(distinct.mapInArrow(partial(_routed, trees=grown, width=width), ROUTED), "routed-vectors")
    blocks = F.ceil(F.count("*") / BLOCK_VECTORS).cast("int")
    sizes = routed.groupBy("leaf").agg(blocks.alias("blocks"))
    paired = (routed.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    compared = saved(paired.groupBy("leaf", "low", "high").applyInPandas(
        lambda pairs: _compared(pairs, least), "id long, first long, links long"), "compared-leaves")

    component = connected_components(compared.select(F.col("id").alias("a"), F.col("first").alias("b")))
    totals = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = (distinct.join(totals, "id", "left").join(component, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    keyed = rows.withColumn("embedding", F.when(F.expr(usable), F.col("embedding")))
    return (keyed.join(found, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
