"""Exact nearest neighbours by inner product, with vector-approximation files.

Vectors are turned to integers and dealt into blocks.  A block's approximation
file keeps every component as one byte, the number of a cell; cells hold about
as many vectors each, so they are narrow where values are dense.  Files are
written once, and only they meet the queries: scanning one gives every vector a
lowest and a highest possible score.  Exact vectors are then read in order of
their highest score: first the k most promising of each query, then those that
could still beat the k-th score found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.tables import saved

SCALE = 256
CELLS = 256
QUERY_BLOCK, VECTOR_BLOCK = 4096, 16_384
SCAN_QUERIES = 256  # scored against a block at a time


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of floor(256 * x) components, without vectors that are null or not finite throughout."""
    finite = ("embedding is not null and forall(embedding, x -> "
              "x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .where(f"vec_id is not null and {finite}")
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long")).alias("vector")))


def cells_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each value of one component, and every cell's least and greatest value."""
    distinct, which = np.unique(values, return_inverse=True)
    if len(distinct) > CELLS:
        edges = np.unique(np.sort(values)[np.arange(1, CELLS) * len(values) // CELLS])
        number = np.searchsorted(edges, distinct, "right")
    else:
        number = np.arange(len(distinct))
    _, first = np.unique(number, return_index=True)
    last = np.append(first[1:], len(distinct)) - 1
    low, high = np.zeros((2, CELLS))
    low[:len(first)], high[:len(first)] = distinct[first], distinct[last]
    return np.searchsorted(first, np.arange(len(distinct)), "right")[which] - 1, low, high


def _filed(block: pd.DataFrame) -> pd.DataFrame:
    """The approximation file of a block of vectors of one length, as one row."""
    vectors = np.stack(block["vector"].to_numpy())
    columns = [cells_of(values) for values in vectors.T]
    cells, low, high = (np.array([column[i] for column in columns]) for i in range(3))
    return pd.DataFrame({
        "v": block["v"].iloc[:1], "length": block["length"].iloc[:1], "ids": [block["vec_id"].to_numpy()],
        "cells": [cells.astype(np.uint8).tobytes()], "low": [low.tobytes()], "high": [high.tobytes()]})


def promising(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, highest score) of all vectors that can be among a query's ``k`` best.

    ``low`` and ``high`` bound the components, one row per component.  A
    vector is out if ``k`` others surely score more, or as much with smaller ids.
    """
    middle, half = (low + high) / 2, (high - low) / 2
    score, spread = queries @ middle, np.abs(queries) @ half
    # Sums beyond 2^52 are rounded; below, this is zero.
    reach = np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).max(axis=1)
    spread += 2 * np.floor(len(low) * 2.0 ** -52 * reach)[:, None]
    own = query_ids[:, None] == ids
    lowest, highest = np.where(own, -np.inf, score - spread), np.where(own, -np.inf, score + spread)
    count = min(k, len(ids))
    sure = np.partition(lowest, -count, axis=1)[:, -count]
    rows, found = np.nonzero((highest >= sure[:, None]) & ~own)
    keep = np.ones(len(rows), bool)
    ends = np.searchsorted(rows, np.arange(len(queries) + 1))
    for row in np.flatnonzero(np.diff(ends) > count):
        near = found[ends[row]:ends[row + 1]]
        last = ids[near][np.lexsort((ids[near], -lowest[row, near]))[count - 1]]
        keep[ends[row]:ends[row + 1]] = (highest[row, near] > sure[row]) | (ids[near] <= last)
    return rows[keep], found[keep], highest[rows[keep], found[keep]]


def _scanned(queries: pd.DataFrame, files: pd.DataFrame, k: int) -> pd.DataFrame:
    """Promising (query_id, vec_id, highest) of a block of queries in one approximation file."""
    parts = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "highest": np.zeros(0)})]
    if len(queries) and len(files):
        file, ids = files.iloc[0], np.asarray(files["ids"].iloc[0])
        cells = np.frombuffer(file["cells"], np.uint8).reshape(-1, len(ids))
        low, high = (np.take_along_axis(np.frombuffer(file[side]).reshape(-1, CELLS), cells.astype(np.intp), axis=1)
                     for side in ("low", "high"))
        for start in range(0, len(queries), SCAN_QUERIES):
            some = queries.iloc[start:start + SCAN_QUERIES]
            query_ids = some["vec_id"].to_numpy()
            rows, found, highest = promising(np.stack(some["vector"].to_numpy()).astype(float), query_ids, ids, low, high, k)
            parts.append(pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[found], "highest": highest}))
    return pd.concat(parts)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of each query among ``vectors(vec_id, embedding)``.

    Columns: query_id, rank (from 1), vec_id, score (inner product of the
    floor(256 * x) vectors), ties to the smaller vec_id.  ``is_query`` is a
    condition on vec_id.  Null and empty vectors and those with null or
    non-finite components take no part; vectors of different lengths never
    meet; a repeated row can be found twice, a repeated query is answered once,
    for its smallest vector; a score beyond 64 bits is null; other columns are
    ignored; an empty table gives an empty result.
    """
    whole = saved(whole_vectors(vectors).where("size(vector) > 0"), "whole-vectors")
    queries = whole.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sides = {"q": queries.count() // QUERY_BLOCK + 1, "v": whole.count() // VECTOR_BLOCK + 1}
    block = {side: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int") for side, count in sides.items()}
    every = {side: F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for side, count in sides.items()}
    length = F.size("vector").alias("length")
    files = saved(whole.select("vec_id", "vector", length, block["v"].alias("v")).groupBy("v", "length").applyInPandas(
        _filed, "v int, length int, ids array<long>, cells binary, low binary, high binary"), "approximation-files")

    left = queries.select("vec_id", "vector", length, block["q"].alias("q"), every["v"].alias("v"))
    met = ["q", "v", "length"]
    found = left.groupBy(*met).cogroup(files.select("*", every["q"].alias("q")).groupBy(*met)).applyInPandas(
        lambda queries, files: _scanned(queries, files, k), "query_id long, vec_id long, highest double")
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("highest"), "vec_id")
    found = saved(found.groupBy("query_id", "vec_id").agg(F.max("highest").alias("highest"))
                  .withColumn("place", F.row_number().over(by_bound)), "promising-vectors")

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    product = F.expr("aggregate(zip_with(query, vector, (a, b) -> try_multiply(a, b)), 0L, (sum, x) -> try_add(sum, x))")

    def read(pairs: DataFrame) -> DataFrame:
        return (pairs.join(whole, "vec_id").join(asked, "query_id").where("size(query) = size(vector)")
                .select("query_id", "vec_id", product.alias("score")))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = F.row_number().over(best).alias("rank")
    first = saved(read(found.where(F.col("place") <= k)).select("*", ranked).where(F.col("rank") <= k), "first-read")
    last = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"), F.col("vec_id").alias("last"))
    rest = (found.where(F.col("place") > k).join(last, "query_id")
            .where("least is null or highest > least or (highest = least and vec_id < last)"))
    return (first.drop("rank").union(read(rest)).select("*", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
