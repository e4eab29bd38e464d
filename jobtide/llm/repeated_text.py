"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words of one document.  Windows repeat only
where texts share an anchor, the least hash among the window's shorter word
runs, so anchors found in a single text rule out nearly everything at the cost
of one small key per few words.  What remains is cut into pieces, runs of
windows with the same anchor.  Equal pieces fold into one that knows its
earliest document, and each shard of anchors holds its pieces in a compressed
full-text index, against which the same pieces are streamed: backward search
tells how far each window matches elsewhere, and for those that match in full,
the earliest document that holds them.

An anchor of very many texts, such as a licence that every page carries, would
gather all their surroundings in one shard; its windows travel one by one,
spread by their whole content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.fm_index import FMIndex
from jobtide.llm.tables import Steps
from jobtide.llm.words import blocks, sequences

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
COMMON_TEXTS = 2_000  # from here on an anchor's windows are spread by content
SHARD_PIECES = 100_000


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The least run hash inside each window of ``window`` words; entry i is of the window at word i."""
    least, reach, wanted = sequences(hashes, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while reach < wanted and len(least):
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words joined by one space each."""
    if not len(starts):
        return b""
    lengths = ends - starts + 1
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths[:-1])]), lengths) + np.arange(lengths.sum())
    out = data[np.minimum(at, len(data) - 1)]
    out[np.cumsum(lengths) - 1] = ord(" ")
    return out[:-1].tobytes()


def _outlined(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, anchors = [], [], []
        for _, _, words in blocks(batch.column(1)):
            least = window_anchors(words.hashes, window)
            for first, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
                counts.append(end - first)
                digests.append(hashlib.sha256(_joined(words.data, words.starts[first:end], words.ends[first:end])).digest())
                anchors.append(np.unique(least[first:max(end - window + 1, first)]).view(np.int64))
        ends = np.cumsum([0, *map(len, anchors)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *anchors]))],
            ["doc_id", "version", "n_words", "digest", "anchors"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows (key, piece, doc_id, version, at) of (doc_id, text, version, anchors, common): the windows worth a search."""
    for batch in batches:
        rows: list[tuple] = []
        ids, versions, shared, common = (batch.column(i).to_pylist() for i in (0, 2, 3, 4))
        for first_row, _, words in blocks(batch.column(1)):
            least = window_anchors(words.hashes, window).view(np.int64)
            whole = sequences(words.hashes, window).view(np.int64)
            codes = (words.hashes >> np.uint64(32)).astype("<u4")
            for row, (first, end) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist()), first_row):
                keys = least[first:max(end - window + 1, first)].copy()
                wanted = np.isin(keys, shared[row])
                alone = np.isin(keys, common[row])
                keys[alone] = whole[first:first + len(keys)][alone]
                edge = np.flatnonzero(np.diff(np.where(wanted, keys, 0), prepend=0, append=0)
                                      | np.append(alone, False) | np.insert(alone, 0, False)) if len(keys) else []
                for start, stop in zip(edge[:-1], edge[1:]):
                    if wanted[start]:
                        piece = codes[first + start:first + stop + window - 1].tobytes()
                        rows.append((int(keys[start]), piece, ids[row], versions[row], int(start)))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
            ["key", "piece", "doc_id", "version", "at"])


def earliest_holders(pieces: list[bytes], holders: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of every distinct piece, the least ``holders`` entry of a piece that contains it."""
    lengths = np.array([len(p) // 4 for p in pieces])
    words, numbers = np.unique(np.frombuffer(b"".join(pieces), "<u4"), return_inverse=True)
    ends = np.cumsum(lengths + 1)
    text = np.zeros(ends[-1], np.int64)
    owner = np.repeat(np.arange(len(pieces)), lengths + 1)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = numbers + 1
    index = FMIndex(text, window)
    counts = lengths - window + 1
    starts = np.repeat(ends - lengths - 1, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    found = holders[owner[starts]]
    low, high = index.matches(text, starts, window)
    repeated = high - low > 1
    least = np.minimum.reduceat(holders[owner[index.suffixes]], index.groups)
    found[repeated] = least[np.searchsorted(index.groups, low[repeated])]
    return np.split(found, np.cumsum(counts)[:-1])


def _searched(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    rows["holders"] = earliest_holders(rows["piece"].tolist(), rows["holder"].to_numpy(), window)
    return rows[["key", "piece", "holders"]]


def _reduced(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, version, n_removed, digest, text) of (doc_id, text, version, starts) without the repeated windows."""
    for batch in batches:
        counts, digests, kept_texts = [], [], []
        starts = batch.column(3).to_pylist()
        for first_row, _, words in blocks(batch.column(1)):
            for row, (first, end) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist()), first_row):
                change = np.zeros(end - first + 1, np.int64)
                at = np.array(starts[row], np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                keep = np.cumsum(change[:-1]) == 0
                kept = _joined(words.data, words.starts[first:end][keep], words.ends[first:end][keep])
                counts.append(int(len(keep) - keep.sum()))
                digests.append(hashlib.sha256(kept).digest())
                kept_texts.append(kept.decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(kept_texts, pa.string())],
            ["doc_id", "version", "n_removed", "digest", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """What repeats in ``docs(doc_id, text)``: (summary, changed texts).

    The summary has one row per row of ``docs``: doc_id, n_words, n_removed and
    kept_sha256 (of the kept words joined by one space).  The second table has
    doc_id and kept_text of the documents that lost some but not all words.
    A word goes when a window over it also starts in a document of smaller
    id; windows are judged on the input.  Documents shorter than a window,
    empty or null lose nothing.  Rows of equal id lose nothing to each other,
    and equal rows stand once in the second table.  A row without id is left as it is and takes
    no part; other columns are ignored; an empty table gives empty results.
    """
    documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    one = ["doc_id", "version"]  # a row, among those of equal id
    steps = Steps(docs.sparkSession)
    outlines = steps.save(documents.mapInArrow(
        partial(_outlined, window=window), "doc_id long, version long, n_words long, digest binary, anchors array<long>"), "outlines")
    plain = steps.save(outlines.select(*one, "n_words", "digest"), "digests")

    # Equal texts: only the earliest takes part in the search.
    long_enough = f"doc_id is not null and n_words >= {window}"
    texts = steps.save(outlines.where(long_enough).groupBy("digest").agg(F.min(F.struct(*one, "anchors")).alias("first"))
                       .select("first.*"), "distinct-texts")
    steps.drop("outlines")
    anchored = texts.select(*one, F.explode("anchors").alias("anchor"))
    shared = steps.save(anchored.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-anchors")
    marked = steps.save(anchored.join(shared, "anchor").groupBy(*one)
                        .agg(F.collect_list("anchor").alias("anchors"),
                             F.collect_list(F.when(F.col("texts") > COMMON_TEXTS, F.col("anchor"))).alias("common")),
                        "marked-texts")
    steps.drop("distinct-texts", "shared-anchors")
    candidates = steps.save(documents.dropDuplicates(one).join(marked, one).select("doc_id", "text", "version", "anchors", "common"), "texts-with-shared-anchors")
    steps.drop("marked-texts")

    pieces = steps.save(candidates.mapInArrow(
        partial(_cut, window=window), "key long, piece binary, doc_id long, version long, at long"), "pieces")
    distinct = steps.save(pieces.groupBy("key", "piece").agg(F.min("doc_id").alias("holder")), "distinct-pieces")
    shards = distinct.count() // SHARD_PIECES + 1
    holders = (distinct.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
               .applyInPandas(lambda rows: _searched(rows, window), "key long, piece binary, holders array<long>"))
    repeats = F.expr("filter(transform(holders, (h, i) -> if(h < doc_id, at + i, -1L)), s -> s >= 0)")
    starts = steps.save(pieces.join(holders, ["key", "piece"]).select(*one, repeats.alias("starts"))
                        .where("size(starts) > 0").groupBy(*one)
                        .agg(F.flatten(F.collect_list("starts")).alias("starts")), "repeated-windows")
    steps.drop("pieces", "distinct-pieces")
    reduced = steps.save(candidates.join(starts, one).select("doc_id", "text", "version", "starts").mapInArrow(
        partial(_reduced, window=window), "doc_id long, version long, n_removed long, digest binary, kept_text string"), "reduced-texts")
    steps.drop("texts-with-shared-anchors", "repeated-windows")

    nothing = F.unhex(F.lit(hashlib.sha256(b"").hexdigest()))
    copy = F.col("first") < F.col("doc_id")
    firsts = plain.where(long_enough).groupBy("digest").agg(F.min("doc_id").alias("first"))
    summary = (plain.join(firsts, "digest", "left").alias("d")
               .join(reduced.select(*one, "n_removed", F.col("digest").alias("left")).alias("r"), one, "left")
               .select("doc_id", "n_words",
                       F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                       F.lower(F.hex(F.when(copy, nothing).otherwise(F.coalesce("left", "digest")))).alias("kept_sha256")))
    return summary, reduced.where("kept_text <> ''").select("doc_id", "kept_text")
