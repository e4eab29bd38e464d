"""Fingerprints of texts that tell how much two texts share, from their least probable byte windows.

Every window of ``WINDOW`` bytes is ranked by the entropy of its bytes: the
rarer an entropy level is in the corpus, the better the window tells texts
apart.  Windows that come first among their neighbours often enough are the
features of a text.  They go into Bloom filters, a new one whenever one is
full, and the chain of filters is the fingerprint.  Two fingerprints are
compared by the bits their filters share, beyond what chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.words import mixed, text_bytes

WINDOW = 8       # bytes of a feature
REACH = 12       # neighbouring windows that a feature is chosen from
OFTEN = 4        # times that a window must come first among REACH neighbours
BITS = 2048      # of a filter
PROBES = 5       # bits that a feature sets
CAPACITY = 160   # features of a filter
SPREADS = 2      # standard deviations of chance that shared bits must exceed
LEVELS = 256     # of entropy, the last one for windows of a single byte value
BLOCK_BYTES = 1 << 18
SLICE_ROWS = 256  # rows whose texts are copied at a time

_GAP = max(WINDOW, REACH)
_counts = np.arange(WINDOW + 1)
# What a byte value that occurs n times in a window takes from its entropy, in 64ths of a bit,
# what its nth occurrence adds to that, and the level for every sum.
_SHARE = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 64).astype(np.int16)
_STEP = np.diff(_SHARE, prepend=_SHARE[:1])
_LEVEL = (np.arange(_SHARE[-1] + 1) * (LEVELS - 1) // _SHARE[-1]).astype(np.uint8)


def _apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with gaps of zeros between them, and where each one begins and ends."""
    starts = offsets[:-1] + _GAP * np.arange(1, len(offsets))
    ends = starts + np.diff(offsets)
    spread = np.zeros(len(data) + _GAP * len(offsets), np.uint8)
    for low, start, end in zip(offsets, starts, ends, strict=False):
        spread[start:end] = data[low:low + end - start]
    return spread, starts, ends


def _entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of the window that starts at each byte, 0 for the highest entropy.

    As the window moves on by a byte, its entropy changes by what that byte
    and the one left behind add to their values' counts.
    """
    behind, ahead = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        behind[distance:] += same
        ahead[:-distance] += same
    change = _STEP[behind]
    change[WINDOW:] -= _STEP[ahead[:-WINDOW]]
    levels = np.full(len(data), LEVELS - 1, np.uint8)
    levels[:-WINDOW + 1] = _LEVEL[np.cumsum(change, dtype=np.int32)[WINDOW - 1:]]
    return levels


def _windows(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether a window lies in one text; a text shorter than a window has one, from its first byte."""
    edges = np.zeros(size + 1, np.int8)
    some = ends > starts
    edges[starts[some]] = 1
    edges[np.maximum(ends - WINDOW, starts)[some] + 1] = -1
    return np.cumsum(edges[:-1], dtype=np.int8).view(bool)


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about BLOCK_BYTES, spread by ``_apart``."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        end = min(end, len(texts))
        yield _apart(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        first = end


def _chosen(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that come first among their neighbours at least OFTEN times."""
    small = len(data) < 1 << 22  # then a rank and a place fit into 32 bits
    shift, kind = (22, np.int32) if small else (50, np.int64)
    places, ranks = np.arange(len(data), dtype=kind), ranks.astype(kind)
    best = np.where(_windows(starts, ends, len(data)), ranks[_entropy_levels(data)], kind(LEVELS)) << shift | places
    reach = 1
    while reach < REACH:  # afterwards the first of the REACH windows from each place on
        step = min(reach, REACH - reach)
        best[:-step] = np.minimum(best[:-step], best[step:])
        reach += step
    best = best[best >> shift < LEVELS] & (1 << shift) - 1
    return np.flatnonzero(np.bincount(best, minlength=1) >= OFTEN)


def _filters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters of all texts of a block as rows of bytes, and how many each text has."""
    at = _chosen(data, starts, ends, ranks)
    text = np.searchsorted(starts, at, "right") - 1
    parts = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at].view(np.uint64)
    feature = np.zeros(len(at), np.uint64)
    for part in parts.T:
        feature = mixed(feature ^ part) + part
    feature = mixed(feature)
    first = np.sort(np.unique(mixed(feature + text.astype(np.uint64)), return_index=True)[1])
    text, feature = text[first], feature[first]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    chain = -(-np.bincount(text, minlength=len(starts)) // CAPACITY)
    row = (np.cumsum(chain) - chain)[text] + place // CAPACITY
    bits = np.zeros((int(chain.sum()), BITS), bool)
    for probe in range(PROBES):
        bits[row, (feature >> np.uint64(12 * probe)).astype(np.int64) % BITS] = True
    return np.packbits(bits, axis=1), chain


def _fingerprints(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    rows, chains = [np.zeros((0, BITS // 8), np.uint8)], [np.zeros(1, np.int64)]
    for block in _blocks(texts):
        filters, chain = _filters(*block, ranks)
        rows.append(filters)
        chains.append(chain)
    ends = np.cumsum(np.concatenate(chains)) * (BITS // 8)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(rows))])


def level_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(level, windows): how many windows of all texts have each entropy level; at most LEVELS rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for data, starts, ends in _blocks(batch.column(0)):
                inside = _windows(starts, ends, len(data))
                total += np.bincount(_entropy_levels(data)[inside], minlength=LEVELS)
        yield pa.record_batch([np.arange(LEVELS), total], ["level", "windows"])
    return (docs.select(text).mapInArrow(count, "level long, windows long")
            .groupBy("level").agg(F.sum("windows").alias("windows")).where("windows > 0"))


def rarity_ranks(docs: DataFrame, text: str = "text") -> list[int]:
    """Rank of every entropy level, 0 for the rarest one in ``docs``.

    Windows of less than half the highest entropy come last, however rare:
    runs and simple patterns look alike in unrelated texts.
    """
    windows = {row.level: row.windows for row in level_counts(docs, text).collect()}
    order = sorted(range(LEVELS), key=lambda level: (level >= LEVELS // 2, windows.get(level, 0), level))
    return [order.index(level) for level in range(LEVELS)]


def with_fingerprints(rows: DataFrame, names: dict[str, str], ranks: list[int], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and a binary fingerprint of each text column of ``names`` (text column to new name).

    Equal texts get equal fingerprints under equal ``ranks``.  A null text is
    like an empty one: its fingerprint is empty.  Texts of any length are read
    whole.  Repeated rows and rows without id are rows like others, an empty
    table gives an empty result, and columns that are not kept play no part.
    """
    texts, rank = list(names), np.array(ranks)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), SLICE_ROWS):
                batch = whole.slice(first, SLICE_ROWS)
                columns = [column.cast(pa.large_string()).fill_null("") for column in batch.columns[len(keep):]]
                distinct = pa.concat_arrays(columns).dictionary_encode()  # equal texts are read once
                made = _fingerprints(distinct.dictionary, rank).take(distinct.indices).cast(pa.binary())
                parts = [made[i * len(batch):(i + 1) * len(batch)] for i in range(len(columns))]
                yield pa.record_batch(batch.columns[:len(keep)] + parts, names=[*keep, *names.values()])

    kept = rows.select(*keep)
    schema = kept.schema
    for name in names.values():
        schema = schema.add(name, "binary")
    return rows.select(*keep, *texts).mapInArrow(make, schema)


def _alike(one: bytes, other: bytes) -> float:
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((np.frombuffer(p, np.uint64).reshape(-1, BITS // 64) for p in (one, other)), key=len)
    sizes = np.bitwise_count(many).sum(1, dtype=np.int64)
    step = 1 + 4096 // len(many)
    spreads = SPREADS + np.sqrt(2 * np.log(len(many)))  # the best of many filters lies that much higher by chance
    total = weight = 0
    for first in range(0, len(few), step):
        rows = few[first:first + step, None]
        size = np.bitwise_count(rows).sum(2, dtype=np.int64)
        chance = size * sizes / BITS
        chance += spreads * np.sqrt(chance * (1 - sizes / BITS))
        beyond = np.bitwise_count(many & rows).sum(2, dtype=np.int64) - chance
        best = (beyond / np.maximum(np.minimum(size, sizes) - chance, 1)).max(1)
        total += np.maximum(best, 0) @ size[:, 0]
        weight += size.sum()
    return min(float(total / weight), 1.0)


def likeness(one: str | Column, other: str | Column) -> Column:
    """How much two fingerprints share, from 0 to 1; 1 for equal ones, 0 if only one is empty.

    Each filter of the shorter chain counts by its best match in the longer one.
    """
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, y) for x, y in zip(a, b, strict=True)], dtype=float)
    return compare(one, other)
