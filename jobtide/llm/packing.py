"""Packing of tokenised documents into training sequences by best-two-fit.

A sequence is filled greedily, longest piece first.  When nothing more fits,
its smallest piece is traded for two unpacked pieces that fill the widened gap
more tightly, if there are such.  Only lengths matter for that, so the packer
keeps one counter per length and a bit mask of the lengths still there, and
finds the tightest fit with a few integer operations whatever the number of
pieces.  Groups of pieces are packed independently; each leaves at most a few
sequences less than full, which is nothing beside the thousands it fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.encoding import default_tokenizer, encoder, id_bytes
from jobtide.llm.tables import saved

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_PIECES = 100_000  # a group in one task; a fifth as many where it holds the ids too
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, room: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encode = encoder(path)
    names = [part.split()[0] for part in PIECES.split(", ")][:6 if keep_ids else 5]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = id_bytes([*encode.ids(text.as_py() or ""), SEPARATOR])
            tokens = len(data) // 4
            ends = range((tokens - 1) % room + 1, tokens + 1, room)  # only the first piece may be shorter
            for piece, end in enumerate(ends):
                start = max(end - room, 0) if piece else 0
                part = data[4 * start:4 * end]
                rows.append((doc_id, piece, start, end - start, zlib.crc32(part), part)[:len(names)])
        columns = zip(*rows) if rows else [[] for _ in names]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, room: int = SEQUENCE_TOKENS,
                 keep_ids: bool = True) -> DataFrame:
    """Token ids of each document and a closing separator, cut into pieces of at most ``room``."""
    cut = partial(_pieces, path=tokenizer_path or default_tokenizer(), room=room, keep_ids=keep_ids)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, PIECES if keep_ids else PIECES.removesuffix(", ids binary")))


class _Unpacked:
    """Pieces still to pack, by length; bit n of ``there`` is set while length n has any."""

    def __init__(self, lengths: np.ndarray, room: int) -> None:
        order = np.argsort(-lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        self.room = room
        self.pieces = {int(lengths[same[0]]): same.tolist() for same in np.split(order, cuts) if len(same)}
        self.there = sum(1 << n for n in self.pieces)
        self.mirrored = sum(1 << (room - n) for n in self.pieces)

    def _flip(self, n: int) -> None:
        self.there ^= 1 << n
        self.mirrored ^= 1 << (self.room - n)

    def take(self, n: int) -> tuple[int, int]:
        piece = self.pieces[n].pop()
        if not self.pieces[n]:
            self._flip(n)
        return n, piece

    def give_back(self, n: int, piece: int) -> None:
        if not self.pieces[n]:
            self._flip(n)
        self.pieces[n].append(piece)

    def longest(self, gap: int) -> int:
        """The longest length that fits ``gap``, or 0."""
        return max((self.there & ((2 << gap) - 1)).bit_length() - 1, 0)

    def tightest_pair(self, gap: int, beyond: int) -> tuple[int, int] | None:
        """Two lengths with the largest sum up to ``gap`` and over ``beyond``."""
        shortest = (self.there & -self.there).bit_length() - 1
        for total in range(gap, max(beyond, 2 * shortest - 1), -1):
            shift = self.room - total
            both = self.there & (self.mirrored >> shift if shift >= 0 else self.mirrored << -shift)
            while both:  # bit n: there are pieces of length n and of length total - n
                n = both.bit_length() - 1
                if 2 * n != total or len(self.pieces[n]) > 1:
                    return n, total - n
                both ^= 1 << n
        return None


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, for lengths from 1 to ``room``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    unpacked, number = _Unpacked(lengths, room), 0
    while unpacked.there:
        inside, gap = [], room
        while n := unpacked.longest(gap):
            inside.append(unpacked.take(n))
            gap -= n
        if gap and unpacked.there:
            smallest = inside[-1]  # each piece taken is at most as long as the one before
            if pair := unpacked.tightest_pair(gap + smallest[0], smallest[0]):
                inside[-1:] = [unpacked.take(n) for n in pair]
                unpacked.give_back(*smallest)
        at = 0
        for n, piece in inside:
            sequence[piece], offset[piece] = number, at
            at += n
        number += 1
    return sequence, offset


def _packed(rows: pd.DataFrame, room: int) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
    sequence, rows["offset"] = best_two_fit(rows["length"].to_numpy(), room)
    rows["sequence_id"] = rows["bin"].to_numpy() * (1 << 32) + sequence
    return rows.drop(columns="bin")


def pack(docs: DataFrame, tokenizer_path: str | None = None, room: int = SEQUENCE_TOKENS, *,
         keep_ids: bool = True) -> DataFrame:
    """Every token of ``docs(doc_id, text)``, placed in as few sequences of ``room`` tokens as the packer finds.

    One row per piece: doc_id, piece (from 0), start (tokens of its document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit
    integers), ids (unless ``keep_ids`` is false), sequence_id and offset.
    A null or empty text is its separator alone; repeated rows are packed
    each; a document without id is packed like any other; other columns are
    ignored; an empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, room, keep_ids), "token-pieces")
    groups = pieces.count() // (GROUP_PIECES // 5 if keep_ids else GROUP_PIECES) + 1
    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return (pieces.withColumn("bin", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("bin").applyInPandas(lambda rows: _packed(rows, room), f"{kinds}, offset long, sequence_id long"))
