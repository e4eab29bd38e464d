"""Words and word-sequence hashes of whole Arrow text columns, without a Python loop per word.

A word is a longest run of bytes other than ASCII white space (space, tab to
carriage return), so UTF-8 text needs no decoding.  Every word gets a 64-bit
hash: a polynomial over random byte codes, taken from one running sum over the
text buffer, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BASE = int(_random.integers(1 << 62, 1 << 63)) | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = _random.integers(1, 1 << 64, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_PLACES = _random.integers(1, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class _Powers:
    """Powers of the polynomial base and of its inverse, as far as a text has needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            def powers(base: int) -> np.ndarray:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            self.up, self.down = powers(_BASE), powers(_BASE_INVERSE)


_powers = _Powers()


@dataclass
class Words:
    """The words of a block of texts: row ``i`` owns ``rows[i]:rows[i + 1]`` of the arrays."""

    data: np.ndarray     # the texts' bytes, joined
    offsets: np.ndarray  # where each text begins, and the end
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # one past its last byte
    rows: np.ndarray     # word offsets per text, one more than texts
    hashes: np.ndarray   # uint64 per word

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and each text's offsets; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Split joined texts into hashed words; ``fold_case`` treats A-Z as a-z."""
    size = len(data)
    space = _SPACE[data]
    edge = np.ones(size + 1, bool)  # before byte i: a space or another text
    edge[1:size] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:size] & ~space)
    edge[:size] |= space
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    _powers.reach(size + 1)
    codes = (_FOLDED if fold_case else _CODES)[data]
    codes *= _powers.up[:size]
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * _powers.down[starts])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def blocks(texts: pa.Array, fold_case: bool = False,
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for runs of whole texts of about ``block_bytes``."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        low, high = offsets[first], offsets[end]
        yield first, end, words_of(data[low:high], offsets[first:end + 1] - low, fold_case)
        first = end


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words; entry i starts at word i."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(length if count else 0):
        total += hashes[place:place + count] * _PLACES[place]
    return mixed(total)
